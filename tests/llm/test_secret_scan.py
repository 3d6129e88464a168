"""Tests for secret detection and redaction. All credentials here are fake."""

from tallymeans.llm.secret_scan import OwnershipConfig, redact_secrets, with_secrets
from tests.helpers import assert_same_rows
from tests.llm.brute_force import sha256

HIGH_ENTROPY_TOKEN = "q7Zt2LmX9vKp4Rw8Ns3Bd6Hy1"
OTHER_HIGH_ENTROPY_TOKEN = "Gf5Jc0Ue8Ta2Mo7Xi4Wk9Pz3V"


def test_whole_match_spans_are_still_classified_by_secret_value(documents):
    docs_df = documents(
        [f"{HIGH_ENTROPY_TOKEN}token=sesame42", "secret: sesame42"], ["a", "b"]
    )
    rows = with_secrets(docs_df, whole_match=True).orderBy("doc_id").collect()
    assert [
        [(s.kind, s.start, s.end, s.verdict) for s in row.secrets] for row in rows
    ] == [
        [("opaque", 0, 30, "live"), ("assign", 25, 39, "shared")],
        [("assign", 0, 16, "shared")],
    ]


def test_example_verdict_depends_on_distinct_owners_not_occurrences(table):
    rows = [("token=changeme", f"repo{i}", f"owner{i % 6}") for i in range(12)]
    rows += [("password=sesame42", f"repo{i % 20}", "owner0") for i in range(40)]
    rows += [
        ("secret: between-us", "repo", "owner1"),
        ("api_key=between-us", "repo", None),
    ]
    docs_df = table(
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id long, text string, r string, o string",
    )
    findings_df = with_secrets(docs_df, OwnershipConfig("r", "o")).selectExpr(
        "inline(secrets)"
    )
    assert_same_rows(
        findings_df.drop("start", "end", "kind").distinct().collect(),
        [
            (sha256("changeme"), 12, 6, "example"),
            (sha256("sesame42"), 20, 1, "live"),
            (sha256("between-us"), 2, 2, "shared"),
        ],
    )


def test_opaque_value_is_reported_only_for_single_owner(documents):
    texts = [
        f"use {HIGH_ENTROPY_TOKEN}",
        OTHER_HIGH_ENTROPY_TOKEN,
        OTHER_HIGH_ENTROPY_TOKEN,
        "Aa1" * 10,
        f"token={HIGH_ENTROPY_TOKEN}",
    ]
    rows = with_secrets(documents(texts, list("aabaa"))).orderBy("doc_id").collect()
    spans = [[(s.kind, s.start, s.end) for s in row.secrets] for row in rows]
    assert spans == [[("opaque", 4, 29)], [], [], [], [("assign", 6, 31)]]


def test_redacts_every_checksum_in_long_document(documents):
    text = "\n".join(f"é {sha256(str(i))}" for i in range(30_000))
    assert redact_secrets(documents([text])).first().text == "\n".join(
        ["é [SECRET]"] * 30_000
    )


def test_redaction_merges_overlapping_spans_and_preserves_examples(documents):
    texts = ["token=changeme"] * 10
    texts += [f"\U0001f600 token='x{'ab' * 12}y', token=changeme, AKIA{'7' * 16}"]
    texts += [HIGH_ENTROPY_TOKEN, None, "ok"]
    docs_df = documents(texts, [f"owner{i}" for i in range(len(texts))])
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == [
        *texts[:10],
        "\U0001f600 token='[SECRET]', token=changeme, [SECRET]",
        "[SECRET]",
        None,
        "ok",
    ]
