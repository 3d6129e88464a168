import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymeans.functions.text import split_lines, utf16_length
from tallymeans.operators import skew, word_sketches, words
from tallymeans.queries import words as queries
from tallymeans.queries.inputs import load_corpus
from tallymeans.queries.words_sql import WORD_COUNT
from tallymeans.sources.tables import small_table
from tests.helpers import assert_matches_sql, assert_same_rows, collect_sorted_rows

DOCS_SCHEMA = "doc_id bigint, line string"
SAMPLE_DOCS = list(enumerate(["red fish blue fish", "one  fish ", "", "   ", " red"]))


def reference_tokenize(line: str) -> list[str]:
    tokens = line.split(" ")
    while line and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def test_only_trailing_empty_tokens_are_dropped(table):
    counts_df = words.count_words(table(SAMPLE_DOCS, DOCS_SCHEMA))
    assert dict(counts_df.collect()) == {
        "fish": 3,
        "": 3,
        "red": 2,
        "blue": 1,
        "one": 1,
    }


def test_mean_length_is_truncated_and_uses_distinct_words(table):
    assert words.compute_word_statistics(
        table(SAMPLE_DOCS, DOCS_SCHEMA)
    ).first().asDict() == {
        "n_docs": 5,
        "n_tokens": 10,
        "n_words": 5,
        "total_length": 14,
        "avg_word_length": 2,
    }


def test_mean_length_is_null_for_documents_without_words(table):
    assert collect_sorted_rows(
        words.compute_word_statistics(table([(1, "  ")], DOCS_SCHEMA))
    ) == [(1, 0, 0, 0, None)]


@pytest.mark.parametrize(
    ("word", "length"),
    [("", 0), ("é", 1), ("e\N{COMBINING ACUTE ACCENT}", 2), ("\N{GRINNING FACE}", 2)],
)
def test_length_counts_utf16_code_units(spark, word, length):
    assert spark.range(1).select(utf16_length(F.lit(word))).first()[0] == length


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (None, []),
        ("", []),
        ("\n", [""]),
        ("a\r\nb\rc\n\n", ["a", "b", "c", ""]),
        ("a\f", ["a\f"]),
    ],
)
def test_splits_text_into_lines(table, text, expected):
    assert (
        table([(text,)], "text string").select(split_lines("text")).first()[0]
        == expected
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab \t\N{GRINNING FACE}", max_size=10), min_size=20, max_size=40)
)
def test_term_frequencies_match_reference_counts(spark, texts):
    expected = [
        (doc_id, word, n)
        for doc_id, text in enumerate(texts)
        for word, n in Counter(reference_tokenize(text)).items()
    ]
    docs_df = small_table(spark, enumerate(texts), DOCS_SCHEMA)
    assert_same_rows(words.compute_term_frequencies(docs_df).collect(), expected)


def test_counts_all_tokens_in_very_long_line(table):
    line = " ".join(f"w{i % 50_000}" for i in range(200_000))
    frequencies_df = words.compute_term_frequencies(
        table([(1, line)], DOCS_SCHEMA).repartition(2)
    )
    assert collect_sorted_rows(frequencies_df.groupBy("n").count()) == [(4, 50_000)]


def test_single_word_vocabulary_has_full_coverage(table):
    assert collect_sorted_rows(
        words.get_top_words(table([(1, ""), (2, "")], DOCS_SCHEMA), 5)
    ) == [(1, "", 2, 2, 1.0)]


def test_salted_counts_use_one_bucket_per_word_and_document(spark, any_dir):
    salted_df = queries.word_count_salted(spark, any_dir)
    assert_matches_sql(salted_df.drop("bucket_counts"), WORD_COUNT, any_dir)
    doc_counts_df = words.count_words_and_documents(load_corpus(spark, any_dir)).drop(
        "n"
    )
    for row in salted_df.join(doc_counts_df, "word").collect():
        assert len(row.bucket_counts) == 8
        assert sum(row.bucket_counts) == row.n
        assert 8 - row.bucket_counts.count(0) <= row.n_docs
        assert row.n_docs < 1000 or min(row.bucket_counts) > 0


def test_salt_buckets_are_balanced_within_large_feeds(spark, data_dir):
    rows = queries.salt_buckets(spark, data_dir).collect()
    bucket_sizes = Counter((row.feed, row.bucket_no) for row in rows)
    large_feeds = {
        feed: n_rows
        for feed, n_rows in Counter(row.feed for row in rows).items()
        if n_rows >= 200
    }
    assert large_feeds
    for feed, n_rows in large_feeds.items():
        assert all(
            abs(bucket_sizes[feed, bucket_no] - n_rows / 8) <= 5 * math.sqrt(n_rows / 8)
            for bucket_no in range(8)
        )


def test_salt_bucket_depends_only_on_seed_and_row(spark):
    def collect_buckets(df, seed):
        return dict(skew.with_salt_bucket(df, 8, ["id"], seed).collect())

    baseline = collect_buckets(spark.range(200, numPartitions=1), seed=1)
    assert (
        collect_buckets(spark.range(50, 150).repartition(7), seed=1).items()
        <= baseline.items()
    )
    assert collect_buckets(spark.range(200), seed=2) != baseline


def test_vocabulary_estimates_are_within_tolerance(spark, any_dir):
    vocabularies = {(True, None): set()}
    doc_counts = Counter()
    for doc in load_corpus(spark, any_dir).collect():
        for group in [(True, None), (False, doc.feed)]:
            vocabularies.setdefault(group, set()).update(reference_tokenize(doc.line))
            doc_counts[group] += 1
    estimates = queries.approx_vocabulary_size(spark, any_dir).collect()
    assert len(estimates) == len(vocabularies)
    for is_total, feed, n_docs, estimate in estimates:
        exact_size = len(vocabularies[is_total, feed])
        assert n_docs == doc_counts[is_total, feed]
        assert abs(estimate - exact_size) <= 0.03 * exact_size


def test_merges_sketches_from_separate_runs(table):
    schema = "feed string, line string"
    first_run_df = word_sketches.build_vocabulary_sketches(
        table([("x", "a b")], schema), "feed"
    )
    second_run_df = word_sketches.build_vocabulary_sketches(
        table([("x", "b c"), ("y", " a")], schema), "feed"
    )
    assert_same_rows(
        word_sketches.estimate_vocabulary_size(
            first_run_df.union(second_run_df), "feed"
        ).collect(),
        [(False, "x", 2, 3), (False, "y", 1, 2), (True, None, 3, 4)],
    )


def assert_frequent_words_within_bounds(docs_df, estimates_df, share):
    exact_counts = Counter(
        word for doc in docs_df.collect() for word in reference_tokenize(doc.line)
    )
    total = exact_counts.total()
    rows = estimates_df.collect()
    assert {word for word, n in exact_counts.items() if n >= share * total} <= {
        row.word for row in rows
    }
    for word, estimate, n_tokens in rows:
        assert n_tokens == total
        assert exact_counts[word] >= share * total / 2
        assert abs(estimate - exact_counts[word]) <= share * total / 4


def test_frequent_words_are_within_error_bounds(spark, any_dir):
    estimates_df = queries.approx_frequent_words(spark, any_dir)
    assert_frequent_words_within_bounds(
        load_corpus(spark, any_dir), estimates_df, share=0.001
    )


def test_finds_frequent_words_in_long_tail_distribution(spark):
    word = F.when(F.col("id") % 10 == 0, F.col("id") % 100).otherwise(-F.col("id"))
    docs_df = spark.range(100_000, numPartitions=12).select(
        word.cast("string").alias("line")
    )
    assert_frequent_words_within_bounds(
        docs_df, word_sketches.find_frequent_words(docs_df, 0.01), share=0.01
    )
