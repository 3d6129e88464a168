"""Secret scanning that uses ownership counts to distinguish live credentials from examples.

Regexes find candidates. Each candidate value is hashed, and the distinct repositories and owners
it appears under are counted across the corpus. A value with many owners is treated as an example
from documentation or a template; one with a single owner is treated as live, regardless of how
often it occurs. Only hashes are shuffled and stored, never the raw values.

Null owners count as a single owner, and null repositories as a single repository. Duplicate rows
get the same findings and do not increase the counts. A null or empty text has no findings.
"""

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymeans.llm.corpus import document_key, unique_column_name
from tallymeans.llm.groups import SaltedGroups, BloomFilter
from tallymeans.llm.tasks import sanitized_text, sliced_udf
from tallymeans.sources.reuse import checkpoint

# Known credential formats, which are always reported, as (regex, minimum value length). The last
# capture group is the value. Findings with the same start offset are listed in this order.
KNOWN_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Any other long, high-entropy string that mixes upper case, lower case and digits. Ids and
# checksums also match, so it is reported only if it has a single owner.
OPAQUE_KIND = "opaque"
_OPAQUE_PATTERN = (r"([A-Za-z0-9+_-]{24,})", 24)
_MIN_ENTROPY_BITS = 4.0

_ALL_PATTERNS = KNOWN_PATTERNS | {OPAQUE_KIND: _OPAQUE_PATTERN}

REDACTION_MASK = "[SECRET]"

_CANDIDATES_SCHEMA = (
    "array<struct<start long, kind_no int, end long, value_sha256 string>>"
)
_FINDING_FIELDS = (
    "start kind_no end kind value_sha256 n_repositories n_owners verdict".split()
)


@dataclass(frozen=True)
class OwnershipConfig:
    """Repository and owner columns, and the minimum counts to classify a value as an example."""

    repository: str = "doc_id"
    owner: str = "source"
    example_repositories: int = 10
    example_owners: int = 5


def with_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    whole_match: bool = False,
) -> DataFrame:
    """Add ``secrets``, an array of each text's findings sorted by start offset.

    A finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points, ``value_sha256``,
    ``n_repositories``, ``n_owners`` and a ``verdict``: ``live`` for a single owner, ``example`` if
    both ``ownership`` thresholds are met, and ``shared`` otherwise. Documents without findings are
    not shuffled.

    By default a span covers only the value. With ``whole_match``, an assignment's span starts at
    its keyword; hashing and classification still use only the value.
    """
    findings_col = unique_column_name(docs, "secrets")
    candidate_docs, clean_docs = _split_by_findings(
        docs, ownership, findings_col, whole_match
    )
    all_docs = candidate_docs.unionByName(clean_docs, allowMissingColumns=True)
    return all_docs.withColumn("secrets", F.coalesce(findings_col, F.array())).drop(
        findings_col
    )


def redact_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Redact all findings except examples in ``text``, leaving other texts unchanged.

    Overlapping findings are replaced by a single mask.
    """
    findings_col = unique_column_name(docs, "secrets")
    candidate_docs, clean_docs = _split_by_findings(
        docs, ownership, findings_col, whole_match=False
    )
    spans = F.filter(
        F.coalesce(findings_col, F.array()),
        lambda finding: finding["verdict"] != "example",
    )
    masked = F.arrow_udf(_mask_spans, "string")(
        sanitized_text(), spans["start"], spans["end"]
    )
    text = F.when(F.size(spans) > 0, masked).otherwise(F.col("text"))
    return clean_docs.union(candidate_docs.withColumn("text", text).drop(findings_col))


def _split_by_findings(
    docs: DataFrame, ownership: OwnershipConfig, findings_col: str, whole_match: bool
) -> list[DataFrame]:
    """Use a Bloom filter to split ``docs`` into rows that may have findings and clean rows.

    The first DataFrame has its findings in ``findings_col``, which is null for false positives.
    """
    key_col = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(key_col, document_key())
    findings = _classify_candidates(
        _find_candidates(docs, ownership, whole_match), ownership
    )
    findings_by_doc = checkpoint(
        findings.groupBy(F.col("document").alias(key_col)).agg(
            F.transform(
                F.sort_array(F.collect_set(F.struct(*_FINDING_FIELDS))),
                lambda finding: finding.dropFields("kind_no"),
            ).alias(findings_col)
        )
    )
    candidate_docs, clean_docs = BloomFilter(findings_by_doc, key_col).split(
        keyed_docs, key_col
    )
    return [
        candidate_docs.join(findings_by_doc, key_col, "left").drop(key_col),
        clean_docs.drop(key_col),
    ]


def _find_candidates(
    docs: DataFrame, ownership: OwnershipConfig, whole_match: bool
) -> DataFrame:
    scan = partial(_scan, whole_match=whole_match)
    scanned = docs.select(
        document_key().alias("document"),
        F.struct(F.col(ownership.owner).alias("name")).alias("owner"),
        F.col(ownership.repository).alias("repository"),
        sliced_udf(scan, _CANDIDATES_SCHEMA)(sanitized_text()).alias("found"),
    )
    # An inner explode would add a filter that scans every text a second time.
    exploded = scanned.select(
        "document", "owner", "repository", F.inline_outer("found")
    )
    return checkpoint(exploded.filter(F.isnotnull("start")))


def _classify_candidates(
    candidates: DataFrame, ownership: OwnershipConfig
) -> DataFrame:
    with_counts = SaltedGroups(candidates, ["value_sha256"], "document").with_totals(
        n_repositories=F.count_distinct(F.struct("owner", "repository")),
        n_owners=F.count_distinct("owner"),
    )
    n_owners = F.col("n_owners")
    is_example = (n_owners >= ownership.example_owners) & (
        F.col("n_repositories") >= ownership.example_repositories
    )
    verdict = (
        F.when(is_example, "example").when(n_owners == 1, "live").otherwise("shared")
    )
    classified = with_counts.withColumns(
        {"kind": F.lit(list(_ALL_PATTERNS))[F.col("kind_no")], "verdict": verdict}
    )
    return classified.filter(
        (F.col("kind") != OPAQUE_KIND) | (F.col("verdict") == "live")
    )


def _mask_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Replace each group of overlapping spans with one mask. Spans must be sorted by start."""
    results = []
    for text, *bounds in zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist()):
        unmasked_parts, cursor = [], 0
        for start, end in zip(*bounds):
            if start >= cursor:
                unmasked_parts.append(text[cursor:start])
            cursor = max(cursor, end)
        results.append(REDACTION_MASK.join([*unmasked_parts, text[cursor:]]))
    return pa.array(results, pa.string())


def _scan(texts: pa.Array, whole_match: bool) -> pa.Array:
    """Return the candidate secrets in each text.

    Arrow's regex engine prefilters the batch, so Python scans only the few texts that match.
    """
    candidates = [[] for _ in range(len(texts))]
    value_spans = [[] for _ in range(len(texts))]
    for kind_no, (kind, (regex, min_length)) in enumerate(_ALL_PATTERNS.items()):
        pattern = re.compile(regex, re.ASCII)
        value_group = pattern.groups
        for row_idx in np.flatnonzero(pc.match_substring_regex(texts, regex)):
            matches = pattern.finditer(texts[row_idx].as_py())
            valid_matches = [m for m in matches if len(m[value_group]) >= min_length]
            if kind == OPAQUE_KIND:
                valid_matches = _find_opaque_matches(
                    valid_matches, value_spans[row_idx]
                )
            for match in valid_matches:
                start, end = match.span() if whole_match else match.span(value_group)
                digest = hashlib.sha256(match[value_group].encode()).hexdigest()
                candidates[row_idx].append((start, kind_no, end, digest))
                value_spans[row_idx].append(match.span(value_group))
    fields = {
        "start": "int64",
        "kind_no": "int32",
        "end": "int64",
        "value_sha256": "string",
    }
    return pa.array(candidates, pa.list_(pa.struct(fields)))


def _find_opaque_matches(
    matches: list[re.Match], known_spans: list[tuple]
) -> list[re.Match]:
    """Return the high-entropy matches that do not overlap a known span."""
    known_spans = sorted(known_spans)
    max_ends = [0, *accumulate((end for _, end in known_spans), max)]
    return [
        m
        for m in matches
        if max_ends[bisect_left(known_spans, (m.end(),))] <= m.start()
        and _has_high_entropy(m[0])
    ]


def _has_high_entropy(value: str) -> bool:
    if not all(
        any(map(predicate, value))
        for predicate in (str.isdigit, str.isupper, str.islower)
    ):
        return False
    probabilities = [n / len(value) for n in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probabilities) >= _MIN_ENTROPY_BITS
