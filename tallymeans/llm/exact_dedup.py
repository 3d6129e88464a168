"""Exact de-duplication by progressive refinement, in built-in functions only.

Texts are grouped by length. Those that share a length are grouped by a hash of their first bytes,
and only those that still share a group are hashed whole, with SHA-256. Each step shuffles counts,
not texts, and hands its surviving groups to the next scan as a sieve of bounded size. If ``length``
names a column that is equal for equal texts, the first step uses it and reads no text at all.

Texts are equal if their bytes are; null equals empty. Of equal texts, the row with the largest
``doc_id`` stays, a null id being the smallest. A repeated row is a copy like any other, so
exactly one row of each group stays.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymeans.arguments import require_positive
from tallymeans.llm.corpus import text_or_empty, unique_column_name
from tallymeans.llm.groups import SaltedGroups, BloomFilter, first_document_per_group
from tallymeans.sources.reuse import checkpoint

PREFIX_BYTES = 128


def find_exact_duplicates(
    docs: DataFrame,
    *carry: Column,
    prefix_bytes: int = PREFIX_BYTES,
    length: str | None = None
) -> DataFrame:
    """Per input row: ``doc_id``, the ``carry`` columns, ``keep_id``, ``group_size`` and ``kept``.

    ``keep_id`` is the id of the row that stays for this text, and ``group_size`` counts its rows.
    """
    survivors, start = _build_candidate_filter(docs, prefix_bytes, length)
    survives, digest, row_no, keeper = (
        unique_column_name(docs, label)
        for label in ("survives", "digest", "row_no", "keeper")
    )
    # The row numbers tell repeated rows apart; once checkpointed, they no longer change.
    rows = checkpoint(
        survivors.mark(docs, start, survives).select(
            "doc_id",
            *carry,
            F.when(F.col(survives), _full_hash()).alias(digest),
            F.monotonically_increasing_id().alias(row_no),
        )
    )
    rank = F.struct("doc_id", row_no)
    alone = rows.filter(F.isnull(digest)).withColumns(
        {keeper: rank, "group_size": F.lit(1)}
    )
    grouped = SaltedGroups(
        rows.filter(F.isnotnull(digest)), [digest], row_no
    ).with_totals(**{keeper: F.max(rank), "group_size": F.count("*")})
    verdict = {"keep_id": F.col(keeper)["doc_id"], "kept": F.col(keeper) == rank}
    return alone.unionByName(grouped).withColumns(verdict).drop(digest, row_no, keeper)


def drop_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES, length: str | None = None
) -> DataFrame:
    """The rows that stay, with all their columns. Only texts of surviving groups are shuffled."""
    survivors, start = _build_candidate_filter(docs, prefix_bytes, length)
    suspects, unique = survivors.split(docs, start)
    return unique.union(
        first_document_per_group(suspects, _full_hash(), F.desc("doc_id"))
    )


def _build_candidate_filter(
    docs: DataFrame, prefix_bytes: int, stored: str | None
) -> tuple[BloomFilter, Column]:
    """A sieve for the texts that share both length and prefix with another, and its key."""
    require_positive(prefix_bytes=prefix_bytes)
    length = F.col(stored) if stored else F.octet_length(text_or_empty())
    start = F.xxhash64(
        length, F.substring(text_or_empty().cast("binary"), 1, prefix_bytes)
    )
    equally_long, _ = _build_duplicate_key_filter(docs, length).split(docs, length)
    return _build_duplicate_key_filter(equally_long, start), start


def _build_duplicate_key_filter(docs: DataFrame, key: Column) -> BloomFilter:
    return BloomFilter(
        docs.groupBy(key.alias("key")).count().filter(F.col("count") > 1), "key"
    )


def _full_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))
