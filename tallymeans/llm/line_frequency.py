"""Removing the lines that a host repeats across its documents, in built-in functions only.

Menus, footers and notices occur in many documents of one host. Lines are normalised and hashed,
and the distinct documents that hold each are counted per host over the whole corpus. Lines above
the limits are removed, and a document that loses too much is rejected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymeans.llm.corpus import document_key, text_or_empty, unique_column_name
from tallymeans.llm.groups import SaltedGroups
from tallymeans.sources.reuse import checkpoint


@dataclass(frozen=True)
class LineThresholds:
    """When a line is too frequent on its host, and when a document is depleted.

    A line goes if it is in more than ``max_documents`` documents, or in at least ``min_documents``
    that are more than ``max_share`` of the host's documents with a word. A document is depleted
    if less than ``min_kept_share`` of its characters remain, or none.
    """

    max_documents: int = 30
    max_share: float = 0.05
    min_documents: int = 5
    min_kept_share: float = 0.5


def remove_frequent_lines(
    docs: DataFrame, host: str = "source", limits: LineThresholds = LineThresholds()
) -> DataFrame:
    """Add ``clean_text``, ``n_removed_lines``, ``n_removed_chars`` and ``depleted``.

    Lines end at line feeds, and are compared without regard to case, the value of numbers and the
    amount of white space. Blank lines stay. Documents with a null host share one. Rows with the
    same id, text and host are one document and get the same result; copies under other ids count.
    A null or empty text has an empty ``clean_text`` and is depleted.

    Lines are counted as hashes. The texts are shuffled only if a text column is selected.
    """
    key, size, removed = (
        unique_column_name(docs, label) for label in ("key", "size", "removed")
    )
    removals = _find_frequent_lines(
        checkpoint(_explode_line_hashes(docs, host)), limits
    )
    per_document = removals.groupBy(F.col("document").alias(key)).agg(
        F.collect_set(F.struct("line_no", "n_chars")).alias(removed)
    )
    keyed = docs.withColumns({key: document_key(host), size: F.length(text_or_empty())})
    joined = keyed.join(per_document, key, "left")
    joined = joined.withColumn(removed, F.coalesce(removed, F.array()))

    n_chars = F.aggregate(
        F.col(removed)["n_chars"], F.lit(0), lambda total, n: total + n + 1
    )
    n_left = F.greatest(F.col(size) - n_chars, F.lit(0))
    results = {
        "clean_text": _remove_lines(text_or_empty(), F.col(removed)["line_no"]),
        "n_removed_lines": F.size(removed).cast("long"),
        "n_removed_chars": (F.col(size) - n_left).cast("long"),
        "depleted": (n_left == 0) | (n_left < limits.min_kept_share * F.col(size)),
    }
    return joined.withColumns(results).drop(key, size, removed)


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def others(lines: Column) -> Column:
        kept_nos = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_nos)
        return F.array_join(F.transform(kept_nos, lambda line_no: lines[line_no]), "\n")

    # As the argument of a lambda, the text is split once and not once per line.
    return F.transform(F.array(F.split(text, "\n")), others)[0]


def _normalise_line(line: Column) -> Column:
    spaced = F.regexp_replace(line, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return F.lower(F.trim(F.regexp_replace(spaced, "[0-9]+", "0")))


def _explode_line_hashes(docs: DataFrame, host: str) -> DataFrame:
    """One narrow row per line that is not blank."""
    lines = docs.select(
        document_key(host).alias("document"),
        F.struct(F.col(host).alias("name")).alias("host"),
        F.split(text_or_empty(), "\n").alias("lines"),
    ).select("document", "host", F.posexplode_outer("lines").alias("line_no", "line"))
    return lines.filter(F.col("line").rlike(r"[^\x20\x09-\x0D]")).select(
        "document",
        "host",
        "line_no",
        F.length("line").alias("n_chars"),
        F.xxhash64(_normalise_line(F.col("line"))).alias("line_hash"),
    )


def _find_frequent_lines(lines: DataFrame, limits: LineThresholds) -> DataFrame:
    """The rows of ``lines`` that are above the limits."""
    occurrences = SaltedGroups(lines, ["host", "line_hash"], "document")
    n_documents = F.col("n_documents")
    counted = occurrences.totals(n_documents=F.count_distinct("document"))
    common = counted.filter(
        n_documents >= min(limits.min_documents, limits.max_documents + 1)
    )

    by_host = SaltedGroups(checkpoint(common), ["host"], "line_hash")
    host_sizes = lines.groupBy("host").agg(
        F.count_distinct("document").alias("host_size")
    )
    compared = by_host.join(by_host.totals().join(host_sizes, "host"))
    allowed = F.least(
        F.lit(limits.max_documents), limits.max_share * F.col("host_size")
    )
    return occurrences.join(compared.filter(n_documents > allowed))
