"""Ingestion of validated records: valid rows go to a typed table and the rest to quarantine."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymeans.sources.records import OK
from tallymeans.sources.tables import write_table

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class StoredRecords:
    """Views of a folder that holds ``outcome=accepted`` and ``outcome=quarantine``."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The valid records, with typed columns."""
        return self.rows.filter(F.col("outcome") == ACCEPTED).drop(
            "outcome", "status", "line"
        )

    @property
    def rejected(self) -> DataFrame:
        """The quarantined records, with the rejection reason in ``status``."""
        return self.rows.filter(F.col("outcome") == QUARANTINE).drop("outcome")


def store_records(
    validated_df: DataFrame, path: str, strict: bool = False
) -> StoredRecords:
    """Write accepted and quarantined records as partitions under a new ``path``.

    A single write produces both, so the input is read and parsed once and the partitions are
    committed together: a failed strict run commits neither.
    """
    return StoredRecords(
        write_table(_with_outcome(validated_df, strict), path, partition_by="outcome")
    )


def audit_files(
    lines: DataFrame, parse_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Report total, rejected and duplicate line counts and the first rejected line ID per file.

    Lines are grouped by their text first. This distributes a large file across all tasks, and
    ``parse_fn`` parses duplicate lines only once.
    """
    distinct_lines = lines.groupBy("file_name", "line").agg(
        F.count("*").alias("n_copies"), F.min("line_id").alias("first_id")
    )
    flagged_df = parse_fn(distinct_lines).withColumn("is_bad", F.col("status") != OK)
    return flagged_df.groupBy("file_name").agg(
        F.sum("n_copies").alias("n_lines"),
        F.sum(F.when(F.col("is_bad"), F.col("n_copies")).otherwise(0)).alias("n_bad"),
        F.min(F.when(F.col("is_bad"), F.col("first_id"))).alias("first_bad_id"),
        F.sum(F.col("n_copies") - 1).alias("n_repeated"),
    )


def _with_outcome(validated_df: DataFrame, strict: bool = False) -> DataFrame:
    """Derive ``outcome`` from ``status``, keeping the raw ``line`` only for rejected rows.

    With ``strict``, the first rejected row fails the job and is included in the error message.
    """
    is_valid = F.col("status") == OK
    rejection_error = F.raise_error(
        F.concat(F.lit("rejected record: "), F.to_json(F.struct("*")))
    )
    routed_df = validated_df.withColumn(
        "outcome",
        F.when(is_valid, ACCEPTED).otherwise(rejection_error if strict else QUARANTINE),
    )
    if "line" in validated_df.columns:
        routed_df = routed_df.withColumn("line", F.when(~is_valid, F.col("line")))
    return routed_df
