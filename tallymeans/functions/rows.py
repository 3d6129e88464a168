"""Row-level helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_MERGE_GROUPS = 256


def merge_group() -> Column:
    """Return a ``merge_group`` column that buckets partitions into ``N_MERGE_GROUPS`` groups.

    Each task builds its own sketch. Merging within groups first avoids having a single task read
    every sketch.
    """
    return (F.spark_partition_id() % N_MERGE_GROUPS).alias("merge_group")


def row_index_in_partition() -> Column:
    """Return the 0-based index within a partition (low 33 bits of ``monotonically_increasing_id``)."""
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)


def filter_without_pushdown(
    df: DataFrame, condition: Column, *columns: Column | str
) -> DataFrame:
    """Compute ``df.where(condition).select(*columns)`` without predicate pushdown.

    Spark pushes a filter below the projections that derive its columns, recomputing expensive
    expressions at every reference. Emitting zero or one row per input row evaluates them once.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))
