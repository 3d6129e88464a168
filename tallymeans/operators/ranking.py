"""Row ranking that avoids shuffling an entire table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymeans.arguments import require_non_negative
from tallymeans.sources.reuse import checkpoint
from tallymeans.sources.tables import small_table

SortOrder = Sequence[Column | str]

# Up to this limit, the top rows are selected with a per-task heap and ranked in a single task.
MAX_HEAP_ROWS = 100_000


def top_rows(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, with a 1-based ``rank_no``."""
    require_non_negative(limit=limit)
    if limit > MAX_HEAP_ROWS:
        ranked = rank_all(df, order).filter(F.col("rank_no") <= limit)
        return ranked.withColumn("rank_no", F.col("rank_no").cast("int"))
    top_n = df.orderBy(*order).limit(limit)
    return top_n.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)))


def top_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order``, with a 1-based ``rank_no``.

    Each input partition contributes at most ``limit`` rows per group, so a skewed group is pruned
    before it is shuffled to a single task. Spark applies this optimisation itself for small limits.
    """
    require_non_negative(limit=limit)

    def rank_and_limit(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        rank_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return input_df.withColumn("rank_no", rank_no).filter(F.col("rank_no") <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = df.withColumn("_salt", F.spark_partition_id())
        df = rank_and_limit(salted, [*by, "_salt"]).drop("_salt", "rank_no")
    return rank_and_limit(df, by)


def rank_all(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort all rows globally and add a consecutive, 1-based ``rank_no``.

    A row's rank is its position in its range partition plus the sizes of the preceding partitions.
    Range bounds are resampled on every action, so the sorted rows are checkpointed before
    they are counted.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per partition, which also bounds the broadcast below.
    partitions = sorted(
        sorted_df.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    first_ranks = accumulate((size for _, _, size in partitions), initial=1)
    offsets = small_table(
        df.sparkSession,
        [
            (part_id, rank - min_id)
            for (part_id, min_id, _), rank in zip(partitions, first_ranks)
        ],
        "_range int, _shift bigint",
    )
    return sorted_df.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias("rank_no")
    )
