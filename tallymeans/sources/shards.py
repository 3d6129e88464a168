"""Helpers for distributing rows evenly across partitions or shards, regardless of key skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymeans.arguments import require_positive
from tallymeans.functions.rows import row_index_in_partition
from tallymeans.sources.tables import write_table


def ensure_min_partitions(df: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Ensure a newly read table has at least ``n_partitions`` partitions (default: one per core).

    Input that already has enough partitions is returned unchanged: repartitioning it would cost
    a full shuffle and could only reduce parallelism.
    """
    if n_partitions is None:
        n_partitions = df.sparkSession.sparkContext.defaultParallelism
    require_positive(n_partitions=n_partitions)
    if df.rdd.getNumPartitions() >= n_partitions:
        return df
    return df.repartition(n_partitions)


def assign_round_robin_shard(n_shards: int) -> Column:
    """Assign shard numbers round-robin within each partition, offset by the partition ID."""
    require_positive(n_shards=n_shards)
    return F.pmod(
        row_index_in_partition() + F.spark_partition_id(), F.lit(n_shards)
    ).cast("int")


def write_shards(df: DataFrame, n_shards: int, path: str) -> DataFrame:
    """Write all rows to ``n_shards`` directories of roughly equal size and read them back.

    Each task writes part of every shard, so there is no shuffle and no single-task bottleneck.
    Hot keys and duplicate rows are distributed like any other rows.
    """
    return write_table(
        df.withColumn("shard_no", assign_round_robin_shard(n_shards)),
        path,
        partition_by="shard_no",
    )
