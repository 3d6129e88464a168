"""Aggregate a DataFrame into fixed-size NumPy arrays."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Partial sums are collected directly if they total at most this many values.
# Larger results are aggregated with a shuffle first.
MAX_DIRECT_VALUES = 2**20


def sum_arrays(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    sizes: Sequence[int],
) -> list[np.ndarray]:
    """Sum the arrays returned by ``aggregate_batch`` element-wise over all Arrow batches.

    Each task sums its own batches, so input rows are never shuffled. Returns flattened arrays of
    the given ``sizes``.
    """
    n_values = sum(sizes)

    def sum_partition(batches):
        total = np.zeros(n_values)
        for batch in batches:
            total += np.concatenate(aggregate_batch(batch), axis=None)
        yield pa.record_batch({"slot": np.arange(n_values), "value": total})

    partial_sums = df.mapInArrow(sum_partition, "slot bigint, value double")
    if df.rdd.getNumPartitions() * n_values > MAX_DIRECT_VALUES:
        partial_sums = partial_sums.groupBy("slot").agg(F.sum("value").alias("value"))
    collected_sums = partial_sums.toArrow()
    total = np.zeros(n_values)
    np.add.at(
        total, collected_sums["slot"].to_numpy(), collected_sums["value"].to_numpy()
    )
    return np.split(total, np.cumsum(sizes)[:-1])
