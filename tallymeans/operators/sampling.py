"""Stratified sampling with roughly equal sample sizes for small and large clusters.

Random values are derived from a hash of the seed and ``point_id``, so a given seed yields the same
sample regardless of row order or partitioning. Points with identical features are sampled
independently.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymeans.arguments import require_non_negative
from tallymeans.functions.draws import DEFAULT_SEED, random_uniform
from tallymeans.operators.clusters import (
    Clustering,
    cluster_sizes,
    lookup_by_cluster,
    top_points_per_cluster,
)


def sampling_rates(sizes: np.ndarray, t: int) -> np.ndarray:
    """Return the rate ``min(t / size, 1)`` per cluster, targeting ``t`` points each on average."""
    require_non_negative(t=t)
    return np.minimum(t / np.maximum(sizes, 1), 1.0)


def is_sampled(sizes: np.ndarray, t: int, seed: int = DEFAULT_SEED) -> Column:
    """Return a predicate that selects the stratified sample for the given cluster sizes."""
    return random_uniform(seed, "point_id") < lookup_by_cluster(
        sampling_rates(sizes, t)
    )


def sample_fractions(clustering: Clustering, t: int) -> DataFrame:
    """Return sampling fractions as ``cluster_no, n_points, fraction``; empty clusters get 1."""
    require_non_negative(t=t)
    fraction = F.least(F.try_divide(F.lit(float(t)), "n_points"), F.lit(1.0))
    return cluster_sizes(clustering).withColumn("fraction", fraction)


def stratified_sample(
    clustering: Clustering, t: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each point independently at its cluster's rate. The sample size is random."""
    return clustering.points.filter(is_sampled(clustering.sizes(), t, seed))


def with_priority(points: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a random ``priority``. The top ``t`` points of any subset form a uniform sample of it."""
    return points.withColumn("priority", 1 / random_uniform(seed, "point_id"))


def with_draw_numbers(sample: DataFrame) -> DataFrame:
    """Add ``draw_no`` to a bounded sample: the 1-based row number per cluster, by ``point_id``."""
    cluster_window = Window.partitionBy("cluster_no").orderBy("point_id")
    return sample.withColumn("draw_no", F.row_number().over(cluster_window))


def fixed_size_sample(
    clustering: Clustering, t: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``min(t, size)`` points per cluster, uniformly without replacement.

    Returns ``cluster_no, draw_no, point_id, features, weight``. Each cluster's weights sum to its
    size.
    """
    points = with_priority(
        clustering.points.select("cluster_no", "point_id", "features"), seed
    )
    sample = with_draw_numbers(top_points_per_cluster(points, "priority", t))
    weight = F.col("cluster_size") / F.least("cluster_size", F.lit(t))
    return sample.select(
        "cluster_no", "draw_no", "point_id", "features", weight.alias("weight")
    )
