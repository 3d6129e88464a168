"""Squared distances from points to the members of a sample."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymeans.functions.draws import DEFAULT_SEED, random_bucket
from tallymeans.functions.vectors import squared_distance
from tallymeans.operators.clusters import Clustering

# A sample is broadcast only if it has at most this many values (about 8 MB).
MAX_BROADCAST_VALUES = 1_000_000


def distance_sums(points: DataFrame, sample: Clustering) -> DataFrame:
    """Return ``point_id, other_cluster_no, dist_sum`` for every point and cluster.

    ``dist_sum`` is the sum of squared distances to that cluster's sampled points, or 0 if there
    are none. It is derived from the sample's moments, so the cost per point does not depend on
    the sample size.
    """
    with_distances = sample.moments().divided_by(np.ones(sample.k)).apply(points)
    return with_distances.select(
        "point_id", F.posexplode("distances").alias("other_cluster_no", "dist_sum")
    )


def sample_distances(clustering: Clustering, sample: DataFrame) -> DataFrame:
    """Return ``point_id, other_id, cluster_no, other_cluster_no, sqdist`` per point-sample pair.

    This is a cross join bounded by the sample size. It lists individual distances for inspection;
    no score in the library depends on it. The sample is split into slices of bounded size. A
    single slice is broadcast. Multiple slices use a tiled join, where each tile pairs one slice
    with one of several evenly sized buckets of points.
    """
    members = sample.select(
        F.col("point_id").alias("other_id"),
        F.col("cluster_no").alias("other_cluster_no"),
        F.col("features").alias("other_features"),
    )
    n_values = members.count() * (clustering.width + 2)
    n_slices = max(math.ceil(n_values / MAX_BROADCAST_VALUES), 1)
    n_buckets = (
        1 if n_slices == 1 else sample.sparkSession.sparkContext.defaultParallelism
    )

    points = _replicate_to_tiles(
        clustering.points, "point_id", "share", n_buckets, "slice", n_slices
    )
    members = _replicate_to_tiles(
        members, "other_id", "slice", n_slices, "share", n_buckets
    )
    pairs = points.join(
        F.broadcast(members) if n_slices == 1 else members, ["slice", "share"]
    )
    sqdist = squared_distance("features", "other_features", clustering.width)
    return pairs.select(
        "point_id", "other_id", "cluster_no", "other_cluster_no", sqdist.alias("sqdist")
    )


def _replicate_to_tiles(
    df: DataFrame,
    id_col: str,
    bucket_col: str,
    n_buckets: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Assign each row a random bucket and replicate it for every value of ``replica_col``."""
    bucketed = df.withColumn(bucket_col, random_bucket(n_buckets, DEFAULT_SEED, id_col))
    return bucketed.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
