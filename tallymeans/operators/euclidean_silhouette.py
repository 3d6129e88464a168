"""Standard silhouette with unsquared Euclidean distance, estimated from a weighted sample.

Unsquared distances have no closed form in a cluster's moments, so this module computes pairwise
distances, but only within a sample whose size does not grow with the data. The sample stays
distributed: it is split into tiles of bounded size, and each task processes some of the tile pairs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymeans.arguments import require_positive
from tallymeans.functions import blocks
from tallymeans.functions.draws import DEFAULT_SEED, random_uniform
from tallymeans.functions.vectors import with_center_distances
from tallymeans.operators.clusters import Clustering, lookup_by_cluster
from tallymeans.sources.reuse import checkpoint

# Upper bounds on the expected number of points and coordinates per tile.
TILE_POINTS = 1024
TILE_VALUES = 2**16


def euclidean_silhouettes(
    clustering: Clustering, t: int = 2000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``cluster_no, n_points, silhouette`` for each non-empty cluster.

    ``a`` is the mean distance to the other points in the cluster, and empty clusters are
    skipped. A singleton cluster scores 0, as does ``a = b = 0``. The error scales as
    ``1 / sqrt(t)``, and the result is exact if no cluster has more than ``t`` points.
    """
    require_positive(t=t)
    moments = clustering.moments()
    sample = _draw_weighted_sample(clustering, moments.counts, moments.means, t, seed)
    points_per_tile = max(min(TILE_POINTS, TILE_VALUES // clustering.width), 1)
    n_tiles = np.ceil(np.minimum(moments.counts, 2 * t) / points_per_tile)
    mean_distances = _mean_distances(sample, n_tiles, clustering.width)

    size = lookup_by_cluster(moments.counts)
    is_same_cluster = F.col("other_cluster_no") == F.col("cluster_no")
    points = mean_distances.groupBy("point_id", "cluster_no", "weight").agg(
        F.max(F.when(is_same_cluster, F.col("distance"))).alias("own"),
        F.min(F.when(~is_same_cluster, F.col("distance"))).alias("b"),
    )
    a = F.col("own") * F.try_divide(size, size - 1)
    b = F.col("b")
    score = F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0))
    mean_score = F.sum(score * F.col("weight")) / F.sum("weight")
    if np.count_nonzero(moments.counts) < 2:
        mean_score = F.lit(math.nan)
    return points.groupBy("cluster_no").agg(
        size.cast("bigint").alias("n_points"), mean_score.alias("silhouette")
    )


def _draw_weighted_sample(
    clustering: Clustering, sizes: np.ndarray, centers: np.ndarray, t: int, seed: int
) -> DataFrame:
    """Sample up to about ``2 * t`` points per cluster, with inverse-probability weights.

    The inclusion probability is half uniform and half proportional to the distance from the
    centre. A few outliers can dominate a cluster's mean distances, and a uniform sample would
    miss them.
    """
    radius = F.sqrt(F.get("distances", F.col("cluster_no")))
    points = with_center_distances(clustering.points, centers).withColumn(
        "radius", radius
    )
    radius_rates = np.zeros(clustering.k)
    for cluster_no, radius_sum in (
        points.groupBy("cluster_no").agg(F.sum("radius")).collect()
    ):
        radius_rates[cluster_no] = t / radius_sum if radius_sum else 0.0
    rate = lookup_by_cluster(t / np.maximum(sizes, 1)) + F.col(
        "radius"
    ) * lookup_by_cluster(radius_rates)
    return (
        points.withColumn("chance", F.least(rate, F.lit(1.0)))
        .filter(random_uniform(seed, "point_id") < F.col("chance"))
        .select(
            "point_id", "cluster_no", "features", (1 / F.col("chance")).alias("weight")
        )
    )


def _mean_distances(sample: DataFrame, n_tiles: np.ndarray, width: int) -> DataFrame:
    """Compute each sampled point's weighted mean ``distance`` to each ``other_cluster_no``.

    Cluster ``c`` is hash-partitioned into ``n_tiles[c]`` tiles, and all tiles are cross-joined.
    """
    tile_offset = lookup_by_cluster(np.cumsum(n_tiles) - n_tiles)
    tile_no = (
        tile_offset + F.pmod(F.hash("point_id"), lookup_by_cluster(n_tiles))
    ).cast("int")
    members = F.collect_list(F.struct("point_id", "cluster_no", "weight", "features"))
    tiles = checkpoint(
        sample.groupBy(tile_no.alias("tile_no")).agg(members.alias("others"))
    )
    target_tile_no = F.explode(F.sequence(F.lit(0), F.lit(int(n_tiles.sum()) - 1)))
    replicated = tiles.select(
        F.col("others").alias("points"), target_tile_no.alias("tile_no")
    )
    n_partitions = sample.sparkSession.sparkContext.defaultParallelism
    pairs = (
        replicated.join(tiles, "tile_no")
        .select("points", "others")
        .repartition(n_partitions)
    )

    def sum_tile_distances(batches):
        for batch in batches:
            for pair in zip(batch["points"], batch["others"]):
                points, others = (
                    pa.RecordBatch.from_struct_array(tile.values) for tile in pair
                )
                left, right = (
                    blocks.to_block(t["features"], width) for t in (points, others)
                )
                weights = others["weight"].to_numpy()
                yield pa.record_batch(
                    {
                        **{
                            name: points[name]
                            for name in ("point_id", "cluster_no", "weight")
                        },
                        "other_cluster_no": pa.repeat(
                            others["cluster_no"][0], len(points)
                        ),
                        "dist_sum": np.sqrt(blocks.squared_distances(right, left.T))
                        @ weights,
                        "weight_sum": np.full(len(points), weights.sum()),
                    }
                )

    partial_sums = pairs.mapInArrow(
        sum_tile_distances,
        "point_id bigint, cluster_no int, weight double, "
        "other_cluster_no int, dist_sum double, weight_sum double",
    )
    return partial_sums.groupBy(
        "point_id", "cluster_no", "weight", "other_cluster_no"
    ).agg((F.sum("dist_sum") / F.sum("weight_sum")).alias("distance"))
