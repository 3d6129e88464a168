"""Segment users by the mean and standard deviation of their ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymeans.functions.draws import DEFAULT_SEED
from tallymeans.operators import kmeans
from tallymeans.sources.reuse import checkpoint

# Features are rounded to this many decimals to remove floating-point noise.
_DECIMALS = 12


def user_rating_stats(reviews: DataFrame) -> DataFrame:
    """Return ``user_id``, ``mean_rating`` and ``rating_spread`` (population standard deviation)."""
    all_equal = F.min("rating") == F.max("rating")
    return reviews.groupBy("user_id").agg(
        F.avg("rating").alias("mean_rating"),
        F.when(all_equal, 0.0).otherwise(F.stddev_pop("rating")).alias("rating_spread"),
    )


def user_segments(
    reviews: DataFrame, k: int, max_iterations: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``user_rating_stats`` with ``segment_no`` and ``center``. Ratings must be finite.

    Most users have few reviews and share the same statistics with many others, so k-means runs on
    the distinct feature vectors, weighted by user count.
    """
    feature_cols = ["mean_rating", "rating_spread"]
    user_stats = checkpoint(user_rating_stats(reviews))
    distinct_stats = (
        user_stats.groupBy(*feature_cols)
        .agg(F.count("*").alias("n_users"))
        .select(
            F.xxhash64(*feature_cols).alias("point_id"),
            F.array(*(F.round(name, _DECIMALS) for name in feature_cols)).alias(
                "features"
            ),
            "n_users",
        )
    )
    with kmeans.PointSet(
        checkpoint(distinct_stats), len(feature_cols), weight="n_users"
    ) as points:
        [model] = kmeans.fit(points, [k], max_iterations, seed)
    return (
        model.assign(user_stats.withColumn("features", F.array(*feature_cols)))
        .join(F.broadcast(model.to_table(reviews.sparkSession)), "cluster_no")
        .select(
            "user_id", *feature_cols, F.col("cluster_no").alias("segment_no"), "center"
        )
    )
