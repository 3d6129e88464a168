"""Separate product effects from user rating bias by alternating mean-centring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymeans.arguments import require_positive
from tallymeans.operators.skew import SaltedKey
from tallymeans.sources.reuse import cached, checkpoint

# Iterations between checkpoints, which bound plan depth and recomputation after executor loss.
CHECKPOINT_INTERVAL = 2


def product_effects(reviews: DataFrame, iterations: int) -> DataFrame:
    """Compute ``product_id, n_reviews, effect`` from reviews with finite ratings.

    Effects start at 0. Each iteration sets every user's bias to their mean of rating minus effect,
    and then every product's effect to its mean of rating minus bias.

    Reviews are aggregated per user and product, then partitioned once by user and once by product,
    with hot keys salted. After that, only per-key aggregates are shuffled.
    """
    require_positive(iterations=iterations)
    user_key = SaltedKey.of(reviews, "user_id")
    product_key = SaltedKey.of(reviews, "product_id")
    pairs = reviews.groupBy("user_id", "product_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("rating_sum")
    )
    with (
        cached(user_key.lay_out(pairs, spread_by="product_id")) as by_user,
        cached(product_key.lay_out(by_user, spread_by="user_id")) as by_product,
    ):
        # Materialise both caches; Spark only uses a cached table's partitioning after that.
        by_product.count()
        user_biases = _mean_residuals(
            by_user.withColumn("offset", F.lit(0.0)), "user_id"
        )
        for iteration in range(1, iterations + 1):
            effects = _mean_residuals(user_key.join(by_user, user_biases), "product_id")
            if iteration == iterations or iteration % CHECKPOINT_INTERVAL == 0:
                effects = checkpoint(effects)
            user_biases = _mean_residuals(
                product_key.join(by_product, effects), "user_id"
            )
    return effects.withColumnRenamed("offset", "effect")


def _mean_residuals(pairs: DataFrame, group_col: str) -> DataFrame:
    residual_sum = F.sum(F.col("rating_sum") - F.col("n") * F.col("offset"))
    return pairs.groupBy(group_col).agg(
        F.sum("n").alias("n_reviews"), (residual_sum / F.sum("n")).alias("offset")
    )
