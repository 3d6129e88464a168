"""Rank products by ratings centred on each user's mean.

Centring removes per-user rating bias. A product's score is its maximum positive centred rating;
products without one have no score. Reviews must have non-null ``product_id``, ``user_id`` and
``rating`` (see ``filter_complete_reviews``). Reviews are not deduplicated, ids are compared without
normalisation, and a single NaN rating makes that user's mean NaN.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymeans.arguments import require_non_negative
from tallymeans.functions.draws import DEFAULT_SEED
from tallymeans.functions.numbers import is_finite, is_positive, snap_to_zero
from tallymeans.functions.rows import merge_group
from tallymeans.operators.ranking import rank_all, top_per_group, top_rows
from tallymeans.operators.skew import (
    find_hot_keys,
    with_salt_bucket,
    with_group_aggregates,
)
from tallymeans.sources.reuse import checkpoint

# Scores are rounded to this many decimals for ranking. Ties are broken by product id.
SCORE_DECIMALS = 9
TIE_MARGIN = 2 * 10.0**-SCORE_DECIMALS

# Maximum number of candidate users to collect and broadcast when finding the top products.
MAX_CONTENDERS = 100_000

# With at most this many candidates, an IN filter is added for Parquet predicate pushdown.
MAX_NAMED_USERS = 100

# A KLL sketch of this size takes about 200 KB. Rank error is below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192


def filter_complete_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews with a non-null product, user and rating. NaN ratings are kept."""
    return reviews.filter(
        "product_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL"
    )


def filter_finite_reviews(reviews: DataFrame) -> DataFrame:
    """Return complete reviews with a finite rating."""
    return filter_complete_reviews(reviews).filter(is_finite(F.col("rating")))


def user_means(reviews: DataFrame) -> DataFrame:
    """Return ``user_id, n_reviews, mean_rating`` for each user."""
    return reviews.groupBy("user_id").agg(
        F.count("*").alias("n_reviews"), F.avg("rating").alias("mean_rating")
    )


def rating_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``n_reviews, rating_sum, best_rating``."""
    return [
        F.count("*").alias("n_reviews"),
        F.sum("rating").alias("rating_sum"),
        F.max("rating").alias("best_rating"),
    ]


def user_totals(reviews: DataFrame) -> DataFrame:
    """Return ``user_id, n_reviews, rating_sum, best_rating`` and the hashed ``best_product`` id."""
    best_product = F.max_by(F.xxhash64("product_id"), "rating").alias("best_product")
    return reviews.groupBy("user_id").agg(*rating_aggregates(), best_product)


def center_ratings(reviews: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the mean-centred ``norm_rating`` and the user's review count, ``user_reviews``.

    If ``by`` is given, user means and counts are computed within each group.
    """
    with_means = with_group_aggregates(
        reviews,
        [*by, "user_id"],
        mean_rating=F.avg("rating"),
        user_reviews=F.count("*"),
    )
    return _subtract_means(with_means)


def positive_ratings(centered: DataFrame) -> DataFrame:
    """Return the centred reviews rated above their user's mean."""
    return centered.filter(is_positive(F.col("norm_rating")))


def product_scores(centered: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``product_id, max_norm_rating`` for each product with a positive centred rating."""
    return (
        positive_ratings(centered)
        .groupBy(*by, "product_id")
        .agg(F.max("norm_rating").alias("max_norm_rating"))
    )


def score_products(reviews: DataFrame) -> DataFrame:
    """Compute ``product_scores`` from source reviews in one scan, plus one to detect hot users.

    Non-hot users are centred with a window. Hot users' reviews are salted across tasks, pass
    through the window uncentred, and are aggregated per product. Their means are then computed
    from those totals and subtracted at the end.
    """
    hot_keys = find_hot_keys(reviews, ["user_id"])
    if hot_keys is None:
        mean = F.avg("rating").over(Window.partitionBy("user_id"))
        return product_scores(_subtract_means(reviews.withColumn("mean_rating", mean)))

    is_hot = F.isnotnull("hot_user")
    hot_users = F.broadcast(
        hot_keys.select("user_id", F.col("user_id").alias("hot_user"))
    )
    flagged = reviews.join(hot_users, "user_id", "left")
    salted = flagged.withColumn("salt", F.when(is_hot, F.spark_partition_id()))
    mean = F.avg("rating").over(Window.partitionBy("user_id", "salt"))
    adjusted = salted.withColumn(
        "rating", F.col("rating") - F.when(is_hot, 0.0).otherwise(mean)
    )
    filtered = adjusted.filter(is_hot | is_positive(F.col("rating")))
    totals = checkpoint(
        filtered.groupBy("product_id", "hot_user").agg(*rating_aggregates())
    )

    hot_mean = (F.sum("rating_sum") / F.sum("n_reviews")).alias("hot_mean")
    hot_means = F.broadcast(totals.filter(is_hot).groupBy("hot_user").agg(hot_mean))
    joined = totals.join(hot_means, "hot_user", "left")
    norm_rating = F.col("best_rating") - F.coalesce("hot_mean", F.lit(0.0))
    return product_scores(joined.withColumn("norm_rating", norm_rating))


def product_scores_salted(
    centered: DataFrame, n_buckets: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute ``product_scores`` with a two-stage aggregation over random salt buckets."""
    salted = with_salt_bucket(centered, n_buckets, ["product_id", "user_id"], seed)
    return (
        product_scores(salted, by=["bucket_no"])
        .groupBy("product_id")
        .agg(F.max("max_norm_rating").alias("max_norm_rating"))
    )


def rank_products(scores: DataFrame) -> DataFrame:
    """Return ``product_id, rank_no, max_norm_rating`` for all scored products, sorted by rank."""
    ranked = rank_all(_with_rounded_score(scores), _score_order())
    return ranked.select("product_id", "rank_no", "max_norm_rating")


def top_products(
    reviews: DataFrame, limit: int, user_stats: DataFrame | None = None
) -> DataFrame:
    """Return ``rank_no, product_id, max_norm_rating, user_id, user_reviews`` for the top products.

    ``user_id`` is the user whose rating set the score, with ties broken in code point order.

    Usually only a few users have a centred rating high enough to affect the result. When that can
    be proven, only their reviews are centred, which avoids shuffling the review table; otherwise
    all reviews are centred. Pass ``user_stats`` to reuse these reviews' ``user_totals``.
    """
    require_non_negative(limit=limit)
    centered = _select_candidate_reviews(
        reviews, user_totals(reviews) if user_stats is None else user_stats, limit
    )
    reviewer = F.struct(
        -F.round("norm_rating", SCORE_DECIMALS), "user_id", "user_reviews"
    )
    scores = (
        positive_ratings(centered)
        .groupBy("product_id")
        .agg(
            F.max("norm_rating").alias("max_norm_rating"),
            F.min(reviewer).alias("holder"),
        )
    )
    return top_rows(_with_rounded_score(scores), _score_order(), limit).select(
        "rank_no",
        "product_id",
        "max_norm_rating",
        "holder.user_id",
        "holder.user_reviews",
    )


def top_products_per_group(reviews: DataFrame, by: str, limit: int) -> DataFrame:
    """Return ``rank_no, product_id, max_norm_rating`` for the top products in each ``by`` group."""
    scores = product_scores(center_ratings(reviews, [by]), [by])
    ranked = top_per_group(_with_rounded_score(scores), [by], _score_order(), limit)
    return ranked.select(by, "rank_no", "product_id", "max_norm_rating")


def product_profiles(centered: DataFrame) -> DataFrame:
    """Summarise raw and centred ratings per product, using reviews with a finite centred rating.

    Pre-aggregating by product and user distributes a hot product's distinct user count across
    tasks.
    """
    product_user_totals = (
        centered.filter(is_finite(F.col("norm_rating")))
        .groupBy("product_id", "user_id")
        .agg(
            F.count("*").alias("n"),
            F.sum("rating").alias("rating_sum"),
            F.sum("norm_rating").alias("norm_sum"),
            F.max("norm_rating").alias("best"),
            F.count_if(F.col("norm_rating") > 0).alias("n_positive"),
        )
    )
    return product_user_totals.groupBy("product_id").agg(
        F.sum("n").alias("n_reviews"),
        F.count("*").alias("n_users"),
        (F.sum("rating_sum") / F.sum("n")).alias("mean_rating"),
        snap_to_zero(F.sum("norm_sum") / F.sum("n")).alias("mean_norm_rating"),
        F.max("best").alias("best_norm_rating"),
        F.sum("n_positive").alias("n_positive"),
    )


def norm_rating_quantiles(centered: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Estimate percentiles of the finite centred ratings as ``pct, n_reviews, norm_rating``.

    Uses mergeable KLL sketches, which are randomised, so estimates can differ slightly between
    runs. Returns no rows if there are no finite ratings.
    """
    partial_sketches = (
        centered.filter(is_finite(F.col("norm_rating")))
        .select(merge_group(), "norm_rating")
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_double("norm_rating", QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
    )
    merged = partial_sketches.agg(
        F.sum("n").alias("n_reviews"),
        F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([pct / 100 for pct in percents])
    )
    pairs = F.inline(F.arrays_zip(F.lit(list(percents)), estimates)).alias(
        "pct", "norm_rating"
    )
    quantiles = merged.filter(F.col("n_reviews") > 0).select(pairs, "n_reviews")
    return quantiles.select("pct", "n_reviews", "norm_rating")


def _select_candidate_reviews(
    reviews: DataFrame, user_stats: DataFrame, limit: int
) -> DataFrame:
    """Return the centred reviews that could set one of the top ``limit`` scores.

    ``lead`` is a user's maximum centred rating. Once the top users cover ``limit`` distinct
    ``best_product`` values, their smallest ``lead`` is a lower bound on the top scores, so reviews
    below that threshold can be pruned. Product hash collisions can only lower the threshold.
    """
    # Top users can tie or share a best product, so collect many more users than products.
    max_candidates = min(1000 + 20 * limit, MAX_CONTENDERS)
    top_users = _select_top_users(user_stats, max_candidates).toArrow()
    max_per_product = top_users.group_by("best_product").aggregate([("lead", "max")])[
        "lead_max"
    ]
    scores = sorted(max_per_product.to_pylist(), reverse=True)
    threshold = scores[limit - 1] - TIE_MARGIN if 0 < limit <= len(scores) else 0.0

    candidates = top_users.filter(top_users["lead"].to_numpy() >= threshold)
    if len(candidates) < max_candidates:
        centered = _center_with_means(
            reviews, candidates.drop_columns(["lead", "best_product"])
        )
    else:
        # The candidate limit was reached, so uncollected users may also meet the threshold.
        centered = center_ratings(reviews)
    return centered.filter(F.col("norm_rating") >= threshold)


def _center_with_means(reviews: DataFrame, means: pa.Table) -> DataFrame:
    """Return centred reviews for the users in ``means``, which must be small enough to broadcast."""
    if len(means) <= MAX_NAMED_USERS:
        reviews = reviews.filter(F.col("user_id").isin(means["user_id"].to_pylist()))
    broadcast_means = F.broadcast(reviews.sparkSession.createDataFrame(means))
    return _subtract_means(reviews.join(broadcast_means, "user_id"))


def _select_top_users(user_stats: DataFrame, limit: int) -> DataFrame:
    mean = F.col("rating_sum") / F.col("n_reviews")
    user_scores = user_stats.select(
        "user_id",
        mean.alias("mean_rating"),
        F.col("n_reviews").alias("user_reviews"),
        (F.col("best_rating") - mean).alias("lead"),
        "best_product",
    )
    return (
        user_scores.filter(is_positive(F.col("lead")))
        .orderBy(F.desc("lead"))
        .limit(limit)
    )


def _subtract_means(reviews: DataFrame) -> DataFrame:
    centered = reviews.withColumn("norm_rating", F.col("rating") - F.col("mean_rating"))
    return centered.drop("mean_rating")


def _with_rounded_score(scores: DataFrame) -> DataFrame:
    return scores.withColumn(
        "rounded_score", F.round("max_norm_rating", SCORE_DECIMALS)
    )


def _score_order() -> list[Column]:
    return [F.desc("rounded_score"), F.asc("product_id")]
