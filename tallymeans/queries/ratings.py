"""Queries on product reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymeans.functions.numbers import is_positive, snap_to_zero
from tallymeans.functions.times import month_of, unix_seconds
from tallymeans.operators import ratings, segments
from tallymeans.operators.rating_effects import product_effects
from tallymeans.plans.incremental import LatestReviews, ProductScores
from tallymeans.plans.jobs import RANKING_LINE_TEMPLATE
from tallymeans.queries.inputs import load_reviews
from tallymeans.sources import records
from tallymeans.sources.folders import new_work_path
from tallymeans.sources.reports import render
from tallymeans.sources.reuse import checkpoint
from tallymeans.sources.tables import read_table, write_table
from tallymeans.sources.text import write_lines

_REVIEW_COLUMNS = ("product_id", "user_id", "rating")


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's review count and mean rating."""
    return ratings.user_means(load_reviews(spark, data_dir))


def normalized_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review with its mean-centered rating, flagging those above the user's mean."""
    return _load_centered_ratings(spark, data_dir).select(
        *_REVIEW_COLUMNS,
        "norm_rating",
        is_positive(F.col("norm_rating")).alias("is_positive")
    )


def filter_positive_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews rated above the user's mean; only these count toward product scores."""
    positive = ratings.positive_ratings(_load_centered_ratings(spark, data_dir))
    return positive.select("product_id", "user_id", "norm_rating")


def max_norm_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product by its maximum positive mean-centered rating."""
    return ratings.score_products(
        load_reviews(spark, data_dir).select(*_REVIEW_COLUMNS)
    )


def max_norm_rating_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product scores using a salted aggregation with 8 buckets."""
    return ratings.product_scores_salted(
        _load_centered_ratings(spark, data_dir), n_buckets=8
    )


def products_by_rating(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Rank all scored products and write them to files whose names sort in rank order."""
    path = path or new_work_path(spark, "product-ranking")
    ranking = ratings.rank_products(max_norm_rating(spark, data_dir))
    return write_table(ranking, path)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 products, each with the user whose review determined its score."""
    return ratings.top_products(load_reviews(spark, data_dir), limit=100)


def top_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per calendar month, centering ratings on monthly user means."""
    dated = load_reviews(spark, data_dir).filter(F.col("reviewed_at").isNotNull())
    monthly = dated.select(
        *_REVIEW_COLUMNS, month_of("reviewed_at").alias("month_start")
    )
    return ratings.top_products_per_group(monthly, "month_start", limit=10)


def product_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw and mean-centered ratings per product, including unscored products."""
    return ratings.product_profiles(_load_centered_ratings(spark, data_dir))


def approx_norm_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the mean-centered ratings to show how unusual a score is."""
    return ratings.norm_rating_quantiles(
        _load_centered_ratings(spark, data_dir), [1, 5, 25, 50, 75, 95, 99]
    )


def ranking_report_lines(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export each product's score as a formatted report line."""
    path = path or new_work_path(spark, "ranking-report")
    lines = checkpoint(max_norm_rating(spark, data_dir)).withColumn(
        "line", render(RANKING_LINE_TEMPLATE)
    )
    write_lines(lines, path)
    return lines


def ranking_refresh(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Save the archive's scores, apply the new review files and return the changed scores."""
    path = path or new_work_path(spark, "product-scores")
    scores = ProductScores(path, load_reviews(spark, data_dir))
    scores.refresh()
    scores.add_files(_load_new_reviews(spark, data_dir, "file_name"))
    return scores.last_changes()


def latest_review_upsert(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Upsert new reviews into the archive, keeping the latest rating per user and product."""
    path = path or new_work_path(spark, "latest-reviews")
    archive = load_reviews(spark, data_dir).withColumn(
        "review_time", unix_seconds("reviewed_at")
    )
    latest = LatestReviews(spark, path)
    latest.load_archive(ratings.filter_finite_reviews(archive))
    latest.upsert(
        ratings.filter_finite_reviews(_load_new_reviews(spark, data_dir, "review_time"))
    )
    return latest.read()


def alternating_rating_centering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate product effects adjusted for user bias with 5 iterations of alternating updates."""
    effects = product_effects(
        ratings.filter_finite_reviews(load_reviews(spark, data_dir)), iterations=5
    )
    return effects.withColumn("effect", snap_to_zero(F.col("effect")))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into 5 segments by the mean and spread of their ratings."""
    finite_reviews = ratings.filter_finite_reviews(load_reviews(spark, data_dir))
    return segments.user_segments(finite_reviews, k=5, max_iterations=20)


def _load_centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.center_ratings(
        load_reviews(spark, data_dir).select(*_REVIEW_COLUMNS)
    )


def _load_new_reviews(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    parsed = records.parse_reviews(read_table(spark, data_dir, "review_lines"))
    return records.accepted(parsed, *_REVIEW_COLUMNS, *extra)
