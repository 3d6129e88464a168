"""Queries that backfill a streaming job from a table and return its final result.

The job stops after each batch and resumes from its checkpoint for the next, as it would under
a scheduler. Pass the ``path`` of an interrupted backfill to resume it.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from tallymeans.functions.times import month_of
from tallymeans.queries.inputs import MAP_CLUSTERS, MAP_WIDTH, start_centers
from tallymeans.sources.folders import new_work_path
from tallymeans.sources.shards import assign_round_robin_shard
from tallymeans.sources.tables import read_table
from tallymeans.streaming.inbox import replay_as_stream, assign_time_buckets
from tallymeans.streaming.job import StreamJob
from tallymeans.streaming.points import DriftMonitor, OnlineKMeans, StratifiedReservoir
from tallymeans.streaming.reviews import (
    DailyRatings,
    ReviewIngest,
    TopProducts,
    UserMeans,
)
from tallymeans.streaming.words import WordCounts

N_REPLAY_BATCHES = 3


def stream_word_count(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Maintain running word and document counts over the corpus stream."""
    job = WordCounts(spark, path or new_work_path(spark, "word-stream"))
    return _backfill(job, read_table(spark, data_dir, "corpus_lines").select("line"))


def stream_review_ingest(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Ingest a stream of review lines into a typed table with exactly-once semantics."""
    job = ReviewIngest(spark, path or new_work_path(spark, "review-stream"))
    return _backfill(job, read_table(spark, data_dir, "review_lines"))


def stream_user_mean_rating(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Maintain each user's review count and mean rating over the review stream."""
    job = UserMeans(spark, path or new_work_path(spark, "user-stream"))
    return _backfill(job, _load_undated_reviews(spark, data_dir))


def stream_top_products(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Maintain the top 10 products as incoming reviews update the user means."""
    job = TopProducts(spark, path or new_work_path(spark, "ranking-stream"), limit=10)
    return _backfill(job, _load_undated_reviews(spark, data_dir))


def stream_daily_ratings(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Compute daily counts and mean ratings per product, dropping reviews over 7 days late."""
    archive = read_table(spark, data_dir, "product_reviews")
    path = path or new_work_path(spark, "daily-stream")
    job = DailyRatings(spark, path, max_delay=datetime.timedelta(days=7))
    return _backfill(
        job, archive, assign_time_buckets(archive, "loaded_at", N_REPLAY_BATCHES)
    )


def stream_kmeans_assign(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Assign incoming points to the 8 initial centers; track daily volume and fit per cluster."""
    model = start_centers(spark, data_dir)[8]
    job = DriftMonitor(spark, path or new_work_path(spark, "drift-stream"), model)
    return _backfill(job, read_table(spark, data_dir, "vector_points"))


def stream_kmeans_update(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Update the 8 initial centers with online k-means, using one batch per month."""
    initial_model = start_centers(spark, data_dir)[8]
    job = OnlineKMeans(
        spark, path or new_work_path(spark, "kmeans-stream"), initial_model
    )
    return _backfill(
        job, read_table(spark, data_dir, "vector_points"), month_of("loaded_at")
    )


def stream_stratified_sample(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """A fair 200 points per cluster, kept current while labelled points arrive."""
    path = path or new_work_path(spark, "sample-stream")
    job = StratifiedReservoir(spark, path, MAP_WIDTH, MAP_CLUSTERS, t=200)
    return _backfill(
        job, read_table(spark, data_dir, "clustered_points").drop("loaded_at")
    )


def _load_undated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_reviews").select(
        "product_id", "user_id", "rating"
    )


def _backfill(
    job: StreamJob, df: DataFrame, batch_key: Column | None = None
) -> DataFrame:
    batch_key = (
        assign_round_robin_shard(N_REPLAY_BATCHES) if batch_key is None else batch_key
    )
    for stream in replay_as_stream(df, batch_key, f"{job.path}/input"):
        job.drain(stream)
    return job.read()
