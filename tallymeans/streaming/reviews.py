"""Streaming jobs for review ingestion and aggregation."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymeans.functions.times import day_of
from tallymeans.operators import ratings
from tallymeans.sources import records
from tallymeans.sources.batch_table import BatchTable, build_sum_aggregations
from tallymeans.sources.reuse import cached
from tallymeans.streaming.job import StreamJob


class ReviewIngest(StreamJob):
    """Ingests ``line_id, file_name, line`` rows exactly once, into a typed or quarantine table."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        lineage_schema = "line_id bigint, file_name string"
        self._reviews = BatchTable(
            spark,
            f"{path}/reviews",
            f"{lineage_schema}, product_id string, user_id string, rating double",
        )
        self._quarantine = BatchTable(
            spark, f"{path}/quarantine", f"{lineage_schema}, line string, status string"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return records.parse_reviews(stream_df).drop("review_time")

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("status") == records.OK
        with cached(batch_df):
            self._reviews.add(batch_id, batch_df.filter(is_valid))
            self._quarantine.add(batch_id, batch_df.filter(~is_valid))

    def read(self) -> DataFrame:
        return self._reviews.read()

    def rejected(self) -> DataFrame:
        """Return the quarantined lines, with the rejection reason in ``status``."""
        return self._quarantine.read()


class UserMeans(StreamJob):
    """Maintains ``user_id, n_reviews, mean_rating`` over all reviews. User state never expires."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._users = BatchTable(
            spark,
            f"{path}/users",
            "user_id string, n_reviews bigint, rating_sum double",
            build_sum_aggregations("n_reviews", "rating_sum"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return ratings.filter_complete_reviews(stream_df).select("user_id", "rating")

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        self._users.add(
            batch_id, batch_df.groupBy("user_id").agg(*_rating_aggregations())
        )

    def read(self) -> DataFrame:
        return _with_mean_rating(self._users.read())


class TopProducts(StreamJob):
    """Maintains ``rank_no, product_id, max_norm_rating`` for the top products over all reviews.

    A new review changes its user's mean and therefore their earlier normalised ratings, so all
    reviews are stored. Running totals per user identify whose reviews can rank in the top, and only
    those are mean-centred again. Reviews are stored in a bounded number of directories and sorted
    by user within each file, so a lookup reads a few pages per file instead of the full history.
    """

    def __init__(self, spark: SparkSession, path: str, limit: int):
        super().__init__(spark, path)
        self._limit = limit
        self._reviews = BatchTable(
            spark,
            f"{path}/reviews",
            "product_id string, user_id string, rating double",
            sort_by=["user_id"],
        )
        self._users = BatchTable(
            spark,
            f"{path}/users",
            "user_id string, n_reviews bigint, rating_sum double, "
            "best_rating double, best_product bigint",
            {
                **build_sum_aggregations("n_reviews", "rating_sum"),
                "best_rating": F.max("best_rating"),
                "best_product": F.max_by("best_product", "best_rating"),
            },
        )
        self._top = BatchTable(
            spark,
            f"{path}/top",
            "rank_no int, product_id string, max_norm_rating double",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return ratings.filter_complete_reviews(stream_df).select(
            "product_id", "user_id", "rating"
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        self._reviews.add(batch_id, batch_df)
        self._users.add(batch_id, ratings.user_totals(batch_df))
        top_products_df = ratings.top_products(
            self._reviews.read(), self._limit, self._users.read()
        )
        self._top.replace(batch_id, top_products_df)

    def read(self) -> DataFrame:
        return self._top.read()


class DailyRatings(StreamJob):
    """Maintains ``reviewed_on, product_id, n_reviews, mean_rating`` by review date (event time).

    A review is quarantined if ``reviewed_at`` is null, or if its own ``loaded_at`` is more than
    ``max_delay`` later. A watermark would make lateness depend on batch boundaries, and a single
    future-dated review would advance it past all valid ones.
    """

    def __init__(self, spark: SparkSession, path: str, max_delay: datetime.timedelta):
        super().__init__(spark, path)
        self._max_delay = max_delay
        self._days = BatchTable(
            spark,
            f"{path}/days",
            "reviewed_on date, product_id string, n_reviews bigint, rating_sum double",
            build_sum_aggregations("n_reviews", "rating_sum"),
        )
        self._set_aside = BatchTable(
            spark,
            f"{path}/set_aside",
            "product_id string, user_id string, rating double, "
            "reviewed_at timestamp_ntz, loaded_at timestamp_ntz",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        max_delay = F.make_dt_interval(secs=F.lit(self._max_delay.total_seconds()))
        is_on_time = F.col("loaded_at") - F.col("reviewed_at") <= max_delay
        return ratings.filter_finite_reviews(stream_df).withColumn(
            "counts", is_on_time.eqNullSafe(True)
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        on_time_df = batch_df.filter("counts").withColumn(
            "reviewed_on", day_of("reviewed_at")
        )
        self._days.add(
            batch_id,
            on_time_df.groupBy("reviewed_on", "product_id").agg(
                *_rating_aggregations()
            ),
        )
        self._set_aside.add(batch_id, batch_df.filter(~F.col("counts")))

    def read(self) -> DataFrame:
        return _with_mean_rating(self._days.read())

    def set_aside(self) -> DataFrame:
        """Return the reviews quarantined for arriving late or missing a timestamp."""
        return self._set_aside.read()


def _rating_aggregations() -> list[Column]:
    return [F.count("*").alias("n_reviews"), F.sum("rating").alias("rating_sum")]


def _with_mean_rating(totals_df: DataFrame) -> DataFrame:
    mean_rating = F.col("rating_sum") / F.col("n_reviews")
    return totals_df.withColumn("mean_rating", mean_rating).drop("rating_sum")
