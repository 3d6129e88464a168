"""Incrementally updated tables whose batches are safe to rerun or resume after an interruption."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymeans.functions.numbers import ZERO_TOLERANCE
from tallymeans.functions.times import month_of
from tallymeans.operators import ratings, skew, words
from tallymeans.operators.skew import SaltedKey, semi_join, anti_join
from tallymeans.sources.batch_table import (
    BatchTable,
    compute_content_hash,
    build_sum_aggregations,
)
from tallymeans.sources.folders import new_work_path
from tallymeans.sources.reuse import checkpoint
from tallymeans.sources.tables import write_table


class MonthlyWordCounts:
    """Maintains ``word, n, first_month, last_month`` across all months merged so far.

    The latest month of a growing table may be incomplete, so it is stored separately as the open
    month and recomputed on each run until a later month arrives.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "word string, n bigint, first_month date, last_month date"
        self._merge = {
            "n": F.sum("n"),
            "first_month": F.min("first_month"),
            "last_month": F.max("last_month"),
        }
        self._closed = BatchTable(spark, f"{path}/closed", schema, self._merge)
        self._open = BatchTable(spark, f"{path}/open", schema)

    def read(self) -> DataFrame:
        """Return the stored counts, including the open month."""
        if self._open_month() is None:
            return self._closed.read()
        counts = self._closed.read().unionByName(self._open.read())
        return counts.groupBy("word").agg(
            *(agg.alias(name) for name, agg in self._merge.items())
        )

    def add_month(self, month: datetime.date, docs: DataFrame) -> bool:
        """Merge all documents of a completed month. No-op if the month is already stored."""
        month = month.replace(day=1)
        return month != self._open_month() and self._close(
            month, words.count_words(docs)
        )

    def catch_up(self, docs: DataFrame) -> list[datetime.date]:
        """Merge and return the ``loaded_at`` months that are missing or have new data.

        The documents are scanned once, regardless of how many months they span.
        """
        closed_months = [
            datetime.date.fromisoformat(batch) for batch in self._closed.batches()
        ]
        dated_docs = docs.withColumn("month", month_of("loaded_at"))
        counts = write_table(
            words.count_words(
                dated_docs.filter(~F.col("month").isin(closed_months)), by=["month"]
            ),
            new_work_path(docs.sparkSession, "monthly-counts"),
            partition_by="month",
        )
        months = [month for (month,) in counts.select("month").distinct().collect()]
        pending = {month: counts.filter(F.col("month") == month) for month in months}
        if open_month := self._open_month():
            pending.setdefault(open_month, self._open.read())

        changed_months = []
        for month in sorted(pending):
            write_month = self._close if month < max(pending) else self._keep_open
            if write_month(month, pending[month]):
                changed_months.append(month)
        return changed_months

    def _open_month(self) -> datetime.date | None:
        day = (self._open.last_batch() or "").partition(" ")[0]
        return (
            datetime.date.fromisoformat(day)
            if day and not self._closed.has(day)
            else None
        )

    def _close(self, month: datetime.date, counts: DataFrame) -> bool:
        return self._closed.add(month.isoformat(), _with_month_range(counts, month))

    def _keep_open(self, month: datetime.date, counts: DataFrame) -> bool:
        batch = _with_month_range(counts, month)
        return self._open.replace(
            f"{month.isoformat()} {compute_content_hash(batch)}", batch
        )


def _with_month_range(counts: DataFrame, month: datetime.date) -> DataFrame:
    month_cols = {"first_month": F.lit(month), "last_month": F.lit(month)}
    return counts.select("word", "n").withColumns(month_cols)


class LatestReviews:
    """Maintains the latest review for each product-user pair.

    Columns are ``product_id, user_id, rating, review_time, is_new``. The latest timestamp takes
    precedence, with null treated as oldest. Ties prefer new reviews over archived ones, then the
    higher rating. This is a total order, so duplicates and arrival order do not affect the result.
    """

    def __init__(self, spark: SparkSession, path: str):
        precedence = ("review_time", "is_new", "rating")
        self._winner = {name: F.max(F.struct(*precedence))[name] for name in precedence}
        self._table = BatchTable(
            spark,
            path,
            "product_id string, user_id string, rating double, review_time bigint, is_new boolean",
            self._winner,
        )

    def read(self) -> DataFrame:
        """Return the stored reviews."""
        return self._table.read()

    def load_archive(self, reviews: DataFrame) -> None:
        """Store the latest archived review for each pair. No-op if already loaded."""
        self._table.add("archive", self._latest(reviews, is_new=False))

    def upsert(self, reviews: DataFrame) -> bool:
        """Upsert reviews by product and user, unless an identical batch was already ingested."""
        batch_id = compute_content_hash(
            reviews.select("product_id", "user_id", "rating", "review_time")
        )
        return self._table.add(batch_id, self._latest(reviews, is_new=True))

    def _latest(self, reviews: DataFrame, is_new: bool) -> DataFrame:
        return (
            reviews.withColumn("is_new", F.lit(is_new))
            .groupBy("product_id", "user_id")
            .agg(*(agg.alias(name) for name, agg in self._winner.items()))
        )


class ProductScores:
    """Maintains ``product_id, max_norm_rating`` over a static archive and later review files.

    A new review changes its user's mean, so scores can also decrease or be deleted, even for
    products absent from the new files. Each user's rating sum and count and each product-user
    pair's best rating are therefore stored, so only products ever rated by users in the new files
    need rescoring. The archive is revision 0 and is read once; each batch of files adds a revision.
    """

    def __init__(self, path: str, archive: DataFrame):
        spark = archive.sparkSession
        self._archive = archive.withColumn("file_name", F.lit(None).cast("string"))
        user_schema = "user_id string, n_reviews bigint, rating_sum double"
        self._pairs = BatchTable(
            spark,
            f"{path}/pairs",
            f"revision int, file_name string, product_id string, {user_schema}, best_rating double",
        )
        self._users = BatchTable(
            spark,
            f"{path}/users",
            user_schema,
            build_sum_aggregations("n_reviews", "rating_sum"),
        )
        self._scores = BatchTable(
            spark,
            f"{path}/scores",
            "product_id string, old_score double, new_score double, revision int",
            {
                name: F.max_by(name, "revision")
                for name in ("old_score", "new_score", "revision")
            },
        )

    def read(self) -> DataFrame:
        """Return the stored scores."""
        current = self._scores.read().filter(F.col("new_score").isNotNull())
        return current.select("product_id", F.col("new_score").alias("max_norm_rating"))

    def last_changes(self) -> DataFrame:
        """Return ``product_id, old_score, new_score`` for the latest batch of files.

        Inserts have a null old score and deletes have a null new score. The result is empty if no
        files have been added.
        """
        revision = max(self._scores.n_batches() - 1, 1)
        return _read_since_revision(self._scores, revision).drop("revision")

    def add_files(self, reviews: DataFrame) -> bool:
        """Ingest reviews with a new ``file_name`` and refresh; return whether any were added."""
        self.refresh()
        ingested = _read_since_revision(self._pairs, 1)
        new_reviews = anti_join(reviews, ingested, "file_name")
        if new_reviews.isEmpty():
            return False
        self._take(self._pairs.n_batches(), new_reviews)
        self.refresh()
        return True

    def refresh(self) -> None:
        """Insert, update and delete stored scores to match the reviews, if they are stale.

        The first call loads the archive. Calling it again completes an interrupted refresh.
        """
        self._take(0, self._archive)
        revision = self._pairs.n_batches() - 1
        if self._scores.has(revision):
            return
        sums = (
            agg.alias(name)
            for name, agg in build_sum_aggregations("n_reviews", "rating_sum").items()
        )
        affected_users = (
            _read_since_revision(self._pairs, revision).groupBy("user_id").agg(*sums)
        )
        if revision > 0:
            affected_users = checkpoint(affected_users)
        self._users.add(revision, affected_users)

        # A user has at most as many pairs as reviews, so the totals identify hot keys in the pairs.
        user_key = SaltedKey.of(self._users.unmerged(), "user_id", counts="n_reviews")
        if revision > 0:
            changes = self._changes_through(affected_users, user_key)
        else:
            changes = score_changes(
                self.read(), self._score(self._pairs.read(), user_key)
            )
        self._scores.add(revision, changes.withColumn("revision", F.lit(revision)))

    def _take(self, revision: int, reviews: DataFrame) -> None:
        pairs = reviews.groupBy("file_name", "product_id", "user_id").agg(
            *ratings.rating_aggregates()
        )
        self._pairs.add(revision, pairs.withColumn("revision", F.lit(revision)))

    def _changes_through(
        self, affected_users: DataFrame, user_key: SaltedKey
    ) -> DataFrame:
        """Return the ``score_changes`` for all products ever rated by ``affected_users``."""
        pairs, old = self._pairs.read(), self.read()
        affected_pairs = semi_join(
            pairs, affected_users, user_key, affected_users.count()
        )
        products = checkpoint(affected_pairs.select("product_id").distinct())
        n_products = products.count()
        if n_products <= skew.MAX_BROADCAST_KEYS or n_products < self._n_ever_scored():
            new = self._score(
                semi_join(pairs, products, "product_id", n_products), user_key
            )
            return score_changes(old.join(products, "product_id", "left_semi"), new)

        # With this many products, a semi join would sample and shuffle all pairs to skip only a few
        # scores. Filter the changes instead, where product_id is not skewed.
        changes = score_changes(old, self._score(pairs, user_key))
        return semi_join(
            changes, products, SaltedKey("product_id", salt_counts=None), n_products
        )

    def _n_ever_scored(self) -> int:
        """Estimate the number of products that have ever had a score."""
        return (
            self._scores.unmerged()
            .agg(F.approx_count_distinct("product_id"))
            .first()[0]
        )

    def _score(self, pairs: DataFrame, user_key: SaltedKey) -> DataFrame:
        mean_rating = (F.col("rating_sum") / F.col("n_reviews")).alias("mean_rating")
        user_means = self._users.read().select("user_id", mean_rating)
        joined = user_key.join(user_key.salt(pairs, "product_id"), user_means)
        norm_rating = F.col("best_rating") - F.col("mean_rating")
        return ratings.product_scores(joined.withColumn("norm_rating", norm_rating))


def _read_since_revision(table: BatchTable, revision: int) -> DataFrame:
    """Read rows from ``revision`` onwards. The table must have one batch per revision."""
    return table.unmerged(since=revision).filter(F.col("revision") >= revision)


def score_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``product_id, old_score, new_score`` for inserted, deleted and updated scores.

    Differences within ``ZERO_TOLERANCE`` are ignored as floating-point error.
    """
    joined = old.withColumnRenamed("max_norm_rating", "old_score").join(
        new.withColumnRenamed("max_norm_rating", "new_score"), "product_id", "full"
    )
    old_score = F.col("old_score")
    new_score = F.col("new_score")
    is_unchanged = (old_score == new_score) | (
        F.abs(new_score - old_score) <= ZERO_TOLERANCE
    )
    return joined.filter(~is_unchanged.eqNullSafe(True))
