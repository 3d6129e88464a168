import datetime
import math
import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymeans.operators import skew
from tallymeans.operators.ratings import score_products
from tallymeans.plans import incremental
from tallymeans.plans.incremental import LatestReviews, MonthlyWordCounts, ProductScores
from tallymeans.queries import kmeans, ratings, streams, words
from tallymeans.queries.inputs import load_corpus
from tallymeans.queries.words_sql import WORD_COUNT_WITH_MONTHS
from tallymeans.sources import batch_table
from tallymeans.sources.batch_table import BatchTable, build_sum_aggregations
from tallymeans.sources.folders import HadoopDirectory
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
)

COUNTS_SCHEMA = "key string, n bigint"
REVIEWS_SCHEMA = "product_id string, user_id string, rating double"
JANUARY, FEBRUARY, MARCH = (datetime.date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def counts(spark, tmp_path):
    return BatchTable(spark, str(tmp_path), COUNTS_SCHEMA, build_sum_aggregations("n"))


def test_adding_batch_is_idempotent_across_runs(spark, table, counts, tmp_path):
    assert counts.add("day 1/a.b", table([("x", 1)], COUNTS_SCHEMA))
    reopened_table = BatchTable(
        spark, str(tmp_path), COUNTS_SCHEMA, build_sum_aggregations("n")
    )
    assert not reopened_table.add("day 1/a.b", table([("x", 1)], COUNTS_SCHEMA))
    assert reopened_table.add("day 2", table([("x", 2), ("y", 1)], COUNTS_SCHEMA))
    assert collect_sorted_rows(reopened_table.read()) == [("x", 3), ("y", 1)]
    assert reopened_table.batches() == ["day 1/a.b", "day 2"]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table, counts):
    batch_df = spark.range(9).select(F.lit("x").alias("key"), F.col("id").alias("n"))
    with pytest.raises(PySparkException):
        counts.add(0, batch_df.filter(F.assert_true(F.col("n") < 8).isNull()))
    assert counts.read().collect() == []
    assert counts.add(0, table([("x", 1)], COUNTS_SCHEMA))
    assert collect_sorted_rows(counts.read()) == [("x", 1)]


def test_batches_are_compacted_when_they_exceed_base_table_size(table, counts):
    for batch_no in range(6):
        counts.add(batch_no, table([("x", 1), (str(batch_no), 1)], COUNTS_SCHEMA))
    assert dict(counts.read().collect()) == {"x": 6, **dict.fromkeys("012345", 1)}
    active_dirs = {Path(name).parent.name for name in counts.read().inputFiles()}
    superseded_dirs = {Path(path).name for path in counts.superseded_paths()}
    assert len(active_dirs) <= 3
    assert (
        len(active_dirs | superseded_dirs)
        == len(active_dirs) + len(superseded_dirs)
        == 6
    )


def test_incremental_read_skips_earlier_batches(table, counts):
    counts.add("first", table([("x", 1)], COUNTS_SCHEMA))
    counts.add("second", table([("x", 2)], COUNTS_SCHEMA))
    assert collect_sorted_rows(counts.unmerged()) == [("x", 1), ("x", 2)]
    assert collect_sorted_rows(counts.unmerged(since=1)) == [("x", 2)]
    assert collect_sorted_rows(counts.unmerged(since=2)) == []


def test_long_compressible_keys_are_not_broadcast(spark, counts):
    def make_batch(n_rows, key):
        return spark.range(n_rows, numPartitions=1).select(
            key.alias("key"), F.lit(1).alias("n")
        )

    counts.add("large", make_batch(200_000, F.sha2(F.col("id").cast("string"), 256)))
    counts.add("long", make_batch(6000, F.rpad("id", 3000, "x")))
    assert "Broadcast" not in get_physical_plan(counts.read())


def test_small_batch_is_merged_without_shuffling_base_table(spark, table, counts):
    key = F.when(F.col("id") > 0, F.col("id").cast("string")).alias("key")
    counts.add("large", spark.range(50_000).select(key, F.lit(1).alias("n")))
    snapshot_df = counts.read()
    counts.add("small", table([("7", 2), (None, 3), ("new", 5)], COUNTS_SCHEMA))
    assert "LeftAnti" in get_physical_plan(counts.read())
    assert dict(counts.read().filter("n > 1").collect()) == {"7": 3, None: 4, "new": 5}
    assert (snapshot_df.count(), counts.read().count()) == (50_000, 50_001)


def test_word_counts_resume_from_first_missing_month(spark, table, tmp_path):
    docs_df = table(
        [("a b", JANUARY), ("b", FEBRUARY), ("a c", MARCH)], "line string, day date"
    )
    docs_df = docs_df.withColumn("loaded_at", F.col("day").cast("timestamp_ntz"))
    MonthlyWordCounts(spark, str(tmp_path)).add_month(
        JANUARY, docs_df.filter(F.col("day") == JANUARY)
    )

    resumed_counts = MonthlyWordCounts(spark, str(tmp_path))
    assert resumed_counts.catch_up(docs_df) == [FEBRUARY, MARCH]
    assert resumed_counts.catch_up(docs_df) == []
    assert not resumed_counts.add_month(MARCH, docs_df)
    assert collect_sorted_rows(resumed_counts.read()) == [
        ("a", 2, JANUARY, MARCH),
        ("b", 2, JANUARY, FEBRUARY),
        ("c", 1, MARCH, MARCH),
    ]


def test_partially_loaded_month_is_fully_counted_by_later_runs(
    spark, data_dir, tmp_path
):
    for cutoff_date in ("2024-05-10", "2024-06-15"):
        loaded_df = load_corpus(spark, data_dir).filter(
            F.col("loaded_at") < cutoff_date
        )
        MonthlyWordCounts(spark, str(tmp_path)).catch_up(loaded_df)
    file_listings = []
    for _ in range(2):
        result_df = words.word_count_incremental(spark, data_dir, str(tmp_path))
        assert_matches_sql(result_df, WORD_COUNT_WITH_MONTHS, data_dir)
        file_listings.append(sorted(tmp_path.rglob("*")))
    assert file_listings[0] == file_listings[1]


def test_open_month_counts_are_retained_after_source_documents_expire(
    spark, table, tmp_path
):
    counts = MonthlyWordCounts(spark, str(tmp_path))
    for month in (1, 2):
        rows = [("a", datetime.datetime(2024, month, 9))]
        counts.catch_up(table(rows, "line string, loaded_at timestamp_ntz"))
    assert collect_sorted_rows(counts.read()) == [("a", 2, JANUARY, FEBRUARY)]


def test_upsert_keeps_latest_review_and_is_idempotent(spark, table, tmp_path):
    schema = f"{REVIEWS_SCHEMA}, review_time bigint"
    archive_rows = [
        ("later", "u", 1.0, 20),
        ("tie", "u", 5.0, 10),
        ("undated", "u", 5.0, None),
    ]
    new_rows = [("later", "u", 2.0, 10), ("tie", "u", 1.0, 10), ("tie", "u", 2.0, 10)]
    new_rows += [("undated", "u", 1.0, -5), ("fresh", "u", 3.0, None)]
    latest_reviews = LatestReviews(spark, str(tmp_path))
    for _ in range(3):
        latest_reviews.load_archive(table(archive_rows, schema))
        latest_reviews.upsert(table(new_rows, schema))
        assert collect_sorted_rows(latest_reviews.read()) == [
            ("fresh", "u", 3.0, None, True),
            ("later", "u", 1.0, 20, False),
            ("tie", "u", 2.0, 10, True),
            ("undated", "u", 1.0, -5, True),
        ]
    assert len(HadoopDirectory(spark, f"{tmp_path}/_commits").notes()) == 2


@pytest.fixture
def scores(table, tmp_path):
    rows = [
        ("falls", "u1", 5.0),
        ("x", "u1", 1.0),
        ("vanishes", "u2", 2.0),
        ("x", "u2", 1.0),
    ]
    rows += [("stays", "u3", 3.0), ("x", "u3", 1.0)]
    product_scores = ProductScores(str(tmp_path), table(rows, REVIEWS_SCHEMA))
    product_scores.refresh()
    return product_scores


@pytest.fixture
def july(table):
    reviews = [("x", "u1", 3.0), ("appears", "u1", 7.0), ("appears", "u2", 6.0)]
    rows = [("july", *review) for review in reviews]
    return table(rows, f"file_name string, {REVIEWS_SCHEMA}")


def test_new_files_insert_update_and_delete_scores(scores, july):
    assert dict(scores.read().collect()) == {
        "falls": 2.0,
        "vanishes": 0.5,
        "stays": 1.0,
    }
    assert scores.add_files(july)
    assert not scores.add_files(july)
    assert dict(scores.read().collect()) == {"falls": 1.0, "appears": 3.0, "stays": 1.0}
    assert_same_rows(
        scores.last_changes().collect(),
        [("appears", None, 3.0), ("falls", 2.0, 1.0), ("vanishes", 0.5, None)],
    )


def test_scores_recover_from_interruption_when_new_files_arrive(
    scores, july, table, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(ProductScores, "refresh", lambda self: None)
        scores.add_files(july)
    august_df = table(
        [("august", "x", "u3", -1.0)], f"file_name string, {REVIEWS_SCHEMA}"
    )
    scores.add_files(july.union(august_df))
    assert dict(scores.read().collect()) == {"falls": 1.0, "appears": 3.0, "stays": 2.0}


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize("max_broadcast_keys", [2, skew.MAX_BROADCAST_KEYS])
def test_incremental_refresh_matches_full_recompute_without_reading_archive(
    table, tmp_path, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    rng = random.Random(0)

    def make_reviews(n_rows):
        ids = (f"{rng.randrange(80) * rng.randrange(2)}" for _ in range(2 * n_rows))
        return [
            (product, user, rng.randint(1, 5) * 1.0) for product, user in zip(ids, ids)
        ]

    all_rows = make_reviews(300) + [("1", "1", math.nan)]
    ProductScores(str(tmp_path), table(all_rows, REVIEWS_SCHEMA)).refresh()
    unreadable_archive_df = table(all_rows, REVIEWS_SCHEMA).filter(
        F.raise_error("the archive was read").isNull()
    )
    for file_name, new_rows in {
        "july": make_reviews(10),
        "august": [("5", "0", math.nan), *make_reviews(5)],
    }.items():
        product_scores = ProductScores(str(tmp_path), unreadable_archive_df)
        product_scores.add_files(
            table(new_rows, REVIEWS_SCHEMA).withColumn("file_name", F.lit(file_name))
        )
        all_rows += new_rows
        assert_same_rows(
            product_scores.read().collect(),
            score_products(table(all_rows, REVIEWS_SCHEMA)).collect(),
        )


@pytest.fixture(params=[1, skew.MAX_BROADCAST_KEYS], ids=["many_keys", "few_keys"])
def either_route(request, monkeypatch):
    """Run the test with both join strategies: salted and broadcast."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", request.param)


@pytest.mark.usefixtures("either_route")
def test_incremental_load_scans_archived_pairs_twice(spark, scores, july, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_scan = BatchTable._scan

    def count_archived_rows(batches):
        for batch in batches:
            rows_read.add(batch["revision"].to_pylist().count(0))
            yield batch

    def scan_and_count(self, names):
        df = original_scan(self, names)
        return (
            df.mapInArrow(count_archived_rows, df.schema)
            if "best_rating" in df.columns
            else df
        )

    monkeypatch.setattr(BatchTable, "_scan", scan_and_count)
    scores.add_files(july)
    assert rows_read.value == 2 * 6


@pytest.mark.parametrize(("n_users", "n_scored"), [(2, 2), (9, 10)])
def test_pairs_are_prefiltered_unless_most_products_are_affected(
    table, tmp_path, monkeypatch, n_users, n_scored
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 1)
    archive_rows = [
        row for i in range(10) for row in [(f"p{i}", f"u{i}", 5.0), ("x", f"u{i}", 1.0)]
    ]
    product_scores = ProductScores(str(tmp_path), table(archive_rows, REVIEWS_SCHEMA))
    product_scores.refresh()
    score_changes_spy = Mock(wraps=incremental.score_changes)
    monkeypatch.setattr(incremental, "score_changes", score_changes_spy)

    new_rows = [("july", "x", f"u{i}", 0.0) for i in range(n_users)]
    product_scores.add_files(table(new_rows, f"file_name string, {REVIEWS_SCHEMA}"))
    assert score_changes_spy.call_args.args[1].count() == n_scored
    assert collect_sorted_rows(product_scores.last_changes()) == [
        (f"p{i}", 2.0, 3.0) for i in range(n_users)
    ]


def test_last_changes_does_not_shuffle(scores, july):
    scores.add_files(july)
    assert "Exchange" not in get_physical_plan(scores.last_changes())


@pytest.mark.usefixtures("small_keys_are_hot", "either_route")
def test_incremental_load_handles_null_ids_and_duplicates(table, tmp_path):
    archive_rows = [("a", "hot", 5.0), ("", "hot", 1.0)] * 20
    archive_rows += [(None, "u", 4.0), ("b", "u", 2.0), ("b", None, 9.0)]
    archive_rows += [("c", "v", 3.0), ("a", "v", 1.0)]
    new_rows = [("", "hot", 9.0)] * 20
    new_rows += [(None, "u", 0.0), ("b", "u", -2.0), ("c", None, 7.0), ("d", "w", None)]
    product_scores = ProductScores(str(tmp_path), table(archive_rows, REVIEWS_SCHEMA))
    assert not product_scores.add_files(
        table([], f"file_name string, {REVIEWS_SCHEMA}")
    )
    assert collect_sorted_rows(product_scores.last_changes()) == []

    assert product_scores.add_files(
        table(new_rows, REVIEWS_SCHEMA).withColumn("file_name", F.lit("july"))
    )
    assert collect_sorted_rows(product_scores.last_changes()) == [
        ("", None, 4.0),
        ("a", 2.0, None),
        ("b", None, 1.0),
    ]
    assert dict(product_scores.read().collect()) == {
        None: 1.0,
        "": 4.0,
        "b": 1.0,
        "c": 1.0,
    }


def test_compaction_preserves_separate_revisions(scores, july, table, monkeypatch):
    monkeypatch.setattr(batch_table, "MAX_LIVE_FOLDERS", 1)
    august_df = table(
        [("august", "x", "u3", -1.0)], f"file_name string, {REVIEWS_SCHEMA}"
    )
    assert scores.add_files(july)
    assert scores.add_files(july.union(august_df))
    assert not scores.add_files(july)
    assert collect_sorted_rows(scores.last_changes()) == [("stays", 1.0, 2.0)]
    assert dict(scores.read().collect()) == {"falls": 1.0, "appears": 3.0, "stays": 2.0}


@pytest.mark.parametrize(
    ("query", "n_commits"),
    [
        (words.word_count_incremental, 2),
        (ratings.ranking_refresh, 2),
        (ratings.ranking_refresh, 4),
        (ratings.latest_review_upsert, 1),
        (kmeans.kmeans_from_centers, 4),
        (streams.stream_word_count, 0),
        (streams.stream_kmeans_update, 2),
    ],
)
def test_interrupted_query_resumes_from_saved_state(
    spark, odd_dir, tmp_path, monkeypatch, query, n_commits
):
    original_commit = HadoopDirectory.write_note
    remaining_commits = iter(range(n_commits))

    def commit_or_fail(*args):
        if next(remaining_commits, None) is None:
            raise InterruptedError("stopped between writing and committing")
        original_commit(*args)

    with monkeypatch.context() as patch, pytest.raises(
        (InterruptedError, PySparkException)
    ):
        patch.setattr(HadoopDirectory, "write_note", commit_or_fail)
        query(spark, odd_dir, str(tmp_path))
    expected = query(spark, odd_dir).collect()
    for _ in ("resumed", "repeated"):
        assert_same_rows(query(spark, odd_dir, str(tmp_path)).collect(), expected)
