import datetime
import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from tallymeans.operators.kmeans import KMeansModel
from tallymeans.operators.ratings import top_products
from tallymeans.queries import clusters, streams
from tallymeans.queries.inputs import load_map_clustering, start_centers, vectors
from tallymeans.queries.ratings_sql import USER_MEAN_RATING
from tallymeans.sources.batch_table import MAX_LIVE_FOLDERS
from tallymeans.sources.folders import HadoopDirectory
from tallymeans.sources.shards import assign_round_robin_shard
from tallymeans.sources.tables import read_table
from tallymeans.streaming.inbox import (
    read_file_stream,
    replay_as_stream,
    assign_time_buckets,
)
from tallymeans.streaming.points import DriftMonitor, OnlineKMeans, StratifiedReservoir
from tallymeans.streaming.reviews import (
    DailyRatings,
    ReviewIngest,
    TopProducts,
    UserMeans,
)
from tallymeans.streaming.words import WordCounts
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    brute_force_nearest_centers,
    collect_column_arrays,
    collect_sorted_rows,
)

WEEK = datetime.timedelta(days=7)
MODEL = KMeansModel(np.array([[0.0] * 8, [15.0] * 8]))


@pytest.mark.parametrize(
    ("kind", "arguments", "source"),
    [
        (WordCounts, (), "corpus_lines"),
        (ReviewIngest, (), "review_lines"),
        (UserMeans, (), "product_reviews"),
        (TopProducts, (5,), "product_reviews"),
        (DailyRatings, (WEEK,), "product_reviews"),
        (DriftMonitor, (MODEL,), "vector_points"),
        (OnlineKMeans, (MODEL,), "vector_points"),
        (StratifiedReservoir, (2, 6, 10), "clustered_points"),
    ],
)
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, odd_dir, tmp_path, monkeypatch, kind, arguments, source
):
    commit = HadoopDirectory.write_note

    def commit_then_fail(*args):
        commit(*args)
        raise InterruptedError("stopped after the first table of a batch")

    def make_job(name):
        return kind(spark, str(tmp_path / name), *arguments)

    for stream in replay_as_stream(
        read_table(spark, odd_dir, source),
        assign_round_robin_shard(2),
        str(tmp_path / "input"),
    ):
        make_job("unbroken").drain(stream)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(HadoopDirectory, "write_note", commit_then_fail)
            make_job("broken").drain(stream)
        make_job("broken").drain(stream)
    expected = make_job("unbroken").read().collect()
    assert expected
    assert_same_rows(make_job("broken").read().collect(), expected)


def test_running_job_updates_output_table(spark, table, tmp_path):
    job = WordCounts(spark, str(tmp_path / "job"))
    docs_df = table([(1, "a a"), (2, "a b")], "day int, line string")
    batches = replay_as_stream(docs_df, F.col("day"), str(tmp_path / "input"))
    query = job.start(next(batches))
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.read()) == [("a", 2, 1)]
        next(batches)
        query.processAllAvailable()
        query.processAllAvailable()
        assert collect_sorted_rows(job.read()) == [("a", 3, 2), ("b", 1, 1)]
    finally:
        query.stop()


def test_result_is_independent_of_batch_boundaries(spark, data_dir, tmp_path):
    reviews_df = read_table(spark, data_dir, "product_reviews")
    input_dir = str(tmp_path / "inbox")
    reviews_df.repartition(7).write.parquet(input_dir)
    job = UserMeans(spark, str(tmp_path / "job"))
    job.drain(read_file_stream(spark, input_dir, reviews_df.schema, max_files=1))
    assert len(HadoopDirectory(spark, f"{job.path}/users/_commits").notes()) == 7
    assert_matches_sql(job.read(), USER_MEAN_RATING, data_dir)


def test_product_is_removed_from_ranking_when_score_drops(spark, table, tmp_path):
    rows = [(1, "first", "u", 3.0), (1, "other", "u", 1.0), (2, "second", "u", 5.0)]
    reviews_df = table(
        rows, "day int, product_id string, user_id string, rating double"
    )
    job = TopProducts(spark, str(tmp_path / "job"), 10)
    snapshots = []
    for stream in replay_as_stream(reviews_df, F.col("day"), str(tmp_path / "input")):
        job.drain(stream)
        snapshots.append(collect_sorted_rows(job.read()))
    assert snapshots == [[(1, "first", 1.0)], [(1, "second", 2.0)]]


def test_batch_io_stays_bounded_as_history_grows(spark, table, tmp_path, monkeypatch):
    batch_costs, rng = [], random.Random(0)

    def track_io_cost(cls, method_name, cost_fn):
        def wrapper(*args, original=getattr(cls, method_name)):
            result = original(*args)
            batch_costs[-1][method_name] += cost_fn(args, result)
            return result

        monkeypatch.setattr(cls, method_name, wrapper)

    track_io_cost(DataFrameReader, "parquet", lambda args, _: len(args) - 1)
    track_io_cost(HadoopDirectory, "names", lambda _, entries: len(entries))
    track_io_cost(HadoopDirectory, "exists", lambda *_: 1)
    track_io_cost(HadoopDirectory, "read_note", lambda *_: 1)

    schema = "product_id string, user_id string, rating double"
    reviews = [
        (f"p{rng.randrange(50)}", f"u{rng.randrange(40)}", i % 9 / 2)
        for i in range(400)
    ]
    job = TopProducts(spark, str(tmp_path), 10)
    for batch_id in range(100):
        batch_costs.append(Counter())
        job.take(table(reviews[batch_id::100], schema).coalesce(1), batch_id)
    assert max(cost["parquet"] for cost in batch_costs) <= 2 * MAX_LIVE_FOLDERS
    assert (
        max(cost["names"] + cost["exists"] + cost["read_note"] for cost in batch_costs)
        <= 20
    )
    expected_df = top_products(table(reviews, schema), 10).drop(
        "user_id", "user_reviews"
    )
    assert_same_rows(
        TopProducts(spark, str(tmp_path), 10).read().collect(), expected_df.collect()
    )


def test_files_with_old_modification_times_are_read_exactly_once(spark, tmp_path):
    job = ReviewIngest(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream = read_file_stream(
        spark, str(input_dir), "line_id bigint, file_name string, line string"
    )
    for line_id, age_in_days in enumerate([0, 31, 0, 10_000]):
        file = input_dir / f"{line_id}.parquet"
        mtime = time.time() - 86_400 * age_in_days
        pq.write_table(pa.table({"line_id": [line_id], "line": ["p,u,4"]}), file)
        os.utime(file, (mtime, mtime))
        job.drain(stream)
    assert collect_sorted_rows(job.read().select("line_id")) == [(0,), (1,), (2,), (3,)]


def test_each_line_is_written_to_exactly_one_table(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "review_lines")
    job = ReviewIngest(spark, str(tmp_path))
    for stream in replay_as_stream(
        lines_df, assign_round_robin_shard(2), str(tmp_path / "input")
    ):
        job.drain(stream)
    written_ids_df = (
        job.read().select("line_id").union(job.rejected().select("line_id"))
    )
    assert collect_sorted_rows(written_ids_df) == collect_sorted_rows(
        lines_df.select("line_id")
    )
    assert {row.status for row in job.rejected().collect()} == {
        "too_few_fields",
        "bad_rating",
    }


def test_each_valid_point_is_stored_once_with_its_label(spark, odd_dir, tmp_path):
    job = DriftMonitor(spark, str(tmp_path), MODEL)
    for stream in replay_as_stream(
        read_table(spark, odd_dir, "vector_points"),
        assign_round_robin_shard(2),
        f"{job.path}/input",
    ):
        job.drain(stream)
    expected_df = MODEL.assign(vectors(spark, odd_dir))
    assert_same_rows(job.labeled_points().collect(), expected_df.collect())


def test_lateness_uses_per_review_arrival_time(spark, table, tmp_path):
    arrival_time = datetime.datetime(2024, 3, 12)
    one_microsecond = datetime.timedelta(microseconds=1)
    event_times = {
        "future": arrival_time + 50 * WEEK,
        "just in time": arrival_time - WEEK,
        "late": arrival_time - WEEK - one_microsecond,
        "undated": None,
    }
    reviews_df = table(
        [
            (name, "u", 4.0, event_time, arrival_time)
            for name, event_time in event_times.items()
        ],
        "product_id string, user_id string, rating double, "
        "reviewed_at timestamp_ntz, loaded_at timestamp_ntz",
    )
    job = DailyRatings(spark, str(tmp_path / "job"), WEEK)
    for stream in replay_as_stream(
        reviews_df, F.col("product_id") != "future", str(tmp_path / "input")
    ):
        job.drain(stream)
    assert collect_sorted_rows(job.read().select("product_id")) == [
        ("future",),
        ("just in time",),
    ]
    assert collect_sorted_rows(job.set_aside().select("product_id")) == [
        ("late",),
        ("undated",),
    ]


def test_time_buckets_are_ordered_by_arrival_time(spark, data_dir):
    reviews_df = read_table(spark, data_dir, "product_reviews")
    time_ranges_df = reviews_df.groupBy(
        assign_time_buckets(reviews_df, "loaded_at", 12).alias("slice")
    ).agg(F.min("loaded_at"), F.max("loaded_at"))
    bounds = [
        bound
        for _, *time_range in sorted(time_ranges_df.collect())
        for bound in time_range
    ]
    assert len(bounds) == 24
    assert bounds == sorted(bounds)


def test_online_centers_are_means_of_assigned_points(spark, any_dir):
    points, arrival_times = collect_column_arrays(
        vectors(spark, any_dir), "features", "loaded_at"
    )
    months = arrival_times.astype("datetime64[M]")
    centers = start_centers(spark, any_dir)[8].centers
    labels = np.full(len(points), -1)
    for month in np.unique(months):
        labels[months == month] = brute_force_nearest_centers(
            points[months == month], centers
        )[0]
        for label in set(labels) - {-1}:
            centers[label] = points[labels == label].mean(axis=0)
    expected = [
        (cluster_no, centers[cluster_no].tolist(), int((labels == cluster_no).sum()))
        for cluster_no in range(8)
    ]
    assert_same_rows(streams.stream_kmeans_update(spark, any_dir).collect(), expected)


def test_reservoir_sample_matches_batch_sample(spark, any_dir):
    reservoir = streams.stream_stratified_sample(spark, any_dir).collect()
    sizes = load_map_clustering(spark, any_dir).sizes().tolist()
    batch_sample = (
        clusters.stratified_sample_fixed_size(spark, any_dir).drop("weight").collect()
    )
    assert_same_rows(reservoir, [(*row, sizes[row.cluster_no]) for row in batch_sample])
