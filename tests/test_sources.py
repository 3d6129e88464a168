"""Tests for text file I/O and raw record parsing. Malformed lines are synthetic test data."""

import gzip
import math
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymeans.queries import files, kmeans, ratings, words
from tallymeans.sources import records
from tallymeans.sources.folders import HadoopDirectory, new_work_path, get_shared_root
from tallymeans.sources.ingest import store_records
from tallymeans.sources.reports import format_report_lines
from tallymeans.sources.shards import ensure_min_partitions, write_shards
from tallymeans.sources.tables import collect_bounded, read_table
from tallymeans.sources.text import read_lines, write_lines
from tests.helpers import assert_same_rows, collect_sorted_rows


@pytest.fixture
def raw(table):
    return lambda *lines: table(enumerate(lines), "line_id bigint, line string")


def test_reads_lines_from_plain_and_compressed_files(spark, tmp_path):
    (tmp_path / "plain.txt").write_bytes(b'a\r\n\r\n"b",\rc\x0bd\nbad \xff byte')
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress("é\n\n".encode()))
    rows = read_lines(spark, str(tmp_path)).collect()
    expected = [
        "a",
        "",
        '"b",',
        "c\x0bd",
        "bad \N{REPLACEMENT CHARACTER} byte",
        "é",
        "",
    ]
    assert Counter(row.line for row in rows) == Counter(expected)
    assert len({row.line_id for row in rows}) == len(rows)
    assert {Path(row.file_name).name for row in rows} == {"plain.txt", "packed.txt.gz"}


def test_lines_with_byte_order_marks_round_trip(spark, raw, tmp_path):
    lines = ["\N{BYTE ORDER MARK}first", "\N{BYTE ORDER MARK}second", "", " "]
    write_lines(raw(*lines).coalesce(1), str(tmp_path / "out"))
    assert [
        row.line for row in read_lines(spark, str(tmp_path / "out")).collect()
    ] == lines


def test_parses_review_lines(raw):
    expected = {
        "p,u,5,100": ("ok", "p", "u", 5.0, 100),
        "p,u,5": ("ok", "p", "u", 5.0, None),
        ' "p",, -.5E1 ,12345678901,extra': ("ok", ' "p"', "", -5.0, None),
        "p,u,NaN": ("ok", "p", "u", math.nan, None),
        "p,u,,": ("too_few_fields", None, None, None, None),
        "p,u,,100": ("bad_rating", None, None, None, None),
        "p,u,1e999": ("bad_rating", None, None, None, None),
        "p,u,5f": ("bad_rating", None, None, None, None),
    }
    parsed_df = records.parse_reviews(raw(*expected)).drop("line_id")
    assert_same_rows(
        parsed_df.collect(), [(line, *fields) for line, fields in expected.items()]
    )


def test_parses_labeled_point_lines(raw):
    expected = {
        "1, 2e0 ,+2,,": ("ok", [1.0, 2.0], 2),
        "1,2,02": ("ok", [1.0, 2.0], 2),
        "x,2": ("bad_width", None, None),
        "1,NaN,x": ("bad_number", None, None),
        "1,2,2.0": ("bad_label", None, None),
        "1,2, 2": ("bad_label", None, None),
        "1,2,3": ("bad_label", None, None),
    }
    parsed_df = records.parse_labeled_points(raw(*expected), width=2, k=3).drop(
        "point_id"
    )
    assert_same_rows(
        parsed_df.collect(), [(line, *fields) for line, fields in expected.items()]
    )


def test_last_token_is_parsed_only_when_drop_last_is_false(raw):
    lines_df = raw("0 2 7 ", "0 2 tag")
    without_last_df = records.parse_points(lines_df, width=2)
    with_last_df = records.parse_points(lines_df, width=3, drop_last=False)
    assert [row.features for row in without_last_df.collect()] == [[0, 2], [0, 2]]
    assert [row[2:] for row in with_last_df.collect()] == [
        ("ok", [0, 2, 7]),
        ("bad_number", None),
    ]


def test_parses_high_dimensional_points(raw):
    parsed_df = records.parse_points(raw("1.5 " * 20_000 + "tag"), width=20_000)
    assert parsed_df.first().features == [1.5] * 20_000


def test_exported_coordinates_round_trip_exactly(table):
    features = [
        0.1 + 0.2,
        -5e-324,
        1.7976931348623157e308,
        1e-5,
        123456789.12345679,
        2e23,
    ]
    points_df = table([(features, 3)], "features array<double>, cluster_no int")
    parsed_row = records.parse_labeled_points(
        records.format_labeled_points(points_df), 6, 4
    ).first()
    assert (parsed_row.features, parsed_row.cluster_no) == (features, 3)


def test_infer_vector_width_ignores_malformed_lines(raw):
    assert (
        records.infer_vector_width(raw("", "", "", "a,b", "1,2,0", "3,4,1,"), ",") == 2
    )
    with pytest.raises(ValueError, match="no line holds coordinates"):
        records.infer_vector_width(raw("1,2,0"), " ")


def test_rejected_lines_are_quarantined_with_reason(spark, raw, tmp_path):
    stored = store_records(
        records.parse_reviews(raw("p,u,4", "p,u")), str(tmp_path / "load")
    )
    assert collect_sorted_rows(stored.accepted) == [(0, "p", "u", 4.0, None)]
    quarantine_df = spark.read.parquet(str(tmp_path / "load" / "outcome=quarantine"))
    assert collect_sorted_rows(quarantine_df.select("line_id", "line", "status")) == [
        (1, "p,u", "too_few_fields")
    ]


def test_strict_load_raises_without_writing_table(raw, tmp_path):
    parsed_df = records.parse_reviews(raw("p,u,4", "p,u,abc").repartition(2))
    with pytest.raises(PySparkException, match="p,u,abc.*bad_rating"):
        store_records(parsed_df, str(tmp_path / "load"), strict=True)
    assert not (tmp_path / "load" / "outcome=accepted").exists()


def test_rebalancing_preserves_all_rows(spark, any_dir):
    sharded_df = files.rebalance_reviews(spark, any_dir)
    source_df = read_table(spark, any_dir, "product_reviews").drop(
        "reviewed_at", "loaded_at"
    )
    assert_same_rows(sharded_df.drop("shard_no").collect(), source_df.collect())


def test_shards_are_balanced_for_identical_rows(spark, tmp_path):
    duplicates_df = spark.range(40, numPartitions=8).select(F.lit("same").alias("key"))
    sharded_df = write_shards(duplicates_df, 8, str(tmp_path / "shards"))
    assert dict(sharded_df.groupBy("shard_no").count().collect()) == dict.fromkeys(
        range(8), 5
    )


def test_ensure_min_partitions_never_reduces_partition_count(spark):
    assert (
        ensure_min_partitions(
            spark.range(100, numPartitions=2), 5
        ).rdd.getNumPartitions()
        == 5
    )
    assert (
        ensure_min_partitions(
            spark.range(100, numPartitions=9), 5
        ).rdd.getNumPartitions()
        == 9
    )


def test_formats_report_lines_from_templates(table):
    df = table([("a", 1e-7, None)], "name string, score double, note int")
    lines_df = format_report_lines(df, "{name} scores  {score}", "note = {note}!")
    assert [row.line for row in lines_df.collect()] == [
        "a scores  1.0E-7",
        "note = null!",
    ]


def test_rerun_replaces_export_only_on_success(spark, data_dir, odd_dir, tmp_path):
    path = str(tmp_path / "export")
    previous_count = ratings.ranking_report_lines(spark, data_dir, path).count()
    latest_df = ratings.ranking_report_lines(spark, odd_dir, path)
    with pytest.raises(PySparkException):
        write_lines(
            spark.range(1).select(F.raise_error("stop").cast("string").alias("line")),
            path,
        )
    assert collect_sorted_rows(spark.read.text(path)) == collect_sorted_rows(
        latest_df.select("line")
    )
    assert read_lines(spark, str(tmp_path)).count() == latest_df.count()
    archived_files = tmp_path.glob(".export.editions/earlier-*/part-*")
    assert (
        sum(file.read_bytes().count(b"\n") for file in archived_files) == previous_count
    )


@pytest.mark.parametrize(
    "query",
    [
        files.scan_text_lines,
        files.scan_reviews,
        files.rebalance_reviews,
        words.approx_vocabulary_size,
        ratings.products_by_rating,
        kmeans.kmeans_fit,
        kmeans.best_k_clustering,
        kmeans.cluster_export_and_evaluate,
    ],
)
def test_query_is_idempotent_for_same_output_path(spark, odd_dir, tmp_path, query):
    first_run_rows = query(spark, odd_dir, str(tmp_path / "stored")).collect()
    assert_same_rows(
        query(spark, odd_dir, str(tmp_path / "stored")).collect(), first_run_rows
    )


def test_write_rejects_directory_with_unrelated_files(raw, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_lines(raw("new"), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["precious.txt"]


def test_metadata_files_are_never_overwritten(spark, tmp_path):
    directory = HadoopDirectory(spark, str(tmp_path)) / "notes"
    directory.write_note("first", "é")
    with pytest.raises(FileExistsError):
        directory.write_note("first", "other")
    assert (directory.notes(), directory.read_note("first")) == (["first"], "é")


def test_work_path_is_under_checkpoint_dir(spark):
    assert new_work_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_non_local_master_requires_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=mock_context, conf={}))


def test_collect_bounded_rejects_oversized_table(spark):
    with pytest.raises(ValueError, match="at most 3 centres"):
        collect_bounded(spark.range(10**9), 3, "centres")
