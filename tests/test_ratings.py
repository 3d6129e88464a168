import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymeans.operators import ranking, ratings, skew
from tallymeans.queries import ratings as queries
from tallymeans.queries import ratings_sql
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    brute_force_nearest_centers,
    connect_duckdb,
    estimate_optimal_cost,
    get_physical_plan,
    collect_sorted_rows,
)

REVIEWS_SCHEMA = "product_id string, user_id string, rating double"


@pytest.fixture
def few_reviews(table):
    return table(
        [
            *[("p1", "u1", 5.0), ("p2", "u1", 3.0), ("p3", "u1", 1.0)],
            *[("p1", "u2", 2.0), ("p4", "u2", 5.0)],
            ("p5", "u3", 4.0),
            *[("p6", "u4", 4.0), ("p3", "u4", 1.0)],
        ],
        REVIEWS_SCHEMA,
    )


def test_products_without_positive_normalized_rating_have_no_score(few_reviews):
    scores_df = ratings.product_scores(ratings.center_ratings(few_reviews))
    assert dict(scores_df.collect()) == {"p1": 2.0, "p4": 1.5, "p6": 1.5}


@pytest.mark.parametrize("limit", [0, 2, 10])
def test_top_products_break_ties_by_id_and_return_at_most_limit_rows(
    few_reviews, limit
):
    expected = [
        (1, "p1", 2.0, "u1", 3),
        (2, "p4", 1.5, "u2", 2),
        (3, "p6", 1.5, "u4", 2),
    ]
    assert (
        collect_sorted_rows(ratings.top_products(few_reviews, limit))
        == expected[:limit]
    )


def test_scores_within_floating_point_tolerance_are_tied(table):
    rows = [("b", "u1", 2 + 2e-12), ("a", "u3", 2 + 1e-12), ("a", "u2", 2.0)]
    rows += [("low", user, 0.0) for _, user, _ in rows]
    [top_product] = ratings.top_products(table(rows, REVIEWS_SCHEMA), 1).collect()
    assert (top_product.product_id, top_product.user_id) == ("a", "u2")
    assert top_product.max_norm_rating > 1


@pytest.mark.parametrize("max_contenders", [3, 40, 10_000])
@pytest.mark.parametrize("limit", [1, 7])
def test_top_products_match_first_rows_of_full_ranking(
    table, monkeypatch, max_contenders, limit
):
    rng = random.Random(limit)
    rows = [
        (
            rng.choice(["hot", f"p{rng.randrange(60)}"]),
            f"u{rng.randrange(150)}",
            rng.randint(1, 5),
        )
        for _ in range(600)
    ]
    reviews_df = table(rows, REVIEWS_SCHEMA)
    monkeypatch.setattr(ratings, "MAX_CONTENDERS", max_contenders)
    ranked_df = ratings.rank_products(
        ratings.product_scores(ratings.center_ratings(reviews_df))
    )
    top_df = ratings.top_products(reviews_df, limit).select(*ranked_df.columns)
    assert_same_rows(
        top_df.collect(), ranked_df.filter(F.col("rank_no") <= limit).collect()
    )


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.normalized_ratings, ratings_sql.NORMALIZED_RATINGS),
        (queries.top_products_per_month, ratings_sql.TOP_PRODUCTS_PER_MONTH),
        (queries.alternating_rating_centering, ratings_sql.PRODUCT_EFFECTS),
        (queries.max_norm_rating, ratings_sql.MAX_NORM_RATING),
    ],
    ids=["centring", "monthly", "alternating", "scores"],
)
def test_skew_handling_matches_reference_sql(
    spark, filled_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 5)
    assert_matches_sql(query(spark, filled_dir), sql, filled_dir)


@pytest.fixture
def skewed_reviews(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    user_id = F.when(F.col("id") % 3 == 0, "bulk").otherwise(
        (F.col("id") % 5000).cast("string")
    )
    return spark.range(300_000).select(
        F.col("id").cast("string").alias("product_id"),
        user_id.alias("user_id"),
        F.lit(4.0).alias("rating"),
    )


def get_max_partition_size(df) -> int:
    return max(n for _, n in df.groupBy(F.spark_partition_id()).count().collect())


def test_centering_distributes_hot_key_across_partitions(skewed_reviews):
    centered_df = ratings.center_ratings(skewed_reviews).filter("norm_rating = 0")
    assert centered_df.count() == 300_000
    assert get_max_partition_size(centered_df) < 50_000


def test_salting_distributes_hot_key_across_partitions(skewed_reviews):
    salted_key = skew.SaltedKey.of(skewed_reviews, "user_id")
    assert (
        get_max_partition_size(
            salted_key.lay_out(skewed_reviews, spread_by="product_id")
        )
        < 100_000
    )


def test_detects_hot_keys_from_partial_counts(table):
    half_threshold = skew.HOT_ROWS // 2
    partial_counts = [
        ("split", half_threshold),
        ("split", half_threshold),
        ("warm", half_threshold),
        (None, 4 * half_threshold),
        ("rare", 1),
    ]
    hot_keys_df = skew.find_hot_keys(
        table(partial_counts, "key string, n bigint"), ["key"], counts="n"
    )
    assert collect_sorted_rows(hot_keys_df) == [("split", skew.HOT_ROWS)]


def test_scoring_scans_input_twice_even_with_hot_key(spark, skewed_reviews):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    ratings.score_products(
        skewed_reviews.mapInArrow(count_rows, REVIEWS_SCHEMA)
    ).collect()
    assert rows_read.value == 2 * skewed_reviews.count()


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize("max_broadcast_keys", [1, 100])
def test_broadcast_and_salted_anti_joins_drop_matching_keys(
    table, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    df = table([("hot",)] * 90 + [("warm",)] * 40 + [("a",), ("b",)], "key string")
    unmatched_df = skew.anti_join(
        df, table([("hot",), ("a",), ("a",), ("z",)], "key string"), "key"
    )
    assert collect_sorted_rows(unmatched_df) == [("b",)] + [("warm",)] * 40


def test_ranking_files_are_in_rank_order(spark, data_dir, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = queries.products_by_rating(spark, data_dir)
    paths = sorted(Path(urlparse(uri).path) for uri in ranked_df.inputFiles())
    ranks = [
        rank for path in paths for rank in pq.read_table(path)["rank_no"].to_pylist()
    ]
    assert len(paths) > 1
    assert ranks == list(range(1, ranked_df.count() + 1))


def test_large_top_n_ranks_across_partitions_without_window(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_HEAP_ROWS", 5)
    top_df = ranking.top_rows(spark.range(50), [F.desc("id")], 20)
    assert "Window" not in get_physical_plan(top_df)
    assert_same_rows(top_df.collect(), [(50 - rank, rank) for rank in range(1, 21)])


def test_top_per_group_supports_large_limits(spark):
    df = spark.range(6000).withColumn("parity", F.col("id") % 2)
    top_df = ranking.top_per_group(df, ["parity"], ["id"], 1200)
    assert_same_rows(top_df.collect(), [(i, i % 2, i // 2 + 1) for i in range(2400)])


def test_report_lines_contain_product_id_and_score(spark, any_dir):
    report_df = queries.ranking_report_lines(spark, any_dir)
    assert_matches_sql(report_df.drop("line"), ratings_sql.MAX_NORM_RATING, any_dir)
    for product_id, score, line in report_df.collect():
        label, _, score_text = line.rpartition("  ")
        assert (label, float(score_text)) == (
            f"Product {product_id} maxNormRating",
            score,
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, any_dir):
    norm_ratings = (
        connect_duckdb(any_dir)
        .sql(ratings_sql.NORMALIZED_RATINGS)
        .fetchnumpy()["norm_rating"]
    )
    values = norm_ratings[np.isfinite(norm_ratings)]
    rows = sorted(queries.approx_norm_rating_quantiles(spark, any_dir).collect())
    assert [row.pct for row in rows] == (
        [1, 5, 25, 50, 75, 95, 99] if len(values) else []
    )
    for pct, n_reviews, estimate in rows:
        assert n_reviews == len(values)
        assert (values < estimate - 1e-9).mean() <= pct / 100 + 0.001
        assert (values <= estimate + 1e-9).mean() >= pct / 100 - 0.001


def test_approx_quantiles_are_accurate_for_high_cardinality_input(spark):
    ratings_df = spark.range(2_000_000, numPartitions=20).selectExpr(
        "id / 2e6 AS norm_rating"
    )
    for pct, _, estimate in ratings.norm_rating_quantiles(
        ratings_df, range(1, 100)
    ).collect():
        assert estimate == pytest.approx(pct / 100, abs=0.001)


def test_users_are_assigned_to_nearest_segment(spark, filled_dir):
    segments_df = queries.user_segments(spark, filled_dir)
    assert_matches_sql(
        segments_df.drop("segment_no", "center"),
        """SELECT user_id, avg(rating) AS mean_rating, stddev_pop(rating) AS rating_spread
           FROM product_reviews
           WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND isfinite(rating)
           GROUP BY user_id""",
        filled_dir,
    )
    rows = segments_df.collect()
    user_features = np.array([(row.mean_rating, row.rating_spread) for row in rows])
    centers = sorted({(row.segment_no, tuple(row.center)) for row in rows})
    assert [segment_no for segment_no, _ in centers] == [0, 1, 2, 3, 4]
    labels, sqdists = brute_force_nearest_centers(
        user_features, [center for _, center in centers]
    )
    assert labels.tolist() == [row.segment_no for row in rows]
    assert sqdists.sum() <= 1.1 * estimate_optimal_cost(user_features, 5)


def test_empty_input_returns_no_segments(spark, empty_dir):
    assert queries.user_segments(spark, empty_dir).collect() == []
