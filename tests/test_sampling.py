import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymeans.operators import clusters, distances, sampling
from tallymeans.operators.clusters import Clustering
from tallymeans.queries import clusters as queries
from tallymeans.queries.clusters_sql import POINT_SAMPLE_DISTANCES
from tallymeans.queries.inputs import load_embedding_clustering, load_map_clustering
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_column_arrays,
    collect_sorted_rows,
)
from tests.made_up_tables import make_invalid_vectors

POINTS_SCHEMA = "point_id bigint, features array<double>, cluster_no int"


@pytest.mark.parametrize(
    ("features", "label", "complaint"),
    [
        *(
            (vector, 0, "point 7 does not have 2 finite")
            for vector in make_invalid_vectors(2)
        ),
        *(
            ([1.0, 1.0], label, "point 7 has a label outside 0..2")
            for label in (None, -1, 3)
        ),
    ],
)
def test_invalid_point_is_dropped_or_raises_in_strict_mode(
    table, features, label, complaint
):
    points_df = table([(1, [0.0, 0.0], 2), (7, features, label)], POINTS_SCHEMA)
    assert Clustering.of(points_df, 2, 3).sizes().tolist() == [0, 0, 1]
    with pytest.raises(PySparkException, match=complaint):
        clusters.count_by_label(points_df, 2, 3, strict=True).collect()


def test_rejects_oversized_cluster_summary(table):
    with pytest.raises(ValueError, match="exceed"):
        Clustering.of(table([], POINTS_SCHEMA), width=10_000, k=10_000)


def test_identical_points_have_exactly_zero_variance(table):
    points_df = table([(i, [0.1, 118.7], 0) for i in range(99)], POINTS_SCHEMA)
    profile_df = clusters.cluster_profiles(Clustering.of(points_df, 2, 1))
    assert collect_sorted_rows(profile_df) == [(0, 99, [0.1, 118.7], 0.0, 0.0)]


def test_cluster_profiles_for_high_dimensional_vectors(spark, odd_dir):
    clustering = load_embedding_clustering(spark, odd_dir)
    points, labels = collect_column_arrays(clustering.points, "features", "cluster_no")
    for row in clusters.cluster_profiles(clustering).collect():
        members = points[labels == row.cluster_no]
        assert row.cost == pytest.approx(((members - members.mean(axis=0)) ** 2).sum())


def test_stratified_sample_keeps_small_clusters_and_downsamples_large_ones(
    spark, any_dir
):
    clustering = load_map_clustering(spark, any_dir)
    sample_df = queries.stratified_sample(spark, any_dir)
    assert sample_df.exceptAll(clustering.points.select(*sample_df.columns)).isEmpty()
    sample_counts = Counter(row.cluster_no for row in sample_df.collect())
    for cluster_no, size in enumerate(clustering.sizes()):
        tolerance = 0 if size <= 200 else 5 * math.sqrt(200)
        assert abs(sample_counts[cluster_no] - min(size, 200)) <= tolerance


@pytest.mark.parametrize(
    "draw", [sampling.stratified_sample, sampling.fixed_size_sample]
)
def test_sample_depends_on_seed_but_not_partitioning(spark, data_dir, draw):
    clustering = load_map_clustering(spark, data_dir)
    repartitioned = replace(clustering, points=clustering.points.repartition(5))
    assert collect_sorted_rows(draw(clustering, 30, seed=1)) == collect_sorted_rows(
        draw(repartitioned, 30, seed=1)
    )
    assert collect_sorted_rows(draw(clustering, 30, seed=1)) != collect_sorted_rows(
        draw(clustering, 30, seed=2)
    )


@pytest.mark.parametrize(
    "draw", [sampling.stratified_sample, sampling.fixed_size_sample]
)
def test_sampling_is_uniform_across_point_ids(spark, draw):
    points_df = spark.range(100_000).select(
        F.col("id").alias("point_id"),
        F.lit([1.0]).alias("features"),
        F.lit(0).alias("cluster_no"),
    )
    [ids] = collect_column_arrays(draw(Clustering(points_df, 1, 1), 4000), "point_id")
    for bucket_ids in (ids // 10_000, ids % 10):
        assert np.abs(
            np.bincount(bucket_ids, minlength=10) - 400
        ).max() < 5 * math.sqrt(400)


def test_fixed_size_sample_is_exact_and_weights_sum_to_cluster_size(spark, any_dir):
    rows = sorted(queries.stratified_sample_fixed_size(spark, any_dir).collect())
    for cluster_no, size in enumerate(load_map_clustering(spark, any_dir).sizes()):
        cluster_rows = [row for row in rows if row.cluster_no == cluster_no]
        assert [row.draw_no for row in cluster_rows] == list(
            range(1, min(size, 200) + 1)
        )
        assert [row.point_id for row in cluster_rows] == sorted(
            {row.point_id for row in cluster_rows}
        )
        assert sum(row.weight for row in cluster_rows) == pytest.approx(size)


def test_sample_pair_distances_match_brute_force(spark, any_dir):
    sample = sampling.stratified_sample(
        load_map_clustering(spark, any_dir), 50
    ).collect()
    expected = [
        (
            p.point_id,
            q.point_id,
            p.cluster_no,
            q.cluster_no,
            math.dist(p.features, q.features) ** 2,
        )
        for p in sample
        for q in sample
    ]
    assert_same_rows(queries.sample_pair_distances(spark, any_dir).collect(), expected)


def test_sample_over_broadcast_limit_uses_tiled_join(
    spark, odd_dir, monkeypatch, settings
):
    monkeypatch.setattr(distances, "MAX_BROADCAST_VALUES", 20)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    distances_df = queries.point_sample_distances(spark, odd_dir)
    assert_matches_sql(distances_df, POINT_SAMPLE_DISTANCES, odd_dir)
