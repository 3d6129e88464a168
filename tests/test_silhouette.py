import math
from math import nan

import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector

from tallymeans.operators import silhouette
from tallymeans.operators.clusters import Clustering
from tallymeans.operators.euclidean_silhouette import euclidean_silhouettes
from tallymeans.queries import clusters as queries
from tallymeans.queries.inputs import load_embedding_clustering, load_map_clustering
from tests.helpers import (
    assert_same_rows,
    brute_force_silhouettes,
    collect_column_arrays,
    pairwise_sqdists,
)

POINTS_SCHEMA = "point_id bigint, features array<double>, cluster_no int"

# Includes two identical points and a singleton cluster.
SIX_POINTS = [
    *[(1, [0, 0], 0), (2, [0, 0], 0), (3, [2, 0], 0)],
    *[(4, [10, 0], 1), (5, [10, 2], 1)],
    (6, [0, 9], 2),
]


@pytest.fixture
def clustering_of(table):
    def make_clustering(points, labels, k=None):
        rows = zip(
            range(len(labels)), np.asarray(points).tolist(), np.asarray(labels).tolist()
        )
        return Clustering.of(
            table(rows, POINTS_SCHEMA), len(points[0]), k or int(max(labels)) + 1
        )

    return make_clustering


def test_scores_match_hand_computed_values(table):
    scores_df = silhouette.sampled_silhouettes(
        Clustering.of(table(SIX_POINTS, POINTS_SCHEMA), 2, 3), t=3
    )
    assert_same_rows(
        scores_df.select("point_id", "a", "b", "s").collect(),
        [
            (1, 4 / 3, 81.0, 239 / 243),
            (2, 4 / 3, 81.0, 239 / 243),
            (3, 8 / 3, 66.0, 95 / 99),
            (4, 2.0, 88.0, 43 / 44),
            (5, 2.0, 92.0, 45 / 46),
            (6, 0.0, 247 / 3, 1.0),
        ],
    )


@pytest.mark.parametrize(
    ("t", "ids", "expected"),
    [
        pytest.param(
            3, {1, 2, 3, 4, 5, 6}, (0.980368, 0.980368), id="everything sampled"
        ),
        pytest.param(
            2, {1, 2, 3, 4, 6}, (0.963418, 0.959000), id="more or fewer than t drawn"
        ),
        pytest.param(2, {1, 3, 4, 5}, (-0.666667, -1.0), id="a cluster drew nothing"),
        pytest.param(1, {3, 6}, (nan, nan), id="a and b are both 0"),
    ],
)
def test_silhouettes_for_provided_samples(table, t, ids, expected):
    sample_df = table(
        [(*row, "x") for row in SIX_POINTS if row[0] in ids],
        f"{POINTS_SCHEMA}, panel string",
    )
    clustering = Clustering.of(table(SIX_POINTS, POINTS_SCHEMA), 2, 3)
    [row] = silhouette.given_sample_silhouettes(clustering, sample_df, t).collect()
    assert row[:2] == ("x", len(ids))
    assert row[2:] == pytest.approx(expected, abs=1e-6, nan_ok=True)


@pytest.mark.parametrize(
    ("k", "t"),
    [
        pytest.param(4, 3, id="an empty cluster"),
        pytest.param(3, 0, id="no sample"),
        pytest.param(1, 3, id="a single cluster"),
    ],
)
def test_undefined_scores_are_nan(table, k, t):
    scores_df = silhouette.sampled_silhouettes(
        Clustering.of(table(SIX_POINTS, POINTS_SCHEMA), 2, k), t
    )
    means = silhouette.mean_silhouettes(scores_df).first()
    assert math.isnan(means.approx_silhouette)
    assert math.isnan(means.sample_silhouette)


def test_empty_cluster_yields_finite_cohesion_and_nan_separation(table):
    scores_df = silhouette.sampled_silhouettes(
        Clustering.of(table(SIX_POINTS, POINTS_SCHEMA), 2, 4), t=3
    )
    a, b = collect_column_arrays(scores_df, "a", "b")
    assert np.isfinite(a).all()
    assert np.isnan(b).all()


def test_coincident_clusters_have_nan_silhouette_and_zero_textbook_silhouette(
    clustering_of,
):
    clustering = clustering_of([[0.1, 118.7]] * 21, [0, 0, 1] * 7)
    assert_same_rows(silhouette.full_silhouette(clustering).collect(), [(21, nan, 0.0)])


def test_point_scores_match_brute_force_on_flagged_sample(spark, filled_dir):
    points, labels = collect_column_arrays(
        load_map_clustering(spark, filled_dir).points, "features", "cluster_no"
    )
    sample_mask, *scores = collect_column_arrays(
        queries.point_silhouettes(spark, filled_dir), "sampled", *"abs"
    )
    a, b, s = brute_force_silhouettes(points, labels, 6, 1000, sample_mask)
    np.testing.assert_allclose(scores, [a, b, s], rtol=1e-8)
    [cohesion] = collect_column_arrays(
        queries.intra_cluster_distance(spark, filled_dir), "a"
    )
    [separation] = collect_column_arrays(
        queries.nearest_cluster_distance(spark, filled_dir), "b"
    )
    np.testing.assert_allclose([cohesion, separation], [a, b])
    sample_summary = queries.sample_silhouette(spark, filled_dir).first()
    assert tuple(sample_summary) == pytest.approx(
        (sample_mask.sum(), s[sample_mask].mean())
    )


def test_high_dimensional_estimate_matches_brute_force_on_sample_ids(spark, filled_dir):
    embeddings_df = load_embedding_clustering(spark, filled_dir).points
    ids, points, labels = collect_column_arrays(
        embeddings_df, "point_id", "features", "cluster_no"
    )
    row = queries.approx_silhouette(spark, filled_dir).first()
    _, _, s = brute_force_silhouettes(
        points, labels, 10, 20, np.isin(ids, row.sample_ids)
    )
    assert row.sample_ids == sorted(set(row.sample_ids))
    assert (row.n_points, row.silhouette) == pytest.approx((len(ids), s.mean()))


def test_empty_input_returns_nan_or_no_rows(spark, empty_dir):
    assert_same_rows(
        queries.approx_silhouette(spark, empty_dir).collect(), [(0, [], nan)]
    )
    assert queries.point_silhouettes(spark, empty_dir).collect() == []
    assert queries.euclidean_silhouette_estimate(spark, empty_dir).collect() == []
    sweep_df = queries.silhouette_sample_size_sweep(spark, empty_dir).drop(
        "t", "run_no"
    )
    assert_same_rows(sweep_df.collect(), [(0, nan, nan)] * 9)


def test_estimates_converge_to_full_silhouette(spark, filled_dir):
    points, labels = collect_column_arrays(
        load_map_clustering(spark, filled_dir).points, "features", "cluster_no"
    )
    full_score = brute_force_silhouettes(points, labels, 6)[2].mean()
    rows = queries.silhouette_sample_size_sweep(spark, filled_dir).collect()
    assert len({row.silhouette for row in rows if row.t == 100}) == 3
    for row in rows:
        expected_size = np.minimum(np.bincount(labels), row.t).sum()
        tolerance = 1e-9 if expected_size == len(labels) else 2 / math.sqrt(row.t)
        assert abs(row.n_sampled - expected_size) <= 5 * math.sqrt(expected_size)
        assert row.full_silhouette == pytest.approx(full_score)
        assert row.silhouette == pytest.approx(full_score, abs=tolerance)


def test_scores_are_invariant_to_translation_scaling_and_relabeling(clustering_of):
    labels = np.arange(90) % 3
    points = np.random.default_rng(0).normal(size=(90, 3)) + labels[:, None]
    original = silhouette.full_silhouette(clustering_of(points, labels)).first()
    transformed = silhouette.full_silhouette(
        clustering_of(points / 100 + 1e5, 2 - labels)
    ).first()
    assert tuple(transformed) == pytest.approx(tuple(original), rel=1e-7)


def test_textbook_silhouette_matches_mllib(spark, data_dir):
    points_df = load_embedding_clustering(spark, data_dir).points
    expected = ClusteringEvaluator(predictionCol="cluster_no").evaluate(
        points_df.withColumn("features", array_to_vector(points_df.features))
    )
    row = queries.full_silhouette(spark, data_dir).first()
    assert row.textbook_silhouette == pytest.approx(expected)


def brute_force_euclidean_silhouettes(points, labels) -> list[tuple]:
    unique_labels, sizes = np.unique(labels, return_counts=True)
    membership = labels[:, None] == unique_labels
    distance_sums = np.sqrt(pairwise_sqdists(points, points)) @ membership
    a = (distance_sums / np.maximum(sizes - 1, 1))[membership]
    b = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
    s = np.where(membership @ sizes > 1, (b - a) / np.maximum(a, b), 0.0)
    return [
        (label, size, s[labels == label].mean())
        for label, size in zip(unique_labels, sizes)
    ]


def test_euclidean_estimate_is_within_tolerance(spark, filled_dir):
    points, labels = collect_column_arrays(
        load_map_clustering(spark, filled_dir).points, "features", "cluster_no"
    )
    estimate = sorted(
        queries.euclidean_silhouette_estimate(spark, filled_dir).collect()
    )
    tolerance = 1e-9 if len(points) <= 2000 else 0.02
    np.testing.assert_allclose(
        estimate, brute_force_euclidean_silhouettes(points, labels), atol=tolerance
    )


def test_euclidean_estimate_accounts_for_rare_outliers(clustering_of):
    labels = np.arange(4000) % 2 * 2
    points = np.random.default_rng(1).normal(size=(4000, 2)) + 5 * labels[:, None]
    points[[0, 2]] += 3000
    estimate = sorted(
        euclidean_silhouettes(clustering_of(points, labels), t=200).collect()
    )
    np.testing.assert_allclose(
        estimate, brute_force_euclidean_silhouettes(points, labels), atol=0.05
    )


def test_euclidean_estimate_handles_high_dimensions_without_collecting_vectors(
    clustering_of, monkeypatch
):
    rng = np.random.default_rng(2)
    labels = np.arange(1500) % 10
    points = rng.normal(size=(1500, 128)) + rng.normal(size=(10, 128))[labels]
    clustering = clustering_of(points, labels)
    expected = brute_force_euclidean_silhouettes(points, labels)

    def forbid_array_columns(action):
        def wrapper(df):
            assert "array" not in df.schema.simpleString()
            return action(df)

        return wrapper

    dataframe_cls = type(clustering.points)
    for method_name in ("collect", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls,
            method_name,
            forbid_array_columns(getattr(dataframe_cls, method_name)),
        )
    for t, tolerance in [(2000, 1e-9), (20, 0.05)]:
        estimate = sorted(euclidean_silhouettes(clustering, t).collect())
        np.testing.assert_allclose(estimate, expected, atol=tolerance)


def test_euclidean_silhouette_is_nan_for_single_cluster(clustering_of):
    clustering = clustering_of([[0.0], [1.0]], [1, 1], k=3)
    assert_same_rows(euclidean_silhouettes(clustering).collect(), [(1, 2, nan)])
