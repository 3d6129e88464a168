import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PySparkException
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from tallymeans.functions import blocks
from tallymeans.operators import array_sums, kmeans, topics
from tallymeans.operators.kmeans import KMeansModel, PointSet
from tallymeans.operators.kmeans.model import CENTERS_SCHEMA
from tallymeans.plans import clustering
from tallymeans.queries import kmeans as queries
from tallymeans.queries.inputs import load_corpus, embeddings, vectors
from tallymeans.sources.folders import HadoopDirectory
from tests.helpers import (
    brute_force_lloyd,
    brute_force_nearest_centers,
    brute_force_silhouettes,
    collect_column_arrays,
    estimate_optimal_cost,
)


@pytest.fixture
def points_of(table):
    schema = "point_id bigint, features array<double>"
    return lambda points: table(
        enumerate(np.asarray(points, dtype=float).tolist()), schema
    )


@pytest.fixture
def blobs():
    return (
        np.random.default_rng(0).normal(size=(300, 3)) + np.arange(300)[:, None] % 4 * 2
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    arrays(float, (30, 3), elements=st.integers(-3, 3)),
    st.sampled_from([0, 118.7, 1e9]),
)
def test_nearest_center_labels_match_exact_assignment(lattice, offset):
    points = lattice / 10 + offset
    block = np.ascontiguousarray(points[6:].T)
    centers = points[:6]
    expected_labels = blocks.squared_distances(block, centers).argmin(axis=0)
    assert (
        blocks.nearest_center_labels(block, centers).tolist()
        == expected_labels.tolist()
    )


@pytest.mark.parametrize("width", [1, 8, 100])
def test_packed_rows_respect_size_limit_and_round_trip(width):
    block = np.random.default_rng(0).normal(size=(width, 9001))
    keys = -np.arange(9001)
    packed = blocks.pack_points(
        blocks.to_vectors(block), pa.array(keys / 2), pa.array(keys), width
    )
    assert len(packed[0].as_py()) <= max(blocks.PACKED_ROW_BYTES, 8 * (width + 2))
    chunks = [*blocks.unpack(packed[:11], width), *blocks.unpack(packed[11:], width)]
    for unpacked, original in zip(zip(*chunks), (block, keys / 2, keys)):
        assert np.array_equal(np.hstack(unpacked), original)


@pytest.mark.parametrize("width", [1, 100], ids=["written out", "arrow batches"])
def test_assign_breaks_ties_by_lowest_cluster_number(points_of, width):
    model = KMeansModel(np.array([[4.0], [0.0], [0.0]]).repeat(width, axis=1))
    points_df = points_of(np.array([[2.0], [0.0], [-1.0]]).repeat(width, axis=1))
    labels, sqdists = collect_column_arrays(
        model.assign(points_df), "cluster_no", "sqdist"
    )
    assert (labels.tolist(), sqdists.tolist()) == ([0, 1, 1], [4 * width, 0, width])


@pytest.mark.parametrize(
    "max_direct_values", [0, 2**20], ids=["shuffled sums", "direct sums"]
)
def test_multi_model_refinement_matches_reference_lloyd(
    points_of, blobs, monkeypatch, max_direct_values
):
    monkeypatch.setattr(array_sums, "MAX_DIRECT_VALUES", max_direct_values)
    initial_center_sets = [blobs[:2], np.vstack([blobs[:4], [[500, 500, 500]]])]
    with PointSet(points_of(blobs), 3) as points:
        models = kmeans.refine(points, list(map(KMeansModel, initial_center_sets)), 4)
    for model, initial_centers in zip(models, initial_center_sets):
        np.testing.assert_allclose(
            model.centers, brute_force_lloyd(blobs, initial_centers, 4)
        )


def test_fit_treats_weights_as_point_counts(table):
    weighted_df = table(
        [(1, [0.0], 3), (2, [4.0], 1)], "point_id bigint, features array<double>, n int"
    )
    with PointSet(weighted_df, 1, weight="n") as points:
        assert kmeans.fit(points, [1], 5)[0].centers.tolist() == [[1.0]]


def test_fit_is_independent_of_partitioning(points_of, blobs, settings):
    def fit_centers(n_partitions):
        with PointSet(points_of(blobs).repartition(n_partitions), 3) as points:
            return kmeans.fit(points, [4], 10)[0].centers

    single_partition_centers = fit_centers(1)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    np.testing.assert_allclose(fit_centers(5), single_partition_centers)


def test_center_count_is_capped_at_distinct_point_count(points_of):
    with PointSet(points_of([[0.1]] * 3000 + [[0.2], [1e6]]), 1) as points:
        model_k3, model_k5 = kmeans.fit(points, [3, 5], 10)
    assert (
        sorted(model_k3.centers.tolist())
        == sorted(model_k5.centers.tolist())
        == [[0.1], [0.2], [1e6]]
    )


def test_distant_outliers_form_singleton_clusters(points_of):
    inliers = np.random.default_rng(0).normal(size=(5000, 2))
    all_points = np.vstack([inliers, [[1e3, 0], [0, 1e5], [1e7, 1e7]]])
    with PointSet(points_of(all_points), 2) as points:
        [totals] = points.totals(kmeans.fit(points, [4], 10))
    assert sorted(totals.counts) == [1, 1, 1, 5000]


def test_interrupted_run_resumes_after_last_completed_iteration(
    spark, points_of, blobs, tmp_path
):
    initial_model = KMeansModel(blobs[:5])
    checkpoint_dir = HadoopDirectory(spark, str(tmp_path))
    totals_calls = []

    class FailOncePointSet(PointSet):
        def totals(self, models):
            totals_calls.append(models)
            if len(totals_calls) == 4:
                raise InterruptedError
            return super().totals(models)

    with FailOncePointSet(points_of(blobs), 3) as points:
        with pytest.raises(InterruptedError):
            kmeans.refine_resumably(points, initial_model, 5, checkpoint_dir)
        resumed_model = kmeans.refine_resumably(
            points, initial_model, 5, checkpoint_dir
        )
        with pytest.raises(ValueError, match="other start centres"):
            kmeans.refine_resumably(points, KMeansModel(blobs[5:10]), 5, checkpoint_dir)
    assert len(totals_calls) == 6
    np.testing.assert_allclose(
        resumed_model.centers, brute_force_lloyd(blobs, initial_model.centers, 5)
    )


def test_model_save_and_load_round_trips_exactly(spark, blobs, tmp_path):
    KMeansModel(blobs[:20]).save(spark, str(tmp_path / "model"))
    assert np.array_equal(
        KMeansModel.load(spark, str(tmp_path / "model"), 3).centers, blobs[:20]
    )


@pytest.mark.parametrize(
    "second", [(0, [1.0]), (2, [1.0]), (1, [1.0, 2.0]), (1, [math.nan])]
)
def test_invalid_centers_are_rejected(table, second):
    with pytest.raises(ValueError, match="centre"):
        KMeansModel.from_table(table([(0, [0.0]), second], CENTERS_SCHEMA), 1)


def test_strict_labeling_fails_on_dimension_mismatch(points_of, tmp_path):
    points_df = points_of([[1.0, 2.0]]).repartition(2)
    model = KMeansModel(np.zeros((1, 3)))
    with pytest.raises(PySparkException, match="bad_vector"):
        clustering.label_and_store(
            points_df, model, str(tmp_path / "labels"), strict=True
        )


def test_model_selection_ranks_nan_last_and_breaks_ties_by_smallest_k():
    def get_best_k(*pairs):
        scores = [
            kmeans.ModelScore(KMeansModel(np.zeros((k, 1))), [], 0.0, s)
            for k, s in pairs
        ]
        return kmeans.best_scored(scores).model.k

    assert get_best_k((2, math.nan), (4, -1.0), (3, -1.0)) == 3
    assert get_best_k((3, math.nan), (2, math.nan)) == 2


def test_select_best_k_saves_all_scores_and_best_model(
    spark, points_of, blobs, tmp_path
):
    initial_models = [KMeansModel(blobs[:k]) for k in (2, 4, 7)]
    best_model = clustering.select_best_k(
        points_of(blobs), initial_models, 3, str(tmp_path)
    )
    scores = dict(
        spark.read.parquet(str(tmp_path / "scores")).select("k", "silhouette").collect()
    )
    assert sorted(scores) == [2, 4, 7]
    assert best_model.k == max(scores, key=scores.get)
    saved_model = KMeansModel.load(spark, str(tmp_path / "model"), 3)
    assert np.array_equal(saved_model.centers, best_model.centers)


@pytest.mark.parametrize(
    ("query", "source", "k"),
    [
        (queries.kmeans_fit, vectors, 8),
        (queries.kmeans_on_sample, vectors, 8),
        (queries.embedding_clusters, embeddings, 10),
    ],
)
def test_fit_has_near_optimal_cost_and_exact_cluster_stats(
    spark, filled_dir, query, source, k
):
    [points] = collect_column_arrays(source(spark, filled_dir), "features")
    rows = sorted(query(spark, filled_dir).collect())
    labels, sqdists = brute_force_nearest_centers(points, [row.center for row in rows])
    assert [row.cluster_no for row in rows] == list(range(k))
    assert [row.n_points for row in rows] == np.bincount(labels, minlength=k).tolist()
    assert [row.cost for row in rows] == pytest.approx(np.bincount(labels, sqdists, k))
    assert sqdists.sum() <= 1.2 * estimate_optimal_cost(points, k)


def test_fit_cost_is_no_worse_than_mllib(spark, data_dir):
    points_df = vectors(spark, data_dir).select(
        array_to_vector("features").alias("features")
    )
    mllib_cost = KMeans(k=8, maxIter=20, seed=1).fit(points_df).summary.trainingCost
    assert (
        sum(row.cost for row in queries.kmeans_fit(spark, data_dir).collect())
        <= 1.01 * mllib_cost
    )


def test_sampled_fit_uses_about_2000_points(spark, filled_dir):
    rows = queries.kmeans_on_sample(spark, filled_dir).collect()
    n_points, n_sampled = (
        sum(row[name] for row in rows) for name in ("n_points", "n_sampled")
    )
    assert abs(n_sampled - min(n_points, 2000)) <= (225 if n_points > 2000 else 0)


def test_most_frequent_label_ignores_nulls_and_breaks_ties_by_lowest_label(table):
    rows = [([0.0], 7), ([0.0], 3), ([0.0], None), ([0.0], None), ([6.0], None)]
    points_df = table(rows, "features array<double>, label int")
    model = KMeansModel(np.array([[0.0], [5.0], [99.0]]))
    agreement_df = clustering.compute_label_agreement(points_df, model, "label")
    assert sorted(map(tuple, agreement_df.collect())) == [
        (0, [0.0], 4, 0.0, 3, 1),
        (1, [5.0], 1, 1.0, None, 0),
        (2, [99.0], 0, 0.0, None, 0),
    ]


def test_restarts_flag_lowest_cost_run(spark, filled_dir):
    [points] = collect_column_arrays(vectors(spark, filled_dir), "features")
    rows = sorted(queries.kmeans_restarts(spark, filled_dir).collect())
    best_run = min(rows, key=lambda row: row.cost)
    assert [(row.run_no, row.n_points) for row in rows] == [
        (run_no, len(points)) for run_no in range(1, 6)
    ]
    assert [row.is_best for row in rows] == [row is best_run for row in rows]
    for row in rows:
        assert row.cost == pytest.approx(
            brute_force_nearest_centers(points, row.centers)[1].sum()
        )
    assert best_run.cost <= 1.1 * estimate_optimal_cost(points, 8)


def test_sweep_sampled_silhouettes_approximate_exact_values(spark, filled_dir):
    [points] = collect_column_arrays(vectors(spark, filled_dir), "features")
    rows = sorted(queries.kmeans_sweep(spark, filled_dir).collect())
    assert [(row.k, row.t) for row in rows] == [(6, 1000), (7, 857), (8, 750), (9, 666)]
    for row in rows:
        labels, sqdists = brute_force_nearest_centers(points, row.centers)
        exact_silhouette = brute_force_silhouettes(points, labels, row.k)[2].mean()
        assert row.cost == pytest.approx(sqdists.sum())
        assert row.silhouette == pytest.approx(
            exact_silhouette, abs=0.03 if len(points) > row.t else 1e-9
        )


def test_empty_input_returns_no_centers(spark, empty_dir):
    for query in (
        queries.kmeans_fit,
        queries.kmeans_on_sample,
        queries.embedding_clusters,
    ):
        assert query(spark, empty_dir).collect() == []
    for query in (queries.kmeans_restarts, queries.kmeans_sweep):
        rows = query(spark, empty_dir).collect()
        assert {(len(row.centers), row.cost) for row in rows} == {(0, 0)}


def test_recovers_known_topics_despite_duplicate_documents(table):
    # Synthetic documents: common filler words plus a few words from one of four topics.
    rng = random.Random(0)

    def make_document(topic: int) -> str:
        filler = [f"common{rng.randrange(40)}" for _ in range(12)]
        return " ".join(
            filler + [f"topic{topic}-{rng.randrange(10)}" for _ in range(5)]
        )

    boilerplate = [(None, "sent from my phone")] * 400
    docs = [(i % 4, make_document(i % 4)) for i in range(800)] + boilerplate
    result = topics.find_topics(
        table(docs, "topic int, line string"), range(2, 7), distinct=True
    )
    topic_cluster_counts = Counter(
        (row.topic, row.cluster_no) for row in result.documents.dropna().collect()
    )
    assert result.best.model.k == 4
    assert sum(n for _, n in topic_cluster_counts.most_common(4)) >= 0.98 * 800
    for row in topics.summarize_topics(result, 10).collect():
        assert len(row.typical_words) == 10
        assert len({word.split("-")[0] for word in row.typical_words}) == 1


def test_recovers_topics_from_low_frequency_words(table):
    # Synthetic documents: mostly filler, plus 10 of the 100 words from one of four topics.
    rng = random.Random(0)
    filler = [f"common{i}" for i in range(3000)]
    topic_words = [[f"topic{topic}-{i}" for i in range(100)] for topic in range(4)]
    tokenized_docs = [
        rng.sample(filler, 180) + rng.sample(topic_words[i % 4], 10)
        for i in range(3000)
    ]
    word_counts = Counter(word for tokens in tokenized_docs for word in tokens)
    assert {word for word, _ in word_counts.most_common(3000)} == set(filler)

    docs_df = table(
        [(i % 4, " ".join(tokens)) for i, tokens in enumerate(tokenized_docs)],
        "topic int, line string",
    )
    result = topics.find_topics(docs_df, range(2, 13))
    topic_cluster_counts = Counter(
        (row.topic, row.cluster_no) for row in result.documents.collect()
    )
    assert result.best.model.k == 4
    assert sum(n for _, n in topic_cluster_counts.most_common(4)) >= 0.95 * 3000


def test_fit_includes_duplicate_documents(table):
    docs_df = table(
        [("red fish",)] * 5 + [("blue whale",)] * 3 + [(None,), ("",)], "line string"
    )
    assert sorted(topics.find_topics(docs_df, range(2, 5)).best.sizes) == [2, 3, 5]


def test_every_document_is_assigned_a_topic(spark, any_dir):
    rows = queries.document_clusters(spark, any_dir).collect()
    assert sum(row.n_docs for row in rows) == load_corpus(spark, any_dir).count()
