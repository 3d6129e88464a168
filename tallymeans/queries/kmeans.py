"""K-means clustering queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymeans.functions.numbers import snap_to_zero
from tallymeans.operators import kmeans, topics
from tallymeans.plans import clustering
from tallymeans.queries.inputs import (
    EMBEDDING_CLASSES,
    EMBEDDING_WIDTH,
    VECTOR_WIDTH,
    load_corpus,
    embeddings,
    load_map_clustering,
    start_centers,
    vectors,
)
from tallymeans.sources.folders import new_work_path
from tallymeans.sources.tables import read_table, small_table


def kmeans_fit(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Fit and save a model with k=8, then summarize the clusters using the reloaded model."""
    points = vectors(spark, data_dir)
    path = path or new_work_path(spark, "model")
    model = clustering.fit_and_save(
        points, VECTOR_WIDTH, k=8, max_iterations=20, path=path
    )
    return model.describe(points)


def kmeans_restarts(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Fit k=8 models from 5 random initializations and save the one with the lowest cost."""
    path = path or new_work_path(spark, "model")
    return clustering.fit_with_restarts(
        vectors(spark, data_dir),
        VECTOR_WIDTH,
        k=8,
        n_runs=5,
        max_iterations=10,
        path=path,
    )


def kmeans_on_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model with k=8 on a sample of about 2000 points and evaluate it on all points."""
    return clustering.fit_on_sample(
        vectors(spark, data_dir), VECTOR_WIDTH, k=8, sample_size=2000, max_iterations=20
    )


def kmeans_from_centers(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Run 10 resumable iterations from the 10 initial centers and save the final centers."""
    path = path or new_work_path(spark, "refinement")
    points = vectors(spark, data_dir)
    initial_model = start_centers(spark, data_dir)[10]
    model = clustering.refine_and_save(points, initial_model, iterations=10, path=path)
    return model.describe(points)


def kmeans_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-iteration metrics from the 9 initial centers until convergence or iteration 20."""
    with kmeans.PointSet(vectors(spark, data_dir), VECTOR_WIDTH) as cached:
        trace = kmeans.convergence_trace(cached, start_centers(spark, data_dir)[9], 20)
        rows = [
            (iteration, *metrics) for iteration, metrics in enumerate(trace, start=1)
        ]
    df = small_table(
        spark, rows, "round_no int, cost double, n_moved bigint, max_shift double"
    )
    return df.withColumn("max_shift", snap_to_zero(F.col("max_shift")))


def kmeans_assign(
    spark: SparkSession, data_dir: str, path: str | None = None, strict: bool = False
) -> DataFrame:
    """Assign each vector to the nearest of the 10 initial centers and save the assignments.

    Invalid vectors get a null cluster.
    """
    path = path or new_work_path(spark, "labeled-points")
    points = read_table(spark, data_dir, "vector_points")
    stored = clustering.label_and_store(
        points, start_centers(spark, data_dir)[10], path, strict
    )
    return stored.rows.select("point_id", "cluster_no", "sqdist")


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the vector table for k from 6 to 9 and return each sampled silhouette score."""
    return clustering.sweep_k(
        vectors(spark, data_dir),
        VECTOR_WIDTH,
        range(6, 10),
        max_iterations=20,
        sample_size=6000,
    )


def kmeans_sweep_from_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost and exact silhouette after 5 iterations from the initial centers, k=7 to 10."""
    models_by_k = start_centers(spark, data_dir)
    initial_models = [models_by_k[k] for k in range(7, 11)]
    scores = clustering.compare_initializations(
        vectors(spark, data_dir), initial_models, iterations=5
    )
    return clustering.build_score_table(spark, scores)


def best_k_clustering(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Refine each initial model and assign points using the one with the highest silhouette."""
    path = path or new_work_path(spark, "best-k")
    points = vectors(spark, data_dir)
    initial_models = list(start_centers(spark, data_dir).values())
    best_model = clustering.select_best_k(
        points, initial_models, iterations=3, path=path
    )
    return best_model.assign(points).select(
        "point_id", F.lit(best_model.k).alias("k"), "cluster_no"
    )


def cluster_export_and_evaluate(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Assign points to the 8 initial centers and evaluate them after a text file round trip."""
    path = path or new_work_path(spark, "export")
    model = start_centers(spark, data_dir)[8]
    return clustering.export_and_evaluate(vectors(spark, data_dir), model, path)


def refine_clustering(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Run 10 iterations from the map clusters' centroids and summarize the reassignments."""
    path = path or new_work_path(spark, "relabeled")
    return clustering.refine_clustering(
        load_map_clustering(spark, data_dir), iterations=10, path=path
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings without their labels, then measure cluster-label agreement."""
    points = embeddings(spark, data_dir)
    with kmeans.PointSet(points, EMBEDDING_WIDTH) as cached:
        [model] = kmeans.fit(cached, [EMBEDDING_CLASSES], max_iterations=20)
    return clustering.compute_label_agreement(points, model, "label")


def document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the corpus into 2 to 12 topics, selected by silhouette, with 10 top words each."""
    topic_result = topics.find_topics(load_corpus(spark, data_dir), range(2, 13))
    return topics.summarize_topics(topic_result, n_words=10)
