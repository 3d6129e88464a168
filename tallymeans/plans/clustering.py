"""Clustering jobs that run multiple steps or write tables.

They expect valid points with ``point_id`` and ``features``. A rerun overwrites their output.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymeans.arguments import require_positive
from tallymeans.functions.draws import DEFAULT_SEED, random_uniform
from tallymeans.functions.numbers import double_array
from tallymeans.functions.vectors import is_valid_vector
from tallymeans.operators import kmeans, silhouette
from tallymeans.operators.clusters import Clustering, lookup_by_cluster
from tallymeans.operators.kmeans import KMeansModel, PointSet
from tallymeans.sources import records
from tallymeans.sources.folders import HadoopDirectory
from tallymeans.sources.ingest import StoredRecords, store_records
from tallymeans.sources.reuse import checkpoint
from tallymeans.sources.tables import small_table, write_table
from tallymeans.sources.text import read_lines, write_lines


def fit_and_save(
    points: DataFrame,
    width: int,
    k: int,
    max_iterations: int,
    path: str,
    seed: int = DEFAULT_SEED,
) -> KMeansModel:
    """Fit a randomly initialized k-means model, save it, and return it reloaded from ``path``."""
    with PointSet(points, width) as cached:
        [model] = kmeans.fit(cached, [k], max_iterations, seed)
    model.save(points.sparkSession, path)
    return KMeansModel.load(points.sparkSession, path, width)


def fit_with_restarts(
    points: DataFrame,
    width: int,
    k: int,
    n_runs: int,
    max_iterations: int,
    path: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit several random initializations at once and save the lowest-cost model.

    Returns ``run_no, n_points, centers, cost, is_best``; ties go to the first run.
    """
    require_positive(n_runs=n_runs)
    with PointSet(points, width) as cached:
        runs = cached.totals(
            kmeans.fit(cached, [k] * n_runs, max_iterations, seed, n_trials=1)
        )
    best_run = min(runs, key=lambda run: run.cost)
    best_run.model.save(points.sparkSession, path)
    return small_table(
        points.sparkSession,
        [
            (
                run_no,
                run.n_points,
                run.model.centers.tolist(),
                run.cost,
                run is best_run,
            )
            for run_no, run in enumerate(runs, start=1)
        ],
        "run_no int, n_points bigint, centers array<array<double>>, cost double, is_best boolean",
    )


def fit_on_sample(
    points: DataFrame,
    width: int,
    k: int,
    sample_size: int,
    max_iterations: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit k-means on about ``sample_size`` points and evaluate the model on the full dataset.

    Returns ``cluster_no, center, n_sampled, n_points, cost``. The table is scanned three times,
    regardless of the number of iterations.
    """
    require_positive(sample_size=sample_size)
    is_sampled = random_uniform(seed, "point_id") < sample_size / max(points.count(), 1)
    sample = checkpoint(
        points.filter(is_sampled).select("point_id", "features").hint("rebalance")
    )
    with PointSet(sample, width) as cached:
        [model] = kmeans.fit(cached, [k], max_iterations, seed)
    return model.describe(points, n_sampled=is_sampled)


def refine_and_save(
    points: DataFrame, initial_model: KMeansModel, iterations: int, path: str
) -> KMeansModel:
    """Refine ``initial_model`` for ``iterations`` steps and save the final centres under ``path``.

    Given the path of an interrupted run, it resumes from the last completed iteration.
    """
    progress_dir = HadoopDirectory(points.sparkSession, path) / "progress"
    with PointSet(points, initial_model.width) as cached:
        model = kmeans.refine_resumably(cached, initial_model, iterations, progress_dir)
    model.save(points.sparkSession, f"{path}/centers-{iterations}")
    return model


def sweep_k(
    points: DataFrame,
    width: int,
    ks: Sequence[int],
    max_iterations: int,
    sample_size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit and score a model for each k, sharing the same passes over the valid points.

    Returns ``k, t, n_points, centers, cost, silhouette``. Each clustering is scored against about
    ``sample_size`` points, ``t`` from each cluster. If there are fewer than k distinct points, a
    cluster is empty and the score is NaN.
    """
    ts = [sample_size // k for k in ks]
    with PointSet(points, width) as cached:
        scores = kmeans.score_models(
            cached, kmeans.fit(cached, ks, max_iterations, seed), ts, seed
        )
    rows = []
    for k, t, score in zip(ks, ts, scores):
        mean_score = score.silhouette if score.model.k == k else math.nan
        rows.append(
            (
                k,
                t,
                sum(score.sizes),
                score.model.centers.tolist(),
                score.cost,
                mean_score,
            )
        )
    return small_table(
        points.sparkSession,
        rows,
        "k int, t int, n_points bigint, centers array<array<double>>, "
        "cost double, silhouette double",
    )


def compare_initializations(
    points: DataFrame, initial_models: Sequence[KMeansModel], iterations: int
) -> list[kmeans.ModelScore]:
    """Refine each initial model for ``iterations`` steps and score it without sampling."""
    require_positive(n_starts=len(initial_models))
    with PointSet(points, initial_models[0].width) as cached:
        return kmeans.score_models(
            cached, kmeans.refine(cached, initial_models, iterations)
        )


def build_score_table(
    spark: SparkSession, scores: Sequence[kmeans.ModelScore]
) -> DataFrame:
    """Return ``k, cost, n_empty, silhouette`` for each model."""
    rows = [
        (score.model.k, score.cost, score.sizes.count(0), score.silhouette)
        for score in scores
    ]
    return small_table(
        spark, rows, "k int, cost double, n_empty int, silhouette double"
    )


def select_best_k(
    points: DataFrame, initial_models: Sequence[KMeansModel], iterations: int, path: str
) -> KMeansModel:
    """Return the refined model with the best silhouette. Writes ``scores`` and that ``model``."""
    scores = compare_initializations(points, initial_models, iterations)
    write_table(
        build_score_table(points.sparkSession, scores).coalesce(1), f"{path}/scores"
    )
    best_model = kmeans.best_scored(scores).model
    best_model.save(points.sparkSession, f"{path}/model")
    return best_model


def label_and_store(
    df: DataFrame, model: KMeansModel, path: str, strict: bool = False
) -> StoredRecords:
    """Store valid rows with their ``cluster_no`` and ``sqdist``, and quarantine invalid rows.

    With ``strict``, an invalid row fails the job instead.
    """
    is_valid = F.col("status") == records.OK
    status = F.when(
        is_valid_vector(F.col("features"), model.width), records.OK
    ).otherwise("bad_vector")
    # Impute a zero vector for invalid rows and null out their results, so one scan covers all rows.
    imputed = F.when(is_valid, F.col("features")).otherwise(
        double_array(np.zeros(model.width))
    )
    with_status = df.withColumns({"given": F.col("features"), "status": status})
    labeled = model.assign(with_status.withColumn("features", imputed)).select(
        "point_id",
        F.col("given").alias("features"),
        "status",
        *(
            F.when(is_valid, F.col(name)).alias(name)
            for name in ("cluster_no", "sqdist")
        ),
    )
    return store_records(labeled, path, strict)


def export_and_evaluate(points: DataFrame, model: KMeansModel, path: str) -> DataFrame:
    """Export labelled points in the evaluation job's text format, read them back and score them.

    Returns ``cluster_no, n_points, silhouette``. A line that does not read back fails the job.
    """
    write_lines(records.format_labeled_points(model.assign(points)), f"{path}/export")
    lines = read_lines(points.sparkSession, f"{path}/export")
    parsed = records.parse_labeled_points(lines, model.width, model.k)
    reloaded = store_records(parsed, f"{path}/records", strict=True).accepted
    scored = silhouette.exact_silhouettes(Clustering(reloaded, model.width, model.k))
    return silhouette.silhouette_by_cluster(scored).select(
        "cluster_no", "n_points", "silhouette"
    )


def refine_clustering(clustering: Clustering, iterations: int, path: str) -> DataFrame:
    """Run k-means from the existing cluster means and store each point's old and new labels.

    Returns ``cluster_no, new_cluster_no, n_points``. Labels of empty clusters remain unused.
    """
    moments = clustering.moments()
    labels = np.flatnonzero(moments.counts)
    with PointSet(clustering.points, clustering.width) as cached:
        [model] = kmeans.refine(
            cached, [KMeansModel(moments.means[labels])], iterations
        )
    original = clustering.points.select(
        "point_id", "features", F.col("cluster_no").alias("given")
    )
    relabeled = model.assign(original).select(
        "point_id",
        "features",
        F.col("given").alias("cluster_no"),
        lookup_by_cluster(labels).cast("int").alias("new_cluster_no"),
    )
    stored = write_table(relabeled, path)
    return stored.groupBy("cluster_no", "new_cluster_no").agg(
        F.count("*").alias("n_points")
    )


def compute_label_agreement(
    points: DataFrame, model: KMeansModel, label_col: str
) -> DataFrame:
    """Return ``cluster_no, center, n_points, cost, top_label, n_top`` for each cluster.

    ``top_label`` is the most frequent non-null value of ``label_col`` in the cluster; ties go to
    the lowest value.
    """
    per_label = (
        model.assign(points)
        .groupBy("cluster_no", label_col)
        .agg(F.count("*").alias("n"), F.sum("sqdist").alias("cost"))
    )
    sort_key = F.when(
        F.col(label_col).isNotNull(), F.struct(-F.col("n"), label_col, "n")
    )
    per_cluster = per_label.groupBy("cluster_no").agg(
        F.sum("n").alias("n_points"),
        F.sum("cost").alias("cost"),
        F.min(sort_key)[label_col].alias("top_label"),
        F.min(sort_key)["n"].alias("n_top"),
    )
    centers = model.to_table(points.sparkSession)
    summary = centers.join(F.broadcast(per_cluster), "cluster_no", "left")
    return summary.fillna(0, ["n_points", "cost", "n_top"])
