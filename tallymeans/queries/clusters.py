"""Queries that profile, sample and score an existing clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymeans.operators import clusters, distances, sampling, silhouette
from tallymeans.operators.clusters import Clustering
from tallymeans.operators.euclidean_silhouette import euclidean_silhouettes
from tallymeans.queries.inputs import (
    MAP_CLUSTERS,
    MAP_WIDTH,
    load_anchors,
    load_embedding_clustering,
    load_map_clustering,
)
from tallymeans.sources.reuse import checkpoint
from tallymeans.sources.tables import read_table


def cluster_sizes(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count rows and valid points per observed label, including invalid labels."""
    points = read_table(spark, data_dir, "clustered_points")
    return clusters.count_by_label(points, MAP_WIDTH, MAP_CLUSTERS, strict)


def cluster_sizes_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes of clusters 0 to 7, with 0 for empty clusters."""
    return clusters.cluster_sizes(load_map_clustering(spark, data_dir, k=8))


def join_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point with the size of its cluster."""
    with_sizes = clusters.with_cluster_size(load_map_clustering(spark, data_dir))
    return with_sizes.select("point_id", "cluster_no", "cluster_size")


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size, centre, dispersion and radius."""
    return clusters.cluster_profiles(load_map_clustering(spark, data_dir))


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 points in each cluster that are farthest from its centre."""
    return clusters.cluster_outliers(load_map_clustering(spark, data_dir), limit=20)


def cluster_separation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared distance between each pair of embedding classes."""
    return clusters.separation_matrix(load_embedding_clustering(spark, data_dir))


def sample_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampling fractions that yield about 200 points from each of clusters 0 to 7."""
    return sampling.sample_fractions(load_map_clustering(spark, data_dir, k=8), t=200)


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of about 200 points per cluster."""
    sample = sampling.stratified_sample(load_map_clustering(spark, data_dir), t=200)
    return sample.select("point_id", "features", "cluster_no")


def stratified_sample_fixed_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 200 points per cluster, weighted to represent the full dataset."""
    return sampling.fixed_size_sample(load_map_clustering(spark, data_dir), t=200)


def point_sample_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared distance from every point to each anchor in panel ``a``."""
    anchors = _load_panel_clustering(spark, data_dir, "a").points
    return distances.sample_distances(
        load_map_clustering(spark, data_dir), anchors
    ).select(
        "point_id",
        F.col("other_id").alias("anchor_id"),
        F.col("other_cluster_no").alias("anchor_cluster_no"),
        "sqdist",
    )


def sample_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances for about 50 sampled points per cluster, at any table size."""
    sampled = sampling.stratified_sample(load_map_clustering(spark, data_dir), t=50)
    points = checkpoint(
        sampled.select("point_id", "features", "cluster_no").hint("rebalance")
    )
    return distances.sample_distances(
        Clustering(points, MAP_WIDTH, MAP_CLUSTERS), points
    )


def cluster_distance_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the squared distances from every point to each cluster's anchors in panel ``b``."""
    points = load_map_clustering(spark, data_dir).points
    return distances.distance_sums(points, _load_panel_clustering(spark, data_dir, "b"))


def point_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-point cohesion, separation and silhouette from about 1000 points per cluster."""
    return _compute_sampled_silhouettes(spark, data_dir).select(
        "point_id", "cluster_no", "sampled", "a", "b", "s"
    )


def intra_cluster_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each point's mean squared distance to its own cluster (cohesion)."""
    return _compute_sampled_silhouettes(spark, data_dir).select("point_id", "a")


def nearest_cluster_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each point's mean squared distance to the nearest other cluster (separation)."""
    return _compute_sampled_silhouettes(spark, data_dir).select("point_id", "b")


def sample_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette of the sample only, using the full clustering's denominators."""
    means = silhouette.mean_silhouettes(
        _compute_sampled_silhouettes(spark, data_dir).filter("sampled")
    )
    return means.select("n_sampled", F.col("sample_silhouette").alias("silhouette"))


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette of the embedding classes from about 20 points per class.

    The result includes the IDs of the sampled points.
    """
    scored = silhouette.sampled_silhouettes(
        load_embedding_clustering(spark, data_dir), t=20
    )
    return silhouette.mean_silhouettes(scored).select(
        "n_points", "sample_ids", F.col("approx_silhouette").alias("silhouette")
    )


def given_sample_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clustering's silhouette against each anchor panel, and each panel's own score."""
    clustering = load_map_clustering(spark, data_dir)
    return silhouette.given_sample_silhouettes(
        clustering, load_anchors(spark, data_dir), t=3
    )


def full_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the unsampled silhouette of the embedding classes with the standard definition."""
    return silhouette.full_silhouette(load_embedding_clustering(spark, data_dir))


def silhouette_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's mean and minimum silhouette and its number of negative scores."""
    scored = silhouette.exact_silhouettes(load_map_clustering(spark, data_dir))
    return silhouette.silhouette_by_cluster(scored)


def misplaced_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points that fit another cluster better than their own, along with that cluster."""
    scored = silhouette.exact_silhouettes(load_map_clustering(spark, data_dir))
    return silhouette.filter_misassigned_points(scored)


def silhouette_sample_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sampled and unsampled silhouettes at three sample sizes, with three runs each."""
    clustering = load_map_clustering(spark, data_dir)
    return silhouette.sample_size_sweep(clustering, [100, 1000, 10000], n_runs=3)


def euclidean_silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's standard silhouette using Euclidean (not squared) distance."""
    return euclidean_silhouettes(load_map_clustering(spark, data_dir))


def _load_panel_clustering(spark: SparkSession, data_dir: str, name: str) -> Clustering:
    anchors = load_anchors(spark, data_dir).filter(F.col("panel") == name)
    return Clustering.of(anchors, MAP_WIDTH, MAP_CLUSTERS, strict=True)


def _compute_sampled_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    return silhouette.sampled_silhouettes(load_map_clustering(spark, data_dir), t=1000)
