"""Loaders that return the standard tables in the format the operators expect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymeans.operators.clusters import Clustering, filter_valid_points
from tallymeans.operators.kmeans import KMeansModel
from tallymeans.operators.ratings import filter_complete_reviews
from tallymeans.sources.tables import read_table

# Dimensions and label counts for the map points, device vectors and embeddings.
MAP_WIDTH, MAP_CLUSTERS = 2, 6
VECTOR_WIDTH = 8
EMBEDDING_WIDTH, EMBEDDING_CLASSES = 64, 10


def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus of single-line documents."""
    return read_table(spark, data_dir, "corpus_lines")


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived reviews with a non-null product, user and rating."""
    return filter_complete_reviews(read_table(spark, data_dir, "product_reviews"))


def load_map_clustering(
    spark: SparkSession, data_dir: str, k: int = MAP_CLUSTERS
) -> Clustering:
    """Load the labeled map points as a ``Clustering``."""
    return Clustering.of(read_table(spark, data_dir, "clustered_points"), MAP_WIDTH, k)


def load_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually defined anchor points, which form one sample per ``panel``."""
    return read_table(spark, data_dir, "anchor_points").withColumnRenamed(
        "anchor_id", "point_id"
    )


def vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid device vectors."""
    return filter_valid_points(
        read_table(spark, data_dir, "vector_points"), VECTOR_WIDTH
    )


def start_centers(spark: SparkSession, data_dir: str) -> dict[int, KMeansModel]:
    """Load the initial centers for the device vectors as models keyed by k."""
    centers = read_table(spark, data_dir, "start_centers")
    return KMeansModel.sets_from_table(centers, "n_clusters", VECTOR_WIDTH)


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid embeddings as double arrays with a nullable ``label`` column."""
    points = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("point_id"),
        F.col("embedding").cast("array<double>").alias("features"),
        "label",
    )
    return filter_valid_points(points, EMBEDDING_WIDTH)


def load_embedding_clustering(spark: SparkSession, data_dir: str) -> Clustering:
    """Load the embeddings as a ``Clustering``, using their labels as cluster assignments."""
    labeled = embeddings(spark, data_dir).withColumnRenamed("label", "cluster_no")
    return Clustering.of(labeled, EMBEDDING_WIDTH, EMBEDDING_CLASSES)
