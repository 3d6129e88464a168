"""Queries that ingest, validate and rewrite raw files, plus the four end-to-end jobs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymeans.functions.draws import DEFAULT_SEED, random_bucket
from tallymeans.plans import jobs
from tallymeans.queries.inputs import MAP_CLUSTERS, MAP_WIDTH, VECTOR_WIDTH
from tallymeans.sources import records
from tallymeans.sources.folders import new_work_path
from tallymeans.sources.ingest import audit_files, store_records
from tallymeans.sources.shards import write_shards
from tallymeans.sources.tables import read_table
from tallymeans.sources.text import read_lines, write_lines

_PARSERS_BY_TABLE = {
    "review_lines": records.parse_reviews,
    "clustered_lines": partial(
        records.parse_labeled_points, width=MAP_WIDTH, k=MAP_CLUSTERS
    ),
    "vector_lines": partial(records.parse_points, width=VECTOR_WIDTH),
}


def scan_text_lines(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the documents to plain and gzip-compressed text files and read back their lines."""
    documents = read_table(spark, data_dir, "documents")
    texts = documents.filter(F.col("text").isNotNull()).withColumnRenamed(
        "text", "line"
    )
    path = path or new_work_path(spark, "texts")
    # Write about one in eight documents to gzip files and the rest to uncompressed files.
    should_compress = random_bucket(8, DEFAULT_SEED, "doc_id") == 0
    write_lines(texts.filter(~should_compress), f"{path}/plain")
    write_lines(texts.filter(should_compress), f"{path}/compressed", compression="gzip")
    return read_lines(spark, path).select("line")


def scan_reviews(
    spark: SparkSession, data_dir: str, path: str | None = None, strict: bool = False
) -> DataFrame:
    """Ingest reviews, quarantine invalid lines and return each line's status."""
    ingested = _ingest_table(spark, data_dir, "review_lines", path, strict)
    return ingested.select("line_id", "status", "product_id", "user_id", "rating")


def scan_labeled_points(
    spark: SparkSession, data_dir: str, path: str | None = None, strict: bool = False
) -> DataFrame:
    """Ingest labeled map points, quarantine invalid lines and return each line's status."""
    ingested = _ingest_table(spark, data_dir, "clustered_lines", path, strict)
    return ingested.select("point_id", "status", "features", "cluster_no")


def scan_points(
    spark: SparkSession, data_dir: str, path: str | None = None, strict: bool = False
) -> DataFrame:
    """Ingest tagged vectors, quarantine invalid lines and return each line's status."""
    ingested = _ingest_table(spark, data_dir, "vector_lines", path, strict)
    return ingested.select("point_id", "status", "features")


def input_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that would fail strict mode in each raw file and identify the first one."""
    audits = [
        audit_files(read_table(spark, data_dir, table), parser).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, parser in _PARSERS_BY_TABLE.items()
    ]
    return reduce(DataFrame.unionByName, audits)


def rebalance_reviews(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Rewrite the review archive as 8 shards of roughly equal size."""
    path = path or new_work_path(spark, "review-shards")
    archive = read_table(spark, data_dir, "product_reviews")
    shards = write_shards(archive, 8, path)
    return shards.select("product_id", "user_id", "rating", "shard_no")


def word_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word statistics job on the corpus."""
    paths = _prepare_job_paths(spark, data_dir, "corpus_lines")
    return jobs.word_statistics(spark, n_partitions=8, **paths).result


def rating_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rating ranking job on the new review files."""
    paths = _prepare_job_paths(spark, data_dir, "review_lines")
    return jobs.rating_ranking(spark, n_partitions=8, n_products=10, **paths).result


def clustering_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clustering evaluation job on the labeled map point files."""
    paths = _prepare_job_paths(spark, data_dir, "clustered_lines")
    output = jobs.clustering_evaluation(
        spark, k=MAP_CLUSTERS, t=1000, width=MAP_WIDTH, **paths
    )
    return output.result


def kmeans_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the k-means sweep job on the vector files for k from 6 to 9."""
    return jobs.kmeans_sweep(
        spark,
        first_k=6,
        n_ks=4,
        max_iterations=20,
        sample_size=6000,
        n_partitions=8,
        width=VECTOR_WIDTH,
        **_prepare_job_paths(spark, data_dir, "vector_lines"),
    ).result


def _ingest_table(
    spark: SparkSession, data_dir: str, table: str, path: str | None, strict: bool
) -> DataFrame:
    parsed = _PARSERS_BY_TABLE[table](read_table(spark, data_dir, table))
    return store_records(parsed, path or new_work_path(spark, table), strict).rows


def _prepare_job_paths(
    spark: SparkSession, data_dir: str, table: str
) -> dict[str, str]:
    """Stage a table's raw lines unchanged as text files and return the input and output paths."""
    path = new_work_path(spark, "job")
    write_lines(read_table(spark, data_dir, table), f"{path}/input")
    return {"input_path": f"{path}/input", "output_path": f"{path}/output"}
