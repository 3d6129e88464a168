"""Readers for the document tables, and column helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymeans.sources.folders import HadoopDirectory

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Spark's minimum input split size. A table with fewer bytes per core would leave cores idle.
_MIN_SPLIT_BYTES = 2**22


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full ``documents`` table, repartitioning small inputs to use all cores."""
    table_dir = HadoopDirectory(spark, data_dir) / "documents.parquet"
    docs = spark.read.parquet(table_dir.path)
    n_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(n_cores)
        if table_dir.n_bytes() < n_cores * _MIN_SPLIT_BYTES
        else docs
    )


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased to ``label``, from the ``labels`` table."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", F.col(label_col).alias("label"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key(*extra_cols: Column | str) -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of the text and ``extra_cols``."""
    content_hash = F.xxhash64(text_or_empty(), *extra_cols)
    return F.struct(F.col("doc_id").alias("doc_id"), content_hash.alias("content"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
