"""Schemas and I/O for the named queries' Parquet tables, and helpers for small parameter tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymeans.sources.folders import HadoopDirectory

# Explicit schemas avoid a schema inference job on every read. Timestamps are timezone-naive UTC.
_RAW_LINES_SCHEMA = "line_id bigint, file_name string, line string"
SCHEMAS = {
    "corpus_lines": (
        "doc_id bigint, feed string, line string, written_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "documents": "doc_id bigint, text string, lang string",
    "review_lines": _RAW_LINES_SCHEMA,
    "product_reviews": (
        "product_id string, user_id string, rating double, "
        "reviewed_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "clustered_lines": _RAW_LINES_SCHEMA,
    "clustered_points": (
        "point_id bigint, features array<double>, cluster_no int, loaded_at timestamp_ntz"
    ),
    "vector_lines": _RAW_LINES_SCHEMA,
    "vector_points": "point_id bigint, features array<double>, loaded_at timestamp_ntz",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "start_centers": "center_id bigint, n_clusters int, cluster_no int, center array<double>",
    "anchor_points": "anchor_id bigint, panel string, features array<double>, cluster_no int",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a Parquet table, replacing any previous run's output, and read it back."""
    writer = rows.write.mode("append")
    HadoopDirectory(rows.sparkSession, path).publish(
        lambda target: writer.parquet(target, partitionBy=partition_by)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as one row per centroid, whose size the optimizer knows."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a parameter table, failing without a full collect if it exceeds ``max_rows``."""
    collected_rows = rows.take(max_rows + 1)
    if len(collected_rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}, found more")
    return collected_rows
