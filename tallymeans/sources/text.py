"""I/O for text files with one record per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymeans.functions.rows import row_index_in_partition
from tallymeans.sources.folders import HadoopDirectory

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob of plain or compressed text as ``line_id, file_name, line``.

    LF, CRLF and CR are all line terminators, and blank lines are kept. Invalid UTF-8 bytes become
    U+FFFD. ``line_id`` is unique and increases within a file split. It is assigned at scan time,
    so it is stable across task retries but changes if the files are split differently.
    """
    raw_df = spark.read.option("recursiveFileLookup", True).text(path)
    return raw_df.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.make_valid_utf8("value").alias("line"),
    )


def write_lines(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write the ``line`` column to a directory of UTF-8 text files, with no header or quoting.

    Any previous run's output is replaced.
    """
    line = F.col("line")
    # Readers strip a byte order mark (BOM) at the start of a file, so prepend a second BOM
    # when the first line itself starts with one.
    needs_extra_bom = (row_index_in_partition() == 0) & line.startswith(
        _BYTE_ORDER_MARK
    )
    escaped_line = F.when(
        needs_extra_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line)
    ).otherwise(line)
    writer = df.select(escaped_line.alias("line")).write.mode("append")
    HadoopDirectory(df.sparkSession, path).publish(
        writer.option("compression", compression).text
    )
