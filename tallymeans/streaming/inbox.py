"""A streaming source that reads Parquet files from a landing directory."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymeans.arguments import require_positive
from tallymeans.functions.times import unix_seconds
from tallymeans.sources.folders import HadoopDirectory

# Spark skips files this much older than the newest one (default: a week). Set the limit high
# enough that no file is skipped.
_MAX_FILE_AGE = f"{1000 * 365}d"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``path`` recursively, using an explicit schema.

    Every file is read once regardless of its modification time, so the stream tracks all file
    names. ``max_files`` splits a backlog into micro-batches of that many files, oldest first.
    """
    reader = spark.readStream.schema(schema)
    reader = reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def replay_as_stream(
    df: DataFrame, batch_key: Column, path: str
) -> Iterator[DataFrame]:
    """Backfill a stream from a table, with one batch per value of ``batch_key``.

    The table is staged under ``path`` in one pass. Batches are then moved to the inbox one at a
    time, in lexicographic key order. The stream is yielded after each move so that a job can
    process the batch before the next one arrives. Calling this again with the same path resumes
    from the batch that was in progress.
    """
    root = HadoopDirectory(df.sparkSession, path)
    if "finished-copy" not in root.notes():
        copy_dir = root.new_child("copy")
        df.withColumn("delivery", batch_key).write.partitionBy("delivery").parquet(
            copy_dir.path
        )
        root.write_note("finished-copy", copy_dir.name)
    staging_dir = root / root.read_note("finished-copy")
    inbox_dir = (root / "inbox").create()

    stream = read_file_stream(df.sparkSession, inbox_dir.path, df.schema)
    if inbox_dir.names():
        yield stream
    for name in staging_dir.names():
        if name.startswith("delivery="):
            (staging_dir / name).move_to(inbox_dir / name.replace("=", "-"))
            yield stream


def assign_time_buckets(df: DataFrame, timestamp_col: str, n_slices: int) -> Column:
    """Build a batch key for ``replay_as_stream`` that splits the table's time range evenly."""
    require_positive(n_slices=n_slices)
    seconds = unix_seconds(timestamp_col)
    min_seconds, max_seconds = df.agg(F.min(seconds), F.max(seconds)).first()
    span = 1 if min_seconds is None else max_seconds - min_seconds + 1
    return F.format_string(
        "%06d", F.floor((seconds - (min_seconds or 0)) * n_slices / span)
    )
