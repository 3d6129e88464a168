"""DataFrame caching and checkpointing, both of which tolerate executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tallymeans.sources.folders import get_shared_root

_CACHE_BATCH_ROWS = "spark.sql.inMemoryColumnarStorage.batchSize"

# A task holds 100 cached batches in memory at once when spilling a cache or reading it back.
_CACHE_BATCH_BYTES = 2**17


def persist(rows: DataFrame, row_bytes: int) -> None:
    """Cache rows of about ``row_bytes`` bytes each in batches small enough to spill safely.

    Spark reads the batch size from the session config when ``persist()`` is called, so the
    setting is overridden only for that call.
    """
    conf = rows.sparkSession.conf
    original_batch_size = conf.get(_CACHE_BATCH_ROWS)
    conf.set(_CACHE_BATCH_ROWS, max(_CACHE_BATCH_BYTES // row_bytes, 1))
    try:
        rows.persist()
    finally:
        conf.set(_CACHE_BATCH_ROWS, original_batch_size)


@contextmanager
def cached(rows: DataFrame, row_bytes: int = 64) -> Iterator[DataFrame]:
    """Cache a DataFrame in memory or on disk for the duration of a ``with`` block.

    Lineage is preserved, so partitions on a lost executor are recomputed.
    """
    persist(rows, row_bytes)
    try:
        yield rows
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()
