"""Base class for streaming jobs with a dedicated directory and exactly-once processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``path``.

    A job restarted with the same path resumes from its checkpoint. Spark replays the unfinished
    micro-batch with the same batch ID, and each ``BatchTable`` skips batches it has already
    committed. State is stored in those tables, so it does not have to fit in executor memory,
    and other jobs can read it at any time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply row-level transformations in the streaming plan, so unused columns are pruned."""
        return stream

    @abstractmethod
    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one prepared micro-batch and store the result. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self.prepare(stream).writeStream.foreachBatch(self.take)
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        return writer.option("checkpointLocation", f"{self.path}/checkpoint").start()

    def drain(self, stream: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()
