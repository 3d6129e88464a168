"""Word counts over a stream of documents."""

from pyspark.sql import DataFrame, SparkSession

from tallymeans.operators.words import count_words_and_documents
from tallymeans.sources.batch_table import BatchTable, build_sum_aggregations
from tallymeans.streaming.job import StreamJob


class WordCounts(StreamJob):
    """Maintains ``word, n, n_docs`` over all documents, including late-arriving ones."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "word string, n bigint, n_docs bigint"
        self._counts = BatchTable(
            spark, f"{path}/counts", schema, build_sum_aggregations("n", "n_docs")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("line")

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.add(batch_id, count_words_and_documents(batch_df))

    def read(self) -> DataFrame:
        return self._counts.read()
