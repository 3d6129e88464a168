"""Streaming jobs for cluster assignment, online k-means and stratified sampling."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymeans.arguments import require_positive
from tallymeans.functions.draws import DEFAULT_SEED
from tallymeans.functions.times import day_of
from tallymeans.operators import sampling
from tallymeans.operators.clusters import (
    Clustering,
    top_points_per_cluster,
    filter_valid_points,
)
from tallymeans.operators.kmeans import KMeansModel, PointSet
from tallymeans.operators.ranking import top_per_group
from tallymeans.sources.batch_table import BatchTable, build_sum_aggregations
from tallymeans.sources.reuse import cached
from tallymeans.sources.tables import collect_bounded, small_table
from tallymeans.streaming.job import StreamJob


class DriftMonitor(StreamJob):
    """Assigns points with a fixed model and tracks ``n_points, mean_sqdist`` per day and cluster.

    A rising ``mean_sqdist`` shows that the data is drifting away from the model.
    """

    def __init__(self, spark: SparkSession, path: str, model: KMeansModel):
        super().__init__(spark, path)
        self._model = model
        self._points = BatchTable(
            spark,
            f"{path}/points",
            "point_id bigint, features array<double>, loaded_at timestamp_ntz, "
            "cluster_no int, sqdist double",
        )
        self._days = BatchTable(
            spark,
            f"{path}/days",
            "loaded_on date, cluster_no int, n_points bigint, cost double",
            build_sum_aggregations("n_points", "cost"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self._model.assign(filter_valid_points(stream_df, self._model.width))

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_totals_df = batch_df.groupBy(
            day_of("loaded_at").alias("loaded_on"), "cluster_no"
        ).agg(F.count("*").alias("n_points"), F.sum("sqdist").alias("cost"))
        with cached(batch_df):
            self._points.add(batch_id, batch_df)
            self._days.add(batch_id, daily_totals_df)

    def read(self) -> DataFrame:
        mean_sqdist = F.col("cost") / F.col("n_points")
        return self._days.read().withColumn("mean_sqdist", mean_sqdist).drop("cost")

    def labeled_points(self) -> DataFrame:
        """Return one row per valid point processed so far, with its cluster assignment."""
        return self._points.read()


class OnlineKMeans(StreamJob):
    """Updates ``cluster_no, center, n_points`` incrementally on each batch, without refitting.

    Each point is assigned to the nearest centre as of the start of its batch and never reassigned.
    Each centre is the running mean of its assigned points; an empty cluster keeps its initial centre.
    """

    _SCHEMA = "cluster_no int, center array<double>, n_points bigint"

    def __init__(self, spark: SparkSession, path: str, start: KMeansModel):
        super().__init__(spark, path)
        self._start = start
        self._centers = BatchTable(spark, f"{path}/centers", self._SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_points(stream_df, self._start.width).select(
            "point_id", "features"
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        center_rows = sorted(collect_bounded(self.read(), self._start.k, "centres"))
        model = KMeansModel.from_rows(center_rows, self._start.width)
        previous_counts = np.array([row.n_points for row in center_rows])
        [batch_totals] = PointSet(batch_df, model.width).totals([model])

        counts = previous_counts + batch_totals.counts.astype(np.int64)
        batch_weights = batch_totals.counts / np.maximum(counts, 1)
        centers = (1 - batch_weights)[:, None] * model.centers + batch_weights[
            :, None
        ] * batch_totals.means()
        self._centers.replace(batch_id, self._table(centers, counts).coalesce(1))

    def read(self) -> DataFrame:
        if self._centers.n_batches():
            return self._centers.read()
        return self._table(self._start.centers, np.zeros(self._start.k, dtype=np.int64))

    def _table(self, centers: np.ndarray, counts: np.ndarray) -> DataFrame:
        rows = zip(range(len(centers)), centers.tolist(), counts.tolist())
        return small_table(self.spark, rows, self._SCHEMA)


class StratifiedReservoir(StreamJob):
    """Maintains a uniform reservoir sample of up to ``t`` points per cluster.

    Output columns: ``cluster_no, draw_no, point_id, features, n_seen``. The points with the highest
    random priority are retained, so inclusion probability is independent of arrival order and the
    result equals the ``fixed_size_sample`` of all points processed so far.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        width: int,
        k: int,
        t: int,
        seed: int = DEFAULT_SEED,
    ):
        super().__init__(spark, path)
        require_positive(t=t)
        self._width = width
        self._k = k
        self._t = t
        self._seed = seed
        self._sample = BatchTable(
            spark,
            f"{path}/sample",
            "cluster_no int, rank_no int, point_id bigint, features array<double>, "
            "priority double, n_seen bigint",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        points_df = Clustering.of(stream_df, self._width, self._k).points
        prioritized_df = sampling.with_priority(points_df, self._seed)
        return prioritized_df.select("cluster_no", "point_id", "features", "priority")

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_sample_df = top_points_per_cluster(batch_df, "priority", self._t)
        batch_sample_df = batch_sample_df.withColumnRenamed("cluster_size", "n_seen")
        candidates_df = self._sample.read().unionByName(batch_sample_df)
        # Both sides of the union repeat their cluster count on every row, so sum only rank 1 rows.
        n_seen = F.sum(F.when(F.col("rank_no") == 1, F.col("n_seen")))
        counted_df = candidates_df.withColumn(
            "n_seen", n_seen.over(Window.partitionBy("cluster_no"))
        )
        reservoir_df = top_per_group(
            counted_df, ["cluster_no"], [F.desc("priority"), "point_id"], self._t
        )
        self._sample.replace(batch_id, reservoir_df)

    def read(self) -> DataFrame:
        return sampling.with_draw_numbers(self._sample.read()).select(
            "cluster_no", "draw_no", "point_id", "features", "n_seen"
        )
