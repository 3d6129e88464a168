"""The k-means model: cluster centres and point assignment."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallymeans.functions.vectors import with_center_distances
from tallymeans.operators.clusters import MAX_SUMMARY_VALUES, require_small_summary
from tallymeans.sources.tables import collect_bounded, small_table, write_table

CENTERS_SCHEMA = "cluster_no int, center array<double>"


@dataclass(frozen=True, eq=False)
class KMeansModel:
    """A ``(k, width)`` matrix of centres, with rows indexed by ``cluster_no``."""

    centers: np.ndarray

    def __post_init__(self):
        require_small_summary(*self.centers.shape)

    @property
    def k(self) -> int:
        return self.centers.shape[0]

    @property
    def width(self) -> int:
        return self.centers.shape[1]

    @classmethod
    def from_rows(cls, rows: list[Row], width: int) -> Self:
        """Build a model from ``cluster_no, center`` rows numbered consecutively from 0."""
        rows = sorted(rows, key=lambda row: row.cluster_no)
        if [row.cluster_no for row in rows] != list(range(len(rows))):
            raise ValueError("centres must be numbered from 0, without gaps or repeats")
        if any(row.center is None or len(row.center) != width for row in rows):
            raise ValueError(f"every centre must have {width} coordinates")
        centers = np.array([row.center for row in rows], dtype=float).reshape(-1, width)
        if not np.isfinite(centers).all():
            raise ValueError("every coordinate of a centre must be finite")
        return cls(centers)

    @classmethod
    def from_table(cls, centers: DataFrame, width: int) -> Self:
        """Build a model from a DataFrame of ``cluster_no, center``."""
        return cls.from_rows(_collect_centers(centers, width), width)

    @classmethod
    def sets_from_table(
        cls, centers: DataFrame, group_col: str, width: int
    ) -> dict[object, Self]:
        """Build one model per value of ``group_col``, in ascending key order."""
        groups = {}
        for row in _collect_centers(centers, width):
            groups.setdefault(row[group_col], []).append(row)
        return {key: cls.from_rows(groups[key], width) for key in sorted(groups)}

    @classmethod
    def load(cls, spark: SparkSession, path: str, width: int) -> Self:
        """Load a model written by ``save``."""
        return cls.from_table(spark.read.schema(CENTERS_SCHEMA).parquet(path), width)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the centres as a DataFrame of ``cluster_no, center``."""
        return small_table(spark, enumerate(self.centers.tolist()), CENTERS_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the centres losslessly to Parquet, overwriting any existing model."""
        write_table(self.to_table(spark).coalesce(1), path)

    def shift_from(self, previous: Self) -> float:
        """Return the maximum Euclidean distance between a centre and its previous position."""
        return float(
            np.linalg.norm(self.centers - previous.centers, axis=1).max(initial=0.0)
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the nearest centre's ``cluster_no`` and ``sqdist``, breaking ties by lowest index."""
        with_distances = with_center_distances(points, self.centers)
        min_sqdist = F.array_min("distances")
        nearest = (F.array_position("distances", min_sqdist) - 1).cast("int")
        return with_distances.withColumns(
            {"cluster_no": nearest, "sqdist": min_sqdist}
        ).drop("distances")

    def describe(self, points: DataFrame, **conditions: Column) -> DataFrame:
        """Return ``cluster_no, center, n_points, cost`` per cluster, including empty clusters.

        Each named condition adds a column counting the cluster's points that satisfy it.
        """
        totals = (
            self.assign(points)
            .groupBy("cluster_no")
            .agg(
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in conditions.items()
                ),
                F.count("*").alias("n_points"),
                F.sum("sqdist").alias("cost"),
            )
        )
        centers = self.to_table(points.sparkSession)
        return centers.join(F.broadcast(totals), "cluster_no", "left").fillna(0)


def _collect_centers(centers: DataFrame, width: int) -> list[Row]:
    return collect_bounded(centers, MAX_SUMMARY_VALUES // width, "centres")
