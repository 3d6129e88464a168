"""Clustered points and per-cluster statistics that need no pairwise comparisons."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymeans.arguments import require_non_negative, require_positive
from tallymeans.functions.numbers import double_array
from tallymeans.functions.vectors import (
    is_valid_vector,
    squared_distance,
    with_center_distances,
)
from tallymeans.operators.ranking import top_per_group
from tallymeans.sources.tables import small_table

# Maximum number of values (clusters times dimensions) collected from or broadcast to tasks.
MAX_SUMMARY_VALUES = 2**22


def require_small_summary(n_vectors: int, width: int) -> None:
    """Raise ``ValueError`` if ``n_vectors`` vectors of this width are too large to broadcast."""
    if n_vectors * width > MAX_SUMMARY_VALUES:
        raise ValueError(
            f"{n_vectors} vectors of width {width} exceed {MAX_SUMMARY_VALUES} values in all"
        )


def filter_valid_points(df: DataFrame, width: int, strict: bool = False) -> DataFrame:
    """Return the rows whose ``features`` has exactly ``width`` finite coordinates.

    With ``strict``, an invalid row fails the job.
    """
    require_positive(width=width)
    is_valid = is_valid_vector(F.col("features"), width)
    return df.filter(
        _assert_if_strict(is_valid, strict, f"does not have {width} finite coordinates")
    )


@dataclass(frozen=True)
class Clustering:
    """Points with a unique ``point_id``, valid ``features`` and a ``cluster_no`` in ``0..k-1``.

    Duplicate vectors count as separate points. Because labels are bounded by ``k``, so is every
    per-cluster table that the operators collect or broadcast.
    """

    points: DataFrame
    width: int
    k: int

    @classmethod
    def of(cls, df: DataFrame, width: int, k: int, strict: bool = False) -> Self:
        """Build a clustering from the valid rows. With ``strict``, an invalid row fails the job."""
        require_positive(width=width, k=k)
        require_small_summary(k, width)
        in_range = _assert_if_strict(
            _is_label_in_range(k), strict, f"has a label outside 0..{k - 1}"
        )
        return cls(filter_valid_points(df, width, strict).filter(in_range), width, k)

    def sizes(self) -> np.ndarray:
        """Return the number of points in each cluster."""
        sizes = np.zeros(self.k, dtype=np.int64)
        for cluster_no, size in self.points.groupBy("cluster_no").count().collect():
            sizes[cluster_no] = size
        return sizes

    def moments(self) -> "Moments":
        """Compute the moments of each cluster."""
        return self.subset_moments([F.lit(True)])[0]

    def subset_moments(self, subsets: Sequence[Column]) -> list["Moments"]:
        """Compute per-cluster moments for each subset predicate in a single scan."""
        require_small_summary(len(subsets) * self.k, self.width)
        memberships = F.posexplode(F.array(*subsets)).alias("subset_no", "is_member")
        coordinates = (
            self.points.select("cluster_no", "features", memberships)
            .filter("is_member")
            .select(
                "subset_no", "cluster_no", F.posexplode("features").alias("axis", "x")
            )
        )
        # Averaging identical values can add rounding error, which would make a zero distance nonzero.
        is_constant = F.min("x") == F.max("x")
        axis_stats = coordinates.groupBy("subset_no", "cluster_no", "axis").agg(
            F.count("*"),
            F.when(is_constant, F.min("x")).otherwise(F.avg("x")),
            F.when(is_constant, 0.0).otherwise(F.var_pop("x")),
        )
        counts = np.zeros((len(subsets), self.k), dtype=np.int64)
        means, variances = np.zeros((2, len(subsets), self.k, self.width))
        for subset_no, cluster_no, axis, count, mean, variance in axis_stats.collect():
            counts[subset_no, cluster_no] = count
            means[subset_no, cluster_no, axis] = mean
            variances[subset_no, cluster_no, axis] = variance
        return list(map(Moments, counts, means, counts * variances.sum(axis=2)))


@dataclass(frozen=True, eq=False)
class Moments:
    """Per-cluster point count, mean and scatter (sum of squared distances to the mean).

    These are sufficient statistics: the sum of squared distances from any ``p`` to a cluster's
    points is ``count * |p - mean|^2 + scatter``, so no pairwise comparison is needed.
    """

    counts: np.ndarray
    means: np.ndarray
    scatters: np.ndarray

    def divided_by(self, divisors: np.ndarray) -> "DistanceForm":
        """Return the sums of squared distances divided by ``divisors``, NaN for a zero divisor."""
        divisors = np.where(divisors > 0, divisors, np.nan)
        return DistanceForm(
            self.means, self.counts / divisors, self.scatters / divisors
        )


@dataclass(frozen=True, eq=False)
class DistanceForm:
    """A point's distance to each cluster, as ``scale * |p - center|^2 + offset``."""

    centers: np.ndarray
    scales: np.ndarray
    offsets: np.ndarray

    @classmethod
    def stacked(cls, forms: Sequence[Self]) -> Self:
        """Concatenate several forms along the cluster axis."""
        parts = [(form.centers, form.scales, form.offsets) for form in forms]
        return cls(*map(np.concatenate, zip(*parts)))

    def apply(self, points: DataFrame) -> DataFrame:
        """Add a ``distances`` array column with one entry per cluster."""
        return with_center_distances(points, self.centers, self.scales, self.offsets)


def lookup_by_cluster(values: np.ndarray) -> Column:
    """Return the element of ``values`` indexed by each row's ``cluster_no``."""
    return F.get(double_array(values), F.col("cluster_no"))


def count_by_label(
    df: DataFrame, width: int, k: int, strict: bool = False
) -> DataFrame:
    """Return ``cluster_no, n_rows, n_points, in_range`` per observed label, including null.

    This reports the labels and vectors that ``Clustering.of`` would drop. With ``strict``, they
    fail the job instead.
    """
    if strict:
        df = Clustering.of(df, width, k, strict=True).points
    counts = df.groupBy("cluster_no").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_valid_vector(F.col("features"), width)).alias("n_points"),
    )
    return counts.withColumn("in_range", _is_label_in_range(k).eqNullSafe(True))


def cluster_sizes(clustering: Clustering) -> DataFrame:
    """Return ``cluster_no, n_points`` for every label in ``0..k-1``, with 0 for empty clusters."""
    labels = clustering.points.sparkSession.range(clustering.k, numPartitions=1)
    return (
        clustering.points.select("cluster_no", F.lit(1).alias("n"))
        .union(labels.select(F.col("id").cast("int"), F.lit(0)))
        .groupBy("cluster_no")
        .agg(F.sum("n").alias("n_points"))
    )


def with_cluster_size(clustering: Clustering) -> DataFrame:
    """Add ``cluster_size``, broadcasting the k sizes to avoid shuffling the points."""
    sizes = cluster_sizes(clustering).withColumnRenamed("n_points", "cluster_size")
    return clustering.points.join(F.broadcast(sizes), "cluster_no")


def cluster_profiles(clustering: Clustering) -> DataFrame:
    """Return ``cluster_no, n_points, center, cost, max_sqdist`` for each non-empty cluster."""
    centers = _build_center_table(clustering, clustering.moments()).select(
        "cluster_no", "center"
    )
    distance_stats = (
        _with_center_distance(clustering, centers)
        .groupBy("cluster_no")
        .agg(
            F.count("*").alias("n_points"),
            F.sum("sqdist").alias("cost"),
            F.max("sqdist").alias("max_sqdist"),
        )
    )
    return distance_stats.join(F.broadcast(centers), "cluster_no").select(
        "cluster_no", "n_points", "center", "cost", "max_sqdist"
    )


def cluster_outliers(clustering: Clustering, limit: int) -> DataFrame:
    """Return ``cluster_no, rank_no, point_id, sqdist`` for the points farthest from each centre."""
    centers = _build_center_table(clustering, clustering.moments())
    distances = _with_center_distance(clustering, centers).select(
        "cluster_no", "point_id", "sqdist"
    )
    outliers = top_points_per_cluster(distances, "sqdist", limit)
    return outliers.select("cluster_no", "rank_no", "point_id", "sqdist")


def separation_matrix(clustering: Clustering) -> DataFrame:
    """Return ``mean_sqdist`` and ``center_sqdist`` for every ordered pair of non-empty clusters.

    The mean squared distance between two clusters' points is the squared distance between their
    centres plus both variances.
    """
    moments = clustering.moments()
    variances = moments.divided_by(moments.counts).offsets
    centers = _build_center_table(clustering, moments).withColumnRenamed(
        "center", "features"
    )
    pairs = with_center_distances(centers, moments.means).select(
        "cluster_no",
        F.posexplode("distances").alias("other_cluster_no", "center_sqdist"),
    )
    variance_sum = lookup_by_cluster(variances) + F.get(
        double_array(variances), F.col("other_cluster_no")
    )
    return pairs.filter(
        F.get(double_array(moments.counts), F.col("other_cluster_no")) > 0
    ).select(
        "cluster_no",
        "other_cluster_no",
        (F.col("center_sqdist") + variance_sum).alias("mean_sqdist"),
        "center_sqdist",
    )


def top_points_per_cluster(points: DataFrame, score_col: str, limit: int) -> DataFrame:
    """Return each cluster's top ``limit`` points by the non-negative ``score_col``.

    Adds ``rank_no`` and ``cluster_size``, breaking ties by ``point_id``. A log2 histogram first
    gives each cluster a threshold that retains its top ``limit`` points, so only points meeting
    it are sorted and shuffled. The labels must come from a ``Clustering``, which bounds the size
    of the broadcast threshold table.
    """
    require_non_negative(limit=limit)
    binned = points.withColumn(
        "_bin", F.floor(F.log2(F.greatest(score_col, F.lit(1e-300))))
    )
    bin_window = Window.partitionBy("cluster_no").orderBy(F.desc("_bin"))
    thresholds = (
        binned.groupBy("cluster_no", "_bin")
        .agg(F.count("*").alias("n"))
        .withColumn("n_above", F.sum("n").over(bin_window) - F.col("n"))
        .groupBy("cluster_no")
        .agg(
            F.min(F.when(F.col("n_above") < limit, F.col("_bin"))).alias("_cut"),
            F.sum("n").alias("cluster_size"),
        )
    )
    candidates = binned.join(F.broadcast(thresholds), "cluster_no").filter(
        F.col("_bin") >= F.col("_cut")
    )
    order = [F.desc(score_col), "point_id"]
    return top_per_group(candidates.drop("_bin", "_cut"), ["cluster_no"], order, limit)


def _is_label_in_range(k: int) -> Column:
    return F.col("cluster_no").between(0, k - 1)


def _assert_if_strict(condition: Column, strict: bool, reason: str) -> Column:
    if not strict:
        return condition
    message = F.concat_ws(
        " ", F.lit("point"), F.col("point_id").cast("string"), F.lit(reason)
    )
    return F.assert_true(condition, message).isNull()


def _build_center_table(clustering: Clustering, moments: Moments) -> DataFrame:
    rows = [
        (int(label), moments.means[label].tolist())
        for label in np.flatnonzero(moments.counts)
    ]
    return small_table(
        clustering.points.sparkSession, rows, "cluster_no int, center array<double>"
    )


def _with_center_distance(clustering: Clustering, centers: DataFrame) -> DataFrame:
    joined = clustering.points.join(F.broadcast(centers), "cluster_no")
    return joined.withColumn(
        "sqdist", squared_distance("features", "center", clustering.width)
    )
