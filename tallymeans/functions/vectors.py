"""Checks and distances for vectors held as ``array<double>``."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymeans.functions import blocks
from tallymeans.functions.numbers import sql_double

# Inlined arithmetic runs in whole-stage codegen. Beyond about this many terms the generated
# method is too large for the JVM to compile, and NumPy on Arrow batches is many times faster.
# Each square, coordinate read and distance scaling counts as one term.
MAX_INLINE_TERMS = 100


def all_finite(vector: Column) -> Column:
    """Check that a vector is non-empty with no null, NaN or infinite values. Never returns null."""
    # array_contains returns null if an element is null, and NaN sorts above all other doubles.
    finite = ~F.array_contains(vector, -math.inf) & (F.array_max(vector) < math.inf)
    return finite.eqNullSafe(True)


def is_valid_vector(vector: Column, width: int) -> Column:
    """Check that a vector has exactly ``width`` coordinates, all finite. Never returns null."""
    return (F.size(vector) == width) & all_finite(vector)


def squared_distance(left: str, right: str, width: int) -> Column:
    """Return the squared Euclidean distance between two columns of valid vectors."""
    if width > MAX_INLINE_TERMS // 8:
        squares = F.zip_with(left, right, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x)
    diffs = [f"(get(`{left}`, {i}) - get(`{right}`, {i}))" for i in range(width)]
    return F.expr(_sum_of_squares_sql(diffs))


def with_center_distances(
    points: DataFrame,
    centers: np.ndarray,
    scales: np.ndarray | None = None,
    offsets: np.ndarray | None = None,
) -> DataFrame:
    """Add a ``distances`` array with ``scale * squared distance + offset`` for each centre.

    ``features`` must contain valid vectors. The centres are embedded in the tasks as constants,
    which avoids joining or shuffling the points.
    """
    n_centers, width = centers.shape
    scales = np.ones(n_centers) if scales is None else scales
    offsets = np.zeros(n_centers) if offsets is None else offsets

    if (n_centers + 1) * (width + 1) <= MAX_INLINE_TERMS:
        coordinates = [
            f"coalesce(get(features, {i}), 0D) AS _x{i}" for i in range(width)
        ]
        distances = _inline_distances(centers, scales, offsets)
    else:
        coordinates = []
        distances = _batched_distances(centers, scales, offsets)
    # Exploding a single-element array blocks predicate pushdown, which would otherwise copy the
    # distance expressions into every downstream filter.
    return points.selectExpr("*", *coordinates).select(
        *points.columns, F.explode(F.array(distances)).alias("distances")
    )


def _inline_distances(
    centers: np.ndarray, scales: np.ndarray, offsets: np.ndarray
) -> Column:
    terms = []
    for center, scale, offset in zip(centers, scales, offsets):
        term = _sum_of_squares_sql(
            [f"(_x{i} - {sql_double(x)})" for i, x in enumerate(center)]
        )
        if (scale, offset) != (1, 0):
            term = f"{sql_double(scale)} * ({term}) + {sql_double(offset)}"
        terms.append(term)
    return F.expr(f"array({', '.join(terms)})").cast("array<double>")


def _batched_distances(
    centers: np.ndarray, scales: np.ndarray, offsets: np.ndarray
) -> Column:
    @F.arrow_udf("array<double>")
    def center_distances(features: pa.Array) -> pa.Array:
        sqdists = blocks.squared_distances(
            blocks.to_block(features, centers.shape[1]), centers
        )
        return blocks.to_vectors(scales[:, None] * sqdists + offsets[:, None])

    return center_distances("features")


def _sum_of_squares_sql(diffs: list[str]) -> str:
    return " + ".join(f"{diff} * {diff}" for diff in diffs)
