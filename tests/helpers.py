"""Result assertions and brute-force reference implementations for clustering."""

import math

import duckdb
import numpy as np

from tallymeans.sources.tables import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per table."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def collect_sorted_rows(df) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match as multisets, with a float tolerance and NaN equal to NaN."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    result = connect_duckdb(data_dir).execute(sql)
    assert df.columns == [column[0] for column in result.description]
    assert_same_rows(df.collect(), result.fetchall())


def collect_column_arrays(df, *columns: str) -> list[np.ndarray]:
    """Collect the given columns as NumPy arrays, ordered by ``point_id``."""
    rows = df.orderBy("point_id").select(*columns).collect()
    return [np.array([row[column] for row in rows]) for column in columns]


def get_physical_plan(df) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def pairwise_sqdists(left, right) -> np.ndarray:
    """Return the squared distance from every row of ``left`` to every row of ``right``."""
    right = np.asarray(right, dtype=float)
    return np.array([((right - point) ** 2).sum(axis=1) for point in left])


def brute_force_silhouettes(points, labels, k, t=math.inf, sample_mask=None):
    """Compute silhouette ``a``, ``b`` and ``s`` per point from distances to all sampled points."""
    points = np.asarray(points, dtype=float)
    labels = np.asarray(labels)
    sample_mask = (
        np.ones(len(labels), dtype=bool)
        if sample_mask is None
        else np.asarray(sample_mask)
    )
    sqdist_sums = (
        pairwise_sqdists(points, points[sample_mask]) @ np.eye(k)[labels[sample_mask]]
    )
    with np.errstate(invalid="ignore"):
        mean_sqdists = sqdist_sums / np.minimum(t, np.bincount(labels, minlength=k))
        is_own_cluster = np.eye(k, dtype=bool)[labels]
        a = mean_sqdists[is_own_cluster]
        b = np.where(is_own_cluster, np.inf, mean_sqdists).min(axis=1)
        return a, b, (b - a) / np.maximum(a, b)


def brute_force_nearest_centers(points, centers) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it."""
    distances = pairwise_sqdists(centers, points)
    return distances.argmin(axis=0), distances.min(axis=0)


def brute_force_lloyd(points, centers, iterations: int) -> np.ndarray:
    """Run Lloyd's algorithm for the given number of iterations and return the centres."""
    points = np.asarray(points, dtype=float)
    centers = np.array(centers, dtype=float)
    for _ in range(iterations):
        labels, _ = brute_force_nearest_centers(points, centers)
        for label in set(labels):
            centers[label] = points[labels == label].mean(axis=0)
    return centers


def estimate_optimal_cost(points, k: int) -> float:
    """Approximate the optimal cost as the minimum over ten k-means++ runs."""
    points = np.asarray(points, dtype=float)
    rng = np.random.default_rng(0)
    costs = []
    for _ in range(10):
        centers = [rng.choice(points)]
        while (
            len(centers) < k
            and (sqdists := brute_force_nearest_centers(points, centers)[1]).any()
        ):
            centers.append(rng.choice(points, p=sqdists / sqdists.sum()))
        costs.append(
            brute_force_nearest_centers(points, brute_force_lloyd(points, centers, 25))[
                1
            ].sum()
        )
    return min(costs)


def _sort_key(row: tuple):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-11)
    return type(left) is type(right) and left == right
