"""NumPy operations on a single Arrow batch of vectors, for use inside Spark tasks.

A block is a ``(width, n)`` matrix with one point per column, so that every operation works on long
contiguous rows.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Points are processed in chunks whose matrices hold about this many values, to fit in CPU cache.
MAX_VALUES_PER_CHUNK = 2**16

# Target size of a packed row. Larger rows would reduce the row count, but Spark sends rows to
# Python in batches of 10,000, and each batch must fit in memory many times over.
PACKED_ROW_BYTES = 256


def to_block(features: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length vectors to a block."""
    return np.ascontiguousarray(features.flatten().to_numpy().reshape(-1, width).T)


def to_vectors(block: np.ndarray) -> pa.Array:
    """Convert the columns of a block to an Arrow array of vectors."""
    width, n = block.shape
    return pa.ListArray.from_arrays(
        np.arange(n + 1, dtype=np.int32) * width, block.T.ravel()
    )


def pack_points(
    features: pa.Array, weights: pa.Array, keys: pa.Array, width: int
) -> pa.Array:
    """Pack points into binary values that each hold a few fixed-size records."""
    records = np.empty(len(features), _record_dtype(width))
    records["features"] = features.flatten().to_numpy().reshape(-1, width)
    records["weight"], records["key"] = weights.to_numpy(), keys.to_numpy()
    data = records.tobytes()
    row_bytes = max(PACKED_ROW_BYTES // records.itemsize, 1) * records.itemsize
    return pa.array(
        [data[i : i + row_bytes] for i in range(0, len(data), row_bytes)], pa.binary()
    )


def unpack(
    packed: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(block, weights, keys)`` chunks from an array of packed points."""
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [packed.offset, packed.offset + len(packed)]
    ]
    records = np.frombuffer(data[start:end], _record_dtype(width))
    for chunk in (
        records[chunk_slice] for chunk_slice in chunk_slices(len(records), width + 2)
    ):
        yield chunk["features"].T.copy(), chunk["weight"].copy(), chunk["key"].copy()


def _record_dtype(width: int) -> np.dtype:
    return np.dtype(
        [("features", float, (width,)), ("weight", float), ("key", np.int64)]
    )


def chunk_slices(n_points: int, values_per_point: int) -> list[slice]:
    """Return consecutive slices that split the points into cache-sized chunks."""
    chunk_size = max(MAX_VALUES_PER_CHUNK // values_per_point, 8)
    return [
        slice(start, start + chunk_size) for start in range(0, n_points, chunk_size)
    ]


def uniform_from_hash(keys: np.ndarray, *seeds: int) -> np.ndarray:
    """Map 64-bit hash keys to deterministic uniform values in ``[0, 1)`` by multiply-shift hashing."""
    mask, multiplier = np.random.SeedSequence(seeds).generate_state(2, np.uint64)
    return (((keys.view(np.uint64) ^ mask) * (multiplier | 1)) >> 11) * 2.0**-53


def squared_distances(block: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the ``(k, n)`` matrix of squared distances from centres to points.

    Distances are computed from coordinate differences, because the dot-product expansion suffers
    from catastrophic cancellation on data far from the origin.
    """
    result = np.empty((len(centers), block.shape[1]))
    diffs = np.empty(block.shape)
    for row, center in zip(result, centers):
        np.subtract(block, center[:, None], out=diffs)
        np.einsum("ij,ij->j", diffs, diffs, out=row)
    return result


def nearest_center_labels(block: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index.

    Centres are scored with one matrix product. If a second centre is within rounding error of the
    best, the point falls back to exact distances, so the labels agree with ``squared_distances``.
    """
    k, width = centers.shape
    origin = centers.mean(axis=0)
    shifted_centers = centers - origin
    biases = (shifted_centers * (centers + origin)).sum(axis=1, keepdims=True) / 2
    max_abs = max(np.abs(centers).max(), block.max(initial=0), -block.min(initial=0))
    tolerance = 64 * np.finfo(float).eps * (width * max_abs) ** 2
    count_and_index = np.array([np.ones(k), np.arange(k)])

    labels = np.empty(block.shape[1], dtype=np.intp)
    for chunk_slice in chunk_slices(len(labels), k):
        scores = shifted_centers @ block[:, chunk_slice]
        scores -= biases
        np.greater_equal(scores, scores.max(axis=0) - tolerance, out=scores)
        n_candidates, labels[chunk_slice] = count_and_index @ scores
        if (ambiguous := chunk_slice.start + np.flatnonzero(n_candidates != 1)).size:
            labels[ambiguous] = squared_distances(block[:, ambiguous], centers).argmin(
                axis=0
            )
    return labels


def assigned_center_distances(
    block: np.ndarray, centers: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each point's squared distance to its assigned centre."""
    diffs = np.take(centers.T, labels, axis=1)
    diffs -= block
    return np.einsum("ij,ij->j", diffs, diffs)


def cluster_totals(
    block: np.ndarray, weights: np.ndarray, centers: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return one row per cluster with its total weight, cost and weighted coordinate sums."""
    summands = [1.0, assigned_center_distances(block, centers, labels), *block]
    return np.column_stack(
        [np.bincount(labels, weights * x, len(centers)) for x in summands]
    )


def silhouette_scores(mean_distances: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute ``(b - a) / max(a, b)`` per point from the ``(k, n)`` mean distances to clusters."""
    assigned_index = labels, np.arange(len(labels))
    other_distances = mean_distances.copy()
    other_distances[assigned_index] = np.inf
    a = mean_distances[assigned_index]
    b = other_distances.min(axis=0)
    with np.errstate(invalid="ignore"):
        return (b - a) / np.maximum(a, b)
