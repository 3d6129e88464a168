"""Single-pass aggregations over cached points."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymeans.functions import blocks
from tallymeans.operators.array_sums import sum_arrays
from tallymeans.operators.clusters import Moments
from tallymeans.operators.kmeans.model import KMeansModel
from tallymeans.sources.reuse import persist


@dataclass(frozen=True, eq=False)
class ClusterTotals:
    """Counts, costs and coordinate sums of the points assigned to each centre of ``model``."""

    model: KMeansModel
    counts: np.ndarray
    costs: np.ndarray
    sums: np.ndarray

    @staticmethod
    def n_values(model: KMeansModel) -> int:
        """Return the number of values in the result of ``blocks.cluster_totals``."""
        return model.k * (model.width + 2)

    @classmethod
    def unpack(cls, model: KMeansModel, values: np.ndarray) -> Self:
        """Build the totals from the flattened result of ``blocks.cluster_totals``."""
        matrix = values.reshape(model.k, model.width + 2)
        return cls(model, matrix[:, 0], matrix[:, 1], matrix[:, 2:])

    @property
    def n_points(self) -> int:
        return int(self.counts.sum())

    @property
    def cost(self) -> float:
        """The total cost, independent of cluster order."""
        return math.fsum(self.costs)

    def means(self) -> np.ndarray:
        """Return each cluster's mean, or exactly its centre if it is empty or has zero cost."""
        needs_update = self.costs[:, None] > 0
        means = self.model.centers.copy()
        return np.divide(self.sums, self.counts[:, None], out=means, where=needs_update)

    def moments(self) -> Moments:
        """Return the moments, converting cost about each centre to scatter about the mean."""
        means = self.means()
        correction = self.counts * ((means - self.model.centers) ** 2).sum(axis=1)
        scatters = np.where(
            self.counts > 1, np.maximum(self.costs - correction, 0.0), 0.0
        )
        return Moments(self.counts, means, scatters)


class PointSet:
    """Context manager that packs and caches valid points.

    Points have a unique ``point_id`` and ``features``; a ``weight`` column makes a row count as
    that many identical points. They are stored as raw bytes to avoid per-value conversion on each
    pass. The cache spills to disk and keeps its lineage, so partitions lost with an executor are
    recomputed. No pass shuffles the points.
    """

    def __init__(self, points: DataFrame, width: int, weight: str | None = None):
        self.width = width

        def pack_batches(batches):
            for batch in batches:
                yield pa.record_batch(
                    {"packed": blocks.pack_points(*batch.columns, width)}
                )

        self._packed = points.select(
            "features",
            (F.col(weight) if weight else F.lit(1)).cast("double").alias("weight"),
            F.xxhash64("point_id").alias("key"),
        ).mapInArrow(pack_batches, "packed binary")

    def __enter__(self) -> Self:
        persist(self._packed, max(blocks.PACKED_ROW_BYTES, 8 * self.width))
        return self

    def __exit__(self, *exc_info) -> None:
        self._packed.unpersist()

    def totals(self, models: Sequence[KMeansModel]) -> list[ClusterTotals]:
        """Aggregate the points by nearest centre for each model, in a single pass."""
        center_sets = [model.centers for model in models]

        def aggregate_block(block, weights, _keys):
            return [
                blocks.cluster_totals(
                    block,
                    weights,
                    centers,
                    blocks.nearest_center_labels(block, centers),
                )
                for centers in center_sets
            ]

        sums = self.add_up(
            aggregate_block, [ClusterTotals.n_values(model) for model in models]
        )
        return list(map(ClusterTotals.unpack, models, sums))

    def add_up(
        self, block_fn: Callable[..., Sequence], sizes: Sequence[int]
    ) -> list[np.ndarray]:
        """Sum the arrays returned by ``block_fn(block, weights, keys)`` over all blocks.

        ``keys`` are hashes of the point ids, for use with ``blocks.uniform_from_hash``.
        """
        width = self.width

        def aggregate_batch(batch):
            results = (
                block_fn(*arrays) for arrays in blocks.unpack(batch["packed"], width)
            )
            return [sum(np.concatenate(result, axis=None) for result in results)]

        return sum_arrays(self._packed, aggregate_batch, sizes)

    def draw_far_points(
        self, model: KMeansModel, rate: float, *seeds: int
    ) -> np.ndarray:
        """Sample each point with probability ``rate`` times its contribution to the model's cost.

        Returns about ``rate * cost`` points, regardless of the input size.
        """
        centers, width = model.centers, self.width

        def sample_partition(batches):
            for batch in batches:
                for block, weights, keys in blocks.unpack(batch["packed"], width):
                    sqdists = blocks.assigned_center_distances(
                        block, centers, blocks.nearest_center_labels(block, centers)
                    )
                    is_sampled = (
                        blocks.uniform_from_hash(keys, *seeds)
                        < rate * weights * sqdists
                    )
                    yield pa.record_batch(
                        {"features": blocks.to_vectors(block[:, is_sampled])}
                    )

        sample = self._packed.mapInArrow(
            sample_partition, "features array<double>"
        ).toArrow()
        return blocks.to_block(sample["features"].combine_chunks(), self.width).T
