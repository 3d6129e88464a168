"""Silhouette scoring of multiple models on the same points.

The score is defined in ``operators.silhouette``. Here labels are computed within each pass, so no
labelled copy of the points is materialised for any model.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallymeans.functions import blocks
from tallymeans.functions.draws import DEFAULT_SEED
from tallymeans.operators.clusters import DistanceForm
from tallymeans.operators.kmeans.model import KMeansModel
from tallymeans.operators.kmeans.passes import ClusterTotals, PointSet
from tallymeans.operators.sampling import sampling_rates


@dataclass(frozen=True)
class ModelScore:
    """Evaluation metrics for a model: cluster sizes, cost and mean silhouette."""

    model: KMeansModel
    sizes: list[int]
    cost: float
    silhouette: float


def score_models(
    points: PointSet,
    models: Sequence[KMeansModel],
    sample_sizes: Sequence[int] | None = None,
    seed: int = DEFAULT_SEED,
) -> list[ModelScore]:
    """Score all models in two passes, or three if given a sample size ``t`` for each."""
    model_totals = points.totals(models)
    if sample_sizes is None:
        forms = [totals.moments().divided_by(totals.counts) for totals in model_totals]
    else:
        forms = _sampled_distance_forms(points, model_totals, sample_sizes, seed)
    return [
        ModelScore(
            totals.model,
            totals.counts.astype(int).tolist(),
            totals.cost,
            silhouette=(
                float(silhouette_sum / totals.n_points) if totals.n_points else math.nan
            ),
        )
        for totals, silhouette_sum in zip(
            model_totals, _silhouette_sums(points, models, forms)
        )
    ]


def best_scored(scores: Sequence[ModelScore]) -> ModelScore:
    """Return the score with the highest silhouette. NaN ranks last; ties go to the smallest k."""
    return min(
        scores,
        key=lambda score: (-np.nan_to_num(score.silhouette, nan=-2), score.model.k),
    )


def _sampled_distance_forms(
    points: PointSet,
    model_totals: Sequence[ClusterTotals],
    sample_sizes: Sequence[int],
    seed: int,
) -> list[DistanceForm]:
    model_params = [
        (totals.model.centers, sampling_rates(totals.counts, t))
        for totals, t in zip(model_totals, sample_sizes, strict=True)
    ]

    def aggregate_block(block, weights, keys):
        random_values = blocks.uniform_from_hash(keys, seed)
        results = []
        for centers, rates in model_params:
            labels = blocks.nearest_center_labels(block, centers)
            sample_weights = weights * (random_values < rates[labels])
            results.append(
                blocks.cluster_totals(block, sample_weights, centers, labels)
            )
        return results

    sums = points.add_up(
        aggregate_block,
        [ClusterTotals.n_values(totals.model) for totals in model_totals],
    )
    return [
        ClusterTotals.unpack(totals.model, values)
        .moments()
        .divided_by(np.minimum(totals.counts, t))
        for totals, values, t in zip(model_totals, sums, sample_sizes)
    ]


def _silhouette_sums(
    points: PointSet, models: Sequence[KMeansModel], forms: Sequence[DistanceForm]
) -> np.ndarray:
    model_params = [
        (model.centers, form.centers, form.scales[:, None], form.offsets[:, None])
        for model, form in zip(models, forms)
    ]

    def aggregate_block(block, weights, _keys):
        sums = np.zeros(len(model_params))
        for i, (centers, means, scales, offsets) in enumerate(model_params):
            labels = blocks.nearest_center_labels(block, centers)
            for chunk in blocks.chunk_slices(len(labels), max(centers.shape)):
                distances = (
                    scales * blocks.squared_distances(block[:, chunk], means) + offsets
                )
                sums[i] += weights[chunk] @ blocks.silhouette_scores(
                    distances, labels[chunk]
                )
        return [sums]

    return points.add_up(aggregate_block, [len(models)])[0]
