"""Random centre initialisation with k-means|| (Bahmani et al., "Scalable k-means++", 2012).

A few passes sample candidates, favouring points far from the existing ones, and weight each by the
points nearest to it. The number of candidates depends only on k. Any number of initial models can
then be selected from them without rescanning the points.
"""

import math
from itertools import count

import numpy as np

from tallymeans.functions import blocks
from tallymeans.operators.kmeans.model import KMeansModel
from tallymeans.operators.kmeans.passes import ClusterTotals, PointSet

# Two sampling rounds usually suffice, but a few extreme outliers can dominate one, so allow more.
MAX_OPTIONAL_ROUNDS = 6

REFINE_ITERATIONS = 20


def sample_candidates(
    points: PointSet, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct candidate centres that summarise the points, and their weights.

    There are at least ``k`` candidates, unless there are fewer than ``k`` distinct points.
    """
    samples_per_round = 2 * k + 48
    [global_totals] = points.totals([KMeansModel(np.zeros((1, points.width)))])
    candidates = global_totals.means()
    for round_no in count(1):
        [totals] = points.totals([KMeansModel(candidates)])
        if not math.isfinite(totals.cost):
            raise ValueError("squared distances overflow; scale the points down")
        non_empty = totals.counts > 0
        min_candidates = (
            1.5 * samples_per_round if round_no <= MAX_OPTIONAL_ROUNDS else k
        )
        if totals.cost == 0 or non_empty.sum() >= min_candidates:
            return totals.means()[non_empty], totals.counts[non_empty]
        sample = points.draw_far_points(
            totals.model, samples_per_round / totals.cost, seed, round_no
        )
        candidates = np.unique(np.vstack([candidates, sample]), axis=0)


def select_initial_model(
    candidates: np.ndarray,
    weights: np.ndarray,
    k: int,
    n_trials: int,
    rng: np.random.Generator,
) -> KMeansModel:
    """Return the lowest-cost model from ``n_trials`` k-means runs on the weighted candidates."""
    if len(candidates) <= k:
        return KMeansModel(candidates)
    block = np.ascontiguousarray(candidates.T)
    initial_models = [
        _greedy_kmeans_plus_plus(block, weights, k, rng) for _ in range(n_trials)
    ]
    trials = [_refine_centers(block, weights, model) for model in initial_models]
    return min(trials, key=lambda totals: totals.cost).model


def _greedy_kmeans_plus_plus(
    block: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> KMeansModel:
    """Run greedy k-means++: per centre, keep the cost-weighted sample that reduces cost most."""
    selected = []
    min_sqdists = np.full(len(weights), np.inf)
    for _ in range(k):
        costs = weights * min_sqdists if selected else weights
        indices = rng.choice(
            len(weights), size=2 + int(math.log(k)), p=costs / costs.sum()
        )
        trial_sqdists = np.minimum(
            min_sqdists, blocks.squared_distances(block, block.T[indices])
        )
        best = (trial_sqdists @ weights).argmin()
        selected.append(indices[best])
        min_sqdists = trial_sqdists[best]
    return KMeansModel(block.T[selected])


def _refine_centers(
    block: np.ndarray, weights: np.ndarray, model: KMeansModel
) -> ClusterTotals:
    for _ in range(REFINE_ITERATIONS):
        labels = blocks.nearest_center_labels(block, model.centers)
        values = blocks.cluster_totals(block, weights, model.centers, labels)
        totals = ClusterTotals.unpack(model, values)
        model = KMeansModel(totals.means())
        if model.shift_from(totals.model) == 0:
            break
    return totals
