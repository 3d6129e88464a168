"""k-means fitting with Lloyd's algorithm.

Each iteration assigns every point to its nearest centre, breaking ties by lowest index, and
updates each centre to the mean of its points. The centre of an empty cluster is left unchanged.
"""

import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tallymeans.arguments import require_non_negative, require_positive
from tallymeans.functions import blocks
from tallymeans.functions.draws import DEFAULT_SEED
from tallymeans.operators.kmeans.model import KMeansModel
from tallymeans.operators.kmeans.passes import ClusterTotals, PointSet
from tallymeans.operators.kmeans.seeding import sample_candidates, select_initial_model
from tallymeans.sources.folders import HadoopDirectory

# A model has converged once no centre shifts by more than this distance.
TOLERANCE = 1e-4


class IterationStats(NamedTuple):
    """An iteration's starting cost, number of reassigned points and maximum centre shift."""

    cost: float
    n_moved: int
    max_shift: float


def fit(
    points: PointSet,
    k_values: Sequence[int],
    max_iterations: int,
    seed: int = DEFAULT_SEED,
    n_trials: int = 8,
) -> list[KMeansModel]:
    """Fit one model per entry of ``k_values``, each with its own random initialisation.

    Each initialisation is the best of ``n_trials`` on a small weighted summary of the points. A
    model has fewer than k centres only if there are fewer than k distinct points.
    """
    require_positive(k=min(k_values, default=0), n_trials=n_trials)
    require_non_negative(max_iterations=max_iterations, seed=seed)
    candidates, weights = sample_candidates(points, max(k_values), seed)
    rng = np.random.default_rng(seed)
    initial_models = [
        select_initial_model(candidates, weights, k, n_trials, rng) for k in k_values
    ]
    return refine(points, initial_models, max_iterations, TOLERANCE)


def refine(
    points: PointSet,
    initial_models: Sequence[KMeansModel],
    iterations: int,
    tolerance: float = 0.0,
) -> list[KMeansModel]:
    """Run ``iterations`` from each initial model, sharing one pass per iteration across models.

    A model stops early once no centre shifts by more than ``tolerance``. With the default of 0,
    further iterations would change nothing, so the result is the same as running them all.
    """
    require_non_negative(iterations=iterations)
    models = list(initial_models)
    active = list(range(len(models)))
    for _ in range(iterations):
        if not active:
            break
        previous = list(models)
        for i, totals in zip(active, points.totals([models[i] for i in active])):
            models[i] = KMeansModel(totals.means())
        active = [i for i in active if models[i].shift_from(previous[i]) > tolerance]
    return models


def refine_resumably(
    points: PointSet,
    initial_model: KMeansModel,
    iterations: int,
    checkpoint_dir: HadoopDirectory,
) -> KMeansModel:
    """Run ``iterations`` from ``initial_model``, checkpointing the centres after each one.

    A rerun with the same points and ``checkpoint_dir`` resumes from the last completed iteration.
    """
    require_non_negative(iterations=iterations)

    def checkpoint_name(iteration: int) -> str:
        return f"iteration-{iteration:06d}.json"

    def load_checkpoint(iteration: int) -> KMeansModel:
        return KMeansModel(
            np.array(json.loads(checkpoint_dir.read_note(checkpoint_name(iteration))))
        )

    n_checkpoints = len(checkpoint_dir.notes())
    if n_checkpoints == 0:
        checkpoint_dir.write_note(
            checkpoint_name(0), json.dumps(initial_model.centers.tolist())
        )
    elif not np.array_equal(load_checkpoint(0).centers, initial_model.centers):
        raise ValueError(f"{checkpoint_dir.path} holds a run from other start centres")

    n_completed = min(max(n_checkpoints - 1, 0), iterations)
    model = load_checkpoint(n_completed)
    for iteration in range(n_completed + 1, iterations + 1):
        [model] = refine(points, [model], 1)
        checkpoint_dir.write_note(
            checkpoint_name(iteration), json.dumps(model.centers.tolist())
        )
    return model


def convergence_trace(
    points: PointSet,
    initial_model: KMeansModel,
    max_iterations: int,
    tolerance: float = TOLERANCE,
) -> Iterator[IterationStats]:
    """Yield statistics for each iteration until no centre shifts by more than ``tolerance``."""
    require_non_negative(max_iterations=max_iterations)
    previous, model = None, initial_model
    for _ in range(max_iterations):
        totals, n_moved = _compute_totals_and_reassignments(points, model, previous)
        previous = model
        model = KMeansModel(totals.means())
        shift = model.shift_from(previous)
        yield IterationStats(totals.cost, n_moved, shift)
        if shift <= tolerance:
            return


def _compute_totals_and_reassignments(
    points: PointSet, model: KMeansModel, previous: KMeansModel | None
) -> tuple[ClusterTotals, int]:
    """Return the cluster totals and the number of points reassigned since ``previous``.

    Previous labels are recomputed, which is cheaper than storing one per point.
    """
    centers = model.centers
    old_centers = None if previous is None else previous.centers

    def aggregate_block(block, weights, _keys):
        labels = blocks.nearest_center_labels(block, centers)
        old_labels = (
            -1
            if old_centers is None
            else blocks.nearest_center_labels(block, old_centers)
        )
        totals = blocks.cluster_totals(block, weights, centers, labels)
        return [totals, weights @ (labels != old_labels)]

    values, [n_moved] = points.add_up(
        aggregate_block, [ClusterTotals.n_values(model), 1]
    )
    return ClusterTotals.unpack(model, values), int(n_moved)
