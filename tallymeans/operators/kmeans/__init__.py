"""k-means that fits, refines and scores multiple models in shared passes over the points.

``pyspark.ml`` fits one model at a time, does not accept initial centres, and gives results that
depend on the partitioning. Parameter sweeps, restarts and resumable runs need shared passes,
explicit initial centres and partition-independent results.
"""

from tallymeans.operators.kmeans.fitting import (
    convergence_trace,
    fit,
    refine,
    refine_resumably,
)
from tallymeans.operators.kmeans.model import KMeansModel
from tallymeans.operators.kmeans.passes import ClusterTotals, PointSet
from tallymeans.operators.kmeans.scoring import ModelScore, best_scored, score_models

__all__ = [
    "ClusterTotals",
    "KMeansModel",
    "ModelScore",
    "PointSet",
    "best_scored",
    "convergence_trace",
    "fit",
    "refine",
    "refine_resumably",
    "score_models",
]
