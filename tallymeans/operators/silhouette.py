"""Compute silhouette scores for a clustering using squared Euclidean distance.

For a point ``p``, a cluster ``c`` and a stratified sample of about ``t`` points per cluster::

    d(p, c) = (sum of squared distances from p to c's sample) / min(t, size of c)
    a       = d(p, own cluster)                 cohesion
    b       = min d(p, c) over other clusters   separation
    s       = (b - a) / max(a, b)

The divisor is the expected sample size, not the actual one, and ``p`` is not excluded from its own
cluster. A singleton therefore scores 1, and a cluster with an empty sample has ``d = 0``. ``s`` is
NaN if ``a = b = 0``, if ``k = 1`` or if any cluster is empty, and NaN propagates to the means.
"Unsampled" means unlimited ``t``.

``d`` is computed from per-cluster moments. Scoring is therefore a single shuffle-free pass whose
cost is independent of sample size, and the sample is never collected or broadcast.
"""

import math
from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymeans.arguments import require_non_negative, require_positive
from tallymeans.functions.draws import DEFAULT_SEED
from tallymeans.functions.numbers import mean_or_nan
from tallymeans.functions.rows import filter_without_pushdown
from tallymeans.operators.clusters import (
    MAX_SUMMARY_VALUES,
    Clustering,
    DistanceForm,
    lookup_by_cluster,
)
from tallymeans.operators.sampling import is_sampled
from tallymeans.sources.tables import collect_bounded, small_table


def with_silhouettes(points: DataFrame, distance_form: DistanceForm) -> DataFrame:
    """Add ``a``, ``b``, ``s`` and ``neighbor_no``, the nearest other cluster."""
    return _score(distance_form.apply(points))


def sampled_silhouettes(
    clustering: Clustering, t: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a stratified sample, flag its points as ``sampled``, and score all points against it."""
    sizes = clustering.sizes()
    in_sample = is_sampled(sizes, t, seed)
    [moments] = clustering.subset_moments([in_sample])
    points = clustering.points.withColumn("sampled", in_sample)
    return with_silhouettes(points, moments.divided_by(np.minimum(sizes, t)))


def exact_silhouettes(clustering: Clustering) -> DataFrame:
    """Score every point against the full dataset, without sampling."""
    moments = clustering.moments()
    return with_silhouettes(clustering.points, moments.divided_by(moments.counts))


def mean_silhouettes(scored: DataFrame) -> DataFrame:
    """Aggregate ``sampled_silhouettes`` into one row, with both means based on the same sample.

    ``approx_silhouette`` averages over all ``n_points``, and ``sample_silhouette`` over the
    ``n_sampled`` points in ``sample_ids``. The ids are collected only if that column is selected.
    """
    in_sample = F.col("sampled")
    return scored.agg(
        F.count("*").alias("n_points"),
        F.count_if(in_sample).alias("n_sampled"),
        F.sort_array(F.collect_list(F.when(in_sample, F.col("point_id")))).alias(
            "sample_ids"
        ),
        mean_or_nan(F.col("s")).alias("approx_silhouette"),
        mean_or_nan(F.when(in_sample, F.col("s"))).alias("sample_silhouette"),
    )


def full_silhouette(clustering: Clustering) -> DataFrame:
    """Return ``n_points``, the unsampled ``silhouette`` and the ``textbook_silhouette``.

    The textbook definition excludes the point itself from ``a``, ignores empty clusters, and
    assigns 0 to singletons and to points with ``a = b = 0``.
    """
    moments = clustering.moments()
    size = lookup_by_cluster(moments.counts)
    scored = with_silhouettes(
        clustering.points, moments.divided_by(moments.counts)
    ).withColumns(
        {
            "plain_a": F.col("a") * F.try_divide(size, size - 1),
            "plain_b": F.array_min("others"),
        }
    )
    textbook = F.coalesce(
        _silhouette_coefficient(F.col("plain_a"), F.col("plain_b")), F.lit(0.0)
    )
    if np.count_nonzero(moments.counts) < 2:
        textbook = F.lit(math.nan)
    return scored.agg(
        F.count("*").alias("n_points"),
        mean_or_nan(F.col("s")).alias("silhouette"),
        mean_or_nan(textbook).alias("textbook_silhouette"),
    )


def silhouette_by_cluster(scored: DataFrame) -> DataFrame:
    """Return ``cluster_no, n_points, silhouette, min_silhouette, n_negative`` for each cluster."""
    min_silhouette = F.when(F.isnan(F.avg("s")), math.nan).otherwise(F.min("s"))
    return scored.groupBy("cluster_no").agg(
        F.count("*").alias("n_points"),
        F.avg("s").alias("silhouette"),
        min_silhouette.alias("min_silhouette"),
        F.count_if(F.col("s") < 0).alias("n_negative"),
    )


def filter_misassigned_points(scored: DataFrame) -> DataFrame:
    """Return ``point_id, cluster_no, better_cluster_no, s`` for points with a negative score."""
    neighbor = F.col("neighbor_no").alias("better_cluster_no")
    return filter_without_pushdown(
        scored, F.col("s") < 0, "point_id", "cluster_no", neighbor, "s"
    )


def given_sample_silhouettes(
    clustering: Clustering, samples: DataFrame, t: int
) -> DataFrame:
    """Return ``panel, n_sampled, approx_silhouette, sample_silhouette`` for user-supplied samples.

    ``samples`` contains labelled points, with one sample per ``panel``. These need not belong to
    the clustering and do not count towards its cluster sizes. All panels are scored in one pass.
    """
    require_non_negative(t=t)
    spark = samples.sparkSession
    sample_clusters = Clustering.of(
        samples, clustering.width, clustering.k, strict=True
    )
    max_panels = MAX_SUMMARY_VALUES // (clustering.k * clustering.width)
    panel_rows = collect_bounded(
        samples.select("panel").distinct(), max_panels, "panels"
    )
    panels = [name for (name,) in panel_rows]
    if not panels:
        schema = "panel string, n_sampled bigint, approx_silhouette double, sample_silhouette double"
        return small_table(spark, [], schema)

    divisors = np.minimum(clustering.sizes(), t)
    moments = sample_clusters.subset_moments(
        [F.col("panel").eqNullSafe(panel) for panel in panels]
    )
    all_points = clustering.points.select("features", "cluster_no").unionByName(
        sample_clusters.points.select(
            "features", "cluster_no", F.struct("panel").alias("member")
        ),
        allowMissingColumns=True,
    )
    scored = _score_variants(all_points, [m.divided_by(divisors) for m in moments])
    in_panel = F.col("member") == F.struct("panel")
    return (
        scored.join(
            F.broadcast(
                small_table(spark, enumerate(panels), "variant_no int, panel string")
            ),
            "variant_no",
        )
        .groupBy("panel")
        .agg(
            F.count_if(in_panel).alias("n_sampled"),
            mean_or_nan(F.when(F.col("member").isNull(), F.col("s"))).alias(
                "approx_silhouette"
            ),
            mean_or_nan(F.when(in_panel, F.col("s"))).alias("sample_silhouette"),
        )
    )


def sample_size_sweep(
    clustering: Clustering,
    sample_sizes: Sequence[int],
    n_runs: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``t, run_no, n_sampled, silhouette, full_silhouette``, resampling for each row.

    Shows how large ``t`` must be for a stable score. The entire sweep takes three scans.
    """
    require_positive(n_runs=n_runs, n_sample_sizes=len(sample_sizes))
    moments = clustering.moments()
    runs = list(product(sample_sizes, range(1, n_runs + 1)))
    sample_moments = clustering.subset_moments(
        [is_sampled(moments.counts, t, seed + i) for i, (t, _) in enumerate(runs)]
    )
    forms = [
        m.divided_by(np.minimum(moments.counts, t))
        for m, (t, _) in zip(sample_moments, runs)
    ]
    scored = _score_variants(
        clustering.points.select("features", "cluster_no"),
        [*forms, moments.divided_by(moments.counts)],
    )
    means = dict(scored.groupBy("variant_no").agg(F.avg("s")).collect())
    *estimates, full_score = (means.get(i, math.nan) for i in range(len(runs) + 1))
    return small_table(
        clustering.points.sparkSession,
        [
            (t, run_no, int(m.counts.sum()), estimate, full_score)
            for (t, run_no), m, estimate in zip(runs, sample_moments, estimates)
        ],
        "t int, run_no int, n_sampled bigint, silhouette double, full_silhouette double",
    )


def _score_variants(points: DataFrame, forms: Sequence[DistanceForm]) -> DataFrame:
    """Return one scored row per point and distance form, with the form's index as ``variant_no``."""
    k = len(forms[0].centers)
    variant_nos = F.sequence(F.lit(0), F.lit(len(forms) - 1))
    with_distances = DistanceForm.stacked(forms).apply(points).drop("features")
    return _score(
        with_distances.withColumn("variant_no", F.explode(variant_nos)).withColumn(
            "distances", F.slice("distances", F.col("variant_no") * k + 1, k)
        )
    )


def _score(points: DataFrame) -> DataFrame:
    """Compute silhouette scores from ``distances``.

    ``others`` is a copy of that array with the point's own cluster set to infinity.
    """
    idx = F.col("cluster_no")
    before = F.slice("distances", 1, idx)
    after = F.slice("distances", idx + 2, F.size("distances"))
    masked = points.withColumns(
        {
            "a": F.get("distances", idx),
            "others": F.concat(before, F.lit([math.inf]), after),
        }
    )
    b = F.when(F.isnan(F.array_max("others")), math.nan).otherwise(
        F.array_min("others")
    )
    return masked.withColumn("b", b).withColumns(
        {
            "s": F.coalesce(
                _silhouette_coefficient(F.col("a"), F.col("b")), F.lit(math.nan)
            ),
            "neighbor_no": (F.array_position("others", F.col("b")) - 1).cast("int"),
        }
    )


def _silhouette_coefficient(a: Column, b: Column) -> Column:
    return F.try_divide(b - a, F.greatest(a, b))
