"""DuckDB reference SQL for the k-means queries that use predefined initial centers.

Iterations are unrolled into CTEs. ``centers_i`` holds ``k, cluster_no, center`` after iteration
``i`` for all sets of centers, and ``assigned_i`` holds the corresponding cluster assignments.
"""

from tallymeans.queries.inputs_sql import (
    MAP_POINTS_CTE,
    NAN,
    SILHOUETTE_EXPR,
    VECTORS_CTE,
    mean_vector,
    sqdist,
)


def initial_centers_cte(condition: str) -> str:
    """Build the ``centers_0`` CTE from the initial centers whose ``k`` satisfies ``condition``."""
    return f"""
centers_0 AS (SELECT n_clusters AS k, cluster_no, center FROM start_centers WHERE {condition})"""


def iteration_ctes(n: int, width: int = 8) -> str:
    """Build the CTEs ``assigned_0`` to ``assigned_n`` and the center updates between them."""

    def assignment_cte(i: int) -> str:
        return f"""
assigned_{i} AS MATERIALIZED (
    SELECT k, point_id, features, c.cluster_no, {sqdist("features", "center", width)} AS sqdist
    FROM points, centers_{i} c
    QUALIFY row_number() OVER (PARTITION BY k, point_id ORDER BY sqdist, c.cluster_no) = 1
)"""

    def center_update_cte(i: int) -> str:
        return f"""
centers_{i} AS MATERIALIZED (
    SELECT k, cluster_no,
           if(count(point_id) = 0, first(center), {mean_vector("features", width)}) AS center
    FROM centers_{i - 1} LEFT JOIN assigned_{i - 1} USING (k, cluster_no) GROUP BY k, cluster_no
)"""

    return ",".join(
        [
            assignment_cte(0),
            *(f"{center_update_cte(i)},{assignment_cte(i)}" for i in range(1, n + 1)),
        ]
    )


def _silhouette_ctes(assignments_table: str) -> str:
    return f"""
means AS (SELECT k, cluster_no, {mean_vector("features", 8)} AS mean FROM {assignments_table} GROUP BY ALL),
spreads AS (
    SELECT k, cluster_no AS other, mean, avg({sqdist("features", "mean", 8)}) AS spread
    FROM {assignments_table} JOIN means USING (k, cluster_no) GROUP BY ALL
),
scored AS (
    SELECT *, if(n_clusters < k, {NAN}, {SILHOUETTE_EXPR}) AS s
    FROM (
        SELECT k, point_id, cluster_no, sqdist, count(*) AS n_clusters,
               max(d) FILTER (other = cluster_no) AS a, min(d) FILTER (other <> cluster_no) AS b
        FROM (
            SELECT *, {sqdist("features", "mean", 8)} + spread AS d
            FROM {assignments_table} JOIN spreads USING (k)
        )
        GROUP BY k, point_id, cluster_no, sqdist
    )
)"""


NEAREST_CENTERS = f"""
WITH {VECTORS_CTE}, {initial_centers_cte("k = 10")}, {iteration_ctes(0)}
SELECT point_id, cluster_no, sqdist FROM vector_points LEFT JOIN assigned_0 USING (point_id)
"""

REFINED_CENTERS = f"""
WITH {VECTORS_CTE}, {initial_centers_cte("k = 10")}, {iteration_ctes(10)}
SELECT cluster_no, center, count(point_id) AS n_points, coalesce(sum(sqdist), 0) AS cost
FROM centers_10 LEFT JOIN assigned_10 USING (cluster_no) GROUP BY cluster_no, center
"""

_ITERATION_TRACE_SQL = " UNION ALL ".join(
    f"""
    SELECT {i} AS round_no, (SELECT coalesce(sum(sqdist), 0) FROM assigned_{i - 1}) AS cost,
           (SELECT count(*) FROM assigned_{i - 1}
            {f"ANTI JOIN assigned_{i - 2} USING (point_id, cluster_no)" if i > 1 else ""}
           ) AS n_moved,
           (SELECT sqrt(max({sqdist("p.center", "q.center", 8)}))
            FROM centers_{i} p JOIN centers_{i - 1} q USING (cluster_no)) AS shift"""
    for i in range(1, 21)
)

CONVERGENCE_TRACE = f"""
WITH {VECTORS_CTE}, {initial_centers_cte("k = 9")}, {iteration_ctes(20)}, trace AS MATERIALIZED ({_ITERATION_TRACE_SQL})
SELECT round_no, cost, n_moved, if(shift < 1e-9, 0, shift) AS max_shift FROM trace
WHERE round_no <= (SELECT coalesce(min(round_no), 20) FROM trace WHERE shift <= 1e-4)
"""

SWEEP_FROM_CENTERS = f"""
WITH {VECTORS_CTE}, {initial_centers_cte("k BETWEEN 7 AND 10")}, {iteration_ctes(5)}, {_silhouette_ctes("assigned_5")}
SELECT k, coalesce(sum(sqdist), 0) AS cost, (k - count(DISTINCT cluster_no))::INT AS n_empty,
       coalesce(avg(s), {NAN}) AS silhouette
FROM (SELECT DISTINCT k FROM centers_0) LEFT JOIN scored USING (k) GROUP BY k
"""

BEST_K_LABELS = f"""
WITH {VECTORS_CTE}, {initial_centers_cte("true")}, {iteration_ctes(3)}, {_silhouette_ctes("assigned_3")}
SELECT point_id, k, cluster_no FROM assigned_3
WHERE k = (SELECT k FROM scored GROUP BY k ORDER BY isnan(avg(s)), avg(s) DESC, k LIMIT 1)
"""

NEAREST_CENTER_SILHOUETTES = f"""
WITH {VECTORS_CTE}, {initial_centers_cte("k = 8")}, {iteration_ctes(0)}, {_silhouette_ctes("assigned_0")}
SELECT cluster_no, count(*) AS n_points, avg(s) AS silhouette FROM scored GROUP BY cluster_no
"""

LABEL_MOVES = f"""
WITH {MAP_POINTS_CTE},
centers_0 AS (
    SELECT 6 AS k, cluster_no, {mean_vector("features", 2)} AS center
    FROM points GROUP BY cluster_no
), {iteration_ctes(10, width=2)}
SELECT p.cluster_no, q.cluster_no AS new_cluster_no, count(*) AS n_points
FROM points p JOIN assigned_10 q USING (point_id) GROUP BY ALL
"""
