"""DuckDB reference SQL for the clustering evaluation queries.

These queries compute all pairwise distances, following the metric definitions, to validate the
library's closed-form implementations. They are only suitable for test-sized tables.
"""

from tallymeans.queries.inputs_sql import (
    EMBEDDINGS_CTE,
    MAP_POINTS_CTE,
    NAN,
    SILHOUETTE_EXPR,
    is_valid_vector,
    mean_vector,
    sqdist,
)


def _silhouette_ctes(width: int, k: int) -> str:
    return f"""
mean_distances AS (
    SELECT p.point_id, p.cluster_no, q.cluster_no AS other, count(*) AS n,
           avg({sqdist("p.features", "q.features", width)}) AS d
    FROM points p, points q GROUP BY ALL
),
scored AS (
    SELECT *, if(n_clusters < {k}, {NAN}, {SILHOUETTE_EXPR}) AS s
    FROM (
        SELECT point_id, cluster_no, count(*) AS n_clusters,
               max(n) FILTER (other = cluster_no) AS size, max(d) FILTER (other = cluster_no) AS a,
               min(d) FILTER (other <> cluster_no) AS b,
               first(other ORDER BY d, other) FILTER (other <> cluster_no) AS neighbor
        FROM mean_distances GROUP BY point_id, cluster_no
    )
)"""


_CENTER_DISTANCES_CTE = f"""
centers AS (SELECT cluster_no, {mean_vector("features", 2)} AS center FROM points GROUP BY ALL),
measured AS (
    SELECT *, {sqdist("features", "center", 2)} AS sqdist
    FROM points JOIN centers USING (cluster_no)
)"""

LABEL_CENSUS = f"""
SELECT cluster_no, count(*) AS n_rows, count(*) FILTER ({is_valid_vector("features", 2)}) AS n_points,
       coalesce(cluster_no BETWEEN 0 AND 5, false) AS in_range
FROM clustered_points GROUP BY cluster_no
"""

DENSE_CLUSTER_SIZES = f"""
SELECT cluster_no::INT AS cluster_no, coalesce(n_points, 0) AS n_points
FROM range(8) AS every_label(cluster_no) LEFT JOIN ({LABEL_CENSUS}) USING (cluster_no)
"""

SAMPLE_FRACTIONS = f"""
SELECT *, if(n_points <= 200, 1, 200 / n_points) AS fraction FROM ({DENSE_CLUSTER_SIZES})
"""

POINTS_WITH_CLUSTER_SIZE = f"""
WITH {MAP_POINTS_CTE}
SELECT point_id, cluster_no, count(*) OVER (PARTITION BY cluster_no) AS cluster_size FROM points
"""

CLUSTER_PROFILES = f"""
WITH {MAP_POINTS_CTE}, {_CENTER_DISTANCES_CTE}
SELECT cluster_no, count(*) AS n_points, center, sum(sqdist) AS cost, max(sqdist) AS max_sqdist
FROM measured GROUP BY cluster_no, center
"""

CLUSTER_OUTLIERS = f"""
WITH {MAP_POINTS_CTE}, {_CENTER_DISTANCES_CTE}
SELECT cluster_no,
       (row_number() OVER (PARTITION BY cluster_no ORDER BY sqdist DESC, point_id))::INT AS rank_no,
       point_id, sqdist
FROM measured QUALIFY rank_no <= 20
"""

SEPARATION_MATRIX = f"""
WITH {EMBEDDINGS_CTE},
centers AS (SELECT cluster_no, {mean_vector("features", 64)} AS center FROM points GROUP BY ALL),
means AS (
    SELECT p.cluster_no, q.cluster_no AS other_cluster_no,
           avg({sqdist("p.features", "q.features", 64)}) AS mean_sqdist
    FROM points p, points q GROUP BY ALL
)
SELECT means.*, {sqdist("p.center", "q.center", 64)} AS center_sqdist
FROM means
JOIN centers p ON p.cluster_no = means.cluster_no
JOIN centers q ON q.cluster_no = means.other_cluster_no
"""

POINT_SAMPLE_DISTANCES = f"""
WITH {MAP_POINTS_CTE}
SELECT point_id, anchor_id, q.cluster_no AS anchor_cluster_no,
       {sqdist("p.features", "q.features", 2)} AS sqdist
FROM points p, anchor_points q WHERE panel = 'a'
"""

CLUSTER_DISTANCE_SUMS = f"""
WITH {MAP_POINTS_CTE}
SELECT point_id, other::INT AS other_cluster_no,
       coalesce(sum({sqdist("p.features", "q.features", 2)}), 0) AS dist_sum
FROM (SELECT *, unnest(range(6)) AS other FROM points) p
LEFT JOIN anchor_points q ON q.cluster_no = other AND panel = 'b'
GROUP BY point_id, other
"""

GIVEN_SAMPLE_SILHOUETTE = f"""
WITH {MAP_POINTS_CTE},
divisors AS (SELECT cluster_no AS other, least(count(*), 3) AS divisor FROM points GROUP BY other),
subjects AS (
    SELECT panel, false AS is_anchor, point_id, features, cluster_no
    FROM points, (SELECT DISTINCT panel FROM anchor_points)
    UNION ALL SELECT panel, true, anchor_id, features, cluster_no FROM anchor_points
),
mean_distances AS (
    SELECT p.panel, is_anchor, point_id, p.cluster_no, other,
           coalesce(sum({sqdist("p.features", "q.features", 2)}), 0) / max(divisor) AS d
    FROM (SELECT *, unnest(range(6)) AS other FROM subjects) p
    LEFT JOIN divisors USING (other)
    LEFT JOIN anchor_points q ON q.panel = p.panel AND q.cluster_no = other
    GROUP BY p.panel, is_anchor, point_id, p.cluster_no, other
),
scored AS (
    SELECT *, if(n_clusters < 6, {NAN}, {SILHOUETTE_EXPR}) AS s
    FROM (
        SELECT panel, is_anchor, count(d) AS n_clusters, max(d) FILTER (other = cluster_no) AS a,
               min(d) FILTER (other <> cluster_no) AS b
        FROM mean_distances GROUP BY panel, is_anchor, point_id
    )
)
SELECT panel, count(*) FILTER (is_anchor) AS n_sampled,
       coalesce(avg(s) FILTER (NOT is_anchor), {NAN}) AS approx_silhouette,
       avg(s) FILTER (is_anchor) AS sample_silhouette
FROM scored GROUP BY panel
"""

FULL_SILHOUETTE = f"""
WITH {EMBEDDINGS_CTE}, {_silhouette_ctes(64, 10)},
textbook AS (SELECT s, size, b, a * size / nullif(size - 1, 0) AS a FROM scored)
SELECT count(*) AS n_points, coalesce(avg(s), {NAN}) AS silhouette,
       coalesce(avg(CASE WHEN b IS NULL THEN {NAN}
                         WHEN size = 1 OR greatest(a, b) = 0 THEN 0
                         ELSE {SILHOUETTE_EXPR} END), {NAN}) AS textbook_silhouette
FROM textbook
"""

SILHOUETTE_BY_CLUSTER = f"""
WITH {MAP_POINTS_CTE}, {_silhouette_ctes(2, 6)}
SELECT cluster_no, count(*) AS n_points, avg(s) AS silhouette,
       if(bool_or(isnan(s)), {NAN}, min(s)) AS min_silhouette, count(*) FILTER (s < 0) AS n_negative
FROM scored GROUP BY cluster_no
"""

MISPLACED_POINTS = f"""
WITH {MAP_POINTS_CTE}, {_silhouette_ctes(2, 6)}
SELECT point_id, cluster_no, neighbor AS better_cluster_no, s FROM scored WHERE s < 0
"""
