"""DuckDB reference SQL for the streaming query results after all input has been processed."""

from tallymeans.queries.inputs_sql import (
    PARSED_REVIEWS_CTE,
    RANKED_PRODUCTS_CTE,
    REVIEWS_CTE,
    TOKENS_CTE,
    VECTORS_CTE,
)
from tallymeans.queries.kmeans_sql import iteration_ctes, initial_centers_cte

WORD_AND_DOCUMENT_COUNTS = f"""
WITH {TOKENS_CTE} SELECT word, count(*) AS n, count(DISTINCT doc_id) AS n_docs FROM tokens GROUP BY word
"""

ACCEPTED_REVIEWS = f"""
WITH {PARSED_REVIEWS_CTE} SELECT line_id, file_name, product_id, user_id, rating FROM new_reviews
"""

TOP_TEN_PRODUCTS = f"""
WITH {REVIEWS_CTE}, {RANKED_PRODUCTS_CTE}
SELECT rank_no::INT AS rank_no, product_id, max_norm_rating FROM ranked WHERE rank_no <= 10
"""

DAILY_RATINGS = f"""
WITH {REVIEWS_CTE}
SELECT reviewed_at::DATE AS reviewed_on, product_id, count(*) AS n_reviews,
       avg(rating) AS mean_rating
FROM reviews WHERE isfinite(rating) AND loaded_at <= reviewed_at + INTERVAL 168 HOURS
GROUP BY ALL
"""

DAILY_CLUSTER_FIT = f"""
WITH {VECTORS_CTE}, {initial_centers_cte("k = 8")}, {iteration_ctes(0)}
SELECT loaded_at::DATE AS loaded_on, cluster_no, count(*) AS n_points, avg(sqdist) AS mean_sqdist
FROM assigned_0 JOIN points USING (point_id) GROUP BY ALL
"""
