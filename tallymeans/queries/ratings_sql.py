"""DuckDB reference SQL for the review queries."""

from tallymeans.queries.inputs_sql import (
    CENTERED_RATINGS_CTE,
    PARSED_REVIEWS_CTE,
    RANKED_PRODUCTS_CTE,
    REVIEWS_CTE,
)

USER_MEAN_RATING = f"""
WITH {REVIEWS_CTE}
SELECT user_id, count(*) AS n_reviews, sum(rating) / count(*) AS mean_rating
FROM reviews GROUP BY user_id
"""

NORMALIZED_RATINGS = f"""
WITH {REVIEWS_CTE}, {CENTERED_RATINGS_CTE}
SELECT product_id, user_id, rating, norm_rating,
       norm_rating > 0 AND NOT isnan(norm_rating) AS is_positive
FROM centered
"""

POSITIVE_RATINGS = f"""
SELECT product_id, user_id, norm_rating FROM ({NORMALIZED_RATINGS}) WHERE is_positive
"""

MAX_NORM_RATING = f"WITH {REVIEWS_CTE}, {RANKED_PRODUCTS_CTE} SELECT product_id, max_norm_rating FROM ranked"

PRODUCTS_BY_RATING = f"""
WITH {REVIEWS_CTE}, {RANKED_PRODUCTS_CTE} SELECT product_id, rank_no, max_norm_rating FROM ranked
"""

TOP_PRODUCTS = f"""
WITH {REVIEWS_CTE}, {RANKED_PRODUCTS_CTE}
SELECT rank_no::INT AS rank_no, product_id, max_norm_rating, user_id, user_reviews
FROM ranked JOIN centered USING (product_id)
WHERE rank_no <= 100 AND round(norm_rating, 9) = round(max_norm_rating, 9)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY user_id) = 1
"""

TOP_PRODUCTS_PER_MONTH = f"""
WITH {REVIEWS_CTE},
centered AS (
    SELECT date_trunc('month', reviewed_at)::DATE AS month_start, product_id,
           rating - avg(rating) OVER (PARTITION BY month_start, user_id) AS norm_rating
    FROM reviews WHERE reviewed_at IS NOT NULL
),
scores AS (
    SELECT month_start, product_id, max(norm_rating) AS max_norm_rating FROM centered
    WHERE norm_rating > 0 AND NOT isnan(norm_rating) GROUP BY ALL
)
SELECT month_start, (row_number() OVER in_month)::INT AS rank_no, product_id, max_norm_rating
FROM scores
WINDOW in_month AS (PARTITION BY month_start ORDER BY round(max_norm_rating, 9) DESC, product_id)
QUALIFY rank_no <= 10
"""

PRODUCT_RATING_PROFILE = f"""
WITH {REVIEWS_CTE}, {CENTERED_RATINGS_CTE}
SELECT product_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating,
       if(abs(avg(norm_rating)) <= 1e-9, 0, avg(norm_rating)) AS mean_norm_rating,
       max(norm_rating) AS best_norm_rating, count(*) FILTER (norm_rating > 0) AS n_positive
FROM centered WHERE isfinite(norm_rating) GROUP BY product_id
"""

SCORE_CHANGES = f"""
WITH {PARSED_REVIEWS_CTE},
archive AS (WITH {REVIEWS_CTE} SELECT product_id, user_id, rating FROM reviews),
old_scores AS (
    WITH reviews AS (FROM archive), {RANKED_PRODUCTS_CTE}
    SELECT product_id, max_norm_rating AS old_score FROM ranked
),
new_scores AS (
    WITH reviews AS (FROM archive UNION ALL SELECT product_id, user_id, rating FROM new_reviews),
    {RANKED_PRODUCTS_CTE}
    SELECT product_id, max_norm_rating AS new_score FROM ranked
)
SELECT product_id, old_score, new_score FROM old_scores FULL JOIN new_scores USING (product_id)
WHERE old_score IS NULL OR new_score IS NULL
   OR (old_score <> new_score AND abs(old_score - new_score) > 1e-9)
"""

LATEST_REVIEWS = f"""
WITH {REVIEWS_CTE}, {PARSED_REVIEWS_CTE}
SELECT * FROM (
    SELECT product_id, user_id, rating,
           epoch(date_trunc('second', reviewed_at))::BIGINT AS review_time, false AS is_new
    FROM reviews
    UNION ALL SELECT product_id, user_id, rating, review_time, true FROM new_reviews
)
WHERE isfinite(rating)
QUALIFY row_number() OVER (
    PARTITION BY product_id, user_id ORDER BY review_time DESC NULLS LAST, is_new DESC, rating DESC
) = 1
"""

_ALTERNATING_UPDATE_CTES = ",".join(f"""
levels_{i} AS (
    SELECT user_id, avg(rating - effect) AS level
    FROM rated JOIN effects_{i - 1} USING (product_id) GROUP BY user_id
),
effects_{i} AS (
    SELECT product_id, count(*) AS n_reviews, avg(rating - level) AS effect
    FROM rated JOIN levels_{i} USING (user_id) GROUP BY product_id
)""" for i in range(1, 6))

PRODUCT_EFFECTS = f"""
WITH {REVIEWS_CTE},
rated AS (FROM reviews WHERE isfinite(rating)),
effects_0 AS (SELECT DISTINCT product_id, 0::DOUBLE AS effect FROM rated), {_ALTERNATING_UPDATE_CTES}
SELECT product_id, n_reviews, if(abs(effect) <= 1e-9, 0, effect) AS effect FROM effects_5
"""
