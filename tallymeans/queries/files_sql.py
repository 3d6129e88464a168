"""DuckDB reference SQL for the raw file queries."""

from tallymeans.queries.inputs_sql import (
    PARSED_REVIEWS_CTE,
    RANKED_PRODUCTS_CTE,
    split_fields,
    is_number,
)
from tallymeans.queries.words_sql import AVG_WORD_LENGTH

_VALIDATED_LABELED_POINTS_CTE = f"""
checked_labeled_points AS (
    SELECT *, CASE WHEN len(f) <> 3 THEN 'bad_width'
                   WHEN NOT ({is_number("f[1]")} AND {is_number("f[2]")}) THEN 'bad_number'
                   WHEN regexp_full_match(f[3], '[+]?0*[0-5]|-0+') THEN 'ok'
                   ELSE 'bad_label' END AS status
    FROM (SELECT *, {split_fields("line", ",")} AS f FROM clustered_lines)
)"""

_VALIDATED_POINTS_CTE = f"""
checked_points AS (
    SELECT *, CASE WHEN len(f) <> 9 THEN 'bad_width'
                   WHEN len(list_filter(f[:8], lambda x: {is_number("x")})) = 8 THEN 'ok'
                   ELSE 'bad_number' END AS status
    FROM (SELECT *, {split_fields("line", " ")} AS f FROM vector_lines)
)"""

TEXT_LINES = r"""
SELECT unnest(regexp_split_to_array(text || chr(10), '\r\n|\r|\n')[:-2]) AS line FROM documents
"""

REVIEW_OUTCOMES = f"""
WITH {PARSED_REVIEWS_CTE}
SELECT line_id, status, product_id, user_id, rating
FROM checked_reviews LEFT JOIN new_reviews USING (line_id)
"""

LABELED_POINT_OUTCOMES = f"""
WITH {_VALIDATED_LABELED_POINTS_CTE}
SELECT line_id AS point_id, status,
       if(status = 'ok', try_cast(f[:2] AS DOUBLE[]), NULL) AS features,
       if(status = 'ok', try_cast(f[3] AS INT), NULL) AS cluster_no
FROM checked_labeled_points
"""

POINT_OUTCOMES = f"""
WITH {_VALIDATED_POINTS_CTE}
SELECT line_id AS point_id, status,
       if(status = 'ok', try_cast(f[:8] AS DOUBLE[]), NULL) AS features
FROM checked_points
"""

INPUT_FILE_AUDIT = f"""
WITH {PARSED_REVIEWS_CTE}, {_VALIDATED_LABELED_POINTS_CTE}, {_VALIDATED_POINTS_CTE}
SELECT table_name, file_name, count(*) AS n_lines, count(*) FILTER (status <> 'ok') AS n_bad,
       min(line_id) FILTER (status <> 'ok') AS first_bad_id,
       count(*) - count(DISTINCT line) AS n_repeated
FROM (
    SELECT 'review_lines' AS table_name, * FROM checked_reviews
    UNION ALL SELECT 'clustered_lines', * FROM checked_labeled_points
    UNION ALL SELECT 'vector_lines', * FROM checked_points
)
GROUP BY table_name, file_name
"""

WORD_STATISTICS = f"""
SELECT (SELECT count(*) FROM corpus_lines) AS n_docs, n_words, total_length, avg_word_length
FROM ({AVG_WORD_LENGTH})
"""

TOP_PRODUCTS_OF_FILES = f"""
WITH {PARSED_REVIEWS_CTE}, reviews AS (FROM new_reviews), {RANKED_PRODUCTS_CTE}
SELECT rank_no::INT AS rank_no, product_id, max_norm_rating FROM ranked WHERE rank_no <= 10
"""
