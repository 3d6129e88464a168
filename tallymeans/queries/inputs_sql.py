"""DuckDB SQL expressions and CTEs shared by the other ``*_sql`` modules."""

_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def split_fields(line: str, separator: str) -> str:
    """Return SQL that splits a line into fields and drops trailing empty ones."""
    return f"""CASE WHEN {line} = '' THEN ['']
                    WHEN rtrim({line}, '{separator}') = '' THEN []
                    ELSE string_split(rtrim({line}, '{separator}'), '{separator}') END"""


def utf16_length(word: str) -> str:
    """Return SQL for the length in UTF-16 code units; code points above U+FFFF count as two."""
    return rf"(length({word}) + len(regexp_extract_all({word}, '[\x{{10000}}-\x{{10FFFF}}]')))"


def is_number(text: str) -> str:
    """Return SQL that checks for a finite decimal number, allowing surrounding spaces."""
    return f"""coalesce(regexp_full_match({text}, ' *{_DECIMAL_PATTERN} *')
                        AND isfinite(try_cast({text} AS DOUBLE)), false)"""


def is_valid_vector(vector: str, width: int) -> str:
    """Return SQL that checks whether a vector has exactly ``width`` values, all finite."""
    return f"""coalesce(len({vector}) = {width}
                        AND len(list_filter({vector}, lambda x: isfinite(x))) = {width}, false)"""


def sqdist(left: str, right: str, width: int) -> str:
    """Return SQL for the squared Euclidean distance between two vectors."""
    diffs = [f"({left}[{i}] - {right}[{i}])" for i in range(1, width + 1)]
    return "(" + " + ".join(f"{diff} * {diff}" for diff in diffs) + ")"


def mean_vector(vector: str, width: int) -> str:
    """Return a SQL aggregate for the element-wise mean of a vector column."""
    return "[" + ", ".join(f"avg({vector}[{i}])" for i in range(1, width + 1)) + "]"


TOKENS_CTE = f"""
tokens AS (
    SELECT doc_id, feed, written_at, loaded_at,
           generate_subscripts(words, 1)::INT - 1 AS token_no, unnest(words) AS word
    FROM (SELECT *, {split_fields("line", " ")} AS words FROM corpus_lines)
)"""

REVIEWS_CTE = """
reviews AS (
    SELECT * FROM product_reviews
    WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL
)"""

# The next two CTEs require a preceding CTE named ``reviews``.
CENTERED_RATINGS_CTE = """
centered AS (
    SELECT *, rating - sum(rating) OVER by_user / count(*) OVER by_user AS norm_rating,
           count(*) OVER by_user AS user_reviews
    FROM reviews WINDOW by_user AS (PARTITION BY user_id)
)"""
RANKED_PRODUCTS_CTE = f"""{CENTERED_RATINGS_CTE},
ranked AS (
    SELECT product_id, max(norm_rating) AS max_norm_rating,
           row_number() OVER (ORDER BY round(max(norm_rating), 9) DESC, product_id) AS rank_no
    FROM centered WHERE norm_rating > 0 AND NOT isnan(norm_rating)
    GROUP BY product_id
)"""

PARSED_REVIEWS_CTE = f"""
checked_reviews AS (
    SELECT *, CASE WHEN len(f) < 3 THEN 'too_few_fields'
                   WHEN trim(f[3], ' ') = 'NaN' OR {is_number("f[3]")} THEN 'ok'
                   ELSE 'bad_rating' END AS status
    FROM (SELECT *, {split_fields("line", ",")} AS f FROM review_lines)
),
new_reviews AS (
    SELECT line_id, file_name, f[1] AS product_id, f[2] AS user_id,
           try_cast(f[3] AS DOUBLE) AS rating,
           try_cast(regexp_extract(f[4], '^[0-9]{{1,10}}$') AS BIGINT) AS review_time
    FROM checked_reviews WHERE status = 'ok'
)"""

MAP_POINTS_CTE = f"""
points AS (
    SELECT point_id, features, cluster_no FROM clustered_points
    WHERE {is_valid_vector("features", 2)} AND cluster_no BETWEEN 0 AND 5
)"""

VECTORS_CTE = f"""
points AS (SELECT * FROM vector_points WHERE {is_valid_vector("features", 8)})"""

EMBEDDINGS_CTE = f"""
points AS (
    SELECT vec_id AS point_id, embedding::DOUBLE[] AS features, label AS cluster_no FROM embeddings
    WHERE {is_valid_vector("embedding", 64)} AND label BETWEEN 0 AND 9
)"""

NAN = "'NaN'::DOUBLE"

# Silhouette coefficient from columns ``a`` and ``b``; ``b`` is null if there is no other cluster.
SILHOUETTE_EXPR = f"coalesce((b - a) / nullif(greatest(a, b), 0), {NAN})"
