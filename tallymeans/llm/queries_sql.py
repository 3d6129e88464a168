"""DuckDB reference SQL for two of the queries. Assumes that document ids are unique."""

EXACT_DUPLICATES = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

LINE_FREQUENCY_RULES = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
lines AS (
    SELECT doc_id, source, line,
           lower(trim(regexp_replace(
               regexp_replace(line, '[\x20\x09-\x0D]+', ' ', 'g'), '[0-9]+', '0', 'g'))) AS normal
    FROM (SELECT doc_id, source, unnest(string_split(body, chr(10))) AS line FROM docs)
    WHERE normal <> ''
),
counted AS (
    SELECT *,
           count(DISTINCT doc_id) OVER (PARTITION BY source, normal) AS n,
           count(DISTINCT doc_id) OVER (PARTITION BY source) AS host_size
    FROM lines
),
by_line AS (
    SELECT doc_id,
           count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (frequent) AS n_removed_lines,
           sum(length(line) + 1) FILTER (frequent) AS n_chars
    FROM (SELECT *, n > 30 OR n >= 5 AND n > 0.05 * host_size AS frequent FROM counted)
    GROUP BY doc_id
),
repeated AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
               unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS three
        FROM docs
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
),
by_word AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered FROM repeated)
    GROUP BY doc_id
),
signals AS (
    SELECT doc_id,
           length(body) AS size,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(n_removed_lines, 0) AS n_removed_lines,
           least(coalesce(n_chars, 0), size)::BIGINT AS n_removed_chars
    FROM docs LEFT JOIN by_line USING (doc_id) LEFT JOIN by_word USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 2 * n_removed_chars <= size AS kept,
       n_removed_lines, n_removed_chars
FROM signals
"""
