"""DuckDB SQL equivalents of the word queries."""

from tallymeans.queries.inputs_sql import TOKENS_CTE, split_fields, utf16_length

ROW_COUNT = "SELECT count(*) AS n_rows FROM corpus_lines"

TOKENIZE = f"WITH {TOKENS_CTE} SELECT doc_id, token_no, word FROM tokens"

TERM_FREQUENCIES = (
    f"WITH {TOKENS_CTE} SELECT doc_id, word, count(*) AS n FROM tokens GROUP BY ALL"
)

WORD_COUNT = f"WITH {TOKENS_CTE} SELECT word, count(*) AS n FROM tokens GROUP BY word"

WORD_COUNT_WITH_MONTHS = f"""
WITH {TOKENS_CTE}
SELECT word, count(*) AS n,
       date_trunc('month', min(loaded_at))::DATE AS first_month,
       date_trunc('month', max(loaded_at))::DATE AS last_month
FROM tokens GROUP BY word
"""

DISTINCT_WORD_COUNT = (
    f"WITH {TOKENS_CTE} SELECT count(DISTINCT word) AS n_words FROM tokens"
)

AVG_WORD_LENGTH = f"""
WITH {TOKENS_CTE}
SELECT coalesce(sum({utf16_length("word")}), 0)::BIGINT AS total_length, count(*) AS n_words,
       total_length // nullif(n_words, 0) AS avg_word_length
FROM (SELECT DISTINCT word FROM tokens)
"""

WORD_STATISTICS_BY_LANGUAGE = rf"""
WITH lines AS (
    SELECT lang, unnest(if(pieces[-1] = '', pieces[:-2], pieces)) AS line
    FROM (SELECT lang, regexp_split_to_array(text, '\r\n|\r|\n') AS pieces FROM documents)
),
line_counts AS (SELECT lang, count(*) AS n_lines FROM lines GROUP BY lang),
counts AS (
    SELECT lang, word, count(*) AS n
    FROM (SELECT lang, unnest({split_fields("line", " ")}) AS word FROM lines) GROUP BY ALL
),
vocabularies AS (
    SELECT lang, sum(n)::BIGINT AS n_tokens, count(*) AS n_words,
           sum({utf16_length("word")})::BIGINT // count(*) AS avg_word_length
    FROM counts GROUP BY lang
)
SELECT d.lang, coalesce(n_lines, 0) AS n_lines, coalesce(n_tokens, 0) AS n_tokens,
       coalesce(n_words, 0) AS n_words, avg_word_length
FROM (SELECT DISTINCT lang FROM documents) d
LEFT JOIN line_counts l ON l.lang IS NOT DISTINCT FROM d.lang
LEFT JOIN vocabularies v ON v.lang IS NOT DISTINCT FROM d.lang
"""

WORD_LENGTH_HISTOGRAM = f"""
WITH {TOKENS_CTE}
SELECT {utf16_length("word")}::INT AS word_length, count(DISTINCT word) AS n_words,
       count(*) AS n_tokens
FROM tokens GROUP BY word_length
"""

TOP_WORDS = f"""
WITH {TOKENS_CTE},
counts AS (SELECT word, count(*) AS n, count(DISTINCT doc_id) AS n_docs FROM tokens GROUP BY word)
SELECT (row_number() OVER by_frequency)::INT AS rank_no, word, n, n_docs,
       sum(n) OVER by_frequency / sum(n) OVER () AS coverage
FROM counts WINDOW by_frequency AS (ORDER BY n DESC, word)
QUALIFY rank_no <= 1000
"""

TOP_WORDS_PER_FEED = f"""
WITH {TOKENS_CTE},
counts AS (SELECT feed, word, count(*) AS n FROM tokens GROUP BY ALL)
SELECT feed, (row_number() OVER (PARTITION BY feed ORDER BY n DESC, word))::INT AS rank_no,
       word, n, n / sum(n) OVER (PARTITION BY feed) AS share
FROM counts QUALIFY rank_no <= 20
"""

VOCABULARY_GROWTH = f"""
WITH {TOKENS_CTE},
days AS (
    SELECT written_at::DATE AS written_on, count(*) AS n_docs FROM corpus_lines
    WHERE written_at IS NOT NULL GROUP BY ALL
),
first_seen AS (SELECT word, min(written_at)::DATE AS written_on FROM tokens GROUP BY word)
SELECT written_on, n_docs, count(word) AS n_new_words,
       (sum(count(word)) OVER (ORDER BY written_on))::BIGINT AS n_words
FROM days LEFT JOIN first_seen USING (written_on) GROUP BY written_on, n_docs
"""
