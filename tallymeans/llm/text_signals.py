"""Per-document text statistics for rule-based filtering, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymeans.llm.corpus import WORD_PATTERN, text_or_empty, unique_column_name

SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# A word counts as repeated if it is part of an n-gram of this size that occurs more than once.
_NGRAM_SIZE = 3


def with_text_signals(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add the following columns without a shuffle. All counts are 0 for a null or empty text.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: characters that are typical of markup;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in any trigram that occurs more than once;
    - ``base_failed``: whether the text has too few words or too many repeated ones.
    """
    text = text_or_empty()
    words_col, lines_col, ngrams_col, starts_col = (
        unique_column_name(docs, name)
        for name in ("words", "lines", "windows", "firsts")
    )
    # Give each intermediate result its own column so that Spark evaluates it only once.
    with_arrays = (
        docs.withColumn(words_col, F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))
        .withColumn(
            lines_col,
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn(ngrams_col, _sorted_ngram_hashes(F.col(words_col)))
        .withColumn(starts_col, _repeated_ngram_positions(F.col(ngrams_col)))
    )
    repeated_positions = F.flatten(
        F.transform(
            starts_col, lambda start: F.sequence(start, start + _NGRAM_SIZE - 1)
        )
    )
    counts = {
        "n_words": F.size(words_col),
        "word_chars": F.length(F.concat_ws("", words_col)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines_col) - F.size(F.array_distinct(lines_col)),
        "n_repeat_words": F.size(F.array_distinct(repeated_positions)),
    }
    with_counts = with_arrays.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return with_counts.drop(words_col, lines_col, ngrams_col, starts_col).withColumn(
        "base_failed", failed
    )


def _sorted_ngram_hashes(words: Column) -> Column:
    """Return each n-gram's 64-bit hash and position, sorted so that duplicates are adjacent."""
    n_ngrams = F.greatest(F.size(words) - (_NGRAM_SIZE - 1), F.lit(0))
    ngrams = F.arrays_zip(
        *(F.slice(words, offset + 1, n_ngrams) for offset in range(_NGRAM_SIZE))
    )
    return F.sort_array(
        F.transform(
            ngrams,
            lambda ngram, i: F.struct(
                F.xxhash64(ngram).alias("hash"), i.alias("place")
            ),
        )
    )


def _repeated_ngram_positions(sorted_ngrams: Column) -> Column:
    """Return the start positions of repeated n-grams by comparing adjacent sorted hashes."""
    pairs = F.zip_with(
        sorted_ngrams,
        F.slice(sorted_ngrams, 2, F.size(sorted_ngrams)),
        lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["place"], b["place"])),
    )
    return F.flatten(F.filter(pairs, lambda pair: pair.isNotNull()))
