"""Exact word statistics over a table of one-line documents.

Documents need a ``line`` column, plus ``doc_id`` for per-document results. Tokenization is defined
by ``functions.text.words``. All counts are partially aggregated before the shuffle, so a hot word
shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymeans.arguments import require_non_negative
from tallymeans.functions.draws import DEFAULT_SEED, random_bucket
from tallymeans.functions.numbers import truncated_quotient
from tallymeans.functions.text import split_lines, utf16_length, words
from tallymeans.functions.times import day_of
from tallymeans.operators.ranking import top_per_group, top_rows
from tallymeans.operators.skew import with_salt_bucket
from tallymeans.sources.shards import ensure_min_partitions


def tokenize(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, token_no, word`` for every token, with zero-based positions."""
    return docs.select("doc_id", F.posexplode(words("line")).alias("token_no", "word"))


def explode_words(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per token, containing ``keep_cols`` and ``word``."""
    return docs.select(*keep_cols, F.explode(words("line")).alias("word"))


def compute_term_frequencies(docs: DataFrame) -> DataFrame:
    """Return the term frequencies of each document as ``doc_id, word, n``.

    Each document is a single row, so its words are sorted and run-length encoded within that row.
    A ``groupBy`` would shuffle nearly every token in the corpus.
    """
    sorted_words = docs.select("doc_id", F.sort_array(words("line")).alias("words"))
    run_ends = F.filter(
        F.sequence(F.lit(0), F.size("words")),
        lambda end: (end > 0)
        & ~F.get("words", end - 1).eqNullSafe(F.get("words", end)),
    )
    runs = F.transform(
        "run_ends",
        lambda end, run_no: F.struct(
            F.get("words", end - 1).alias("word"),
            (end - F.coalesce(F.get("run_ends", run_no - 1), F.lit(0)))
            .cast("bigint")
            .alias("n"),
        ),
    )
    return sorted_words.withColumn("run_ends", run_ends).select(
        "doc_id", F.inline(runs)
    )


def count_words(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return word counts as ``word, n``, for the whole corpus or per ``by`` group."""
    return explode_words(docs, *by).groupBy(*by, "word").agg(F.count("*").alias("n"))


def count_words_salted(
    docs: DataFrame, n_buckets: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``word, n, bucket_counts`` using a salted two-stage aggregation.

    All occurrences of a word within one document go to the same salt bucket.
    """
    salted = with_salt_bucket(
        explode_words(docs, "doc_id"), n_buckets, ["doc_id", "word"], seed
    )
    subtotals = salted.groupBy("word", "bucket_no").agg(F.count("*").alias("n"))
    bucket_sums = [
        f"sum(if(bucket_no = {bucket_no}, n, 0))" for bucket_no in range(n_buckets)
    ]
    return subtotals.groupBy("word").agg(
        F.sum("n").alias("n"),
        F.expr(f"array({', '.join(bucket_sums)})").alias("bucket_counts"),
    )


def count_words_bucketed(
    docs: DataFrame, n_buckets: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``word, n`` by summing partial counts over random buckets of whole documents."""
    bucketed = docs.withColumn("bucket_no", random_bucket(n_buckets, seed, "doc_id"))
    return (
        count_words(bucketed, by=["bucket_no"])
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def count_words_partitioned(docs: DataFrame, n_partitions: int) -> DataFrame:
    """Return ``word, n`` by summing partial counts over at least ``n_partitions`` partitions.

    Use it for input with few splits, such as a handful of gzip files.
    """
    return count_words(ensure_min_partitions(docs.select("line"), n_partitions))


def count_words_and_documents(docs: DataFrame) -> DataFrame:
    """Return each word's total count and document frequency as ``word, n, n_docs``."""
    return _count_words_with_total(docs).filter(F.col("word").isNotNull())


def summarize_vocabulary(
    counts: DataFrame, by: Sequence[str] = (), **aggs: Column
) -> DataFrame:
    """Return ``n_words, total_length, avg_word_length`` for a table of distinct words.

    The mean is taken over distinct words and truncated; it is null if there are no words. Rows
    with a null word contribute only to the additional aggregates in ``aggs``.
    """
    totals = counts.groupBy(*by).agg(
        *(aggregate.alias(name) for name, aggregate in aggs.items()),
        F.count("word").alias("n_words"),
        F.coalesce(F.sum(utf16_length(F.col("word"))), F.lit(0)).alias("total_length"),
    )
    avg_length = truncated_quotient(F.col("total_length"), F.col("n_words"))
    return totals.withColumn("avg_word_length", avg_length)


def compute_word_statistics(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_docs, n_tokens, n_words, total_length, avg_word_length`` in a single scan.

    Each document is counted on its first token, or on a null word if it has no tokens.
    A null line does not count as a document, but its group still appears in the result.
    """
    tokens = docs.select(
        *by,
        F.col("line").isNotNull().alias("is_doc"),
        F.posexplode_outer(words("line")).alias("token_no", "word"),
    )
    is_doc_start = F.col("is_doc") & (F.coalesce("token_no", F.lit(0)) == 0)
    counts = tokens.groupBy(*by, "word").agg(
        F.count_if(is_doc_start).alias("n_docs"), F.count("token_no").alias("n")
    )
    return summarize_vocabulary(
        counts,
        by,
        n_docs=F.coalesce(F.sum("n_docs"), F.lit(0)),
        n_tokens=F.coalesce(F.sum("n"), F.lit(0)),
    )


def split_into_lines(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``line``. A text with no lines yields one null line."""
    return texts.withColumn("lines", split_lines("text")).select(
        *(name for name in texts.columns if name != "text"),
        F.explode_outer("lines").alias("line"),
    )


def compute_word_length_histogram(docs: DataFrame) -> DataFrame:
    """Count distinct words and tokens per word length as ``word_length, n_words, n_tokens``."""
    return (
        count_words(docs)
        .groupBy(utf16_length(F.col("word")).alias("word_length"))
        .agg(F.count("*").alias("n_words"), F.sum("n").alias("n_tokens"))
    )


def get_top_words(docs: DataFrame, limit: int) -> DataFrame:
    """Return ``rank_no, word, n, n_docs, coverage`` for the most frequent words.

    Ties are broken by code point. ``coverage`` is the cumulative share of all tokens up to and
    including this rank.
    """
    require_non_negative(limit=limit)
    ranked = top_rows(_count_words_with_total(docs), _frequency_sort_order(), limit + 1)
    running_window = Window.orderBy("rank_no")
    total = F.first("n").over(running_window)
    coverage = F.try_divide(F.sum("n").over(running_window) - total, total)
    with_coverage = ranked.select(
        "rank_no", "word", "n", "n_docs", coverage.alias("coverage")
    )
    return _drop_total_row(with_coverage)


def get_top_words_per_group(docs: DataFrame, by: str, limit: int) -> DataFrame:
    """Return ``rank_no, word, n, share`` for the most frequent words in each group.

    Ties are broken by code point. Each group's total is held in a null-word row that ranks first,
    so computing shares needs neither a second scan nor a window over the group's whole vocabulary.
    """
    require_non_negative(limit=limit)
    with_sentinel = F.concat("words", F.array(F.lit(None)))
    tokens = _with_words(docs).select(
        by, "n_tokens", F.explode(with_sentinel).alias("word")
    )
    weight = F.when(F.col("word").isNull(), F.col("n_tokens")).otherwise(1)
    counts = tokens.groupBy(by, "word").agg(F.sum(weight).alias("n"))
    ranked = top_per_group(counts, [by], _frequency_sort_order(), limit + 1)
    share = F.try_divide("n", F.max("n").over(Window.partitionBy(by)))
    return _drop_total_row(
        ranked.select(by, "rank_no", "word", "n", share.alias("share"))
    )


def compute_vocabulary_growth(docs: DataFrame) -> DataFrame:
    """Return ``written_on, n_docs, n_new_words, n_words`` per ``written_at`` day with documents."""
    dated_docs = docs.filter(F.col("written_at").isNotNull()).select(
        day_of("written_at").alias("written_on"), "line"
    )
    first_seen = (
        explode_words(dated_docs, "written_on")
        .groupBy("word")
        .agg(F.min("written_on").alias("written_on"))
    )
    events = dated_docs.select("written_on", F.lit(True).alias("is_doc")).unionByName(
        first_seen.select("written_on", F.lit(False).alias("is_doc"))
    )
    daily = events.groupBy("written_on").agg(
        F.count_if("is_doc").alias("n_docs"),
        F.count_if(~F.col("is_doc")).alias("n_new_words"),
    )
    # The unpartitioned window holds only one row per calendar day, regardless of corpus size.
    return daily.withColumn(
        "n_words", F.sum("n_new_words").over(Window.orderBy("written_on"))
    )


def _count_words_with_total(docs: DataFrame) -> DataFrame:
    """Return ``word, n, n_docs``, plus a null-word row whose ``n`` is the total token count.

    Each document emits its words, then its distinct words, then a null sentinel. This gives all
    three counts in one aggregation, and the total row ranks first when sorted by frequency.
    """
    entries = F.concat("words", F.array_distinct("words"), F.array(F.lit(None)))
    tokens = _with_words(docs).select(
        "n_tokens", F.posexplode(entries).alias("place", "word")
    )
    is_occurrence = F.col("place") < F.col("n_tokens")
    weight = F.when(F.col("word").isNull(), F.col("n_tokens")).otherwise(
        is_occurrence.cast("int")
    )
    return tokens.groupBy("word").agg(
        F.sum(weight).alias("n"), F.count_if(~is_occurrence).alias("n_docs")
    )


def _with_words(docs: DataFrame) -> DataFrame:
    return docs.withColumn("words", words("line")).withColumn(
        "n_tokens", F.size("words")
    )


def _frequency_sort_order() -> list[Column]:
    return [F.desc("n"), F.asc_nulls_first("word")]


def _drop_total_row(ranked: DataFrame) -> DataFrame:
    """Drop the null-word total row at rank 1 and renumber the remaining ranks."""
    return ranked.filter(F.col("rank_no") > 1).withColumn(
        "rank_no", F.col("rank_no") - 1
    )
