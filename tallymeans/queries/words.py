"""Word count and vocabulary queries over the corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymeans.operators import skew, word_sketches, words
from tallymeans.plans.incremental import MonthlyWordCounts
from tallymeans.queries.inputs import load_corpus
from tallymeans.sources.folders import new_work_path
from tallymeans.sources.shards import ensure_min_partitions
from tallymeans.sources.tables import read_table, write_table

N_BUCKETS = 8


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all documents, including blanks and duplicates."""
    return load_corpus(spark, data_dir).agg(F.count("*").alias("n_rows"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token, with its position in the document."""
    return words.tokenize(load_corpus(spark, data_dir))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in each document."""
    return words.compute_term_frequencies(
        ensure_min_partitions(load_corpus(spark, data_dir))
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the corpus."""
    return words.count_words(load_corpus(spark, data_dir))


def word_count_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words using 8 random salt buckets, and include each bucket's subtotal."""
    return words.count_words_salted(load_corpus(spark, data_dir), N_BUCKETS)


def word_count_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words after assigning each document to one of 8 random buckets."""
    return words.count_words_bucketed(load_corpus(spark, data_dir), N_BUCKETS)


def word_count_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words using at least 8 partitions."""
    return words.count_words_partitioned(load_corpus(spark, data_dir), N_BUCKETS)


def word_count_incremental(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Build a word count table incrementally, merging one month of documents at a time."""
    path = path or new_work_path(spark, "word-counts")
    counts = MonthlyWordCounts(spark, path)
    counts.catch_up(load_corpus(spark, data_dir))
    return counts.read()


def distinct_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact vocabulary size."""
    return words.summarize_vocabulary(word_count(spark, data_dir)).select("n_words")


def avg_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean length of the distinct words, truncated to an integer."""
    summary_df = words.summarize_vocabulary(word_count(spark, data_dir))
    return summary_df.select("total_length", "n_words", "avg_word_length")


def word_statistics_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, token count, vocabulary size and mean word length per language."""
    docs = ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("lang", "text")
    )
    return words.compute_word_statistics(
        words.split_into_lines(docs), by=["lang"]
    ).select(
        "lang",
        F.col("n_docs").alias("n_lines"),
        "n_tokens",
        "n_words",
        "avg_word_length",
    )


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct words and total occurrences per word length."""
    return words.compute_word_length_histogram(load_corpus(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1000 most frequent words and their cumulative coverage of the corpus."""
    return words.get_top_words(load_corpus(spark, data_dir), limit=1000)


def top_words_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words in each feed."""
    return words.get_top_words_per_group(load_corpus(spark, data_dir), "feed", limit=20)


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of new words and the cumulative vocabulary size by date written."""
    return words.compute_vocabulary_growth(load_corpus(spark, data_dir))


def salt_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a deterministic salt bucket to distribute skewed feeds evenly."""
    docs = load_corpus(spark, data_dir).select("doc_id", "feed")
    return skew.with_salt_bucket(docs, N_BUCKETS, ["doc_id"])


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Estimate the per-feed and overall vocabulary sizes from one stored sketch per feed."""
    path = path or new_work_path(spark, "vocabulary-sketches")
    sketches = word_sketches.build_vocabulary_sketches(
        load_corpus(spark, data_dir), "feed"
    )
    stored_sketches = write_table(sketches, path)
    return word_sketches.estimate_vocabulary_size(stored_sketches, "feed")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of the corpus, without a full word count."""
    return word_sketches.find_frequent_words(load_corpus(spark, data_dir), share=0.001)
