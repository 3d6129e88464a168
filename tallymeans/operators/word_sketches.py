"""Estimate word statistics with fixed-size sketches, for vocabularies too large to count exactly."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymeans.functions.rows import merge_group
from tallymeans.functions.text import words
from tallymeans.operators.words import explode_words

# 2**14 HyperLogLog registers: about 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def build_vocabulary_sketches(docs: DataFrame, by: str) -> DataFrame:
    """Return ``n_docs`` and a mergeable HLL ``sketch`` of distinct words for each ``by`` group."""
    tokens = docs.select(
        by, F.posexplode_outer(words("line")).alias("token_no", "word")
    )
    # Hash the words first: the sketch ignores empty strings, but they count as words here.
    word_hash = F.when(F.col("word").isNotNull(), F.xxhash64("word"))
    is_first = F.coalesce("token_no", F.lit(0)) == 0
    partial_sketches = (
        tokens.select(
            by, merge_group(), is_first.alias("opens_doc"), word_hash.alias("word_hash")
        )
        .groupBy(by, "merge_group")
        .agg(
            F.count_if("opens_doc").alias("n_docs"),
            F.hll_sketch_agg("word_hash", HLL_PRECISION_BITS).alias("sketch"),
        )
    )
    return partial_sketches.groupBy(by).agg(
        F.sum("n_docs").alias("n_docs"), F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_vocabulary_size(sketches: DataFrame, by: str) -> DataFrame:
    """Return ``is_total, n_docs, n_words`` per ``by`` group and overall, using only the sketches.

    A group may have several sketches, such as one per day; words they share are counted once.
    """
    n_words = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    aggregates = [
        F.coalesce(F.sum("n_docs"), F.lit(0)).alias("n_docs"),
        F.coalesce(n_words, F.lit(0)).alias("n_words"),
    ]
    per_group = (
        sketches.groupBy(by).agg(*aggregates).withColumn("is_total", F.lit(False))
    )
    overall = sketches.agg(*aggregates).withColumn("is_total", F.lit(True))
    return per_group.unionByName(overall, allowMissingColumns=True).select(
        "is_total", by, "n_docs", "n_words"
    )


def find_frequent_words(docs: DataFrame, share: float) -> DataFrame:
    """Return ``word, n, n_tokens`` for words that account for at least ``share`` of all tokens.

    No word below ``share / 2`` is returned, and the error in ``n`` is at most
    ``share * n_tokens / 4``. These bounds are deterministic: a frequent-items sketch with ``m``
    counters has an error of at most ``3.5 / m`` of its input size, even after merging.
    """
    if not 2e-5 <= share <= 1:
        raise ValueError(f"share must be between 0.00002 and 1, got {share!r}")
    n_counters = math.ceil(3.5 / (share / 4))
    n_candidates = math.ceil(2 / share)

    partial_sketches = (
        explode_words(docs.select("line", merge_group()), "merge_group")
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {n_counters})").alias("sketch"),
            F.count("*").alias("n_tokens"),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant avoids that on empty partitions.
    merged = partial_sketches.groupBy(F.lit("corpus")).agg(
        F.expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    candidates = merged.select(
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {n_candidates})")).alias(
            "word", "n"
        ),
        "n_tokens",
    )
    return candidates.filter(F.col("n") >= F.col("n_tokens") * (0.75 * share))
