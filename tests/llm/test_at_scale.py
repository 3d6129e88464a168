"""Scalability tests for the text operators."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tallymeans.llm import groups, queries

# Number of times each query's plans send the document text to Python workers.
EXPECTED_PYTHON_PASSES = {
    queries.exact_duplicates: 0,
    queries.line_frequency_rules: 0,
    queries.packed_pieces: 1,
    queries.bpe_round_trip: 1,
    queries.simhash_components: 1,
    queries.secret_spans: 1,
}


def patch_post_action_hook(monkeypatch, hook) -> None:
    def wrap_action(action):
        def wrapper(df):
            result = action(df)
            hook(df)
            return result

        return wrapper

    for name in ("checkpoint", "collect", "count", "toArrow"):
        monkeypatch.setattr(DataFrame, name, wrap_action(getattr(DataFrame, name)))

    original_write = DataFrameWriter.parquet

    def write_with_hook(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        hook(writer._df)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_hook)


def test_salting_spreads_hot_key_evenly_across_partitions(spark, settings):
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(30_000).withColumn("key", F.expr("if(id % 3 = 0, -1, id)"))
    counted_df = groups.SaltedGroups(skewed_df, ["key"], "id").with_totals(
        n=F.count("*")
    )
    partition_stats = (
        counted_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("n"))
        .collect()
    )
    assert len(partition_stats) == 8
    assert all(
        n_rows < 1.1 * 30_000 / 8 and max_group_size == 10_000
        for _, n_rows, max_group_size in partition_stats
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(groups, "SIEVE_WORDS", 2**10)
    matched_df, unmatched_df = groups.BloomFilter(spark.range(5000), "id").split(
        spark.range(100_000), "id"
    )
    assert unmatched_df.agg(F.min("id")).first()[0] >= 5000
    assert matched_df.count() == 100_000 - unmatched_df.count() < 5000 + 0.02 * 95_000
