"""Test that results are unchanged when executor loss removes cached blocks and shuffle outputs."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tallymeans.queries import clusters, files, kmeans, ratings
from tests.helpers import assert_same_rows


def simulate_executor_loss(spark) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize(
    "query",
    [
        ratings.products_by_rating,
        ratings.alternating_rating_centering,
        clusters.sample_pair_distances,
        kmeans.kmeans_fit,
        files.kmeans_sweep_job,
    ],
)
def test_query_recovers_from_executor_loss_after_each_action(
    spark, odd_dir, monkeypatch, query
):
    expected = query(spark, odd_dir).collect()

    def inject_executor_loss(action):
        def wrapper(*args):
            result = action(*args)
            simulate_executor_loss(spark)
            return result

        return wrapper

    for name in ("checkpoint", "collect", "count", "toArrow"):
        monkeypatch.setattr(
            DataFrame, name, inject_executor_loss(getattr(DataFrame, name))
        )
    assert_same_rows(query(spark, odd_dir).collect(), expected)
    assert not spark._jsc.getPersistentRDDs()
