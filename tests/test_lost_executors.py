"""Test that multi-step jobs give the same result when executors lose cached blocks and shuffle output between steps."""

import pytest
from pyspark.sql import DataFrameWriter

from tasteflow.plans import history, links, models
from tests.support import assert_same_rows, to_pandas


def lose_cached_blocks_and_shuffle_output(spark):
    spark_env = getattr(spark._jvm, "org.apache.spark.SparkEnv").get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query",
    [
        models.predict_held_out_ratings,
        models.predict_cold_movies,
        links.dense_rating_core,
        links.rating_graph_components,
        history.extend_user_index,
    ],
)
def test_executor_loss_does_not_change_result(spark, awkward_data, monkeypatch, query):
    def write_after_executor_loss(writer, *args, **kwargs):
        lose_cached_blocks_and_shuffle_output(spark)
        original_write(writer, *args, **kwargs)

    expected = to_pandas(query(spark, awkward_data))
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr("tasteflow.session.MAX_CONCURRENT_ACTIONS", 1)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    result = query(spark, awkward_data)
    lose_cached_blocks_and_shuffle_output(spark)
    assert_same_rows(result, expected, tolerance=1e-4)
