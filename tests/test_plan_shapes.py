"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from tasteflow.model import FactorModel
from tasteflow.operators import lookups
from tasteflow.operators.ratings import PAIR_KEYS
from tasteflow.operators.scoring import score_pairs
from tasteflow.plans import history, quality, respondents, serving
from tests.support import assert_same_rows, get_executed_plan, to_pandas

NO_AUTOMATIC_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}
BUILT_IN_ONLY_QUERIES = [
    history.ratings_profile,
    history.most_rated_movies,
    history.split_sizes,
    history.user_activity_summary,
    quality.stored_model_rmse_fanout,
    respondents.draw_questionnaires,
    respondents.unseen_candidates,
    serving.score_requested_pairs,
]


@pytest.fixture
def plan_of(spark, spark_settings, awkward_data):
    """Return a function that gets a query's physical plan with automatic broadcast joins disabled."""

    def get_plan(query):
        with spark_settings(NO_AUTOMATIC_BROADCAST):
            return get_executed_plan(query(spark, awkward_data))

    return get_plan


@pytest.mark.parametrize("query", BUILT_IN_ONLY_QUERIES)
def test_relational_queries_avoid_python_udfs_and_cross_joins(plan_of, query):
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [serving.stored_model_top50, serving.movie_audiences, serving.similar_movies],
)
def test_top_k_searches_avoid_row_wise_udfs_and_cross_joins(plan_of, query):
    assert not re.search("BatchEvalPython|CartesianProduct|NestedLoop", plan_of(query))


def test_salted_joins_preserve_column_pruning_and_filter_pushdown(plan_of):
    plan = plan_of(quality.stored_model_rmse)
    assert (
        "salt" in plan
        and "PushedFilters: [IsNotNull(" in plan
        and "load_date" not in plan
    )


def test_scoring_uses_shuffled_hash_joins_unless_vectors_exceed_size_limit(
    plan_of, monkeypatch
):
    plan = plan_of(serving.score_requested_pairs)
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan
    monkeypatch.setattr(lookups, "MAX_HASHED_BYTES", 0)
    assert "ShuffledHashJoin" not in plan_of(serving.score_requested_pairs)


def test_ratings_profile_uses_single_scan(plan_of):
    assert plan_of(history.ratings_profile).count("FileScan") == 1


def test_most_rated_uses_partial_aggregation_and_avoids_global_sort(plan_of):
    plan = plan_of(history.most_rated_movies)
    assert (
        "partial_count" in plan
        and "TakeOrderedAndProject" in plan
        and "rangepartitioning" not in plan
    )
    assert (
        "PushedFilters: [IsNotNull(" in plan
        and "load_date" not in plan
        and "genres" not in plan
    )


def test_scoring_uses_salted_join_when_model_size_is_unknown(spark):
    users, movies = (
        spark.createDataFrame([(1, [2.0])], [key, "features"]) for key in PAIR_KEYS
    )
    model = FactorModel(users.join(users.select("user_id"), "user_id"), movies, rank=1)
    scored = score_pairs(
        spark.createDataFrame([(1, 1), (1, 1), (2, 1)], PAIR_KEYS), model
    )
    assert "salt" in get_executed_plan(scored) and [
        row.score for row in scored.collect()
    ] == [4.0, 4.0]


@pytest.mark.parametrize("hot_id", [7, None], ids=["copies of one pair", "null ids"])
def test_scoring_spreads_hot_key_across_partitions_and_preserves_rows(
    spark, spark_settings, hot_id
):
    def skewed_id(modulus):
        return F.when(F.col("id") % 3 == 0, F.lit(hot_id)).otherwise(
            F.col("id") % modulus
        )

    pairs = spark.range(30_000, numPartitions=60).select(
        skewed_id(1_009).alias("user_id"), skewed_id(997).alias("movie_id")
    )
    users, movies = (
        spark.range(900).select(F.col("id").alias(key), F.array("id").alias("features"))
        for key in PAIR_KEYS
    )
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "20",
    }
    with spark_settings(NO_AUTOMATIC_BROADCAST | shuffle_conf):
        scored = score_pairs(
            pairs, FactorModel(users, movies, rank=1), keep_unknown=True
        )
        scored = to_pandas(scored.withColumn("task", F.spark_partition_id()))

    assert scored.task.value_counts(normalize=True).max() < 0.12
    expected = to_pandas(
        pairs.selectExpr(
            "*",
            "if(greatest(user_id, movie_id) < 900, user_id * movie_id, NULL) AS score",
        )
    )
    assert_same_rows(scored[expected.columns], expected)
