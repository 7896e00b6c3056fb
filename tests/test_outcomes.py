"""Tests for joining requests to subsequent ratings."""

from tasteflow.operators import broadcasts
from tasteflow.operators.outcomes import match_outcomes
from tests.support import get_executed_plan, to_sorted_tuples


def test_semi_join_filters_ratings_before_aggregation_without_broadcast(
    spark, spark_settings, monkeypatch
):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 0)
    ratings = spark.range(5_000).selectExpr(
        "id % 1000 user_id", "id % 2 movie_id", "id ts", "id % 5D rating"
    )
    requests = spark.range(20).selectExpr(
        "id request_id", "id user_id", "int(id % 2) movie_id", "id + 900 ts"
    )
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        outcomes = match_outcomes(requests, ratings)
        assert "LeftSemi" in get_executed_plan(outcomes).split("partial_max(rating")[1]
        assert to_sorted_tuples(outcomes) == [
            (i, i, i % 2, i % 5, 100) for i in range(20)
        ]
