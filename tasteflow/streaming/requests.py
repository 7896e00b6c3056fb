"""Streaming jobs that serve prediction requests and match them to subsequent ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.functions.numbers import floor_div
from tasteflow.model import FactorModel
from tasteflow.operators.broadcasts import prefilter
from tasteflow.operators.outcomes import (
    ATTRIBUTION_WINDOW_SECONDS,
    earliest_outcomes,
    match_outcomes,
    get_timestamped_requests,
)
from tasteflow.operators.ratings import PAIR_KEYS
from tasteflow.operators.scoring import score_requests_with_status
from tasteflow.session import run_concurrently
from tasteflow.sources.storage import join_path, materialize
from tasteflow.sources.upserts import UpsertTable, appended
from tasteflow.streaming.runner import deduplicate_stream, for_each_batch

RESPONSE_SCHEMA = (
    "request_id bigint, user_id bigint, movie_id bigint, status string, score double"
)
REQUEST_LOG_SCHEMA = (
    "user_id bigint, movie_id bigint, ts bigint, request_id bigint, week int"
)
RATING_LOG_SCHEMA = (
    "user_id bigint, movie_id bigint, ts bigint, rating double, week int"
)
OUTCOME_SCHEMA = "request_id bigint, user_id bigint, movie_id bigint, rating double, delay_seconds bigint"
# Invalid timestamps would create too many weekly partitions. Times before 1970 share one, as do those after 2099.
FIRST_WEEK, LAST_WEEK = -1, 6_783


def responses_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the output table of :func:`serve_requests`."""
    return UpsertTable(spark, join_path(output, "responses"), RESPONSE_SCHEMA, appended)


def outcomes_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the output table of :func:`track_outcomes`."""
    return UpsertTable(
        spark, join_path(output, "outcomes"), OUTCOME_SCHEMA, earliest_outcomes
    )


def serve_requests(
    requests: DataFrame, model: FactorModel, output: str, interval: str | None = None
) -> DataFrame:
    """Deduplicate and score requests, appending one row per request to ``responses``."""
    responses = responses_table(requests.sparkSession, output)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        responses.upsert(
            score_requests_with_status(materialize(batch_df), model), label
        )

    for_each_batch(
        deduplicate_stream(requests, "request_id", *PAIR_KEYS),
        process_batch,
        output,
        interval,
    )
    return responses.read()


def _week_partition() -> Column:
    return F.least(
        F.greatest(floor_div("ts", ATTRIBUTION_WINDOW_SECONDS), F.lit(FIRST_WEEK)),
        F.lit(LAST_WEEK),
    ).cast("int")


def _logged_near(log: UpsertTable, arrived: DataFrame, step: int) -> DataFrame:
    """Read only the ``log`` partitions for the weeks in ``arrived`` and for those weeks offset by ``step``."""
    weeks = {
        week + offset
        for (week,) in arrived.select("week").distinct().collect()
        for offset in (0, step)
    }
    return log.read().where(F.col("week").isin(sorted(weeks)))


def track_outcomes(
    requests: DataFrame, ratings: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain the earliest rating within a week after each request in ``outcomes``. Either side may arrive first.

    A stream-stream join would keep both sides in state indefinitely, and pair every request for a movie with every
    rating of it. Instead, each side is logged to a table partitioned by week. New rows from one side are matched
    against the relevant partitions of the other, and an earlier match replaces the stored one.
    """
    spark = requests.sparkSession
    request_log = UpsertTable(
        spark,
        join_path(output, "request_log"),
        REQUEST_LOG_SCHEMA,
        appended,
        partition_by=["week"],
    )
    rating_log = UpsertTable(
        spark,
        join_path(output, "rating_log"),
        RATING_LOG_SCHEMA,
        appended,
        partition_by=["week"],
    )
    outcomes = outcomes_table(spark, output)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        run_concurrently(
            spark,
            [
                lambda: request_log.upsert(
                    batch_df.where(F.isnotnull("request_id")), label
                ),
                lambda: rating_log.upsert(batch_df.where(F.isnotnull("rating")), label),
            ],
        )
        new_requests = request_log.batch(label)
        new_ratings = rating_log.batch(label)
        matches = match_outcomes(
            new_requests, _logged_near(rating_log, new_requests, step=1)
        )
        if request_log.version > 1:
            candidate_requests = prefilter(
                _logged_near(request_log, new_ratings, step=-1),
                new_ratings.select(PAIR_KEYS),
            )
            matches = earliest_outcomes(
                matches.union(match_outcomes(candidate_requests, new_ratings))
            )
        outcomes.upsert(matches, label)

    events = get_timestamped_requests(requests).unionByName(
        ratings.select(*PAIR_KEYS, "ts", "rating"), allowMissingColumns=True
    )
    for_each_batch(
        events.withColumn("week", _week_partition()), process_batch, output, interval
    )
    return outcomes.read()
