"""Match prediction requests to subsequent ratings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasteflow.functions.numbers import floor_div
from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.operators.ratings import PAIR_KEYS, SECONDS_PER_DAY
from tasteflow.sources.storage import materialize

ATTRIBUTION_WINDOW_SECONDS = 7 * SECONDS_PER_DAY


def get_timestamped_requests(requests: DataFrame) -> DataFrame:
    """Return requests with non-null user and movie ids, converting ``requested_at`` (UTC) to epoch seconds ``ts``."""
    epoch_micros = (
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', requested_at)"
    )
    timestamped = requests.select(
        *PAIR_KEYS, floor_div(epoch_micros, 1_000_000).alias("ts"), "request_id"
    )
    return timestamped.where("user_id IS NOT NULL AND movie_id IS NOT NULL")


def _prefilter_to_requested_pairs(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Semi-join ratings to requests on the user-movie hash. Unmatched ratings are shuffled at most once."""
    pair_hash = F.xxhash64(*[F.col(name).cast("bigint") for name in PAIR_KEYS]).alias(
        "pair_key"
    )
    requested_hashes = materialize(requests.select(pair_hash).distinct())
    return join_lookup_tables(
        ratings.select(*PAIR_KEYS, "ts", "rating", pair_hash),
        "left_semi",
        pair_key=requested_hashes,
    ).drop("pair_key")


def match_outcomes(
    requests: DataFrame,
    ratings: DataFrame,
    window_seconds: int = ATTRIBUTION_WINDOW_SECONDS,
) -> DataFrame:
    """Match each request to its pair's first rating at most ``window_seconds`` later, breaking ties by higher rating.

    This is an as-of join on the output of :func:`get_timestamped_requests`. Both sides are deduplicated per pair and
    second, then sorted together in time buckets of ``window_seconds``. A pair that is requested and rated very often
    therefore causes neither a Cartesian product nor a large window partition.
    """
    event_keys = [*PAIR_KEYS, "ts"]
    period = floor_div("ts", window_seconds)
    distinct_requests = materialize(
        requests.select("request_id", *event_keys).distinct()
    )
    request_events = (
        distinct_requests.select(event_keys).distinct().withColumn("period", period)
    )
    rating_events = (
        _prefilter_to_requested_pairs(ratings, distinct_requests)
        .groupBy(event_keys)
        .agg(F.struct(F.max("rating").alias("rating"), "ts").alias("vote"))
        .withColumn("period", F.explode(F.array(period, period - 1)))
    )
    reverse_time_window = (
        Window.partitionBy(*PAIR_KEYS, "period")
        .orderBy(F.desc("ts"), F.isnull("vote"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        request_events.unionByName(rating_events, allowMissingColumns=True)
        .withColumn("next", F.last("vote", ignorenulls=True).over(reverse_time_window))
        .where(F.isnull("vote"))
        .select(
            *event_keys,
            "next.rating",
            (F.col("next.ts") - F.col("ts")).alias("delay_seconds"),
        )
        .where(F.col("delay_seconds") <= window_seconds)
    )
    return distinct_requests.join(matches, event_keys).select(
        "request_id", *PAIR_KEYS, "rating", "delay_seconds"
    )


def earliest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Keep the earliest outcome for each request, breaking ties by higher rating."""
    return outcomes.groupBy("request_id", *PAIR_KEYS).agg(
        F.min_by("rating", F.struct("delay_seconds", -F.col("rating"))).alias("rating"),
        F.min("delay_seconds").alias("delay_seconds"),
    )
