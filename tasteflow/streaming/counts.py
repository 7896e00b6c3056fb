"""Streaming jobs that maintain counts and top-k rankings.

Large state, such as every id seen so far, lives in the state store. Each micro-batch emits only its changes. These are
upserted into a totals table, from which a new snapshot of the small report is published as plain Parquet.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.errors import error
from tasteflow.functions.numbers import floor_div
from tasteflow.functions.splits import ALL_SPLITS, split_name
from tasteflow.model import FactorModel
from tasteflow.operators.lines import DEFAULT_NEEDLES, count_lines
from tasteflow.operators.popularity import most_rated, rating_counts
from tasteflow.operators.ratings import PAIR_KEYS, has_implausible_timestamp
from tasteflow.operators.reports import top_per_group
from tasteflow.operators.scoring import score_pairs
from tasteflow.sources.storage import join_path, find_latest_snapshot, publish_snapshot
from tasteflow.sources.upserts import MergeFunction, UpsertTable, newest_by, summed_by
from tasteflow.streaming.runner import (
    deduplicate_stream,
    for_each_batch,
    is_first_occurrence,
    pool_count,
    upsert_from_state,
    with_batch_time,
)

Transform = Callable[[DataFrame], DataFrame]
SECONDS_PER_HOUR = 3_600


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _maintain_report(
    stream: DataFrame,
    output: str,
    interval: str | None,
    merge: MergeFunction,
    aggregate_batch: Transform = _identity,
    build_report: Transform = _identity,
) -> DataFrame:
    """Aggregate each micro-batch, merge it into the ``totals`` table and publish a ``report`` built from the totals."""
    spark = stream.sparkSession
    report_path = join_path(output, "report")
    empty_totals = aggregate_batch(spark.createDataFrame([], stream.schema).limit(0))
    totals = UpsertTable(spark, join_path(output, "totals"), empty_totals.schema, merge)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        upsert_from_state(totals, aggregate_batch(batch_df), label)
        publish_snapshot(build_report(totals.read()), report_path, totals.version)

    for_each_batch(stream, process_batch, output, interval)
    empty_report = build_report(empty_totals)
    snapshot_path = find_latest_snapshot(spark, report_path)
    return (
        spark.read.schema(empty_report.schema).parquet(snapshot_path)
        if snapshot_path
        else empty_report
    )


def track_line_counts(
    lines: DataFrame,
    output: str,
    interval: str | None = None,
    substrings: Sequence[str] = DEFAULT_NEEDLES,
) -> DataFrame:
    """Count the total lines and the lines containing each substring, per file."""
    return _maintain_report(
        count_lines(lines, substrings, by=["file_name"]),
        output,
        interval,
        newest_by("file_name"),
    )


def track_split_profile(
    ratings: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain exact counts of ratings, distinct users and distinct movies, per split and overall."""
    # Count each rating by user, by movie and under a constant key, both within its split and overall.
    counter_keys = F.expr("map('user', user_id, 'movie', movie_id, 'rating', 0L)")
    counts = (
        with_batch_time(ratings)
        .withColumn("split_name", F.explode(F.array(split_name(), F.lit(ALL_SPLITS))))
        .select("*", F.explode(counter_keys).alias("kind", "id"))
        .groupBy("split_name", "kind", "id")
        .agg(F.count("*").alias("n_rows"), is_first_occurrence().alias("is_new"))
    )

    def aggregate_batch(updated_counts: DataFrame) -> DataFrame:
        kind = F.col("kind")
        return updated_counts.groupBy("split_name").agg(
            F.max(F.when(kind == "rating", F.col("n_rows"))).alias("n_ratings"),
            F.count_if(F.col("is_new") & (kind == "user")).alias("n_users"),
            F.count_if(F.col("is_new") & (kind == "movie")).alias("n_movies"),
        )

    def merge_summaries(summaries: DataFrame) -> DataFrame:
        distinct_counts = [F.sum(name).alias(name) for name in ("n_users", "n_movies")]
        return summaries.groupBy("split_name").agg(
            F.max("n_ratings").alias("n_ratings"), *distinct_counts
        )

    return _maintain_report(counts, output, interval, merge_summaries, aggregate_batch)


def _hourly_bucket(keys: Sequence[str], n_pools: int) -> Column:
    """Assign each rating to one of ``n_pools`` buckets per hour, since an hour's ratings mostly arrive together.

    Hashing spreads hot keys across the buckets. Ratings with an unset timestamp can arrive at any time, so their
    hourly buckets would grow without bound. They are bucketed by user instead.
    """
    bucket = F.xxhash64(
        floor_div("ts", SECONDS_PER_HOUR), F.pmod(F.xxhash64(*keys), F.lit(n_pools))
    )
    return F.when(F.col("ts") > 0, bucket).otherwise(F.xxhash64("user_id", "ts"))


def track_most_rated(
    ratings: DataFrame, movies: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Track the most rated movies, deduplicating redelivered ratings by user, movie, rating and timestamp."""
    keys = [*PAIR_KEYS, "rating", "ts"]
    n_pools = pool_count(ratings.sparkSession, output)
    deduplicated = deduplicate_stream(
        ratings, *keys, pool=_hourly_bucket(keys, n_pools) if n_pools else None
    )
    return _maintain_report(
        deduplicated,
        output,
        interval,
        summed_by("movie_id"),
        rating_counts,
        lambda counts: most_rated(counts, movies),
    )


def track_trending(
    ratings: DataFrame,
    output: str,
    interval: str | None = None,
    k: int = 10,
    window: str = "28 days",
    slide: str = "7 days",
) -> DataFrame:
    """Track the ``k`` most rated movies in each sliding window.

    Late rows update their windows, and rows with implausible timestamps are dropped. Counts only increase, so a
    window's new top k can be computed from its previous top k and the movies updated in the batch.
    """
    counts = (
        ratings.where(~has_implausible_timestamp())
        .groupBy(F.window(F.timestamp_seconds("ts"), window, slide), "movie_id")
        .agg(F.count("*").alias("n_ratings"))
        .select(
            F.unix_seconds("window.start").alias("window_start"),
            "movie_id",
            "n_ratings",
        )
    )

    def get_top_movies(rows: DataFrame) -> DataFrame:
        top_movies = top_per_group(rows, "window_start", "n_ratings", "movie_id", k)
        return top_movies.select("window_start", "place", "movie_id", "n_ratings")

    def merge_rankings(rankings: DataFrame) -> DataFrame:
        return get_top_movies(
            rankings.groupBy("window_start", "movie_id").agg(
                F.max("n_ratings").alias("n_ratings")
            )
        )

    return _maintain_report(counts, output, interval, merge_rankings, get_top_movies)


def monitor_errors(
    ratings: DataFrame, model: FactorModel, output: str, interval: str | None = None
) -> DataFrame:
    """Report prediction coverage, RMSE and mean error per ``load_month``, to detect when a model goes stale."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        by_month = score_pairs(batch_df, model, keep_unknown=True).groupBy(
            F.trunc("load_date", "month").alias("load_month")
        )
        return by_month.agg(
            F.count("*").alias("n_rows"),
            F.count("score").alias("n_scored"),
            F.sum(error()).alias("errors"),
            F.sum(error() * error()).alias("squares"),
        )

    def build_report(totals: DataFrame) -> DataFrame:
        return totals.selectExpr(
            "load_month",
            "n_rows",
            "n_scored",
            "sqrt(squares / n_scored) AS rmse",
            "errors / n_scored AS mean_error",
        )

    return _maintain_report(
        ratings,
        output,
        interval,
        summed_by("load_month"),
        aggregate_batch,
        build_report,
    )
