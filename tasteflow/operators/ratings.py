"""Validation, deduplication and aggregation of the rating history, shared by other operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.numbers import floor_div, is_finite
from tasteflow.functions.splits import split_name
from tasteflow.operators.groups import Groups
from tasteflow.session import task_count

PAIR_KEYS = ["user_id", "movie_id"]
SECONDS_PER_DAY = 86_400
LOWEST_STARS, HIGHEST_STARS = 0.5, 5.0
MIN_LIKED_RATING = 4.0


def is_valid_rating() -> Column:
    """Return whether a row has both ids, a timestamp and a finite rating. The result is never null."""
    not_null = F.expr(
        "user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND rating IS NOT NULL"
    )
    return not_null & is_finite("rating")


def has_implausible_timestamp() -> Column:
    """Return whether the timestamp is at or before the Unix epoch, or on a day later than ``load_date``."""
    return (F.col("ts") <= 0) | (
        floor_div("ts", SECONDS_PER_DAY) > F.unix_date("load_date")
    )


def filter_valid_ratings(history: DataFrame) -> DataFrame:
    """Return the rows valid for counting, splitting and training. Duplicates and out-of-range ratings are kept."""
    return history.where(is_valid_rating())


def with_split(ratings: DataFrame) -> DataFrame:
    """Add each rating's ``split_name``."""
    return ratings.withColumn("split_name", split_name())


def current_ratings(
    ratings: DataFrame, groups: Groups | None = None, **aggregates: Column
) -> DataFrame:
    """Deduplicate to the latest rating per user and movie, and compute any extra ``aggregates``.

    Timestamp ties go to the higher rating. If ``groups`` is not provided, it is computed in an extra pass.
    """
    latest = F.max(F.struct("ts", "rating")).alias("latest")
    extra_aggs = [column.alias(name) for name, column in aggregates.items()]
    pairs = (groups or Groups.of(ratings, PAIR_KEYS)).aggregate(
        ratings, latest, *extra_aggs
    )
    return pairs.select(*PAIR_KEYS, "latest.rating", "latest.ts", *aggregates)


def pair_totals(ratings: DataFrame, *keys: str, **aggregates: Column) -> DataFrame:
    """Compute the rating count ``n``, sum ``total`` and any ``aggregates`` per user, movie and extra ``keys``.

    These are sufficient statistics for a least-squares fit, and reduce even the most active user to one row per movie.
    """
    aggregates = {"n": F.count("*"), "total": F.sum("rating"), **aggregates}
    return ratings.groupBy(*PAIR_KEYS, *keys).agg(
        *[column.alias(name) for name, column in aggregates.items()]
    )


def repartition_by_user(pairs: DataFrame) -> DataFrame:
    """Partition and sort distinct pairs by user so that, once cached, grouping and joining by user need no shuffle."""
    return pairs.repartition(
        task_count(pairs.sparkSession), "user_id"
    ).sortWithinPartitions("user_id")
