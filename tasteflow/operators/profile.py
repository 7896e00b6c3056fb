"""Size and data quality metrics for the rating history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.numbers import INT_MAX, INT_MIN, is_finite
from tasteflow.operators.ratings import (
    HIGHEST_STARS,
    LOWEST_STARS,
    PAIR_KEYS,
    has_implausible_timestamp,
    is_valid_rating,
)


def profile_history(history: DataFrame) -> DataFrame:
    """Return one row of exact counts from a single scan: valid ratings, their users and movies, and skipped rows."""
    is_valid = is_valid_rating()
    valid_ids = history.select(
        *[F.when(is_valid, F.col(key)).alias(key) for key in PAIR_KEYS]
    )
    return valid_ids.agg(
        F.count("user_id").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        (F.count("*") - F.count("user_id")).alias("n_skipped"),
    )


def audit_history(history: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the raw history rows that fail each data quality check.

    A row may fail several checks. A null value fails only the null checks.
    """
    user_id = F.col("user_id")
    movie_id = F.col("movie_id")
    rating = F.col("rating")
    row_checks = {
        "null_id": user_id.isNull() | movie_id.isNull(),
        "null_rating": rating.isNull(),
        "null_ts": F.isnull("ts"),
        "not_finite": ~is_finite(rating),
        "off_scale": is_finite(rating) & ~rating.between(LOWEST_STARS, HIGHEST_STARS),
        "wide_id": ~user_id.between(INT_MIN, INT_MAX)
        | ~movie_id.between(INT_MIN, INT_MAX),
        "odd_clock": has_implausible_timestamp(),
    }
    n_occurrences = F.col("count")
    movie_aggs = {
        name: F.sum(F.when(condition, n_occurrences))
        for name, condition in row_checks.items()
    }
    movie_aggs["exact_copy"] = F.sum(n_occurrences - 1)
    movie_aggs["repeated_pair"] = F.sum(
        F.when(~row_checks["null_id"], n_occurrences)
    ) - F.count_distinct(user_id)
    total_aggs = {name: F.sum(name) for name in movie_aggs}
    total_aggs["unknown_movie"] = F.sum(
        F.when(movie_id.isNotNull() & F.isnull("listed"), F.col("n_ratings"))
    )
    return (
        history.groupBy(history.columns)
        .count()
        .groupBy(movie_id)
        .agg(
            F.sum(n_occurrences).alias("n_ratings"),
            *[count.alias(name) for name, count in movie_aggs.items()]
        )
        .join(
            movies.select("movie_id", F.lit(True).alias("listed")), "movie_id", "left"
        )
        .agg(*[F.zeroifnull(count).alias(name) for name, count in total_aggs.items()])
        .unpivot([], list(total_aggs), "check_name", "n_rows")
    )
