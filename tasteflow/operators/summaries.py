"""Summary statistics for movies and users, and rating burst detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasteflow.functions.numbers import floor_div
from tasteflow.operators.broadcasts import prefilter
from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.operators.medians import exact_medians
from tasteflow.operators.popularity import find_single_movie_users
from tasteflow.operators.ratings import SECONDS_PER_DAY
from tasteflow.sources.storage import materialize, materialize_all

SESSION_GAP_SECONDS = 1_800


def _means_and_histogram(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute each movie's counts and means, and its rating histogram (``n`` per ``stars`` value), in one scan."""
    by_stars_or_user = (
        ratings.withColumn("stars", F.col("rating"))
        .groupingSets(
            [["movie_id", "stars"], ["movie_id", "user_id"]],
            "movie_id",
            "stars",
            "user_id",
        )
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    )
    stats = materialize(
        by_stars_or_user.groupBy("movie_id", "stars").agg(
            F.sum("n").alias("n_ratings"),
            F.count("*").alias("n_users"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
            F.avg(F.col("total") / F.col("n")).alias("mean_by_user"),
        )
    )
    histogram = stats.where(F.isnotnull("stars")).selectExpr(
        "movie_id", "stars", "n_ratings AS n"
    )
    return stats.where(F.isnull("stars")).drop("stars"), histogram


def summarise_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return rating statistics for each movie that has valid ``ratings`` or is in the catalogue.

    ``mean_by_user`` weights users equally, so repeat ratings add no weight.
    """
    means, histogram = _means_and_histogram(ratings)
    variance = F.sum(F.col("n") * (F.col("stars") - F.col("mean_rating")) ** 2) / F.sum(
        "n"
    )
    stddevs = (
        join_lookup_tables(histogram, movie_id=means.select("movie_id", "mean_rating"))
        .groupBy("movie_id")
        .agg(F.sqrt(variance).alias("stddev_rating"))
    )
    return (
        means.join(stddevs, "movie_id")
        .join(exact_medians(histogram, "movie_id", "stars", frequency="n"), "movie_id")
        .join(
            movies.select("movie_id", "title", F.lit(True).alias("in_catalogue")),
            "movie_id",
            "full",
        )
        .fillna({"in_catalogue": False, "n_ratings": 0, "n_users": 0})
        .select(
            "movie_id",
            "in_catalogue",
            "title",
            "n_ratings",
            "n_users",
            "mean_rating",
            "stddev_rating",
            F.col("median").alias("median_rating"),
            "mean_by_user",
        )
    )


def _explode_to_current_and_next_period(
    df: DataFrame, time_col: str, period_length: int
) -> DataFrame:
    """Bucket rows into fixed-length periods, emitting each in its own period (``own`` is true) and in the next one.

    Each ``period`` then includes the previous one, so a lookback of up to ``period_length`` stays within one group.
    """
    exploded = df.withColumn("own", F.explode(F.lit([True, False])))
    return exploded.withColumn(
        "period", floor_div(time_col, period_length) + (~F.col("own")).cast("int")
    )


def count_sessions(
    ratings: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count sessions (``n_sittings``) per user. More than ``gap_seconds`` of inactivity starts a new session.

    Only the first rating in a period of ``gap_seconds`` can start a session, so a minimum and a maximum per period
    are enough. This avoids sorting each user's history.
    """
    is_current_period, ts = F.col("own"), F.col("ts")
    periods = (
        _explode_to_current_and_next_period(ratings, "ts", gap_seconds)
        .groupBy("user_id", "period")
        .agg(
            F.min(F.when(is_current_period, ts)).alias("first"),
            F.max(F.when(~is_current_period, ts)).alias("previous"),
        )
        .where(F.isnotnull("first"))
    )
    is_session_start = F.isnull("previous") | (
        F.col("first") - F.col("previous") > gap_seconds
    )
    return periods.groupBy("user_id").agg(
        F.count_if(is_session_start).alias("n_sittings")
    )


def summarise_users(ratings: DataFrame) -> DataFrame:
    """Return each user's rating and movie counts, mean rating, first and last timestamps, and session count."""
    activity = ratings.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return activity.join(count_sessions(ratings), "user_id")


def find_bursts(
    ratings: DataFrame, min_ratings: int = 10, factor: int = 5, lookback_days: int = 28
) -> DataFrame:
    """Find days on which a movie's rating count reaches ``min_ratings`` and ``factor`` times its trailing daily mean.

    ``n_single_movie_users`` counts that day's users who rated no other movie, a common sign of vote manipulation.
    """
    day_keys = ["movie_id", "epoch_day"]
    dated_ratings = ratings.withColumn("epoch_day", floor_div("ts", SECONDS_PER_DAY))
    daily = dated_ratings.groupBy(day_keys).agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )
    lookback_window = (
        Window.partitionBy("movie_id", "period")
        .orderBy("epoch_day")
        .rangeBetween(-lookback_days, -1)
    )
    n_ratings = F.col("n_ratings")
    bursts, single_movie_users = materialize_all(
        _explode_to_current_and_next_period(daily, "epoch_day", lookback_days)
        .withColumn(
            "n_before", F.coalesce(F.sum(n_ratings).over(lookback_window), F.lit(0))
        )
        .where(
            F.col("own")
            & (n_ratings >= min_ratings)
            & (lookback_days * n_ratings >= factor * F.col("n_before"))
        ),
        find_single_movie_users(ratings),
    )
    user_counts = (
        prefilter(dated_ratings, bursts.select(day_keys))
        .select(*day_keys, "user_id")
        .distinct()
        .join(single_movie_users, "user_id", "left")
        .groupBy(day_keys)
        .agg(
            F.count("*").alias("n_users"),
            F.count("single").alias("n_single_movie_users"),
        )
    )
    return bursts.join(user_counts, day_keys).select(
        *day_keys,
        "n_ratings",
        "n_before",
        "n_users",
        "n_single_movie_users",
        "mean_rating",
    )
