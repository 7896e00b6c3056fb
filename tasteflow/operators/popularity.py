"""Non-personalized rankings: the most-rated and top-rated movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.operators.catalogue import parse_genres, with_titles
from tasteflow.operators.ratings import current_ratings, pair_totals
from tasteflow.operators.reports import top_k_overall, top_per_group
from tasteflow.sources.storage import materialize

POPULAR_LIST_LENGTH = 50


def rating_counts(ratings: DataFrame, key: str = "movie_id") -> DataFrame:
    """Count ratings per ``key`` as ``n_ratings``, including duplicates."""
    return ratings.groupBy(key).agg(F.count("*").alias("n_ratings"))


def most_rated(
    counts: DataFrame, movies: DataFrame, k: int = POPULAR_LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` movies by :func:`rating_counts` with ranks and titles, breaking ties by lower id."""
    return with_titles(top_k_overall(counts, "n_ratings", "movie_id", k), movies)


def find_single_movie_users(ratings: DataFrame) -> DataFrame:
    """Return users who rated only one distinct movie, flagged ``single``. This is typical of vote-stuffing accounts."""
    return (
        ratings.groupBy("user_id")
        .agg((F.min("movie_id") == F.max("movie_id")).alias("single"))
        .where("single")
    )


def get_most_widely_rated(
    ratings: DataFrame, movies: DataFrame, k: int = POPULAR_LIST_LENGTH
) -> DataFrame:
    """Like :func:`most_rated`, but by ``n_regular_users``: distinct users not in :func:`find_single_movie_users`."""
    counts = (
        pair_totals(ratings)
        .join(materialize(find_single_movie_users(ratings)), "user_id", "left")
        .groupBy("movie_id")
        .agg(
            F.count_if(F.isnull("single")).alias("n_regular_users"),
            F.sum("n").alias("n_ratings"),
            F.sum(F.when(F.col("single"), F.col("n")).otherwise(0)).alias(
                "n_single_movie_ratings"
            ),
        )
    )
    return with_titles(top_k_overall(counts, "n_regular_users", "movie_id", k), movies)


def get_top_rated_by_genre(
    ratings: DataFrame, movies: DataFrame, k: int = 10, damping: float = 10.0
) -> DataFrame:
    """Each genre's ``k`` best movies by the mean of their users' current ratings.

    Every movie gets ``damping`` extra votes at the overall mean, so that a handful of votes cannot win.
    """
    ratings_by_movie = current_ratings(ratings).groupBy("movie_id")
    totals = materialize(
        ratings_by_movie.agg(
            F.count("*").alias("n_users"), F.sum("rating").alias("total")
        )
    )
    global_mean = totals.agg(F.sum("total") / F.sum("n_users")).scalar()
    score = F.round(
        (F.col("total") + damping * global_mean) / (F.col("n_users") + damping), 9
    )
    genres = movies.select(
        "movie_id", "title", F.explode(parse_genres()).alias("genre")
    )
    top_movies = top_per_group(
        totals.withColumn("score", score).join(genres, "movie_id"),
        "genre",
        "score",
        "movie_id",
        k,
    )
    return top_movies.select("genre", "place", "movie_id", "title", "n_users", "score")
