"""Personal lists of unseen movies, and the audiences of movies."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.numbers import explode_block_ids, hash_block
from tasteflow.model import FactorModel
from tasteflow.operators.broadcasts import broadcast_if_small, prefilter
from tasteflow.operators.catalogue import filter_to_catalogue
from tasteflow.operators.clustered_search import ClusteredSearch
from tasteflow.operators.matching import (
    TopKSearch,
    find_top_matches,
    find_top_matches_tiled,
)
from tasteflow.operators.popularity import rating_counts
from tasteflow.session import task_count
from tasteflow.sources.storage import materialize, materialize_all

LIST_LENGTH = 50
MOVIES_PER_BLOCK = 8_192


def get_unseen_movies(seen: DataFrame, movies: DataFrame) -> DataFrame:
    """For each user in ``seen``, return one row per catalogue movie that they have not seen.

    The catalogue is joined as arrays of bounded size, which are exploded only after the last shuffle.
    """
    n_movies = movies.count()
    n_blocks = max(1, math.ceil(n_movies / MOVIES_PER_BLOCK))
    block = hash_block("movie_id", n_blocks).alias("block")
    catalogue_blocks = movies.groupBy(block).agg(
        F.collect_set("movie_id").alias("listed")
    )
    seen_by_block = (
        filter_to_catalogue(seen, movies)
        .groupBy("user_id", block)
        .agg(F.collect_set("movie_id").alias("seen"))
    )
    unseen_ids = F.array_except("listed", F.coalesce("seen", F.array()))
    return (
        seen.select("user_id")
        .distinct()
        .withColumn("block", explode_block_ids(n_blocks))
        .repartition(task_count(seen.sparkSession), "user_id", "block")
        .join(seen_by_block, ["user_id", "block"], "left")
        .join(broadcast_if_small(materialize(catalogue_blocks), n_movies), "block")
        .select("user_id", F.explode(unseen_ids).alias("movie_id"))
    )


def recommend(
    model: FactorModel, movies: DataFrame, seen: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Find the exact top ``k`` of ``movies`` for each user in the model, excluding ``seen`` pairs and unknown movies.

    Returns ``user_id``, ``place``, ``movie_id`` and ``score``. Ties go to the lower movie id.
    """
    search = TopKSearch("user_id", "movie_id", model.rank, k)
    return find_top_matches(
        model.users, filter_to_catalogue(model.movies, movies), seen, search
    )


def recommend_approximate(
    model: FactorModel, movies: DataFrame, seen: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Approximate :func:`recommend`. Lists are full length and scores are exact, but a few top movies may be missed.

    Each user is scored only against their best-matching movie clusters, a small fraction of a large catalogue.
    """
    search = ClusteredSearch("user_id", "movie_id", model.rank, k)
    return find_top_matches(
        model.users, filter_to_catalogue(model.movies, movies), seen, search
    )


def filter_model_to_users(model: FactorModel, users: DataFrame) -> FactorModel:
    """Return the model restricted to the ``user_id`` values in ``users``."""
    user_ids = users.select("user_id").distinct()
    return FactorModel(
        model.users.join(user_ids, "user_id", "left_semi"), model.movies, model.rank
    )


def recommend_with_popularity_fallback(
    users: DataFrame,
    model: FactorModel,
    movies: DataFrame,
    ratings: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """A list for each of the ``users``: from the model if it knows them, else their most rated unseen movies."""
    unknown_users = (
        users.select("user_id")
        .dropna()
        .distinct()
        .join(model.users, "user_id", "left_anti")
    )
    cold_users, movie_counts = materialize_all(unknown_users, rating_counts(ratings))
    # Express popularity as a rank-1 model in which every user has the same vector.
    popularity_model = FactorModel(
        cold_users.withColumn("features", F.lit([1.0])),
        movie_counts.withColumn("features", F.array(F.col("n_ratings").cast("double"))),
        rank=1,
    )
    model_recs = recommend(
        filter_model_to_users(model, users), movies, ratings, k
    ).withColumn("source", F.lit("model"))
    fallback_recs = recommend(
        popularity_model, movies, prefilter(ratings, cold_users), k
    ).drop("score")
    return fallback_recs.withColumn("source", F.lit("popular")).unionByName(
        model_recs, allowMissingColumns=True
    )


def audiences(
    model: FactorModel, movies: DataFrame, seen: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """For each of the ``movies`` in the model, return the exact top ``k`` users by score who have not seen it."""
    search = TopKSearch("movie_id", "user_id", model.rank, k)
    return find_top_matches_tiled(
        filter_to_catalogue(model.movies, movies), model.users, seen, search
    )


def compute_exposure(
    recommendations: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return each catalogue movie's rating count, recommendation count, first-place count and mean list position."""
    exposure = recommendations.groupBy("movie_id").agg(
        F.count("*").alias("n_lists"),
        F.count_if(F.col("place") == 1).alias("n_first"),
        F.avg("place").alias("mean_place"),
    )
    return (
        movies.select("movie_id")
        .join(rating_counts(ratings), "movie_id", "left")
        .join(exposure, "movie_id", "left")
        .fillna(0, ["n_ratings", "n_lists", "n_first"])
    )
