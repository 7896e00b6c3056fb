"""Additive rating models: user and movie biases, and genre effects for cold-start movies."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteflow.operators.catalogue import parse_genres
from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.operators.ratings import PAIR_KEYS, repartition_by_user, pair_totals
from tasteflow.session import cached
from tasteflow.sources.storage import (
    VersionedScratchTable,
    materialize,
    materialize_all,
)

NEUTRAL_RATING = 3.0
COLD_BIAS_DAMPING = 3.0
GENRE_DAMPING = 10.0
GENRE_PREFERENCE_DAMPING = 1.5


@dataclass(frozen=True)
class Biases:
    """Baseline model that predicts a rating as the global ``mean`` plus the user's and the movie's ``bias``."""

    mean: float
    users: DataFrame
    movies: DataFrame


def _fit_alternating_biases(
    pairs: DataFrame, iterations: int, damping: float
) -> Biases:
    """Fit biases to cached pair totals partitioned by user. Each iteration shuffles only per-movie sums."""
    n, total = F.col("n"), F.col("total")
    mean = pairs.agg(
        F.coalesce(F.sum(total) / F.sum(n), F.lit(NEUTRAL_RATING))
    ).first()[0]

    def fit_bias(key: str, rows: DataFrame) -> DataFrame:
        bias = F.sum(total - n * (mean + F.col("bias"))) / (F.sum(n) + damping)
        return rows.groupBy(key).agg(F.sum(n).alias("n_ratings"), bias.alias("bias"))

    def run_iteration(movie_biases: DataFrame) -> DataFrame:
        user_biases = fit_bias(
            "user_id", join_lookup_tables(pairs, movie_id=movie_biases)
        )
        return fit_bias("movie_id", pairs.join(user_biases.hint("merge"), "user_id"))

    scratch_table = VersionedScratchTable(pairs.sparkSession)
    movie_biases = scratch_table.advance(
        fit_bias, "movie_id", pairs.withColumn("bias", F.lit(0.0))
    )
    for _ in range(iterations - 1):
        movie_biases = scratch_table.advance(run_iteration, movie_biases)
    return Biases(
        mean,
        materialize(
            fit_bias("user_id", join_lookup_tables(pairs, movie_id=movie_biases))
        ),
        movie_biases,
    )


def fit_biases(
    ratings: DataFrame, iterations: int = 10, damping: float = 10.0
) -> Biases:
    """Alternately fit movie and user biases as damped means of the residuals, starting from zero."""
    with cached(repartition_by_user(pair_totals(ratings))) as pairs:
        return _fit_alternating_biases(pairs, iterations, damping)


def _damped_mean(value: Column, weight: Column, damping: float) -> Column:
    return F.sum(weight * value) / (F.sum(weight) + damping)


def predict_from_genres(
    ratings: DataFrame, pairs: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return a ``prediction`` for each of the distinct user-movie ``pairs``, even if the movie has no ratings.

    The prediction is the sum of the global mean, the user's bias, the movie's genre biases and the user's preferences
    for those genres. Missing terms default to zero. Duplicate ratings of a pair are averaged and counted once.
    """
    genre_weight = F.col("share")
    genre_lists = movies.select("movie_id", parse_genres().alias("names"))
    genre_cols = F.explode("names").alias("genre"), (1 / F.size("names")).alias("share")
    movie_genres = genre_lists.select("movie_id", *genre_cols)
    pair_means = ratings.groupBy(PAIR_KEYS).agg(
        F.lit(1).alias("n"), F.avg("rating").alias("total")
    )
    with cached(repartition_by_user(pair_means)) as pair_means:
        biases = _fit_alternating_biases(
            pair_means, iterations=2, damping=COLD_BIAS_DAMPING
        )
        user_biases = biases.users.select("user_id", F.col("bias").alias("user_bias"))
        reliability = F.col("n_ratings") / (F.col("n_ratings") + COLD_BIAS_DAMPING)
        residual = F.col("total") - biases.mean - F.col("user_bias") - F.col("bias")
        target_users = user_biases.join(pairs, "user_id", "left_semi")
        genre_biases, genre_preferences = materialize_all(
            biases.movies.join(movie_genres, "movie_id")
            .groupBy("genre")
            .agg(
                _damped_mean(
                    F.col("bias") / reliability,
                    genre_weight * reliability,
                    GENRE_DAMPING,
                ).alias("appeal")
            ),
            join_lookup_tables(
                pair_means,
                movie_id=materialize(biases.movies.join(genre_lists, "movie_id")),
            )
            .join(target_users, "user_id")
            .select("*", *genre_cols)
            .groupBy("user_id", "genre")
            .agg(
                _damped_mean(residual, genre_weight, GENRE_PREFERENCE_DAMPING).alias(
                    "taste"
                )
            ),
        )
    genre_effect = F.sum(
        genre_weight * (F.zeroifnull("appeal") + F.zeroifnull("taste"))
    )
    return (
        pairs.join(movie_genres, "movie_id", "left")
        .join(genre_biases, "genre", "left")
        .join(genre_preferences, ["user_id", "genre"], "left")
        .groupBy(PAIR_KEYS)
        .agg(genre_effect.alias("genre_effect"))
        .join(user_biases, "user_id", "left")
        .select(
            *PAIR_KEYS,
            (
                biases.mean + F.zeroifnull("user_bias") + F.zeroifnull("genre_effect")
            ).alias("prediction")
        )
    )


def predict_cold_start(
    ratings: DataFrame, movies: DataFrame, modelled_movies: DataFrame
) -> DataFrame:
    """Predict the rated pairs of catalogue movies not in ``modelled_movies``, using only other movies' ratings."""
    cold_movies = materialize(
        movies.select("movie_id").join(modelled_movies, "movie_id", "left_anti")
    )
    pairs = materialize(
        join_lookup_tables(ratings, "left_semi", movie_id=cold_movies)
        .select(PAIR_KEYS)
        .distinct()
    )
    return predict_from_genres(
        join_lookup_tables(ratings, "left_anti", movie_id=cold_movies), pairs, movies
    )
