"""Rating prediction for given user-movie pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.vectors import dot, is_valid_vector
from tasteflow.model import FactorModel
from tasteflow.operators.lookups import join_lookup_tables


def filter_valid_vectors(vectors: DataFrame, rank: int) -> DataFrame:
    """Keep rows whose ``features`` hold ``rank`` finite values. An id with an invalid vector is treated as unknown."""
    return vectors.where(is_valid_vector("features", rank))


def with_vectors(pairs: DataFrame, model: FactorModel, how: str = "inner") -> DataFrame:
    """Add ``user_vector``, ``movie_vector``, their dot product ``score`` and any other columns of the model tables."""
    users = model.users.withColumnRenamed("features", "user_vector")
    movies = model.movies.withColumnRenamed("features", "movie_vector")
    joined = join_lookup_tables(pairs, how, user_id=users, movie_id=movies)
    return joined.withColumn("score", dot("user_vector", "movie_vector", model.rank))


def score_pairs(
    pairs: DataFrame, model: FactorModel, keep_unknown: bool = False
) -> DataFrame:
    """Add the unclipped ``score``. Pairs with an unknown id are dropped, or get a null score if ``keep_unknown``."""
    return with_vectors(pairs, model, "left" if keep_unknown else "inner").drop(
        "user_vector", "movie_vector"
    )


def score_requests_with_status(requests: DataFrame, model: FactorModel) -> DataFrame:
    """Add ``status`` and ``score`` to each request. An unknown user or movie sets the status and gives a null score."""
    status = (
        F.when(F.isnull("user_vector"), "unknown_user")
        .when(F.isnull("movie_vector"), "unknown_movie")
        .otherwise("scored")
    )
    return with_vectors(requests, model, "left").select(
        *requests.columns, status.alias("status"), "score"
    )
