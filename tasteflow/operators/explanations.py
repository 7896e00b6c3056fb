"""'Because you rated ...' explanations, which identify the rating that contributes most to a recommendation.

A folded-in vector is linear in its user's ratings, so the vector and every score decompose into one term per rated
movie.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.regression import Ridge
from tasteflow.functions.vectors import dot
from tasteflow.model import FactorModel
from tasteflow.operators import least_squares
from tasteflow.operators.ratings import pair_totals
from tasteflow.operators.recommend import recommend
from tasteflow.sources.storage import materialize, materialize_all


def recommend_with_explanations(
    ratings: DataFrame,
    movie_vectors: DataFrame,
    rank: int,
    movies: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Fold in the users of ``ratings``, and list their ``k`` best unseen movies, each with a reason.

    ``because_id`` is the rated movie with the greatest ``contribution`` to the score, ties by lower id.
    """
    ridge = Ridge(rank)
    rated = materialize(pair_totals(ratings)).join(movie_vectors, "movie_id")
    moments = materialize(
        rated.groupBy("user_id").agg(least_squares.moments(ridge, movie_vectors))
    )
    model = FactorModel(
        moments.select("user_id", least_squares.solve(ridge)), movie_vectors, rank
    )
    partial_vector = least_squares.solve(
        ridge, least_squares.single_pair_moments(ridge, "moments")
    )
    recommendations, partial_vectors = materialize_all(
        recommend(model, movies, rated, k).join(movie_vectors, "movie_id"),
        rated.join(moments, "user_id").select(
            "user_id",
            F.col("movie_id").alias("because_id"),
            partial_vector.alias("part"),
        ),
    )
    return (
        recommendations.join(partial_vectors, "user_id")
        .withColumn("contribution", dot("part", "features", rank))
        .groupBy("user_id", "place", "movie_id", "score")
        .agg(
            F.min_by(
                "because_id", F.struct(-F.col("contribution"), "because_id")
            ).alias("because_id"),
            F.max("contribution").alias("contribution"),
        )
    )
