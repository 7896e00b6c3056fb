"""Approximate queries that trade a little accuracy for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from tasteflow.operators import sketches
from tasteflow.operators.recommend import recommend_approximate
from tasteflow.operators.similarity import approximate_neighbours
from tasteflow.plans.inputs import (
    read_movies,
    read_ratings,
    read_stored_model,
    read_user_vectors,
    read_stored_rank,
)
from tasteflow.sources.storage import join_path, create_scratch_folder, write_table


def approx_ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and estimate distinct users, movies and user-movie pairs, per split and overall."""
    return sketches.estimate_profile(read_ratings(spark, data_dir))


def approx_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50 most rated movies with a sketch whose size is independent of the rating and movie counts."""
    return sketches.estimate_most_rated(read_ratings(spark, data_dir))


def approx_movie_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each movie's yearly and cumulative distinct raters, using only stored sketches."""
    rater_sketches = sketches.sketch_raters(read_ratings(spark, data_dir))
    return sketches.estimate_reach(
        write_table(
            rater_sketches,
            join_path(output or create_scratch_folder(spark), "rater_sketches"),
        )
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the stored model's absolute errors, which RMSE alone does not show."""
    return sketches.estimate_error_percentiles(
        read_ratings(spark, data_dir), read_stored_model(spark, data_dir)
    )


def approx_top50(spark: SparkSession, data_dir: str) -> DataFrame:
    """50 unseen movies for every user of the stored model, without scoring every pair."""
    model = read_stored_model(spark, data_dir)
    return recommend_approximate(
        model, read_movies(spark, data_dir), read_ratings(spark, data_dir)
    )


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's ten approximate nearest neighbours, without comparing all pairs."""
    return approximate_neighbours(
        read_user_vectors(spark, data_dir), "user_id", read_stored_rank(spark, data_dir)
    )
