"""Queries that train models on the rating history."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.functions.regression import REFIT_REGULARIZATION
from tasteflow.functions.splits import VALIDATION, is_train, split_name
from tasteflow.jobs.publishing import publish_recommendations, publish_models
from tasteflow.jobs.refresh import refresh_model
from tasteflow.model import DEFAULT_SEED, IMPLICIT, PRESETS, RANK12, AlsSettings
from tasteflow.operators import selection
from tasteflow.operators.biases import fit_biases, predict_cold_start
from tasteflow.operators.evaluation import measure_convergence
from tasteflow.operators.ratings import PAIR_KEYS, with_split
from tasteflow.operators.recommend import recommend
from tasteflow.operators.reports import union_users_and_movies, union_all
from tasteflow.operators.scoring import score_pairs
from tasteflow.operators.training import train_model, train_models
from tasteflow.plans.inputs import (
    VALID_RATINGS_CTE,
    read_movie_vectors,
    read_movies,
    read_ratings,
    read_stored_model,
    read_stored_rank,
)
from tasteflow.sources.models import save_model
from tasteflow.sources.storage import join_path, materialize, create_scratch_folder
from tasteflow.sources.tables import read_table

BACKTEST_YEARS = (2021, 2022, 2023)
REFRESH_ITERATIONS = 10


def train_factor_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train both preset models on the training split, save them, and return their reloaded user and movie vectors."""
    seeded_presets = {
        name: replace(settings, seed=seed) for name, settings in PRESETS.items()
    }
    return publish_models(
        read_ratings(spark, data_dir).where(is_train()),
        seeded_presets,
        output or create_scratch_folder(spark),
    )


def evaluate_factor_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the RMSE of both preset models with the global mean baseline on every split."""
    return selection.compare_models(read_ratings(spark, data_dir), PRESETS)


def check_model_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far both preset models are from convergence, to check whether more iterations would help."""
    train = read_ratings(spark, data_dir).where(is_train())
    models = zip(PRESETS, train_models(train, list(PRESETS.values())))
    return union_all(
        measure_convergence(train, model).select(F.lit(name).alias("model"), "*")
        for name, model in models
    )


def challenge_stored_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a rank-12 ``challenger``, and report whether it beats the stored model by enough to replace it."""
    ratings = read_ratings(spark, data_dir)
    challenger = train_model(
        ratings.where(is_train()),
        RANK12,
        join_path(output or create_scratch_folder(spark), "challenger"),
    )
    validation = ratings.where(split_name() == VALIDATION)
    return selection.evaluate_challenger(
        validation, read_stored_model(spark, data_dir), challenger
    )


def predict_held_out_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted ratings for every validation and test row that the rank-12 model can score."""
    ratings = read_ratings(spark, data_dir)
    scored = score_pairs(
        with_split(ratings.where(~is_train())),
        train_model(ratings.where(is_train()), RANK12),
    )
    return scored.select(
        "split_name", *PAIR_KEYS, "ts", "rating", F.col("score").alias("prediction")
    )


def recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the production job: train on the full history and publish 50 unseen catalogue movies for each user."""
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return publish_recommendations(
        ratings,
        movies,
        replace(RANK12, seed=seed),
        output or create_scratch_folder(spark),
    )


def select_factor_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Grid search the preset hyperparameters, save the best model by validation error, and report its test error."""
    grid = selection.build_settings_grid(
        [replace(settings, seed=seed) for settings in PRESETS.values()]
    )
    best_model, report = selection.grid_search(read_ratings(spark, data_dir), grid)
    save_model(
        best_model, join_path(output or create_scratch_folder(spark), "chosen_model")
    )
    return report.withColumn("reg", F.col("reg").cast("decimal(2,1)"))


def cross_validate_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the rank-12 model on five timestamp-digit folds, to check its RMSE's sensitivity to the split."""
    return selection.cross_validate(read_ratings(spark, data_dir), RANK12)


def backtest_yearly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a rank-12 model retrained at the start of each year, and report its error per year."""
    return selection.backtest(read_ratings(spark, data_dir), RANK12, BACKTEST_YEARS)


def recommend_from_implicit_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 50 movies each user is most likely to rate next, using interactions and ignoring rating values."""
    interactions = materialize(
        read_ratings(spark, data_dir).where(is_train()).select(PAIR_KEYS).distinct()
    )
    model = train_model(interactions.withColumn("rating", F.lit(1.0)), IMPLICIT)
    return recommend(model, model.movies, interactions)


def predict_cold_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for catalogue movies missing from the stored model, from genres and each user's other ratings."""
    movie_factors = read_table(spark, data_dir, "movie_factors")
    return predict_cold_start(
        read_ratings(spark, data_dir), read_movies(spark, data_dir), movie_factors
    )


def warm_start_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored model on the current history, and report the error after each iteration."""
    vectors = read_movie_vectors(spark, data_dir)
    settings = AlsSettings(
        read_stored_rank(spark, data_dir), REFRESH_ITERATIONS, REFIT_REGULARIZATION
    )
    return refresh_model(
        read_ratings(spark, data_dir),
        vectors,
        settings,
        output or create_scratch_folder(spark),
    )


def fit_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and movie biases on the training split."""
    biases = fit_biases(read_ratings(spark, data_dir).where(is_train()))
    return union_users_and_movies(biases.users, biases.movies)


_BIAS_ITERATION = """,
movies_{this} AS MATERIALIZED (
    SELECT movie_id, count(*) AS n_ratings, sum(residual - bias) / (count(*) + 10) AS bias
    FROM train JOIN users_{last} USING (user_id) GROUP BY movie_id
),
users_{this} AS MATERIALIZED (
    SELECT user_id, count(*) AS n_ratings, sum(residual - bias) / (count(*) + 10) AS bias
    FROM train JOIN movies_{this} USING (movie_id) GROUP BY user_id
)"""

BIASES_SQL = f"""
WITH {VALID_RATINGS_CTE},
train AS MATERIALIZED (SELECT *, rating - avg(rating) OVER () AS residual FROM usable WHERE split_name = 'train'),
users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS bias FROM train)
{"".join(_BIAS_ITERATION.format(last=iteration, this=iteration + 1) for iteration in range(10))}
SELECT 'user' AS side, user_id AS entity_id, n_ratings, bias FROM users_10
UNION ALL SELECT 'movie', movie_id, n_ratings, bias FROM movies_10
"""
