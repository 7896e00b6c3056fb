"""Queries for the questionnaire and its respondents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.jobs.loading import load_replies
from tasteflow.model import DEFAULT_SEED
from tasteflow.operators import questionnaire
from tasteflow.operators.catalogue import with_titles
from tasteflow.operators.explanations import recommend_with_explanations
from tasteflow.operators.interview import train_interview_tree
from tasteflow.operators.popularity import most_rated, rating_counts
from tasteflow.operators.recommend import get_unseen_movies
from tasteflow.plans.inputs import (
    REPLIES_CTE,
    read_movie_vectors,
    read_movies,
    read_personal_ratings,
    read_ratings,
    read_stored_rank,
)
from tasteflow.sources.storage import create_scratch_folder
from tasteflow.sources.tables import read_table


def draw_questionnaires(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build each respondent's questionnaire from a seeded 20% random sample of the 50 most rated movies."""
    popular_movies = most_rated(
        rating_counts(read_ratings(spark, data_dir)), read_movies(spark, data_dir)
    )
    return questionnaire.sample_questions(
        popular_movies.drop("place"),
        read_table(spark, data_dir, "personal_scores"),
        seed,
    )


def take_personal_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store integer replies as personal ratings, quarantine the rest, and return each reply's validation status."""
    stored_replies = load_replies(
        read_table(spark, data_dir, "personal_scores"),
        output or create_scratch_folder(spark),
    )
    return questionnaire.validate_replies(
        stored_replies,
        read_movies(spark, data_dir),
        read_table(spark, data_dir, "ratings"),
    )


REPLY_STATUS_SQL = f"""
WITH {REPLIES_CTE}
SELECT reply_id, user_id, movie_id, title,
    CASE WHEN coalesce(score_text, '') = '' THEN 'blank' WHEN rating IS NULL THEN 'not_integer'
        ELSE 'accepted' END AS status,
    rating, coalesce(rating NOT BETWEEN 1 AND 5, false) AS off_scale,
    EXISTS (SELECT 1 FROM ratings WHERE ratings.user_id = replies.user_id) AS id_taken
FROM replies LEFT JOIN movies USING (movie_id)
"""


def unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue movies that each respondent has not rated."""
    return get_unseen_movies(
        read_personal_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


UNSEEN_MOVIES_SQL = f"""
WITH {REPLIES_CTE}
SELECT user_id, unnest((SELECT list(movie_id) FROM movies)) AS movie_id FROM (SELECT DISTINCT user_id FROM personal)
EXCEPT SELECT user_id, movie_id FROM personal
"""


def fold_in_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute respondents' user vectors from their ratings and the stored movie vectors, one row per dimension."""
    movie_vectors = read_movie_vectors(spark, data_dir)
    user_vectors = questionnaire.fold_in(
        read_personal_ratings(spark, data_dir),
        movie_vectors,
        read_stored_rank(spark, data_dir),
    )
    return user_vectors.select(
        "*", F.posexplode("features").alias("dim", "weight")
    ).select("user_id", "dim", F.col("n_ratings").alias("n_replies"), "weight")


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's top 10 movies without retraining, each with the reply that contributes most to it."""
    movie_vectors = read_movie_vectors(spark, data_dir)
    movies = read_movies(spark, data_dir)
    recommendations = recommend_with_explanations(
        read_personal_ratings(spark, data_dir),
        movie_vectors,
        read_stored_rank(spark, data_dir),
        movies,
    )
    return with_titles(
        with_titles(recommendations, movies),
        movies,
        key="because_id",
        title="because_title",
    )


def questionnaire_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how prediction error for existing users varies with the number of popular movies they have rated."""
    movie_vectors = read_movie_vectors(spark, data_dir)
    return questionnaire.simulate_questionnaire(
        read_ratings(spark, data_dir), movie_vectors, read_stored_rank(spark, data_dir)
    )


def adaptive_questionnaire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decision tree mapping each answer sequence to the next movie to ask about and the movies to recommend."""
    return train_interview_tree(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )
