"""Shared inputs for the named queries, as DataFrame readers and equivalent DuckDB common table expressions."""

from pyspark.sql import DataFrame, SparkSession

from tasteflow.model import FactorModel
from tasteflow.operators.parsing import replies_to_ratings
from tasteflow.operators.ratings import filter_valid_ratings
from tasteflow.operators.scoring import filter_valid_vectors
from tasteflow.sources.models import saved_settings
from tasteflow.sources.tables import read_table

DEFAULT_STORED_RANK = 8


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the rating history."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings"))


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored movie catalogue."""
    return read_table(spark, data_dir, "movies")


def read_personal_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the respondents' integer replies as ratings."""
    return replies_to_ratings(read_table(spark, data_dir, "personal_scores"))


def read_stored_rank(spark: SparkSession, data_dir: str) -> int:
    """Read the stored model's rank from its metadata, falling back to the default if it has none."""
    settings = saved_settings(spark, data_dir)
    return settings.rank if settings else DEFAULT_STORED_RANK


def read_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored model's valid user vectors."""
    return filter_valid_vectors(
        read_table(spark, data_dir, "user_factors"), read_stored_rank(spark, data_dir)
    )


def read_movie_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored model's valid movie vectors."""
    return filter_valid_vectors(
        read_table(spark, data_dir, "movie_factors"), read_stored_rank(spark, data_dir)
    )


def read_stored_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Read the stored factor model."""
    users = read_user_vectors(spark, data_dir)
    movies = read_movie_vectors(spark, data_dir)
    return FactorModel(users, movies, read_stored_rank(spark, data_dir))


VALID_RATINGS_CTE = """
usable AS (
    SELECT *, CASE WHEN ts % 10 < 6 THEN 'train' WHEN ts % 10 < 8 THEN 'validation' ELSE 'test' END AS split_name
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
),
split_names AS (SELECT unnest(['train', 'validation', 'test']) AS split_name)"""

MODEL_CTE = """
user_vectors AS (
    SELECT user_id, features::DOUBLE[] AS x FROM user_factors
    WHERE len(features) = 8 AND len([value FOR value IN features IF isfinite(value)]) = 8
),
movie_vectors AS (
    SELECT movie_id, features::DOUBLE[] AS y FROM movie_factors
    WHERE len(features) = 8 AND len([value FOR value IN features IF isfinite(value)]) = 8
)"""

SCORED_CTE = f"""{VALID_RATINGS_CTE}, {MODEL_CTE},
scored AS (
    SELECT usable.*, rating - list_dot_product(x, y) AS error
    FROM usable LEFT JOIN user_vectors USING (user_id) LEFT JOIN movie_vectors USING (movie_id)
)"""

REPLIES_CTE = """
replies AS (
    SELECT *,
        CASE WHEN regexp_full_match(score_text, '[+-]?[0-9]+')
            THEN try_cast(score_text AS INTEGER)::DOUBLE END AS rating
    FROM personal_scores
),
personal AS (SELECT user_id, movie_id, rating FROM replies WHERE rating IS NOT NULL)"""

RATING_LINES_CTE = r"""
typed_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS INTEGER)::BIGINT END AS user_id,
        CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS INTEGER)::BIGINT END AS movie_id,
        CASE WHEN regexp_full_match(f[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(f[3] AS DOUBLE) END AS rating,
        CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS BIGINT) END AS ts
    FROM (SELECT *, string_split(line_text, '::') AS f FROM rating_lines)
),
checked_lines AS (
    SELECT *, CASE
        WHEN len(f) < 4 THEN 'too_few_fields'
        WHEN user_id IS NULL THEN 'bad_user'
        WHEN movie_id IS NULL THEN 'bad_movie'
        WHEN rating IS NULL OR NOT isfinite(rating) THEN 'bad_rating'
        WHEN ts IS NULL THEN 'bad_ts' END AS reason
    FROM typed_lines
),
good_lines AS (SELECT * FROM checked_lines WHERE reason IS NULL)"""

CATALOGUE_LINES_CTE = """
entries AS (
    SELECT line_id, try_cast(f[1] AS INTEGER)::BIGINT AS movie_id, f[2] AS title, nullif(f[3], '') AS genres
    FROM (SELECT *, string_split(line_text, '::') AS f FROM movie_lines)
    WHERE regexp_full_match(f[1], '[+-]?[0-9]+') AND try_cast(f[1] AS INTEGER) IS NOT NULL
        AND array_to_string(f[2:], '') <> ''
),
last_entries AS (
    SELECT movie_id, title, genres, count(*) OVER (PARTITION BY movie_id) AS n_lines FROM entries
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1
)"""
