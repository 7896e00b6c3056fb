"""Queries that validate and merge delivered files, which are stored in the data folder as tables of numbered lines."""

from pyspark.sql import DataFrame, SparkSession

from tasteflow.jobs import deliveries, loading
from tasteflow.plans.inputs import (
    CATALOGUE_LINES_CTE,
    RATING_LINES_CTE,
    VALID_RATINGS_CTE,
    read_movies,
    read_ratings,
)
from tasteflow.sources.storage import create_scratch_folder
from tasteflow.sources.tables import read_table


def quarantine_rating_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed rating lines and return each with its file name, raw text and first validation error."""
    return loading.quarantine_ratings(
        read_table(spark, data_dir, "rating_lines"),
        output or create_scratch_folder(spark),
    )


MALFORMED_LINES_SQL = f"""
WITH {RATING_LINES_CTE}
SELECT line_id, file_name, line_text, reason FROM checked_lines WHERE reason IS NOT NULL
"""


def load_rating_files_strict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load only the rating files with no malformed lines, and report the load status of every file."""
    return loading.load_clean_files(
        read_table(spark, data_dir, "rating_lines"),
        output or create_scratch_folder(spark),
    )


FILE_REPORT_SQL = f"""
WITH {RATING_LINES_CTE}
SELECT file_name, count(*) AS n_lines, count(reason) AS n_bad, min(n) FILTER (reason IS NOT NULL) AS first_bad_line,
    if(n_bad = 0, 'loaded', 'failed') AS status, if(n_bad = 0, n_lines, 0) AS n_loaded
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS n FROM checked_lines)
GROUP BY file_name
"""


def merge_catalogue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the new catalogue file into the stored catalogue and return each movie with its merge outcome."""
    movies = read_movies(spark, data_dir)
    lines = read_table(spark, data_dir, "movie_lines")
    return deliveries.merge_catalogue_lines(
        movies, lines, output or create_scratch_folder(spark), order="line_id"
    )


MERGED_CATALOGUE_SQL = f"""
WITH {CATALOGUE_LINES_CTE}
SELECT e.movie_id, e.title, e.genres, CASE
    WHEN m.movie_id IS NULL THEN 'inserted'
    WHEN e.title IS NOT DISTINCT FROM m.title AND e.genres IS NOT DISTINCT FROM m.genres THEN 'unchanged'
    ELSE 'updated' END AS outcome
FROM last_entries e LEFT JOIN movies m ON e.movie_id = m.movie_id
UNION ALL
SELECT movie_id, title, genres, 'kept' FROM movies ANTI JOIN last_entries USING (movie_id)
"""


def merge_rating_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivered files into the rating history and return the latest rating for each user-movie pair."""
    lines = read_table(spark, data_dir, "rating_lines")
    return deliveries.merge_ratings(
        read_ratings(spark, data_dir), lines, output or create_scratch_folder(spark)
    )


MERGED_RATINGS_SQL = f"""
WITH {VALID_RATINGS_CTE}, {RATING_LINES_CTE},
versions AS (
    SELECT user_id, movie_id, rating, ts, true AS at_start FROM usable
    UNION ALL SELECT user_id, movie_id, rating, ts, false FROM good_lines
)
SELECT user_id, movie_id, rating, ts, CASE
    WHEN at_start THEN 'unchanged'
    WHEN bool_or(at_start) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
    ELSE 'inserted' END AS outcome
FROM versions
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC, at_start DESC) = 1
"""


def most_rated_after_each_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the 50 most rated movies as of each delivery of rating files."""
    lines = read_table(spark, data_dir, "rating_lines")
    return deliveries.count_deliveries(
        read_ratings(spark, data_dir), lines, output or create_scratch_folder(spark)
    )


MOST_RATED_PER_DELIVERY_SQL = f"""
WITH {VALID_RATINGS_CTE}, {RATING_LINES_CTE},
votes AS (
    SELECT movie_id, DATE '-infinity' AS since FROM usable UNION ALL SELECT movie_id, delivered_on FROM good_lines
),
recounts AS (
    SELECT delivered_on, movie_id, count(*) AS n_ratings, count(*) FILTER (since = delivered_on) AS n_added
    FROM (SELECT DISTINCT delivered_on FROM rating_lines) JOIN votes ON since <= delivered_on
    GROUP BY ALL
)
SELECT delivered_on,
    (row_number() OVER (PARTITION BY delivered_on ORDER BY n_ratings DESC, movie_id))::INTEGER AS place,
    movie_id, n_ratings, n_added
FROM recounts QUALIFY place <= 50
"""
