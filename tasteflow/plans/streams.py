"""Queries that run a streaming job over the files in a data folder and return its final table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.operators.parsing import replies_to_ratings
from tasteflow.operators.ratings import filter_valid_ratings
from tasteflow.plans.inputs import (
    MODEL_CTE,
    SCORED_CTE,
    VALID_RATINGS_CTE,
    read_movie_vectors,
    read_movies,
    read_ratings,
    read_stored_model,
    read_stored_rank,
)
from tasteflow.sources.storage import create_scratch_folder
from tasteflow.sources.tables import stream_table
from tasteflow.streaming import counts, learning, loading, requests


def _stream_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_ratings(stream_table(spark, data_dir, "ratings"))


def stream_current_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the latest rating per user and movie from a stream with late and duplicate rows."""
    return loading.track_current_ratings(
        _stream_ratings(spark, data_dir),
        output or create_scratch_folder(spark),
        interval,
    )


CURRENT_RATINGS_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, movie_id, rating, ts, count(*) OVER (PARTITION BY user_id, movie_id) AS n_seen FROM usable
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1
"""


def stream_line_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count the streamed log lines that contain 'a' and those that contain 'b', per file."""
    lines = stream_table(spark, data_dir, "log_lines")
    return counts.track_line_counts(
        lines, output or create_scratch_folder(spark), interval
    )


LINES_PER_FILE_SQL = """
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (contains(line_text, 'a')) AS n_with_a, count(*) FILTER (contains(line_text, 'b')) AS n_with_b
FROM log_lines GROUP BY file_name
"""


def stream_split_profile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track exact counts of ratings, users and movies in the ratings stream, per split and overall."""
    return counts.track_split_profile(
        _stream_ratings(spark, data_dir),
        output or create_scratch_folder(spark),
        interval,
    )


SPLIT_PROFILE_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT coalesce(split_name, 'all') AS split_name, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
    count(DISTINCT movie_id) AS n_movies
FROM usable GROUP BY ROLLUP (split_name) HAVING count(*) > 0
"""


def stream_most_rated(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the 50 most rated movies, deduplicating ratings that the stream delivers more than once."""
    movies = read_movies(spark, data_dir)
    return counts.track_most_rated(
        _stream_ratings(spark, data_dir),
        movies,
        output or create_scratch_folder(spark),
        interval,
    )


MOST_RATED_DEDUPLICATED_SQL = f"""
WITH {VALID_RATINGS_CTE},
counts AS (SELECT movie_id, count(DISTINCT (user_id, rating, ts)) AS n_ratings FROM usable GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY n_ratings DESC, movie_id))::INTEGER AS place, movie_id, title, n_ratings
FROM counts LEFT JOIN movies USING (movie_id) QUALIFY place <= 50
"""


def stream_trending_movies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the 10 most rated movies over 28-day sliding windows with a 7-day slide."""
    return counts.track_trending(
        _stream_ratings(spark, data_dir),
        output or create_scratch_folder(spark),
        interval,
    )


TRENDING_SQL = f"""
WITH {VALID_RATINGS_CTE},
windowed AS (
    SELECT (ts // 604800 - unnest([0, 1, 2, 3])) * 604800 AS window_start, movie_id FROM usable
    WHERE ts > 0 AND ts < epoch(load_date) + 86400
)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY n_ratings DESC, movie_id))::INTEGER AS place,
    movie_id, n_ratings
FROM (SELECT *, count(*) AS n_ratings FROM windowed GROUP BY ALL) QUALIFY place <= 10
"""


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Monitor the stored model's monthly coverage and error on incoming ratings."""
    model = read_stored_model(spark, data_dir)
    return counts.monitor_errors(
        _stream_ratings(spark, data_dir),
        model,
        output or create_scratch_folder(spark),
        interval,
    )


MONTHLY_ERRORS_SQL = f"""
WITH {SCORED_CTE}
SELECT date_trunc('month', load_date)::DATE AS load_month, count(*) AS n_rows, count(error) AS n_scored,
    sqrt(avg(error * error)) AS rmse, avg(error) AS mean_error
FROM scored GROUP BY ALL
"""


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score a stream of prediction requests, returning one response per request even if it is redelivered."""
    score_requests = stream_table(spark, data_dir, "score_requests")
    return requests.serve_requests(
        score_requests,
        read_stored_model(spark, data_dir),
        output or create_scratch_folder(spark),
        interval,
    )


RESPONSES_SQL = f"""
WITH {MODEL_CTE}
SELECT DISTINCT request_id, user_id, movie_id,
    CASE WHEN x IS NULL THEN 'unknown_user' WHEN y IS NULL THEN 'unknown_movie' ELSE 'scored' END AS status,
    list_dot_product(x, y) AS score
FROM score_requests LEFT JOIN user_vectors USING (user_id) LEFT JOIN movie_vectors USING (movie_id)
"""


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join each streamed prediction request to the rating that its user gives the movie within a week."""
    score_requests = stream_table(spark, data_dir, "score_requests")
    return requests.track_outcomes(
        score_requests,
        _stream_ratings(spark, data_dir),
        output or create_scratch_folder(spark),
        interval,
    )


OUTCOMES_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT request_id, user_id, movie_id, rating, ts - asked AS delay_seconds
FROM (SELECT *, floor(epoch(requested_at))::BIGINT AS asked FROM score_requests) JOIN usable USING (user_id, movie_id)
WHERE ts BETWEEN asked AND asked + 604800
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts, rating DESC) = 1
"""


def stream_personal_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Refresh each respondent's top 50 movies as their replies arrive, without retraining."""
    personal_ratings = replies_to_ratings(
        stream_table(spark, data_dir, "personal_scores")
    )
    movie_vectors = read_movie_vectors(spark, data_dir)
    movies = read_movies(spark, data_dir)
    output = output or create_scratch_folder(spark)
    return learning.refresh_personal_recommendations(
        personal_ratings,
        movie_vectors,
        read_stored_rank(spark, data_dir),
        movies,
        output,
        interval,
    )


def stream_online_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Return the stored model's vectors after online training on all ratings, or those loaded on or after ``since``."""
    model = read_stored_model(spark, data_dir)
    ratings = _stream_ratings(spark, data_dir)
    history = None
    if since:
        is_new = F.col("load_date") >= since
        ratings = ratings.where(is_new)
        history = read_ratings(spark, data_dir).where(~is_new)
    return learning.train_online(
        ratings, model, output or create_scratch_folder(spark), interval, history
    )
