"""Queries that profile, audit and split the rating history."""

from pyspark.sql import DataFrame, SparkSession

from tasteflow.jobs.recommender import store_split_rows
from tasteflow.operators import popularity, splits, summaries
from tasteflow.operators.numbering import index_users
from tasteflow.operators.profile import audit_history, profile_history
from tasteflow.plans.inputs import (
    REPLIES_CTE,
    VALID_RATINGS_CTE,
    read_movies,
    read_personal_ratings,
    read_ratings,
)
from tasteflow.sources.storage import join_path, create_scratch_folder, write_table
from tasteflow.sources.tables import read_table


def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of ratings, users, movies and invalid rows."""
    return profile_history(read_table(spark, data_dir, "ratings"))


PROFILE_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
    (SELECT count(*) FROM ratings) - count(*) AS n_skipped
FROM usable
"""


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates and rows with nulls, invalid ratings or timestamps, ids beyond int32, or unknown movies."""
    return audit_history(
        read_table(spark, data_dir, "ratings"), read_movies(spark, data_dir)
    )


AUDIT_SQL = """
WITH counts AS (
    SELECT count(*) FILTER (user_id IS NULL OR movie_id IS NULL) AS null_id,
        count(*) FILTER (rating IS NULL) AS null_rating,
        count(*) FILTER (ts IS NULL) AS null_ts,
        count(*) FILTER (NOT isfinite(rating)) AS not_finite,
        count(*) FILTER (isfinite(rating) AND rating NOT BETWEEN 0.5 AND 5) AS off_scale,
        count(*) FILTER (greatest(user_id, movie_id) > 2147483647 OR least(user_id, movie_id) < -2147483648) AS wide_id,
        count(*) FILTER (ts <= 0 OR ts >= epoch(load_date) + 86400) AS odd_clock,
        count(*) FILTER (movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS exact_copy,
        (SELECT count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings
            WHERE user_id IS NOT NULL AND movie_id IS NOT NULL) AS repeated_pair
    FROM ratings
)
SELECT * FROM counts UNPIVOT (n_rows FOR check_name IN (COLUMNS(*)))
"""


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most rated movies with their rating counts and titles."""
    return popularity.most_rated(
        popularity.rating_counts(read_ratings(spark, data_dir)),
        read_movies(spark, data_dir),
    )


MOST_RATED_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT (row_number() OVER (ORDER BY n_ratings DESC, movie_id))::INTEGER AS place, movie_id, title, n_ratings
FROM (SELECT movie_id, count(*) AS n_ratings FROM usable GROUP BY ALL) LEFT JOIN movies USING (movie_id)
QUALIFY place <= 50
"""


def most_widely_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 movies by distinct raters, excluding single-movie accounts to resist vote stuffing."""
    return popularity.get_most_widely_rated(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


MOST_WIDELY_RATED_SQL = f"""
WITH {VALID_RATINGS_CTE},
counts AS (
    SELECT movie_id, count(DISTINCT user_id) FILTER (n_movies > 1) AS n_regular_users, count(*) AS n_ratings,
        count(*) FILTER (n_movies = 1) AS n_single_movie_ratings
    FROM usable JOIN (SELECT user_id, count(DISTINCT movie_id) AS n_movies FROM usable GROUP BY ALL) USING (user_id)
    GROUP BY movie_id
)
SELECT (row_number() OVER (ORDER BY n_regular_users DESC, movie_id))::INTEGER AS place, movie_id, title,
    n_regular_users, n_ratings, n_single_movie_ratings
FROM counts LEFT JOIN movies USING (movie_id) QUALIFY place <= 50
"""


def best_movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated movies in each genre, for cold-start users."""
    return popularity.get_top_rated_by_genre(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


BEST_BY_GENRE_SQL = f"""
WITH {VALID_RATINGS_CTE},
kept AS (
    SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1
),
scores AS (
    SELECT movie_id, count(*) AS n_users,
        round((sum(rating) + 10 * (SELECT avg(rating) FROM kept)) / (count(*) + 10), 9) AS score
    FROM kept GROUP BY movie_id
),
genres AS (
    SELECT DISTINCT movie_id, title, lower(trim(name, ' ')) AS genre
    FROM (SELECT *, unnest(string_split(genres, '|')) AS name FROM movies)
)
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY score DESC, movie_id))::INTEGER AS place,
    movie_id, title, n_users, score
FROM scores JOIN genres USING (movie_id) WHERE genre <> '' QUALIFY place <= 10
"""


def _read_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.build_splits(
        read_ratings(spark, data_dir), read_personal_ratings(spark, data_dir)
    )


def write_split_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training, validation and test sets, each including all personal ratings, and read them back."""
    return store_split_rows(
        _read_splits(spark, data_dir), output or create_scratch_folder(spark)
    )


SPLIT_ROWS_SQL = f"""
WITH {VALID_RATINGS_CTE}, {REPLIES_CTE}
SELECT split_name, user_id, movie_id, rating, false AS personal FROM usable
UNION ALL SELECT unnest(['train', 'validation', 'test']), user_id, movie_id, rating, true FROM personal
"""


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the training, validation and test sets, including personal ratings."""
    return splits.count_splits(_read_splits(spark, data_dir))


SPLIT_SIZES_SQL = f"""
WITH {VALID_RATINGS_CTE}, {REPLIES_CTE}
SELECT split_name, count(ts) AS n_ratings, (SELECT count(*) FROM personal) AS n_personal,
    count(ts) + (SELECT count(*) FROM personal) AS n_rows
FROM split_names LEFT JOIN usable USING (split_name) GROUP BY split_name
"""


def timestamp_digit_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and mean rating per last timestamp digit, to check that splitting on it is unbiased."""
    return splits.compute_digit_distribution(read_ratings(spark, data_dir))


DIGIT_DISTRIBUTION_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT (ts % 10)::INTEGER AS bucket, split_name, count(*) AS n_ratings,
    count(*) / (SELECT count(*) FROM usable) AS share, avg(rating) AS mean_rating
FROM usable GROUP BY 1, 2
"""


def cold_start_and_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out ratings that a model cannot score (cold start) or whose pair also occurs in training (leakage)."""
    return splits.count_held_out_categories(read_ratings(spark, data_dir))


HELD_OUT_CATEGORIES_SQL = f"""
WITH {VALID_RATINGS_CTE},
train AS (SELECT * FROM usable WHERE split_name = 'train'),
flagged AS (
    SELECT *, user_id IN (SELECT user_id FROM train) AS has_user, movie_id IN (SELECT movie_id FROM train) AS has_movie,
        EXISTS (SELECT 1 FROM train t WHERE t.user_id = u.user_id AND t.movie_id = u.movie_id) AS has_pair
    FROM usable u WHERE split_name <> 'train'
)
SELECT split_name, CASE
        WHEN NOT has_user AND NOT has_movie THEN 'cold_both' WHEN NOT has_user THEN 'cold_user'
        WHEN NOT has_movie THEN 'cold_movie' WHEN has_pair THEN 'leaked' ELSE 'clean' END AS kind,
    count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM flagged GROUP BY ALL
"""


def extend_user_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign dense 32-bit indices to all users, with the stored model's users first so their indices stay stable."""
    user_tables = (
        read_table(spark, data_dir, name)
        for name in ("user_factors", "ratings", "personal_scores")
    )
    return write_table(
        index_users(*user_tables),
        join_path(output or create_scratch_folder(spark), "user_index"),
    )


USER_INDEX_SQL = """
WITH users AS (
    SELECT user_id, user_id NOT IN (SELECT user_id FROM user_factors) AS is_new
    FROM (SELECT user_id FROM user_factors UNION SELECT user_id FROM ratings UNION SELECT user_id FROM personal_scores)
    WHERE user_id IS NOT NULL
)
SELECT user_id, (row_number() OVER (ORDER BY is_new, user_id) - 1)::INTEGER AS user_index, is_new FROM users
"""


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating counts, mean, standard deviation and median for every movie that is rated or in the catalogue."""
    return summaries.summarise_movies(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


MOVIE_SUMMARY_SQL = f"""
WITH {VALID_RATINGS_CTE},
by_row AS (
    SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating, stddev_pop(rating) AS stddev_rating,
        median(rating) AS median_rating
    FROM usable GROUP BY ALL
),
by_user AS (
    SELECT movie_id, count(*) AS n_users, avg(own_mean) AS mean_by_user
    FROM (SELECT movie_id, user_id, avg(rating) AS own_mean FROM usable GROUP BY ALL) GROUP BY ALL
)
SELECT movie_id, movies.movie_id IS NOT NULL AS in_catalogue, title, coalesce(n_ratings, 0) AS n_ratings,
    coalesce(n_users, 0) AS n_users, mean_rating, stddev_rating, median_rating, mean_by_user
FROM by_row JOIN by_user USING (movie_id) FULL JOIN movies USING (movie_id)
"""


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating and movie counts, mean rating, first and last timestamps, and session count."""
    return summaries.summarise_users(read_ratings(spark, data_dir))


USER_SUMMARY_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
    min(ts) AS first_ts, max(ts) AS last_ts, 1 + count(*) FILTER (gap > 1800) AS n_sittings
FROM (SELECT *, ts::HUGEINT - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap FROM usable)
GROUP BY user_id
"""


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a movie's rating count spikes. Vote stuffing distorts both the most-rated list and the model."""
    return summaries.find_bursts(read_ratings(spark, data_dir))


BURSTS_SQL = f"""
WITH {VALID_RATINGS_CTE},
days AS (
    SELECT movie_id, ts // 86400 - (ts % 86400 < 0)::INTEGER AS epoch_day, count(*) AS n_ratings,
        count(DISTINCT user_id) AS n_users, count(DISTINCT user_id) FILTER (n_movies = 1) AS n_single_movie_users,
        avg(rating) AS mean_rating
    FROM usable JOIN (SELECT user_id, count(DISTINCT movie_id) AS n_movies FROM usable GROUP BY ALL) USING (user_id)
    GROUP BY 1, 2
)
SELECT movie_id, epoch_day, n_ratings, coalesce(sum(n_ratings) OVER recent, 0)::BIGINT AS n_before,
    n_users, n_single_movie_users, mean_rating
FROM days
WINDOW recent AS (PARTITION BY movie_id ORDER BY epoch_day RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY n_ratings >= 10 AND 28 * n_ratings >= 5 * n_before
"""
