"""Serving queries for the stored model: scores, recommendations, audiences and segments."""

from pyspark.sql import DataFrame, SparkSession

from tasteflow.jobs.publishing import export_lines, read_recommendation_lines
from tasteflow.operators.catalogue import with_titles
from tasteflow.operators.recommend import (
    audiences,
    compute_exposure,
    filter_model_to_users,
    recommend,
    recommend_with_popularity_fallback,
)
from tasteflow.operators.scoring import score_pairs
from tasteflow.operators.segments import segment_users
from tasteflow.operators.similarity import nearest_neighbours
from tasteflow.operators.variety import diversify_by_genre
from tasteflow.plans.inputs import (
    MODEL_CTE,
    VALID_RATINGS_CTE,
    read_movie_vectors,
    read_movies,
    read_ratings,
    read_stored_model,
    read_user_vectors,
    read_stored_rank,
)
from tasteflow.sources.storage import create_scratch_folder
from tasteflow.sources.tables import read_table

# The SQL statements are brute-force references for verifying the top-k searches on small datasets.
RECOMMENDATIONS_CTE = f"""{VALID_RATINGS_CTE}, {MODEL_CTE},
unseen_scores AS (
    SELECT * FROM (
        SELECT user_id, movie_id, list_dot_product(x, y) AS score
        FROM user_vectors, (SELECT * FROM movie_vectors SEMI JOIN movies USING (movie_id))
    ) ANTI JOIN usable USING (user_id, movie_id)
),
lists AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id))::INTEGER AS place
    FROM unseen_scores QUALIFY place <= 50
)"""


def score_requested_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each requested pair whose user and movie are both in the stored model."""
    scored = score_pairs(
        read_table(spark, data_dir, "score_requests"),
        read_stored_model(spark, data_dir),
    )
    return scored.select("request_id", "user_id", "movie_id", "score")


REQUESTED_SCORES_SQL = f"""
WITH {MODEL_CTE}
SELECT request_id, user_id, movie_id, list_dot_product(x, y) AS score
FROM score_requests JOIN user_vectors USING (user_id) JOIN movie_vectors USING (movie_id)
"""


def stored_model_top50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 unrated catalogue movies for each user in the stored model."""
    movies = read_movies(spark, data_dir)
    return with_titles(
        recommend(
            read_stored_model(spark, data_dir), movies, read_ratings(spark, data_dir)
        ),
        movies,
    )


TOP_RECOMMENDATIONS_SQL = f"""
WITH {RECOMMENDATIONS_CTE}
SELECT user_id, place, movie_id, title, score FROM lists JOIN movies USING (movie_id)
"""


def export_recommendation_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each requesting user's top 50 movies as 'title: score' text lines and read them back."""
    movies = read_movies(spark, data_dir)
    output = output or create_scratch_folder(spark)
    model = filter_model_to_users(
        read_stored_model(spark, data_dir),
        read_table(spark, data_dir, "score_requests"),
    )
    export_lines(
        with_titles(recommend(model, movies, read_ratings(spark, data_dir)), movies),
        output,
    )
    return read_recommendation_lines(spark, output)


EXPORTED_RECOMMENDATIONS_SQL = f"""
WITH {RECOMMENDATIONS_CTE}
SELECT user_id, place, translate(coalesce(title, 'null'), chr(13) || chr(10), '  ') AS title, score
FROM lists JOIN movies USING (movie_id) SEMI JOIN score_requests USING (user_id)
"""


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 50 movies per requesting user. Users missing from the stored model get the most rated unseen movies."""
    movies = read_movies(spark, data_dir)
    requests = read_table(spark, data_dir, "score_requests")
    recommendations = recommend_with_popularity_fallback(
        requests,
        read_stored_model(spark, data_dir),
        movies,
        read_ratings(spark, data_dir),
    )
    return with_titles(recommendations, movies)


FALLBACK_RECOMMENDATIONS_SQL = f"""
WITH {RECOMMENDATIONS_CTE},
strangers AS (
    SELECT DISTINCT user_id FROM score_requests ANTI JOIN user_vectors USING (user_id) WHERE user_id IS NOT NULL
),
counts AS (SELECT movie_id, count(*) AS n FROM usable SEMI JOIN movies USING (movie_id) GROUP BY ALL),
popular AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id))::INTEGER AS place
    FROM (SELECT * FROM strangers, counts) ANTI JOIN usable USING (user_id, movie_id) QUALIFY place <= 50
)
SELECT user_id, place, movie_id, title, 'model' AS source, score
FROM lists JOIN movies USING (movie_id) SEMI JOIN score_requests USING (user_id)
UNION ALL SELECT user_id, place, movie_id, title, 'popular', NULL FROM popular JOIN movies USING (movie_id)
"""


def genre_balanced_top50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's 50 best unseen movies, reordered so that no single genre fills the top of the list."""
    movies = read_movies(spark, data_dir)
    return diversify_by_genre(
        recommend(
            read_stored_model(spark, data_dir), movies, read_ratings(spark, data_dir)
        ),
        movies,
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recommendation and rating counts per catalogue movie to show coverage and popularity bias."""
    movies = read_movies(spark, data_dir)
    ratings = read_ratings(spark, data_dir)
    return compute_exposure(
        recommend(read_stored_model(spark, data_dir), movies, ratings), movies, ratings
    )


EXPOSURE_SQL = f"""
WITH {RECOMMENDATIONS_CTE}
SELECT movie_id, (SELECT count(*) FROM usable WHERE usable.movie_id = movies.movie_id) AS n_ratings,
    count(place) AS n_lists, count(*) FILTER (place = 1) AS n_first, avg(place) AS mean_place
FROM movies LEFT JOIN lists USING (movie_id) GROUP BY movie_id
"""


def movie_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue movie's top 50 users by predicted rating, excluding users who have rated it."""
    return audiences(
        read_stored_model(spark, data_dir),
        read_movies(spark, data_dir),
        read_ratings(spark, data_dir),
    )


AUDIENCES_SQL = f"""
WITH {RECOMMENDATIONS_CTE}
SELECT movie_id, (row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id))::INTEGER AS place,
    user_id, score
FROM unseen_scores QUALIFY place <= 50
"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 10 nearest neighbours in the stored model, for 'more like this' recommendations."""
    neighbours = nearest_neighbours(
        read_movie_vectors(spark, data_dir),
        "movie_id",
        read_stored_rank(spark, data_dir),
    )
    similar = neighbours.withColumnRenamed("neighbour_id", "similar_id")
    return with_titles(
        similar, read_movies(spark, data_dir), key="similar_id", title="similar_title"
    )


SIMILAR_MOVIES_SQL = f"""
WITH {MODEL_CTE},
pointed AS (SELECT * FROM movie_vectors WHERE list_dot_product(y, y) > 0),
nearest AS (
    SELECT a.movie_id, b.movie_id AS similar_id, round(list_cosine_similarity(a.y, b.y), 9) AS similarity,
        (row_number() OVER (PARTITION BY a.movie_id ORDER BY similarity DESC, similar_id))::INTEGER AS place
    FROM pointed a JOIN pointed b ON a.movie_id <> b.movie_id QUALIFY place <= 10
)
SELECT nearest.movie_id, place, similar_id, title AS similar_title, similarity
FROM nearest LEFT JOIN movies ON movies.movie_id = similar_id
"""


def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored model's users into 10 segments with similar preferences."""
    return segment_users(
        read_user_vectors(spark, data_dir), read_stored_rank(spark, data_dir)
    )
