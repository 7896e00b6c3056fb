"""Queries on movie co-occurrence: which movies are rated and liked by the same users."""

from pyspark.sql import DataFrame, SparkSession

from tasteflow.functions.splits import is_train
from tasteflow.operators import graph
from tasteflow.operators.associations import association_rules
from tasteflow.operators.co_rating import find_jaccard_neighbours
from tasteflow.operators.neighbourhood import predict_by_similar_movies
from tasteflow.plans.inputs import VALID_RATINGS_CTE, read_ratings


def co_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's ten closest movies by shared raters, for 'people who rated this also rated' lists."""
    return find_jaccard_neighbours(read_ratings(spark, data_dir))


# Brute-force reference query, intended for small datasets.
CO_RATED_SQL = f"""
WITH {VALID_RATINGS_CTE},
links AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS n FROM (SELECT DISTINCT user_id, movie_id FROM usable)
),
shared AS (
    SELECT a.movie_id, b.movie_id AS other_id, count(*) AS n_common, count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM links a JOIN links b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.n, b.n
)
SELECT movie_id, (row_number() OVER (PARTITION BY movie_id ORDER BY jaccard DESC, other_id))::INTEGER AS place,
    other_id, n_common, jaccard
FROM shared QUALIFY place <= 10
"""


def liked_movie_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between liked movies, with at least 50% confidence and 1% support."""
    return association_rules(read_ratings(spark, data_dir))


def predict_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out pair's rating from the user's training ratings of the 20 most similar movies."""
    ratings = read_ratings(spark, data_dir)
    return predict_by_similar_movies(
        ratings.where(is_train()), ratings.where(~is_train())
    )


# Brute-force reference query, intended for small datasets.
NEIGHBOUR_PREDICTIONS_SQL = f"""
WITH {VALID_RATINGS_CTE},
latest AS (
    SELECT user_id, movie_id, rating FROM usable WHERE split_name = 'train'
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1
),
means AS (SELECT user_id, avg(rating) AS mean FROM latest GROUP BY user_id),
deviations AS (
    SELECT user_id, movie_id, rating - mean AS deviation,
        sqrt(sum(deviation * deviation) OVER (PARTITION BY movie_id)) AS length
    FROM latest JOIN means USING (user_id)
),
similarities AS (
    SELECT a.movie_id, b.movie_id AS other_id,
        round(sum(a.deviation * b.deviation) / (10 + a.length * b.length), 9) AS similarity
    FROM deviations a JOIN deviations b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.length, b.length HAVING similarity > 0
),
asked AS (SELECT DISTINCT user_id, movie_id FROM usable WHERE split_name <> 'train'),
neighbours AS (
    SELECT user_id, movie_id, similarity, deviation
    FROM asked JOIN (SELECT user_id, movie_id AS other_id, deviation FROM deviations) USING (user_id)
    JOIN similarities USING (movie_id, other_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY similarity DESC, other_id) <= 20
)
SELECT user_id, movie_id, count(similarity)::INTEGER AS n_neighbours,
    mean + coalesce(sum(similarity * deviation) / sum(similarity), 0) AS prediction
FROM asked JOIN means USING (user_id) LEFT JOIN neighbours USING (user_id, movie_id)
GROUP BY user_id, movie_id, mean
"""


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-core (k = 5) of the rating graph: the users and movies with enough ratings to be modelled well."""
    return graph.find_k_core(read_ratings(spark, data_dir))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the rating graph. Model scores across components are meaningless."""
    return graph.find_connected_components(read_ratings(spark, data_dir))
