"""Evaluation queries for the stored model and the baseline predictors it should outperform."""

from pyspark.sql import DataFrame, SparkSession

from tasteflow.functions.splits import is_train
from tasteflow.operators import evaluation
from tasteflow.operators.ratings import with_split
from tasteflow.plans.inputs import (
    MODEL_CTE,
    SCORED_CTE,
    VALID_RATINGS_CTE,
    read_movies,
    read_ratings,
    read_stored_model,
)


def stored_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's RMSE and the number of scored ratings per split."""
    return evaluation.compute_accuracy_by_split(
        read_ratings(spark, data_dir), read_stored_model(spark, data_dir)
    )


SPLIT_RMSE_SQL = f"""
WITH {SCORED_CTE}
SELECT split_name, count(ts) AS n_rows, count(error) AS n_scored, sqrt(avg(error * error)) AS rmse
FROM split_names LEFT JOIN scored USING (split_name) GROUP BY ALL
"""


def stored_model_rmse_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's RMSE per split with join fan-out: a pair rated m times has weight m squared."""
    return evaluation.compute_fanout_rmse(
        with_split(read_ratings(spark, data_dir)), read_stored_model(spark, data_dir)
    )


FANOUT_RMSE_SQL = f"""
WITH {SCORED_CTE},
compared AS (
    SELECT a.* FROM scored a JOIN scored b USING (split_name, user_id, movie_id) WHERE a.error IS NOT NULL
)
SELECT split_name, count(DISTINCT (user_id, movie_id)) FILTER (error IS NOT NULL) AS n_pairs,
    count(error) AS n_compared, sqrt(avg(error * error)) AS rmse
FROM split_names LEFT JOIN compared USING (split_name) GROUP BY ALL
"""


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the held-out RMSE of the global mean, movie mean and user mean baselines."""
    return evaluation.evaluate_mean_baselines(read_ratings(spark, data_dir))


MEAN_PREDICTOR_RMSE_SQL = f"""
WITH {VALID_RATINGS_CTE},
predicted AS (
    SELECT split_name, rating, unnest(['global_mean', 'movie_mean', 'user_mean']) AS predictor, unnest(means) AS mean
    FROM (
        SELECT *, [
            avg(known) OVER (), avg(known) OVER (PARTITION BY movie_id), avg(known) OVER (PARTITION BY user_id)
        ] AS means
        FROM (SELECT *, if(split_name = 'train', rating, NULL) AS known FROM usable)
    )
),
wanted AS (
    SELECT unnest(['global_mean', 'movie_mean', 'user_mean']) AS predictor, split_name
    FROM split_names WHERE split_name <> 'train'
)
SELECT predictor, split_name, count(rating) AS n_rows, count(mean) AS n_scored, sqrt(avg((rating - mean) ^ 2)) AS rmse
FROM wanted LEFT JOIN predicted USING (predictor, split_name) GROUP BY ALL
"""


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's validation error by user activity and movie popularity."""
    return evaluation.compute_errors_by_activity(
        read_ratings(spark, data_dir), read_stored_model(spark, data_dir)
    )


ERRORS_BY_ACTIVITY_SQL = f"""
WITH {SCORED_CTE},
counted AS (
    SELECT *, count(*) FILTER (split_name = 'train') OVER (PARTITION BY user_id) AS u,
        count(*) FILTER (split_name = 'train') OVER (PARTITION BY movie_id) AS m
    FROM scored
)
SELECT CASE WHEN u = 0 THEN 'none' WHEN u < 10 THEN 'few' WHEN u < 100 THEN 'some' ELSE 'many' END AS user_band,
    CASE WHEN m = 0 THEN 'none' WHEN m < 10 THEN 'few' WHEN m < 100 THEN 'some' ELSE 'many' END AS movie_band,
    count(*) AS n_scored, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae, avg(error) AS mean_error
FROM counted WHERE split_name = 'validation' AND error IS NOT NULL GROUP BY ALL
"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the actual held-out ratings for each star rating predicted by the stored model."""
    return evaluation.compute_calibration(
        read_ratings(spark, data_dir).where(~is_train()),
        read_stored_model(spark, data_dir),
    )


CALIBRATION_SQL = f"""
WITH {VALID_RATINGS_CTE}, {MODEL_CTE},
held_out AS (
    SELECT rating, list_dot_product(x, y) AS score
    FROM usable JOIN user_vectors USING (user_id) JOIN movie_vectors USING (movie_id) WHERE split_name <> 'train'
)
SELECT greatest(0.5, least(5, round(2 * score) / 2)) AS stars, count(*) AS n_scored, avg(score) AS mean_score,
    avg(rating) AS mean_rating, count(*) FILTER (rating >= 4) / count(*) AS liked_share
FROM held_out GROUP BY 1
"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's precision, recall and NDCG at k=10 and k=50 on the test split."""
    model = read_stored_model(spark, data_dir)
    return evaluation.compute_ranking_metrics(
        read_ratings(spark, data_dir), model, read_movies(spark, data_dir)
    )


RANKING_METRICS_SQL = f"""
WITH {VALID_RATINGS_CTE}, {MODEL_CTE},
placed AS (
    SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS place
    FROM (
        SELECT user_id, movie_id, list_dot_product(x, y) AS score
        FROM user_vectors, (SELECT * FROM movie_vectors SEMI JOIN movies USING (movie_id))
    ) ANTI JOIN (SELECT * FROM usable WHERE split_name <> 'test') USING (user_id, movie_id)
),
relevant AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY place) AS ideal_place
    FROM placed SEMI JOIN (SELECT * FROM usable WHERE split_name = 'test' AND rating >= 4) USING (user_id, movie_id)
),
per_user AS (
    SELECT k, user_id, count(*) FILTER (place <= k) AS hits, count(*) AS n_relevant,
        sum(if(place <= k, 1 / log2(place + 1), 0)) / sum(if(ideal_place <= k, 1 / log2(ideal_place + 1), 0)) AS ndcg
    FROM (SELECT *, unnest([10, 50]) AS k FROM relevant) GROUP BY k, user_id
)
SELECT k, count(user_id) AS n_users, avg(hits / k) AS precision_at_k, avg(hits / n_relevant) AS recall_at_k,
    avg(ndcg) AS ndcg_at_k
FROM (SELECT unnest([10, 50]) AS k) LEFT JOIN per_user USING (k) GROUP BY k
"""
