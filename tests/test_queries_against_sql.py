"""Compare every named query that can be expressed in SQL against its reference SQL."""

import pytest

from tasteflow.plans import (
    files,
    history,
    links,
    models,
    named_queries,
    quality,
    respondents,
    serving,
    streams,
)
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    files.quarantine_rating_lines: files.MALFORMED_LINES_SQL,
    files.load_rating_files_strict: files.FILE_REPORT_SQL,
    files.merge_catalogue: files.MERGED_CATALOGUE_SQL,
    files.merge_rating_deliveries: files.MERGED_RATINGS_SQL,
    files.most_rated_after_each_delivery: files.MOST_RATED_PER_DELIVERY_SQL,
    history.ratings_profile: history.PROFILE_SQL,
    history.audit_ratings: history.AUDIT_SQL,
    history.most_rated_movies: history.MOST_RATED_SQL,
    history.most_widely_rated_movies: history.MOST_WIDELY_RATED_SQL,
    history.best_movies_by_genre: history.BEST_BY_GENRE_SQL,
    history.write_split_tables: history.SPLIT_ROWS_SQL,
    history.split_sizes: history.SPLIT_SIZES_SQL,
    history.timestamp_digit_balance: history.DIGIT_DISTRIBUTION_SQL,
    history.cold_start_and_leakage: history.HELD_OUT_CATEGORIES_SQL,
    history.extend_user_index: history.USER_INDEX_SQL,
    history.movie_rating_summary: history.MOVIE_SUMMARY_SQL,
    history.user_activity_summary: history.USER_SUMMARY_SQL,
    history.rating_bursts: history.BURSTS_SQL,
    respondents.take_personal_scores: respondents.REPLY_STATUS_SQL,
    respondents.unseen_candidates: respondents.UNSEEN_MOVIES_SQL,
    serving.score_requested_pairs: serving.REQUESTED_SCORES_SQL,
    serving.stored_model_top50: serving.TOP_RECOMMENDATIONS_SQL,
    serving.export_recommendation_lines: serving.EXPORTED_RECOMMENDATIONS_SQL,
    serving.recommend_with_fallback: serving.FALLBACK_RECOMMENDATIONS_SQL,
    serving.recommendation_exposure: serving.EXPOSURE_SQL,
    serving.movie_audiences: serving.AUDIENCES_SQL,
    serving.similar_movies: serving.SIMILAR_MOVIES_SQL,
    quality.stored_model_rmse: quality.SPLIT_RMSE_SQL,
    quality.stored_model_rmse_fanout: quality.FANOUT_RMSE_SQL,
    quality.baseline_rmse: quality.MEAN_PREDICTOR_RMSE_SQL,
    quality.error_by_segment: quality.ERRORS_BY_ACTIVITY_SQL,
    quality.score_calibration: quality.CALIBRATION_SQL,
    quality.ranking_quality: quality.RANKING_METRICS_SQL,
    models.fit_bias_baseline: models.BIASES_SQL,
    links.co_rated_movies: links.CO_RATED_SQL,
    links.predict_from_neighbours: links.NEIGHBOUR_PREDICTIONS_SQL,
    streams.stream_current_ratings: streams.CURRENT_RATINGS_SQL,
    streams.stream_line_counts: streams.LINES_PER_FILE_SQL,
    streams.stream_split_profile: streams.SPLIT_PROFILE_SQL,
    streams.stream_most_rated: streams.MOST_RATED_DEDUPLICATED_SQL,
    streams.stream_trending_movies: streams.TRENDING_SQL,
    streams.stream_error_monitor: streams.MONTHLY_ERRORS_SQL,
    streams.stream_score_requests: streams.RESPONSES_SQL,
    streams.stream_request_outcomes: streams.OUTCOMES_SQL,
}
EMPTY_INPUT_ROW_COUNTS = {
    models.evaluate_factor_models: 6,
    models.challenge_stored_model: 1,
    models.select_factor_model: 8,
    models.cross_validate_factor_model: 5,
    models.backtest_yearly_retraining: 3,
    models.warm_start_model: 10,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, any_data, query):
    assert_same_rows(query(spark, any_data), run_sql(any_data, SQL_BY_QUERY[query]))


@pytest.mark.parametrize(
    "query",
    [
        files.load_rating_files_strict,
        files.merge_rating_deliveries,
        history.cold_start_and_leakage,
        links.co_rated_movies,
        quality.stored_model_rmse,
        quality.stored_model_rmse_fanout,
        quality.baseline_rmse,
        respondents.take_personal_scores,
        serving.movie_audiences,
        streams.stream_score_requests,
        streams.stream_error_monitor,
    ],
)
def test_query_matches_sql_with_salted_joins(
    spark, spark_settings, awkward_data, query
):
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            query(spark, awkward_data), run_sql(awkward_data, SQL_BY_QUERY[query])
        )


@pytest.mark.parametrize(
    "query", [query for query in named_queries().values() if query not in SQL_BY_QUERY]
)
def test_queries_without_reference_sql_handle_empty_tables(spark, empty_data, query):
    assert len(query(spark, empty_data).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        query, 0
    )
