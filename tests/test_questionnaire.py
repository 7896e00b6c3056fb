import math

import numpy as np
import pandas as pd
import pytest

from tasteflow.model import AlsSettings
from tasteflow.operators.interview import train_interview_tree
from tasteflow.operators.questionnaire import sample_questions
from tasteflow.operators.reports import create_literal_table
from tasteflow.plans import history, respondents
from tests.support import (
    assert_same_rows,
    brute_force_recommendations,
    read_catalogue_vectors,
    to_pandas,
    user_movie_pairs,
    read_personal_ratings,
    predict_ratings,
    solve_ridge_vectors,
    rmse,
    run_sql,
    read_stored_vectors,
    to_sorted_tuples,
    read_usable_ratings,
)


def test_each_respondent_gets_a_distinct_20_percent_sample_of_most_rated_movies(
    spark, sample_data
):
    sampled = to_pandas(respondents.draw_questionnaires(spark, sample_data))
    pool = run_sql(sample_data, history.MOST_RATED_SQL).drop(columns="place")
    n_users = len(run_sql(sample_data, "SELECT DISTINCT user_id FROM personal_scores"))
    assert_same_rows(sampled.drop(columns="user_id").drop_duplicates(), pool)
    assert (
        not sampled.duplicated().any()
        and sampled.groupby("user_id").movie_id.agg(frozenset).is_unique
    )
    per_movie = sampled.movie_id.value_counts()
    per_user = sampled.user_id.value_counts()
    for counts, n_trials in (
        ([len(sampled)], 50 * n_users),
        (per_movie, n_users),
        (per_user, 50),
    ):
        assert np.abs(np.array(counts) - 0.2 * n_trials).max() <= 2.4 * math.sqrt(
            n_trials
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    pool = spark.range(50).toDF("movie_id")
    users = spark.range(40).toDF("user_id")
    sampled = to_sorted_tuples(sample_questions(pool, users, seed=1))
    assert sampled == to_sorted_tuples(
        sample_questions(pool.repartition(3), users.union(users).repartition(5), seed=1)
    )
    assert sampled != to_sorted_tuples(sample_questions(pool, users, seed=2))


def test_fold_in_vectors_match_reference_ridge_solution(spark, filled_data):
    replies = read_personal_ratings(filled_data)
    movies = read_stored_vectors(filled_data, "movie")
    n_replies = replies[replies.movie_id.isin(movies)].user_id.value_counts()
    expected = [
        (user, dim, n_replies[user], weight)
        for user, vector in solve_ridge_vectors(
            replies, "user_id", "movie_id", movies
        ).items()
        for dim, weight in enumerate(vector)
    ]
    columns = ["user_id", "dim", "n_replies", "weight"]
    assert_same_rows(
        respondents.fold_in_respondents(spark, filled_data),
        pd.DataFrame(expected, columns=columns),
    )


def test_recommendation_is_explained_by_reply_with_largest_contribution(
    spark, awkward_data
):
    replies = read_personal_ratings(awkward_data)
    movies = read_stored_vectors(awkward_data, "movie")
    user_vectors = solve_ridge_vectors(replies, "user_id", "movie_id", movies)
    explanations = to_pandas(respondents.explain_recommendations(spark, awkward_data))
    expected = brute_force_recommendations(
        user_vectors,
        read_catalogue_vectors(awkward_data),
        user_movie_pairs(replies),
        k=10,
    )
    assert_same_rows(explanations[expected.columns], expected)

    for row in explanations.itertuples():
        user_replies = replies[replies.user_id == row.user_id]
        contributions = {}
        for rated_id in set(user_replies.movie_id) & set(movies):
            ablated_replies = user_replies.assign(
                rating=user_replies.rating.mask(user_replies.movie_id == rated_id, 0.0)
            )
            ablated_vector = solve_ridge_vectors(
                ablated_replies, "user_id", "movie_id", movies
            )[row.user_id]
            contributions[rated_id] = row.score - ablated_vector @ movies[row.movie_id]
        assert [
            contributions[row.because_id],
            max(contributions.values()),
        ] == pytest.approx([row.contribution] * 2)


def test_questionnaire_replay_matches_reference(spark, filled_data):
    ratings = read_usable_ratings(filled_data)
    movies = read_stored_vectors(filled_data, "movie")
    ratings = ratings[ratings.movie_id.isin(movies)]
    in_pool = ratings.movie_id.isin(
        run_sql(filled_data, history.MOST_RATED_SQL).movie_id
    )
    answers = ratings[in_pool & (ratings.split_name == "train")]
    users = solve_ridge_vectors(answers, "user_id", "movie_id", movies)
    scored = ratings[
        ~in_pool & (ratings.split_name != "train") & ratings.user_id.isin(users)
    ]
    expected = (
        scored.assign(error=scored.rating - predict_ratings(scored, users, movies))
        .groupby(
            scored.user_id.map(answers.groupby("user_id").movie_id.nunique()).rename(
                "n_answered"
            )
        )
        .agg(
            n_users=("user_id", "nunique"),
            n_scored=("error", "size"),
            rmse=("error", rmse),
        )
    )
    assert_same_rows(
        respondents.questionnaire_replay(spark, filled_data), expected.reset_index()
    )


def test_interview_root_splits_on_most_discriminative_movie(spark):
    # All users like movie 0. Otherwise, users like movies whose ID has the same parity as their own.
    # Movie 1 is the only movie that both separates the two groups and is rated by every user.
    rng = np.random.default_rng(2)
    rows = [
        (user, movie, 5.0 if movie == 0 or movie % 2 == user % 2 else 1.0, 0)
        for user in range(400)
        for movie in range(30)
        if movie < 2 or rng.random() < 0.5
    ]
    ratings = create_literal_table(
        spark, rows, "user_id bigint, movie_id bigint, rating double, ts bigint"
    )
    movies = create_literal_table(
        spark,
        [(movie, f"Film {movie}") for movie in range(30)],
        "movie_id bigint, title string",
    )
    tree = to_pandas(
        train_interview_tree(
            ratings, movies, n_questions=1, settings=AlsSettings(3, 5, 0.05)
        )
    ).set_index("path")
    assert tree.ask_title[""] == "Film 1"
    assert tree.n_users.to_dict() == {"": 400, "L": 200, "D": 200, "U": 0}
    assert all(
        movie % 2 == 1 and movie != 1 for movie in tree.suggested_ids["L"] if movie
    )
    assert all(movie % 2 == 0 for movie in tree.suggested_ids["D"])


def test_interview_tree_is_valid_and_reduces_held_out_rmse(spark, sample_data):
    tree = to_pandas(respondents.adaptive_questionnaire(spark, sample_data)).set_index(
        "path"
    )
    for path, node in tree[tree.ask_id.notna()].iterrows():
        assert sum(tree.n_users[path + answer] for answer in "LDU") == node.n_users
        assert node.ask_id not in [
            tree.ask_id[path[:depth]] for depth in range(len(path))
        ]
    leaves = tree[tree.ask_id.isna() & (tree.n_scored > 0)]
    assert leaves.n_scored.sum() == tree.n_scored[""]
    assert (
        math.sqrt(np.average(leaves.rmse**2, weights=leaves.n_scored))
        < 0.95 * tree.rmse[""]
    )


def test_interview_rejects_too_many_questions():
    with pytest.raises(ValueError, match="1 to 6 questions"):
        train_interview_tree(None, None, n_questions=7)
