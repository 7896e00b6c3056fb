"""Tests for rankings and reports on small, hand-computed cases, and for genre diversity after reranking."""

from collections import Counter

import pytest

from tasteflow.model import FactorModel
from tasteflow.operators.evaluation import compute_calibration
from tasteflow.operators.popularity import get_most_widely_rated
from tasteflow.operators.reports import create_literal_table
from tasteflow.operators.variety import diversify_by_genre
from tasteflow.plans import serving
from tasteflow.sources.tables import SCHEMAS
from tests.support import assert_same_rows, to_pandas, run_sql, to_sorted_tuples

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"


def test_most_widely_rated_is_robust_to_vote_stuffing(spark):
    spam_pairs = [(100 + account, 1) for account in range(4)] * 5
    regular_pairs = [(1, 1), (1, 2), (1, 2), (1, 2), (2, 2), (2, 3), (3, 3), (3, 4)]
    ratings = create_literal_table(
        spark, [(*pair, 3.0) for pair in spam_pairs + regular_pairs], RATINGS_SCHEMA
    )
    movies = create_literal_table(
        spark, [(1, "Stuffed", None), (2, "Two", None)], SCHEMAS["movies"]
    )
    assert to_sorted_tuples(get_most_widely_rated(ratings, movies, k=3)) == [
        (1, 2, "Two", 2, 4, 0),
        (2, 3, None, 2, 2, 0),
        (3, 1, "Stuffed", 1, 21, 20),
    ]


def test_calibration_rounds_scores_to_half_stars_within_rating_scale(spark):
    scores = {1: -2.0, 2: 3.25, 3: 3.625, 4: 3.125, 5: 9.0}
    users = create_literal_table(
        spark,
        [(user, [score]) for user, score in scores.items()],
        SCHEMAS["user_factors"],
    )
    model = FactorModel(
        users,
        create_literal_table(spark, [(1, [1.0])], SCHEMAS["movie_factors"]),
        rank=1,
    )
    rows = [
        (1, 1, 1.0),
        (2, 1, 4.0),
        (2, 1, 2.0),
        (3, 1, 4.5),
        (4, 1, 3.5),
        (5, 1, 5.0),
        (6, 1, 5.0),
        (5, 2, 5.0),
    ]
    assert to_sorted_tuples(
        compute_calibration(create_literal_table(spark, rows, RATINGS_SCHEMA), model)
    ) == [
        (0.5, 1, -2.0, 1.0, 0.0),
        (3.0, 1, 3.125, 3.5, 0.0),
        (3.5, 3, 3.375, 3.5, pytest.approx(2 / 3)),
        (5.0, 1, 9.0, 5.0, 1.0),
    ]


def test_reranking_demotes_movie_if_any_genre_is_overrepresented(spark):
    genres = [
        "Action|Drama",
        "Comedy| drama",
        "Horror|Drama",
        "Comedy",
        None,
        "Comedy",
        "Horror",
    ]
    movies = create_literal_table(
        spark,
        [(movie, "", names) for movie, names in enumerate(genres, 1)],
        SCHEMAS["movies"],
    )
    rows = [(0, movie, movie, 10.0 - movie) for movie in range(1, 8)] + [
        (1, 1, 99, 1.0)
    ]
    recs = create_literal_table(
        spark, rows, "user_id bigint, place int, movie_id bigint, score double"
    )
    assert [row[2] for row in to_sorted_tuples(diversify_by_genre(recs, movies))] == [
        1,
        2,
        4,
        5,
        7,
        3,
        6,
        99,
    ]


def reference_reranking(genre_lists):
    remaining = dict(enumerate(genre_lists, 1))
    genre_counts = Counter()
    order = []
    while remaining:
        order.append(
            min(
                remaining,
                key=lambda rank: (
                    max(genre_counts[genre] // 2 for genre in remaining[rank]),
                    rank,
                ),
            )
        )
        genre_counts.update(remaining.pop(order[-1]))
    return order


def test_genre_balanced_top50_matches_greedy_reranking(spark, filled_data):
    recs = to_pandas(serving.genre_balanced_top50(spark, filled_data))
    top_recs = (
        run_sql(filled_data, serving.TOP_RECOMMENDATIONS_SQL)
        .drop(columns="title")
        .rename(columns={"place": "model_place"})
    )
    assert_same_rows(recs[top_recs.columns], top_recs)
    for _, user_recs in recs.sort_values("model_place").groupby("user_id"):
        assert list(user_recs.sort_values("place").model_place) == reference_reranking(
            user_recs.genres.str.split("|")
        )
        assert sorted(user_recs.place) == list(user_recs.model_place)


def test_reranked_top_ten_is_rarely_dominated_by_one_genre(spark, sample_data):
    recs = to_pandas(serving.genre_balanced_top50(spark, sample_data))

    def compute_genre_dominance_rate(rank_col):
        top_ten = (
            recs[recs[rank_col] <= 10]
            .assign(genre=lambda df: df.genres.str.split("|"))
            .explode("genre")
        )
        return (
            top_ten.groupby(["user_id", "genre"]).size().groupby("user_id").max() >= 5
        ).mean()

    assert (
        compute_genre_dominance_rate("model_place") > 0.3
        and compute_genre_dominance_rate("place") < 0.03
    )
