import numpy as np
import pytest

from tasteflow.operators import broadcasts, matching
from tasteflow.operators import recommend as recommending
from tasteflow.operators.matching import TopKSearch, find_top_matches
from tasteflow.operators.reports import create_literal_table
from tasteflow.plans import history, links, respondents, serving, streams
from tests.support import (
    assert_same_rows,
    brute_force_recommendations,
    get_executed_plan,
    run_sql,
)


@pytest.fixture
def small_tiles(monkeypatch):
    """Lower the broadcast threshold and tile sizes so that even small inputs are split into many tiles."""
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 200)
    monkeypatch.setattr(matching, "TILE_QUERIES", 7)
    monkeypatch.setattr(matching, "TILE_TARGETS", 20)


def assert_search_matches_brute_force(spark, k, decimals):
    """Check top-k search against brute force and return the executed plan.

    The input has many ties: a third of the target vectors are identical, and some vectors are zero.
    """
    rng = np.random.default_rng(3)
    users = dict(zip([2**40, -5, *range(30)], rng.normal(size=(32, 5))))
    movies = dict(zip(rng.permutation(400).tolist(), rng.normal(size=(400, 5))))
    movies |= {movie: movies[1] for movie in range(0, 400, 3)} | {2: np.zeros(5)}
    users[0] = np.zeros(5)
    seen = (
        [(1, movie) for movie in movies]
        + [(2, movie) for movie in range(3, 400)]
        + [(3, 999), (999, 3)]
    )
    seen += [
        tuple(pair) for pair in rng.integers(0, [30, 400], size=(2_000, 2)).tolist()
    ]

    matches = find_top_matches(
        create_literal_table(
            spark, users.items(), "user_id bigint, features array<double>"
        ),
        create_literal_table(
            spark, movies.items(), "movie_id bigint, features array<double>"
        ),
        create_literal_table(spark, seen, "user_id bigint, movie_id bigint"),
        TopKSearch("user_id", "movie_id", 5, k, decimals),
    )
    assert_same_rows(
        matches,
        brute_force_recommendations(users, movies, seen, k, decimals),
        tolerance=0,
    )
    return get_executed_plan(matches)


@pytest.mark.parametrize(
    ("k", "decimals"), [(1, None), (10, None), (10, 0), (500, None)]
)
def test_broadcast_search_is_exact(spark, k, decimals):
    assert "MapInArrow" in assert_search_matches_brute_force(spark, k, decimals)


@pytest.mark.parametrize(("k", "decimals"), [(10, None), (10, 0), (500, None)])
def test_tiled_search_is_exact(spark, small_tiles, k, decimals):
    assert "FlatMapCoGroupsInArrow" in assert_search_matches_brute_force(
        spark, k, decimals
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (serving.recommend_with_fallback, serving.FALLBACK_RECOMMENDATIONS_SQL),
        (serving.movie_audiences, serving.AUDIENCES_SQL),
        (serving.similar_movies, serving.SIMILAR_MOVIES_SQL),
    ],
    ids=["lists", "audiences", "neighbours"],
)
def test_queries_match_sql_when_catalogue_is_too_large_to_broadcast(
    spark, awkward_data, small_tiles, query, sql
):
    assert_same_rows(query(spark, awkward_data), run_sql(awkward_data, sql))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (serving.recommend_with_fallback, serving.FALLBACK_RECOMMENDATIONS_SQL),
        (respondents.unseen_candidates, respondents.UNSEEN_MOVIES_SQL),
        (links.co_rated_movies, links.CO_RATED_SQL),
        (history.rating_bursts, history.BURSTS_SQL),
        (streams.stream_request_outcomes, streams.OUTCOMES_SQL),
    ],
    ids=["lists", "unseen movies", "shared raters", "bursts", "outcomes"],
)
def test_queries_match_sql_when_broadcast_threshold_is_zero(
    spark, awkward_data, monkeypatch, query, sql
):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(query(spark, awkward_data), run_sql(awkward_data, sql))


def test_unseen_movies_across_multiple_blocks(spark, awkward_data, monkeypatch):
    monkeypatch.setattr(recommending, "MOVIES_PER_BLOCK", 5)
    expected = run_sql(awkward_data, respondents.UNSEEN_MOVIES_SQL)
    assert_same_rows(respondents.unseen_candidates(spark, awkward_data), expected)
