"""Tests that compare approximate queries and taste segments against exact results."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tasteflow.functions.arrays import to_list_array
from tasteflow.model import FactorModel
from tasteflow.operators import clustered_search
from tasteflow.operators.clustered_search import ClusteredSearch
from tasteflow.operators.recommend import recommend_approximate
from tasteflow.operators.reports import create_literal_table
from tasteflow.operators.similarity import approximate_neighbours
from tasteflow.operators.sketches import estimate_most_rated
from tasteflow.plans import estimates, serving
from tasteflow.plans.inputs import SCORED_CTE
from tests.support import (
    assert_valid_rankings,
    brute_force_recommendations,
    read_catalogue_vectors,
    to_pandas,
    user_movie_pairs,
    predict_ratings,
    run_sql,
    read_stored_vectors,
    read_usable_ratings,
)


def make_vector_df(spark, id_col, vectors):
    return create_literal_table(
        spark, vectors.items(), f"{id_col} bigint, features array<double>"
    )


def test_distinct_counts_are_within_five_percent(spark, filled_data):
    ratings = read_usable_ratings(filled_data)
    groups = dict([*ratings.groupby("split_name"), ("all", ratings)])
    report = estimates.approx_ratings_profile(spark, filled_data).collect()
    assert {row.split_name: row.n_ratings for row in report} == {
        name: len(group) for name, group in groups.items()
    }
    for row in report:
        group = groups[row.split_name]
        exact = [
            group.user_id.nunique(),
            group.movie_id.nunique(),
            len(user_movie_pairs(group)),
        ]
        np.testing.assert_allclose(
            [row.approx_users, row.approx_movies, row.approx_pairs], exact, rtol=0.05
        )


def assert_most_rated_within_bounds(top_movies, exact_counts):
    max_error = math.ceil(0.0005 * exact_counts.sum())
    assert len(top_movies) == 50
    assert_valid_rankings(
        top_movies.assign(everyone=0), "everyone", "approx_ratings", "movie_id"
    )
    assert (
        top_movies.approx_ratings - top_movies.movie_id.map(exact_counts)
    ).abs().max() <= max_error
    assert (
        exact_counts.drop(top_movies.movie_id).max()
        <= exact_counts[top_movies.movie_id].min() + 2 * max_error
    )


def test_most_rated_estimates_are_within_bounds(spark, filled_data):
    top_movies = to_pandas(estimates.approx_most_rated(spark, filled_data))
    assert_most_rated_within_bounds(
        top_movies, read_usable_ratings(filled_data).movie_id.value_counts()
    )


def test_most_rated_returns_full_top_k_with_one_heavy_hitter_and_long_tail(spark):
    ratings = spark.range(300_000).select(
        F.when(F.col("id") < 100_000, 7).otherwise(F.col("id")).alias("movie_id")
    )
    assert_most_rated_within_bounds(
        to_pandas(estimate_most_rated(ratings)),
        to_pandas(ratings).movie_id.value_counts(),
    )


def test_movie_reach_counts_distinct_users(spark, filled_data):
    ratings = read_usable_ratings(filled_data)
    ratings = ratings.assign(
        load_year=pd.to_datetime(ratings.load_date).dt.year
    ).sort_values("load_year")
    exact = (
        ratings.assign(is_new=~ratings.duplicated(["movie_id", "user_id"]))
        .groupby(["movie_id", "load_year"])
        .agg(n=("user_id", "size"), users=("user_id", "nunique"), new=("is_new", "sum"))
    )
    reach = (
        to_pandas(estimates.approx_movie_reach(spark, filled_data))
        .set_index(["movie_id", "load_year"])
        .sort_index()
    )
    assert reach.n_ratings.to_dict() == exact.n.to_dict()
    np.testing.assert_allclose(reach.approx_users, exact.users, rtol=0.05)
    np.testing.assert_allclose(
        reach.approx_users_to_date, exact.new.groupby("movie_id").cumsum(), rtol=0.05
    )


def test_error_percentiles_are_within_rank_tolerance(spark, filled_data):
    scored = run_sql(
        filled_data,
        f"WITH {SCORED_CTE} SELECT split_name, error FROM scored WHERE error IS NOT NULL",
    )
    report = estimates.approx_error_quantiles(spark, filled_data).collect()
    assert len({(row.split_name, row.pct) for row in report}) == 12
    for row in report:
        errors = scored.error[scored.split_name == row.split_name].abs()
        assert row.n_scored == len(errors)
        assert (errors < row.abs_error).sum() <= (row.pct + 0.2) / 100 * len(errors) + 1
        assert (errors <= row.abs_error).sum() >= (row.pct - 0.2) / 100 * len(
            errors
        ) - 1


def assert_recommendations_are_nearly_exact(recs, users, movies, seen, k):
    exact = brute_force_recommendations(users, movies, seen, k)
    assert_valid_rankings(recs, "user_id", "score", "movie_id")
    assert (
        recs.user_id.value_counts().to_dict() == exact.user_id.value_counts().to_dict()
    )
    assert not user_movie_pairs(recs) & set(seen)
    np.testing.assert_allclose(
        recs.score, predict_ratings(recs, users, movies), atol=1e-12
    )
    assert (
        recs.score >= recs.user_id.map(exact.groupby("user_id").score.min())
    ).mean() >= 0.95


def test_approximate_recommendations_have_high_recall(spark, filled_data):
    users = read_stored_vectors(filled_data, "user")
    seen = user_movie_pairs(read_usable_ratings(filled_data))
    recs = to_pandas(estimates.approx_top50(spark, filled_data))
    assert_recommendations_are_nearly_exact(
        recs, users, read_catalogue_vectors(filled_data), seen, k=50
    )


@pytest.mark.parametrize("in_tiles", [False, True])
def test_returns_full_top_k_when_highest_scoring_movies_are_already_seen(
    spark, monkeypatch, in_tiles
):
    if in_tiles:
        monkeypatch.setattr("tasteflow.operators.broadcasts.MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr("tasteflow.operators.matching.TILE_TARGETS", 200)
    rng = np.random.default_rng(4)
    users = dict(enumerate(rng.normal(size=(600, 4))))
    movies = dict(enumerate(rng.normal(size=(500, 4))))
    rankings = brute_force_recommendations(
        {user: users[user] for user in range(60)}, movies, seen=[], k=500
    )
    seen = sorted(user_movie_pairs(rankings[rankings.place <= 9 * rankings.user_id]))
    model = FactorModel(
        make_vector_df(spark, "user_id", users),
        make_vector_df(spark, "movie_id", movies),
        rank=4,
    )
    recs = recommend_approximate(
        model,
        model.movies,
        create_literal_table(spark, seen, "user_id long, movie_id long"),
        k=5,
    )
    assert_recommendations_are_nearly_exact(to_pandas(recs), users, movies, seen, k=5)


VECTOR_GENERATORS = {
    "zero-centred": lambda rng, shape: rng.normal(size=shape),
    "positive": lambda rng, shape: 0.7 + 0.3 * rng.normal(size=shape),
    "heavy-tailed": lambda rng, shape: rng.normal(size=shape)
    * rng.lognormal(size=(shape[0], 1)),
    "a third equal": lambda rng, shape: rng.normal(size=shape)[
        np.arange(shape[0]).clip(min=shape[0] // 3)
    ],
}


@pytest.mark.parametrize("draw", VECTOR_GENERATORS.values(), ids=VECTOR_GENERATORS)
def test_clustered_search_has_high_recall_while_scoring_small_fraction_of_movies(
    monkeypatch, draw
):
    def visit_spy(buffer, cluster, queries):
        n_scored.append(len(targets.members[cluster]) * len(queries))
        original_visit(buffer, cluster, queries)

    def compute_recall(search):
        (result,) = search.run(queries, targets)
        return np.mean(
            np.reshape(result["score"], (300, 50)) >= score_thresholds - 1e-9
        )

    rng = np.random.default_rng(5)
    search = ClusteredSearch("user_id", "movie_id", rank=8, k=50)
    users = draw(rng, (300, 8))
    movies = draw(rng, (100_000, 8))
    queries = pa.table(
        {
            "user_id": range(300),
            "features": to_list_array(users),
            "barred": [[-1]] * 300,
        }
    )
    targets = search.targets(
        pa.table({"movie_id": range(100_000), "features": to_list_array(movies)})
    )
    score_thresholds = np.array(
        [np.partition(movies @ user, -50)[-50:-49] for user in users]
    )
    assert compute_recall(replace(search, reach=1.0)) == 1

    n_scored = []
    original_visit = clustered_search._TopKBuffer.visit
    monkeypatch.setattr(clustered_search._TopKBuffer, "visit", visit_spy)
    assert compute_recall(search) >= 0.95 and sum(n_scored) < 0.08 * 300 * 100_000


def assert_neighbours_are_nearly_exact(actual, vectors):
    normed = pd.DataFrame(
        {
            user: vector / np.linalg.norm(vector)
            for user, vector in vectors.items()
            if vector.any()
        }
    ).T
    matrix = normed.to_numpy()
    tenth_best = pd.Series(
        [np.partition(matrix @ unit_vector, -11)[-11] for unit_vector in matrix],
        index=normed.index,
    )
    cosines = (
        normed.loc[actual.user_id].to_numpy()
        * normed.loc[actual.neighbour_id].to_numpy()
    ).sum(axis=1)
    assert_valid_rankings(actual, "user_id", "similarity", "neighbour_id")
    assert actual.user_id.value_counts().to_dict() == dict.fromkeys(normed.index, 10)
    assert (actual.user_id != actual.neighbour_id).all()
    np.testing.assert_allclose(actual.similarity, cosines, atol=1e-9)
    assert (actual.similarity >= actual.user_id.map(tenth_best) - 1e-6).mean() >= 0.9


def test_approximate_similar_users_have_high_recall(spark, filled_data):
    neighbours = to_pandas(estimates.approx_similar_users(spark, filled_data))
    assert_neighbours_are_nearly_exact(
        neighbours, read_stored_vectors(filled_data, "user")
    )


def test_approximate_neighbours_handles_many_duplicate_vectors(spark, spark_settings):
    matrix = np.random.default_rng(6).normal(size=(9_000, 8))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix))
    with spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        neighbours = to_pandas(
            approximate_neighbours(
                make_vector_df(spark, "user_id", vectors), "user_id", rank=8
            )
        )
    assert_neighbours_are_nearly_exact(neighbours, vectors)


def test_taste_segments_have_low_within_cluster_variance(spark, sample_data):
    segments = (
        to_pandas(serving.taste_segments(spark, sample_data))
        .set_index("user_id")
        .sort_index()
    )
    vectors = pd.DataFrame(read_stored_vectors(sample_data, "user")).T.sort_index()
    centroids = vectors.groupby(segments.segment).mean()
    distances = np.linalg.norm(
        vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(segments.index) == list(vectors.index) and list(
        centroids.index
    ) == list(range(10))
    np.testing.assert_allclose(
        segments.distance,
        distances[np.arange(len(segments)), segments.segment],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == segments.segment).mean() >= 0.95
    assert (segments.distance**2).sum() <= 0.6 * (
        (vectors - vectors.mean()) ** 2
    ).to_numpy().sum()
