"""Tests for co-rating, neighbourhoods, association rules, and the rating graph's k-core and connected components."""

import random
from collections import Counter

import pandas as pd
import pyarrow as pa
import pytest

from tasteflow.operators import co_rating, graph, movie_products, neighbourhood
from tasteflow.plans import links
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    user_movie_pairs,
    run_sql,
    get_shuffle_metrics,
    to_sorted_tuples,
    read_usable_ratings,
    write_rows,
)


def reference_k_core(edges, min_degree):
    while True:
        users, movies = Counter(user for user, _ in edges), Counter(
            movie for _, movie in edges
        )
        remaining_edges = {
            (user, movie)
            for user, movie in edges
            if min(users[user], movies[movie]) >= min_degree
        }
        if remaining_edges == edges:
            vertices = [("user", *item) for item in users.items()] + [
                ("movie", *item) for item in movies.items()
            ]
            return pd.DataFrame(vertices, columns=["side", "entity_id", "n_links"])
        edges = remaining_edges


def reference_component_sizes(df):
    labels, updated = None, df.movie_id
    while not updated.equals(labels):
        labels = updated
        updated = (
            updated.groupby(df.user_id)
            .transform("min")
            .groupby(df.movie_id)
            .transform("min")
        )
    aggs = {
        "n_users": ("user_id", "nunique"),
        "n_movies": ("movie_id", "nunique"),
        "n_ratings": ("user_id", "size"),
    }
    return df.groupby(labels.rename("component_id")).agg(**aggs).reset_index()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (links.co_rated_movies, links.CO_RATED_SQL),
        (links.predict_from_neighbours, links.NEIGHBOUR_PREDICTIONS_SQL),
    ],
    ids=["co-rating", "neighbourhoods"],
)
def test_products_across_many_tiles_stripes_and_batches(
    spark, spark_settings, awkward_data, monkeypatch, query, sql
):
    monkeypatch.setattr(neighbourhood, "MAX_PAIRS_PER_TASK", 60)
    monkeypatch.setattr(movie_products, "MAX_BLOCK_WIDTH", 20)
    monkeypatch.setattr(movie_products, "STRIPE_HEIGHT", 6)
    monkeypatch.setattr(co_rating, "RANKED_AT_ONCE", 200)
    with spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_same_rows(query(spark, awkward_data), run_sql(awkward_data, sql))


def test_co_rating_on_sparse_catalogue_with_many_ties(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(movie_products, "MAX_BLOCK_WIDTH", 700)
    rng = random.Random(2)
    baskets = [
        rng.sample(range(5_000), rng.choice([1, 2, 3, 6, 30])) for _ in range(1_500)
    ]
    write_rows(
        tmp_path,
        "ratings",
        [
            (user, movie, 3.0, 0, None)
            for user, basket in enumerate(baskets)
            for movie in basket
        ],
    )
    assert_same_rows(
        links.co_rated_movies(spark, str(tmp_path)),
        run_sql(tmp_path, links.CO_RATED_SQL),
    )


def test_co_rating_ignores_invalid_and_duplicate_rows(spark, tmp_path):
    # Synthetic ratings. Movie 4 shares no users with other movies, and movie 5 has no valid rows.
    rows = [
        (1, 1, 3.0, 0),
        (1, 2, 3.0, 0),
        (2, 1, 3.0, 0),
        (2, 2, 3.0, 0),
        (2, 2, 1.0, 9),
        (2, 3, 3.0, 0),
    ]
    edge_cases = [
        (3, 4, 3.0, 0),
        (None, 1, 3.0, 0),
        (None, 4, 3.0, 0),
        (1, None, 3.0, 0),
        (1, 5, None, 0),
        (1, 5, 3.0, None),
    ]
    write_rows(tmp_path, "ratings", [(*row, None) for row in (rows + edge_cases) * 2])
    assert to_sorted_tuples(links.co_rated_movies(spark, str(tmp_path))) == [
        (1, 1, 2, 2, 1.0),
        (1, 2, 3, 1, 0.5),
        (2, 1, 1, 2, 1.0),
        (2, 2, 3, 1, 0.5),
        (3, 1, 1, 1, 0.5),
        (3, 2, 2, 1, 0.5),
    ]


def compute_all_products(baskets, width, **kwargs):
    def to_batches(stripes):
        return (pa.record_batch(cells._asdict()) for cells in stripes)

    return movie_products.map_products(
        baskets,
        width,
        to_batches,
        "numbers bigint, others bigint, sums double",
        **kwargs,
    )


def test_baskets_and_product_sums_have_small_shuffle_size(spark, monkeypatch):
    monkeypatch.setattr(movie_products, "materialize", lambda df: df)
    pairs = spark.range(10 * 400, numPartitions=2).selectExpr(
        "id div 400 AS user_id", "id % 400 AS movie_id"
    )
    baskets = movie_products.MovieBlocks.of(pairs).baskets(pairs)
    assert (
        get_shuffle_metrics(
            compute_all_products(baskets, 400, n_tasks=2), "shuffleBytesWritten"
        )[0]
        < 400 * 400
    )
    assert get_shuffle_metrics(baskets, "dataSize")[0] < 4 * pairs.count()


def test_halved_mode_gives_same_products_with_half_the_shuffle_size(spark, monkeypatch):
    monkeypatch.setattr(movie_products, "MAX_BLOCK_WIDTH", 100)
    pairs = spark.range(10 * 200).selectExpr(
        "id div 200 AS user_id", "id % 200 AS movie_id"
    )
    baskets = movie_products.MovieBlocks.of(pairs).baskets(
        pairs.where("movie_id % 11 <> user_id")
    )
    full_df, halved_df = (
        compute_all_products(baskets, 100, n_tasks=4, halved=halved)
        for halved in (False, True)
    )
    assert (
        get_shuffle_metrics(halved_df, "dataSize")[0]
        < 0.55 * get_shuffle_metrics(full_df, "dataSize")[0]
    )
    assert_same_rows(halved_df, full_df)


@pytest.mark.parametrize("ranked_at_once", [50, 2**18])
def test_co_rating_uses_halved_mode_on_dense_catalogue_with_many_ties(
    spark, tmp_path, monkeypatch, ranked_at_once
):
    def spy_map_products(*args, **kwargs):
        calls.append(kwargs)
        return movie_products.map_products(*args, **kwargs)

    calls, rng = [], random.Random(3)
    monkeypatch.setattr(co_rating, "map_products", spy_map_products)
    monkeypatch.setattr(co_rating, "RANKED_AT_ONCE", ranked_at_once)
    monkeypatch.setattr(movie_products, "MAX_BLOCK_WIDTH", 40)
    monkeypatch.setattr(movie_products, "STRIPE_HEIGHT", 12)
    baskets = [rng.sample(range(60), rng.choice([1, 2, 9])) for _ in range(600)] + [
        range(50, 100)
    ] * 160
    write_rows(
        tmp_path,
        "ratings",
        [
            (user, movie, 3.0, 0, None)
            for user, basket in enumerate(baskets)
            for movie in basket
        ],
    )
    assert_same_rows(
        links.co_rated_movies(spark, str(tmp_path)),
        run_sql(tmp_path, links.CO_RATED_SQL),
    )
    assert calls == [{"halved": True}]


@pytest.mark.parametrize("band_cells", [1, 900])
def test_neighbour_selection_needs_no_extra_shuffle(
    spark, awkward_data, monkeypatch, band_cells
):
    monkeypatch.setattr(neighbourhood, "MAX_BAND_CELLS", band_cells)
    monkeypatch.setattr(neighbourhood, "MAX_PAIRS_PER_TASK", 60)
    monkeypatch.setattr(movie_products, "MAX_BLOCK_WIDTH", 20)
    predictions = links.predict_from_neighbours(spark, awkward_data)
    assert "Exchange" not in get_executed_plan(predictions).split("MapInArrow")[0]
    assert_same_rows(
        predictions, run_sql(awkward_data, links.NEIGHBOUR_PREDICTIONS_SQL)
    )


def test_neighbourhood_predictions_match_hand_computed_values(spark):
    # Mean-centred ratings of movies 1, 2 and 3: (1, -1), (1, -1, 2), (-2, 2, -2). Only movie 2 is similar to movie 1.
    by_user = {1: [5.0, 5.0, 2.0], 2: [1.0, 1.0, 4.0], 3: [None, 5.0, 1.0]}
    rows = [
        (user, movie, rating, 9)
        for user in by_user
        for movie, rating in enumerate(by_user[user], 1)
        if rating
    ]
    ratings = spark.createDataFrame(
        [*rows, (3, 2, 0.5, 8)], ["user_id", "movie_id", "rating", "ts"]
    )
    pairs = spark.createDataFrame(
        [(3, 1), (3, 1), (3, 2), (3, 7), (8, 1)], ["user_id", "movie_id"]
    )
    predictions = neighbourhood.predict_by_similar_movies(ratings, pairs)
    assert to_sorted_tuples(predictions) == [
        (3, 1, 1, 5.0),
        (3, 2, 0, 3.0),
        (3, 7, 0, 3.0),
    ]


def reference_association_rules(ratings):
    """Derive association rules by mining frequent itemsets level by level, tracking the users who support each."""
    latest = ratings.sort_values(["ts", "rating"]).drop_duplicates(
        ["user_id", "movie_id"], keep="last"
    )
    likes = latest[latest.rating >= 4]
    n_baskets = likes.user_id.nunique()

    def filter_frequent(itemsets):
        return {
            ids: users
            for ids, users in itemsets
            if len(users) >= max(10, n_baskets / 100)
        }

    frequent = singletons = level = filter_frequent(
        ((movie,), set(users)) for movie, users in likes.groupby("movie_id").user_id
    )
    while level := filter_frequent(
        (a + b, level[a] & singletons[b])
        for a in level
        for b in singletons
        if a[-1:] < b
    ):
        frequent = frequent | level
    rules = [
        (
            ",".join(map(str, antecedent)),
            movie,
            len(users),
            confidence,
            confidence * n_baskets / len(frequent[(movie,)]),
        )
        for ids, users in frequent.items()
        for movie in ids
        if (antecedent := tuple(other for other in ids if other != movie))
        and (confidence := len(users) / len(frequent[antecedent])) >= 0.5
    ]
    return pd.DataFrame(
        rules, columns=["liked_ids", "movie_id", "n_users", "confidence", "lift"]
    )


def test_association_rules_match_reference(spark, sample_data):
    assert_same_rows(
        links.liked_movie_rules(spark, sample_data),
        reference_association_rules(read_usable_ratings(sample_data)),
    )


def test_rules_at_support_and_confidence_thresholds_with_multiple_passes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tasteflow.operators.associations.COUNTERS_PER_PASS", 3)
    baskets = (
        [[-3, 9, 10]] * 11 + [[9]] * 11 + [[10]] * 12 + [[20, 21]] * 10 + [[5]] * 1_056
    )
    rows = [
        (user, movie, 4.0, 1, None)
        for user, basket in enumerate(baskets)
        for movie in basket
    ]
    write_rows(
        tmp_path, "ratings", [*rows, (2_000, 5, 5.0, 1, None), (2_000, 5, 3.5, 2, None)]
    )
    rules = links.liked_movie_rules(spark, str(tmp_path))
    assert {row.liked_ids for row in rules.collect()} == {
        "-3",
        "9",
        "-3,9",
        "-3,10",
        "9,10",
    }
    assert_same_rows(rules, reference_association_rules(read_usable_ratings(tmp_path)))


def test_k_core_matches_reference(spark, filled_data):
    assert_same_rows(
        links.dense_rating_core(spark, filled_data),
        reference_k_core(user_movie_pairs(read_usable_ratings(filled_data)), 5),
    )


def test_k_core_pruning_cascades_along_a_chain(spark):
    cycle = [(user, (user + offset) % 3) for user in range(3) for offset in (0, 1)]
    chain = [(10 + i, 2 + i + offset) for i in range(8) for offset in (0, 1)]
    core = graph.find_k_core(
        spark.createDataFrame(cycle * 2 + chain, ["user_id", "movie_id"]), min_links=2
    )
    assert_same_rows(core, reference_k_core(set(cycle), 2))


def test_k_core_prunes_users_even_if_no_movie_is_pruned(spark):
    edges = {(0, 0), (0, 1), (1, 0), (1, 1), (2, 0)}
    ratings = spark.createDataFrame(sorted(edges), ["user_id", "movie_id"])
    assert_same_rows(
        graph.find_k_core(ratings, min_links=2), reference_k_core(edges, 2)
    )
    assert graph.find_k_core(ratings, min_links=3).isEmpty()


@pytest.mark.parametrize("seed", range(2))
def test_finds_small_k_core_in_sparse_graph(spark, seed):
    rng = random.Random(seed)
    core = {(user, movie) for user in range(4) for movie in range(4)}
    edges = core | {(rng.randrange(60), rng.randrange(60)) for _ in range(150)}
    ratings = spark.createDataFrame(
        pd.DataFrame(sorted(edges), columns=["user_id", "movie_id"])
    )
    assert_same_rows(
        graph.find_k_core(ratings, min_links=3), reference_k_core(edges, 3)
    )


def test_connected_components_match_reference(spark, filled_data):
    assert_same_rows(
        links.rating_graph_components(spark, filled_data),
        reference_component_sizes(read_usable_ratings(filled_data)),
    )


def test_long_chains_are_single_components(spark):
    chains = [list(range(200)), random.Random(1).sample(range(-300, 0), 300)]
    edges = [
        (src, movie)
        for chain in chains
        for src, dst in zip(chain, chain[1:])
        for movie in (src, dst)
    ]
    df = pd.DataFrame(edges, columns=["user_id", "movie_id"])
    assert_same_rows(
        graph.find_connected_components(spark.createDataFrame(df)),
        reference_component_sizes(df),
    )
