"""Algorithms on the bipartite rating graph, in which each rating is an edge between a user and a movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.operators.ratings import PAIR_KEYS, repartition_by_user
from tasteflow.operators.reports import union_users_and_movies
from tasteflow.session import cached
from tasteflow.sources.storage import VersionedScratchTable, materialize


def find_k_core(ratings: DataFrame, min_links: int = 5) -> DataFrame:
    """Return the users and movies of the largest subgraph in which every node has degree at least ``min_links``.

    Low-degree nodes are pruned until convergence, with no iteration limit. The edges stay partitioned by user, and
    each iteration shuffles and stores only per-movie counts. Whenever more than half of the edges have been pruned, the
    rest are compacted and repartitioned, so an iteration scans at most twice the number of remaining edges.
    """

    def filter_by_degree(edges: DataFrame, key: str) -> DataFrame:
        return (
            edges.groupBy(key)
            .agg(F.count("*").alias("n_links"))
            .where(F.col("n_links") >= min_links)
        )

    def prune_users(edges: DataFrame, movies: DataFrame) -> DataFrame:
        return filter_by_degree(
            join_lookup_tables(edges, "left_semi", movie_id=movies), "user_id"
        )

    def filter_to_remaining_users(edges: DataFrame, movies: DataFrame) -> DataFrame:
        return edges.join(
            prune_users(edges, movies).hint("merge"), "user_id", "left_semi"
        )

    def prune_movies(edges: DataFrame, movies: DataFrame) -> DataFrame:
        return filter_by_degree(filter_to_remaining_users(edges, movies), "movie_id")

    def prune_edges(edges: DataFrame, movies: DataFrame) -> DataFrame:
        return join_lookup_tables(
            filter_to_remaining_users(edges, movies), "left_semi", movie_id=movies
        )

    pairs = ratings.select(PAIR_KEYS).distinct()
    movie_table = VersionedScratchTable(ratings.sparkSession)
    edge_table = VersionedScratchTable(ratings.sparkSession)
    while True:
        with cached(repartition_by_user(pairs)) as edges:
            n_cached, n_previous = edges.count(), None
            movies = movie_table.advance(filter_by_degree, edges, "movie_id")
            while True:
                (n_remaining,) = movies.agg(F.zeroifnull(F.sum("n_links"))).first()
                if n_remaining == n_previous:
                    return union_users_and_movies(
                        materialize(prune_users(edges, movies)), movies
                    )
                if 2 * n_remaining < n_cached:
                    break
                n_previous, movies = n_remaining, movie_table.advance(
                    prune_movies, edges, movies
                )
            pairs = edge_table.advance(prune_edges, edges, movies)


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return materialize(
        edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("lowest"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has an edge to a lower node has no other edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    violates_star = F.bool_or(F.col("end") == "high") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .where("tangled")
        .count()
        == 0
    )


def _rewire_edges(edges: DataFrame) -> DataFrame:
    with_min_of_low = join_lookup_tables(
        edges, "left", low=_find_min_neighbours(edges, "low")
    )
    large_star_edges = materialize(
        with_min_of_low.select("high", F.coalesce("lowest", "low").alias("low"))
    )
    with_min_of_high = join_lookup_tables(
        large_star_edges, high=_find_min_neighbours(large_star_edges, "high")
    )
    return with_min_of_high.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def link_to_component_roots(edges: DataFrame) -> DataFrame:
    """Rewire distinct edges from ``high`` to ``low`` until each points to the lowest node of its component.

    Uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    They never add edges, and the number of iterations is logarithmic in the length of a chain.
    """
    edge_table = VersionedScratchTable(edges.sparkSession)
    while not _is_star_forest(edges):
        edges = edge_table.advance(_rewire_edges, edges)
    return edges


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Return the size of each connected component, identified by its lowest movie id.

    Each user is first contracted into their rated movie with the lowest id, so the iterations run on movies only.
    """
    min_movie_per_user = materialize(
        ratings.groupBy("user_id").agg(F.min("movie_id").alias("low"))
    )
    with_min_movie = join_lookup_tables(
        ratings.select(PAIR_KEYS), user_id=min_movie_per_user
    )
    edges = materialize(
        with_min_movie.groupBy(F.col("movie_id").alias("high"), "low").count()
    )
    roots = link_to_component_roots(edges.where("high > low").select("high", "low"))
    movies = edges.groupBy("high").agg(F.sum("count").alias("n_ratings"))
    user_counts = min_movie_per_user.groupBy(F.col("low").alias("high")).agg(
        F.count("*").alias("n_users")
    )
    return (
        movies.join(user_counts, "high", "left")
        .join(roots, "high", "left")
        .groupBy(F.coalesce("low", "high").alias("component_id"))
        .agg(
            F.sum("n_users").alias("n_users"),
            F.count("*").alias("n_movies"),
            F.sum("n_ratings").alias("n_ratings"),
        )
    )
