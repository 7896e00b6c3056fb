"""Item-based collaborative filtering: predict a rating from the user's own ratings of similar movies.

See Sarwar et al., "Item-based collaborative filtering recommendation algorithms" (2001). The similarity matrix comes
from :mod:`movie_products` and is split into bands: as many full rows as fit into one task. Each band is co-located
with a shard of the users who request its movies. All candidate neighbours of a requested pair are therefore in one
task, and only the prediction is emitted as a row.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.arrays import to_ragged
from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.operators.movie_products import (
    Batches,
    Cells,
    MovieBlocks,
    SparseAccumulator,
    iter_entry_pairs,
    map_products,
    group_batches_by_key,
)
from tasteflow.operators.ratings import PAIR_KEYS, current_ratings
from tasteflow.session import compute_task_count
from tasteflow.sources.storage import materialize, materialize_all

N_NEIGHBOURS = 20
DAMPING = 10.0
SIMILARITY_UNITS = 10**9
MIN_PAIRS_PER_TASK = 30_000
MAX_PAIRS_PER_TASK = 5_000_000
# A task that aggregates pairs by user holds one row per pair in memory.
MAX_GATHERED_PAIRS = 2_500_000
MAX_BAND_CELLS = 2**25
# The record types a task receives, in their sort order within a band.
LENGTHS, PRODUCTS, USERS = range(3)
PRODUCTS_SCHEMA = "band bigint, cells array<int>, amounts array<double>"
PREDICTIONS_SCHEMA = (
    "user_id bigint, movie_id bigint, n_neighbours int, prediction double"
)


class _Bands(NamedTuple):
    """Band dimensions: each band is a ``height`` by ``n_movies`` slice of the similarity matrix."""

    height: int
    n_movies: int

    @staticmethod
    def of(n_movies: int) -> "_Bands":
        n_bands = math.ceil(n_movies / max(1, MAX_BAND_CELLS // n_movies))
        return _Bands(math.ceil(n_movies / n_bands), n_movies)


def _stripes_to_band_rows(bands: _Bands, stripes: Iterator[Cells]) -> Batches:
    """Convert each stripe's off-diagonal dot products to one row per band."""
    for stripe in stripes:
        rows, columns, sums = (
            values[stripe.numbers != stripe.others] for values in stripe
        )
        band, slots = np.divmod(rows, bands.height)
        starts = np.flatnonzero(np.diff(band, prepend=-1))
        to_list_array = partial(
            pa.ListArray.from_arrays, np.append(starts, len(band)).astype(np.int32)
        )
        cells = (slots * bands.n_movies + columns).astype(np.int32)
        yield pa.record_batch(
            {
                "band": band[starts],
                "cells": to_list_array(cells),
                "amounts": to_list_array(sums),
            }
        )


def _top_k_indices_per_group(
    owners: np.ndarray, scaled_scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the top ``k`` scores in each run of equal ``owners``, breaking ties by lower index."""
    offsets = np.flatnonzero(np.diff(owners, prepend=-1, append=-1))
    sizes = np.diff(offsets)
    starts = np.repeat(offsets[:-1], sizes)
    sizes = np.repeat(sizes, sizes)
    positions = np.arange(len(owners)) - starts
    key_offsets = starts * SIMILARITY_UNITS
    # Pack the group, descending similarity and position within the group into a single integer sort key.
    sort_keys = (
        np.sort(key_offsets + (SIMILARITY_UNITS - scaled_scores) * sizes + positions)
        - key_offsets
    )
    top_indices = np.flatnonzero(positions < k)
    return starts[top_indices] + sort_keys[top_indices] % sizes[top_indices]


def _predict_band(
    users: pa.RecordBatch, similarities: np.ndarray, n_movies: int, k: int
) -> pa.RecordBatch:
    """Predict a rating for each requested user-movie pair in this band."""
    (sizes, movie_ids), (_, deviations) = to_ragged(users["ids"]), to_ragged(
        users["deviations"]
    )
    n_neighbours = np.zeros(len(movie_ids), np.int32)
    adjustments = np.zeros(len(movie_ids))
    for request_indices, rated_indices, cells in iter_entry_pairs(users, n_movies):
        scaled_scores = similarities.take(cells)
        candidates = np.flatnonzero(scaled_scores > 0)
        neighbours = candidates[
            _top_k_indices_per_group(
                request_indices[candidates], scaled_scores[candidates], k
            )
        ]
        starts = np.flatnonzero(np.diff(request_indices[neighbours], prepend=-1))
        weights = scaled_scores[neighbours] / SIMILARITY_UNITS
        matched_requests = request_indices[neighbours[starts]]
        n_neighbours[matched_requests] = np.diff(starts, append=len(neighbours))
        adjustments[matched_requests] = np.add.reduceat(
            weights * deviations[rated_indices[neighbours]], starts
        ) / np.add.reduceat(weights, starts)
    user_ids, means = (
        np.repeat(np.asarray(users[name]), sizes) for name in ("user_id", "mean")
    )
    columns = {
        "user_id": user_ids,
        "movie_id": movie_ids,
        "n_neighbours": n_neighbours,
        "prediction": means + adjustments,
    }
    return pa.record_batch(columns)


def _predict_partition(bands: _Bands, k: int, batches: Batches) -> Batches:
    """Predict ratings for a partition. Expects movie norms first, then each band's products followed by its users."""
    norms = np.zeros(bands.n_movies)
    similarities = SparseAccumulator(bands.height * bands.n_movies, np.int32)
    for (band,), band_batches in group_batches_by_key(batches, "band"):
        similarities.drain()
        for (kind,), kind_batches in group_batches_by_key(band_batches, "kind"):
            for batch in kind_batches:
                if kind == USERS:
                    yield _predict_band(batch, similarities.sums, bands.n_movies, k)
                elif kind == LENGTHS:
                    norms[to_ragged(batch["cells"])[1]] = to_ragged(batch["amounts"])[1]
                else:
                    for stripe in zip(batch["cells"], batch["amounts"]):
                        cells, products = (
                            np.asarray(values.values) for values in stripe
                        )
                        slots, columns = np.divmod(cells, bands.n_movies)
                        cosines = products / (
                            DAMPING
                            + norms[band * bands.height + slots] * norms[columns]
                        )
                        scaled_scores = np.rint(cosines * SIMILARITY_UNITS)
                        similarities.add(
                            cells[scaled_scores > 0], scaled_scores[scaled_scores > 0]
                        )


def _aggregate_by_user(
    latest_ratings: DataFrame, pairs: DataFrame, movies: DataFrame, n_tasks: int
) -> DataFrame:
    """For each user with ratings, return their ``mean``, ``rated`` movies sorted by id, and requests (``asked``)."""
    is_rated = F.isnotnull("rating")
    movie_indices = movies.selectExpr("movie_id", "int(n) AS n")
    return materialize(
        join_lookup_tables(
            latest_ratings.unionByName(pairs, allowMissingColumns=True),
            "left",
            movie_id=movie_indices,
        )
        .repartition(n_tasks, "user_id")
        .groupBy("user_id")
        .agg(
            F.avg("rating").alias("mean"),
            F.sort_array(
                F.collect_list(F.when(is_rated, F.struct("movie_id", "n", "rating")))
            ).alias("rated"),
            F.collect_list(F.when(~is_rated, F.struct("movie_id", "n"))).alias("asked"),
        )
        .where("user_id IS NOT NULL AND mean IS NOT NULL")
        .withColumn("rated", F.expr("filter(rated, x -> x.n IS NOT NULL)"))
        .withColumn(
            "rated",
            F.expr(
                "transform(rated, x -> struct(x.n AS n, x.rating - mean AS deviation))"
            ),
        )
    )


def _lengths(users: DataFrame, width: int) -> DataFrame:
    """Compute the L2 norm of each movie's mean-centred ratings, with one output row per block."""
    return (
        users.select(F.inline("rated"))
        .groupBy("n")
        .agg(F.sqrt(F.sum(F.col("deviation") ** 2)).alias("length"))
        .groupBy(F.expr(f"n div {width}"))
        .agg(F.collect_list(F.struct("n", "length")).alias("movies"))
        .selectExpr("movies.n AS cells", "movies.length AS amounts")
    )


def _compute_deviation_products(
    users: DataFrame, width: int, bands: _Bands, n_tasks: int
) -> DataFrame:
    """Compute the positive dot products between movies' mean-centred ratings, keyed by ``band``."""
    baskets = (
        users.withColumn(
            "block",
            F.expr(
                f"explode(array_distinct(transform(rated, x -> int(x.n div {width}))))"
            ),
        )
        .withColumn("own", F.expr(f"filter(rated, x -> x.n div {width} = block)"))
        .withColumn("slots", F.expr(f"transform(own, x -> smallint(x.n % {width}))"))
        .selectExpr("user_id", "block", "slots", "own.deviation AS weights")
    )
    return map_products(
        baskets, width, partial(_stripes_to_band_rows, bands), PRODUCTS_SCHEMA, n_tasks
    )


def _explode_users_by_band(users: DataFrame, height: int) -> DataFrame:
    """Return one row per user and requested ``band``, with their requests in that band and all of their ratings."""
    requested_bands = (
        f"array_distinct(array_compact(transform(asked, x -> x.n div {height})))"
    )
    return (
        users.withColumn("band", F.explode(F.expr(requested_bands)))
        .withColumn("own", F.expr(f"filter(asked, x -> x.n div {height} = band)"))
        .withColumns(
            {
                "ids": F.col("own.movie_id"),
                "slots": F.expr(f"transform(own, x -> x.n % {height})"),
            }
        )
        .withColumns(
            {"other_slots": F.col("rated.n"), "deviations": F.col("rated.deviation")}
        )
        .select("band", "user_id", "mean", "ids", "slots", "other_slots", "deviations")
    )


def _predict_rated_movies(
    users: DataFrame, blocks: MovieBlocks, n_rated: int, n_requested: int, k: int
) -> DataFrame:
    """Predict ratings for the requested movies that have at least one rating."""
    spark = users.sparkSession
    bands = _Bands.of(max(1, blocks.movies.count()))
    n_product_tasks, n_tasks = (
        compute_task_count(spark, n, MIN_PAIRS_PER_TASK, MAX_PAIRS_PER_TASK)
        for n in (n_rated, n_requested)
    )
    # Bands are sorted by descending popularity, so the n-th holds at most 1/n of the ratings.
    n_shards = F.ceil(n_tasks / (F.col("band") + 1))
    all_shards = F.explode(F.sequence(F.lit(0), n_shards - 1))
    user_shard = F.pmod(F.xxhash64("user_id"), n_shards)
    norms = _lengths(users, blocks.width).withColumns(
        {"band": F.lit(0), "kind": F.lit(LENGTHS)}
    )
    products = _compute_deviation_products(
        users, blocks.width, bands, n_product_tasks
    ).withColumn("kind", F.lit(PRODUCTS))
    replicated = products.unionByName(norms).withColumn("share", all_shards)
    sharded_users = _explode_users_by_band(users, bands.height).withColumns(
        {"kind": F.lit(USERS), "share": user_shard}
    )
    return (
        replicated.unionByName(sharded_users, allowMissingColumns=True)
        .repartitionById(
            n_tasks, F.pmod(F.hash("band") + F.col("share"), F.lit(n_tasks)).cast("int")
        )
        .sortWithinPartitions("band", "kind")
        .mapInArrow(partial(_predict_partition, bands, k), PREDICTIONS_SCHEMA)
    )


def predict_by_similar_movies(
    ratings: DataFrame, pairs: DataFrame, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Return ``n_neighbours`` and ``prediction`` for each distinct pair in ``pairs`` whose user has ``ratings``.

    Each user's latest ratings are mean-centred. Movies are compared by the cosine similarity of these deviations,
    rounded to nine decimals, with ``DAMPING`` added to the denominator to shrink scores based on few common users. A
    prediction is the user's mean plus the similarity-weighted average of their deviations on the ``k`` most similar
    other movies. Only positive similarities are used, and ties are broken by lower id.
    """
    latest_ratings, pairs = materialize_all(
        current_ratings(ratings).drop("ts"), pairs.select(PAIR_KEYS).distinct()
    )
    blocks = MovieBlocks.of(latest_ratings)
    n_rated = latest_ratings.count()
    n_requested = pairs.count()
    n_tasks = compute_task_count(
        ratings.sparkSession,
        n_rated + n_requested,
        MIN_PAIRS_PER_TASK,
        MAX_GATHERED_PAIRS,
    )
    users = _aggregate_by_user(latest_ratings, pairs, blocks.movies, n_tasks)
    cold_start_pairs = users.select("user_id", "mean", F.inline("asked")).where(
        F.isnull("n")
    )
    predictions = _predict_rated_movies(users, blocks, n_rated, n_requested, k)
    return predictions.union(cold_start_pairs.select(*PAIR_KEYS, F.lit(0), "mean"))
