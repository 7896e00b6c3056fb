"""Exact top-k search by dot product: find the highest-scoring target vectors for each query, skipping excluded pairs.

Pairs are never materialized as rows. Spark co-locates blocks of queries and targets, each task scores them with a
matrix product, and only the top ``k`` per query are emitted. Results do not depend on how the data is partitioned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.arrays import (
    find_top_k_candidates,
    count_prior_duplicates,
    top_k_per_group,
    to_matrix,
    to_ragged,
)
from tasteflow.functions.numbers import explode_block_ids, hash_block
from tasteflow.operators.broadcasts import collect_if_small
from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.operators.reports import top_per_group
from tasteflow.session import broadcast_with_code, task_count
from tasteflow.sources.storage import materialize_all

TILE_QUERIES = 8_192
TILE_TARGETS = 32_768
MAX_SCORES_PER_BATCH = 2**19
# Conservative bound on the floating-point error of a matrix product, relative to the norms of its vectors.
DOT_PRODUCT_TOLERANCE = 1e-12

ArrowRows = pa.Table | pa.RecordBatch


class TargetVectors(NamedTuple):
    """Task-local target vectors, sorted by id."""

    ids: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class TopKSearch:
    """A top-k search definition. Queries and targets have their key and ``features``; excluded pairs have both keys.

    Results have ``query_key``, ``place``, ``target_key`` and ``score``, ranked by descending score with ties broken by
    lower target id. If ``decimals`` is set, scores are rounded to that precision before ranking.
    """

    query_key: str
    target_key: str
    rank: int
    k: int
    decimals: int | None = None

    @property
    def schema(self) -> str:
        return f"{self.query_key} bigint, place int, {self.target_key} bigint, score double"

    def targets(self, table: pa.Table) -> TargetVectors:
        """Extract the target vectors from an Arrow table, deduplicated by id."""
        ids, row_indices = np.unique(
            np.asarray(table[self.target_key]), return_index=True
        )
        return TargetVectors(ids, to_matrix(table["features"], self.rank)[row_indices])

    def run(
        self, queries: ArrowRows, targets: TargetVectors
    ) -> Iterator[pa.RecordBatch]:
        """Search ``targets`` for a block of queries, each of which lists its excluded target ids in ``barred``."""
        if not len(targets.ids):
            return
        max_norm = np.linalg.norm(targets.vectors, axis=1).max()
        prior_duplicates = count_prior_duplicates(targets.vectors)
        batch_size = math.ceil(MAX_SCORES_PER_BATCH / len(targets.ids))
        for start in range(0, len(queries), batch_size):
            yield self._best(
                queries.slice(start, batch_size), targets, max_norm, prior_duplicates
            )

    def _best(
        self,
        queries: ArrowRows,
        targets: TargetVectors,
        max_norm: float,
        prior_duplicates: np.ndarray,
    ) -> pa.RecordBatch:
        vectors = to_matrix(queries["features"], self.rank)
        n_excluded, excluded_ids = to_ragged(queries["barred"])
        approx_scores = vectors @ targets.vectors.T

        # Break large ties by id up front: those caused by an all-zero query and those among duplicate target vectors.
        approx_scores[~vectors.any(axis=1)] = -np.arange(len(targets.ids))
        approx_scores[
            :, np.flatnonzero(prior_duplicates >= self.k + n_excluded.max())
        ] = -np.inf

        positions = np.searchsorted(targets.ids, excluded_ids).clip(
            max=len(targets.ids) - 1
        )
        is_present = targets.ids[positions] == excluded_ids
        approx_scores[
            np.repeat(np.arange(len(vectors)), n_excluded)[is_present],
            positions[is_present],
        ] = -np.inf

        tolerance = DOT_PRODUCT_TOLERANCE * max_norm * np.linalg.norm(vectors, axis=1)
        rows, columns = find_top_k_candidates(
            approx_scores,
            self.k,
            tolerance if self.decimals is None else tolerance + 10.0**-self.decimals,
        )
        # A matrix product may sum in any order. Rescore the candidates in a fixed order so equal vectors tie exactly.
        scores = sum((vectors[rows] * targets.vectors[columns]).T)
        if self.decimals is not None:
            scores = scores.round(self.decimals)
        top_indices, ranks = top_k_per_group(rows, scores, columns, self.k)
        return pa.record_batch(
            [
                np.asarray(queries[self.query_key])[rows[top_indices]],
                ranks,
                targets.ids[columns[top_indices]],
                scores[top_indices],
            ],
            names=[self.query_key, "place", self.target_key, "score"],
        )


def _with_excluded_ids(
    queries: DataFrame, targets: DataFrame, barred: DataFrame, search: TopKSearch
) -> DataFrame:
    """Repartition the queries and add their excluded ids among ``targets``, which must be small enough to broadcast."""
    exclusions = (
        barred.join(
            F.broadcast(targets.select(search.target_key)),
            search.target_key,
            "left_semi",
        )
        .groupBy(search.query_key)
        .agg(F.collect_set(search.target_key).alias("barred"))
    )
    repartitioned = queries.repartition(
        task_count(queries.sparkSession), search.query_key
    )
    return repartitioned.join(exclusions, search.query_key, "left").select(
        search.query_key, "features", "barred"
    )


def find_top_matches(
    queries: DataFrame, targets: DataFrame, barred: DataFrame, search: TopKSearch
) -> DataFrame:
    """Run a top-k search, broadcasting the targets if they are small enough and using a tiled search otherwise."""
    collected_targets = collect_if_small(
        targets.select(search.target_key, "features"), search.rank + 1
    )
    if collected_targets is None:
        return find_top_matches_tiled(queries, targets, barred, search)
    broadcast_targets = broadcast_with_code(
        queries.sparkSession, search.targets(collected_targets)
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from search.run(batch, broadcast_targets.value)

    return _with_excluded_ids(queries, targets, barred, search).mapInArrow(
        search_batches, search.schema
    )


def find_top_matches_tiled(
    queries: DataFrame, targets: DataFrame, barred: DataFrame, search: TopKSearch
) -> DataFrame:
    """Run a top-k search over any number of targets by scoring tiles of bounded size and merging their results.

    Exclusions are also partitioned by tile, so a query that excludes millions of targets does not overload any task.
    """
    spark = queries.sparkSession
    query_key = search.query_key
    target_key = search.target_key
    tile_keys = ["query_block", "target_block"]
    queries, targets = materialize_all(
        queries.select(query_key, "features"), targets.select(target_key, "features")
    )
    n_target_blocks = max(1, math.ceil(targets.count() / TILE_TARGETS))
    n_query_blocks = math.ceil(
        max(
            queries.count() / TILE_QUERIES,
            spark.sparkContext.defaultParallelism / n_target_blocks,
        )
    )

    exclusions = (
        join_lookup_tables(
            barred.select(query_key, target_key),
            "left_semi",
            **{target_key: targets.select(target_key)},
        )
        .groupBy(
            query_key, hash_block(target_key, n_target_blocks).alias("target_block")
        )
        .agg(F.collect_set(target_key).alias("barred"))
    )
    query_tiles = (
        queries.withColumn("target_block", explode_block_ids(n_target_blocks))
        .join(exclusions, [query_key, "target_block"], "left")
        .withColumn("query_block", hash_block(query_key, n_query_blocks))
    )
    target_tiles = targets.withColumn(
        "query_block", explode_block_ids(n_query_blocks)
    ).withColumn("target_block", hash_block(target_key, n_target_blocks))

    def search_tile(tile_queries: pa.Table, tile_targets: pa.Table) -> pa.Table:
        result_batches = list(search.run(tile_queries, search.targets(tile_targets)))
        return pa.Table.from_batches(result_batches) if result_batches else pa.table({})

    left, right = (
        df.repartition(task_count(spark), *tile_keys).groupBy(tile_keys)
        for df in (query_tiles, target_tiles)
    )
    return top_per_group(
        left.cogroup(right).applyInArrow(search_tile, search.schema),
        query_key,
        "score",
        target_key,
        search.k,
    )
