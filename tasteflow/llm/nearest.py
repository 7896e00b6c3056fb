"""Exact k-nearest-neighbour search by cosine similarity, using a block matrix join with an int8 prefilter.

Queries and candidates are hashed into blocks, and each pair of blocks is processed in one task. The dot product of two
quantised vectors approximates their cosine within a known error bound. Only pairs that could still be in a query's
top k are rescored in double precision, so quantisation does not reduce recall.
"""

import heapq
import math
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tasteflow.functions.arrays import count_prior_duplicates, top_k_per_group
from tasteflow.functions.numbers import explode_block_ids, hash_block
from tasteflow.llm.batches import MEGABYTE, Batches
from tasteflow.llm.embeddings import (
    to_unit_vectors,
    is_valid_embedding,
    deduplicate_vectors,
    row_cosines,
    filter_valid_vectors,
)
from tasteflow.llm.grouping import apply_per_tile
from tasteflow.session import compute_task_count

BLOCK_BYTES = 16 * MEGABYTE
MIN_BLOCK_ROWS = 1_024
QUERIES_PER_PRODUCT = 256
CANDIDATES_PER_PRODUCT = 4_096
RESCORE_BATCH_SIZE = 1 << 20
ROWS_PER_BATCH = 10_000
MAX_QUANTIZED_VALUE = 127
# Well above the rounding error of the double-precision steps around the integer product.
ROUNDING_TOLERANCE = 1e-9

PAIRS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
RANKED_PAIRS_SCHEMA = PAIRS_SCHEMA.insert(1, pa.field("rank", pa.int32()))


class Quantised(NamedTuple):
    """Quantised unit vectors: ``exact`` is ``scales`` times int8 ``codes``, plus residuals with L2 norms ``errors``."""

    ids: np.ndarray
    exact: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @staticmethod
    def of(ids: np.ndarray, vectors: np.ndarray) -> "Quantised":
        """Quantise unit vectors, scaling each so that its largest absolute component maps to the maximum code."""
        scales = np.abs(vectors).max(axis=1) / MAX_QUANTIZED_VALUE
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        return Quantised(
            ids,
            vectors,
            codes,
            scales,
            np.linalg.norm(vectors - codes * scales[:, None], axis=1),
        )

    def parts(self, n_rows: int) -> list["Quantised"]:
        """Split the vectors into chunks of at most ``n_rows``."""
        offsets = range(0, len(self.ids), n_rows)
        return [
            Quantised(*(column[offset : offset + n_rows] for column in self))
            for offset in offsets
        ]

    def cosine_bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the cosine of every pair, using the Cauchy-Schwarz inequality."""
        # NumPy has no fast integer matrix product, but floats represent these integer sums exactly.
        dtype = (
            np.float32
            if self.codes.shape[1] * MAX_QUANTIZED_VALUE**2 < 1 << 24
            else np.float64
        )
        estimates = (self.codes.astype(dtype) @ other.codes.astype(dtype).T) * np.outer(
            self.scales, other.scales
        )
        errors = np.outer(1 + self.errors, 1 + other.errors) - (1 - ROUNDING_TOLERANCE)
        return estimates - errors, estimates + errors


def _prune_candidates(
    queries: Quantised, candidates: Quantised, min_scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose upper bound reaches both the query's minimum score and its k-th best lower bound."""
    lower, upper = queries.cosine_bounds(candidates)
    is_not_self = queries.ids[:, None] != candidates.ids
    if len(candidates.ids) >= k:
        min_scores = np.maximum(
            min_scores,
            np.partition(np.where(is_not_self, lower, -np.inf), -k, axis=1)[:, -k],
        )
    return np.nonzero(is_not_self & (upper >= min_scores[:, None]))


def _search_top_k(
    queries: Quantised, candidates: Quantised, k: int
) -> list[tuple[int, int, float]]:
    """Find each query's ``k`` nearest candidates. Min-heaps hold ``(score, -id)``, so the worst is evicted first."""
    heaps = [[] for _ in queries.ids]
    for chunk in candidates.parts(CANDIDATES_PER_PRODUCT):
        min_scores = np.array(
            [heap[0][0] if len(heap) == k else -np.inf for heap in heaps]
        )
        pairs = np.column_stack(_prune_candidates(queries, chunk, min_scores, k))
        for pair_batch in np.array_split(
            pairs, 1 + len(pairs) * chunk.exact.shape[1] // RESCORE_BATCH_SIZE
        ):
            rows, columns = pair_batch.T
            scores = row_cosines(queries.exact[rows], chunk.exact[columns])
            ids = chunk.ids[columns]
            top_idx, _ = top_k_per_group(rows, scores, ids, k)
            for row, score, vec_id in zip(
                rows[top_idx].tolist(), scores[top_idx].tolist(), ids[top_idx].tolist()
            ):
                (heapq.heappush if len(heaps[row]) < k else heapq.heappushpop)(
                    heaps[row], (score, -vec_id)
                )
    return [
        (query_id, -neg_id, score)
        for query_id, heap in zip(queries.ids.tolist(), heaps)
        for score, neg_id in heap
    ]


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.take(pc.sort_indices(tile["vec_id"]))
    ids = np.asarray(tile["vec_id"])
    vectors = to_unit_vectors(tile["embedding"])
    is_query = np.asarray(tile["is_query"])
    candidates = np.flatnonzero(~is_query)
    # Ties go to the lower id, so keep only the first k + 1 copies of a vector (one may be the query itself).
    candidates = candidates[count_prior_duplicates(vectors[candidates]) <= k]
    queries, candidates = (
        Quantised.of(ids[side], vectors[side]) for side in (is_query, candidates)
    )
    pairs = [
        pair
        for chunk in queries.parts(QUERIES_PER_PRODUCT)
        for pair in _search_top_k(chunk, candidates, k)
    ]
    return pa.Table.from_struct_array(pa.array(pairs, pa.struct(PAIRS_SCHEMA)))


def _merge(batches: Batches, k: int) -> Batches:
    """Merge per-tile matches into each query's overall top ``k``. The input must be sorted by query id."""
    pairs = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
    ranked = (
        (query_id, rank, vec_id, score)
        for query_id, matches in groupby(pairs, itemgetter(0))
        for rank, (_, vec_id, score) in enumerate(
            heapq.nsmallest(k, matches, key=lambda pair: (-pair[2], pair[1])), 1
        )
    )
    for rows in batched(ranked, ROWS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(RANKED_PAIRS_SCHEMA))
        )


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 5
) -> DataFrame:
    """Return up to ``k`` nearest candidates per query by cosine similarity, as query_id, rank, vec_id and score.

    Ranks start at 1, ties go to the lower id, and a candidate with the query's own id is excluded. Vectors are ignored
    if they have no id, are null or zero, contain a null or non-finite component, or do not have the most common
    candidate dimension. Rows that share an id are deduplicated, keeping the greatest embedding.
    """
    if k < 1:
        raise ValueError("k must be 1 or more.")
    valid_candidates, width, n_candidates = filter_valid_vectors(
        deduplicate_vectors(candidates)
    )
    valid_queries = deduplicate_vectors(queries).where(
        is_valid_embedding() & (F.size("embedding") == width)
    )
    block_rows = max(1, BLOCK_BYTES // (8 * width))
    n_query_blocks = max(1, math.ceil(valid_queries.count() / block_rows))
    n_candidate_blocks = compute_task_count(
        valid_candidates.sparkSession, n_candidates, MIN_BLOCK_ROWS, block_rows
    )

    def replicate_to_tiles(
        df: DataFrame, is_query: bool, n_blocks: int, n_other_blocks: int
    ) -> DataFrame:
        blocks = [hash_block("vec_id", n_blocks), "other"]
        tile = F.array(blocks if is_query else blocks[::-1]).alias("tile")
        replicated = df.withColumn("other", explode_block_ids(n_other_blocks))
        return replicated.select(
            tile, F.lit(is_query).alias("is_query"), "vec_id", "embedding"
        )

    tiles = replicate_to_tiles(
        valid_queries, True, n_query_blocks, n_candidate_blocks
    ).union(
        replicate_to_tiles(valid_candidates, False, n_candidate_blocks, n_query_blocks)
    )
    return (
        apply_per_tile(
            tiles, lambda tile: _search_tile(tile, k), from_arrow_schema(PAIRS_SCHEMA)
        )
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            lambda batches: _merge(batches, k), from_arrow_schema(RANKED_PAIRS_SCHEMA)
        )
    )
