"""Movie similarity from shared raters, counted exactly by :mod:`movie_products` and pruned to the top k within tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.operators.movie_products import (
    Batches,
    Cells,
    MovieBlocks,
    should_use_symmetry,
    map_products,
)
from tasteflow.operators.ratings import PAIR_KEYS
from tasteflow.operators.reports import top_per_group
from tasteflow.session import broadcast_with_code
from tasteflow.sources.storage import materialize

RANKED_AT_ONCE = 2**18
CO_RATED_PAIR_SCHEMA = "n bigint, other_n bigint, n_common bigint, jaccard double"


class _AudienceSizes(NamedTuple):
    """Run-length encoded rater counts, for movies that are indexed by descending rater count.

    The counts sum to the number of user-movie pairs, so there are fewer than ``sqrt(2 * n_pairs)`` distinct values.
    """

    first_numbers: np.ndarray
    sizes: np.ndarray

    def of(self, movie_idx: np.ndarray) -> np.ndarray:
        return self.sizes[np.searchsorted(self.first_numbers, movie_idx, "right") - 1]


def _prefilter_candidates(
    movie_idx: np.ndarray, jaccard: np.ndarray, k: int
) -> np.ndarray:
    """Return the positions of candidates that could be in a movie's top ``k``, to reduce the cost of sorting.

    Each movie's candidates are split into ``k`` chunks. The smallest chunk maximum is a lower bound on the k-th best.
    """
    starts = np.flatnonzero(np.diff(movie_idx, prepend=-1))
    lengths = np.diff(starts, append=len(movie_idx))
    chunk_starts = starts[:, None] + lengths[:, None] * np.arange(k) // k
    lower_bounds = (
        np.maximum.reduceat(jaccard, chunk_starts.ravel()).reshape(-1, k).min(axis=1)
    )
    return np.flatnonzero(jaccard >= np.repeat(lower_bounds, lengths))


def _select_top_k_candidates(
    cell_batches: list[Cells], audiences: _AudienceSizes, k: int
) -> pa.RecordBatch:
    """Select candidates at or above each movie's k-th best Jaccard index, keeping the first ``k`` ties per rater count.

    Movies with the same rater count are indexed in id order, so no candidate that could win a tie by id is dropped.
    """
    movie_idx, other_idx, n_common = map(np.concatenate, zip(*cell_batches))
    other_sizes = audiences.of(other_idx)
    jaccard = np.where(
        movie_idx == other_idx,
        0,
        n_common / (audiences.of(movie_idx) + other_sizes - n_common),
    )
    order = _prefilter_candidates(movie_idx, jaccard, k)
    order = order[np.lexsort((other_idx[order], -jaccard[order], movie_idx[order]))]
    movies = movie_idx[order]
    scores = jaccard[order]
    positions = np.arange(len(order))
    kth_positions = (
        np.minimum(
            np.searchsorted(movies, movies) + k,
            np.searchsorted(movies, movies, "right"),
        )
        - 1
    )
    is_tie_start = np.any(
        [
            np.diff(column, prepend=-1) != 0
            for column in (movies, scores, other_sizes[order])
        ],
        axis=0,
    )
    tie_offsets = positions - np.maximum.accumulate(positions * is_tie_start)
    selected = order[
        (scores >= scores[kth_positions]) & (tie_offsets < k) & (scores > 0)
    ]
    columns = {
        "n": movie_idx,
        "other_n": other_idx,
        "n_common": n_common.astype(np.int64),
        "jaccard": jaccard,
    }
    return pa.record_batch(columns).take(selected)


def find_jaccard_neighbours(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours by the Jaccard index of their raters, breaking ties by lower id.

    All users are counted, however active. Pairs of movies with no rater in common are omitted.
    """
    pairs = materialize(ratings.select(PAIR_KEYS).distinct())
    blocks = MovieBlocks.of(pairs)
    negated_sizes, n_movies = map(
        np.asarray,
        blocks.movies.groupBy("rarity").count().toArrow().sort_by("rarity").columns,
    )
    audiences = broadcast_with_code(
        ratings.sparkSession,
        _AudienceSizes(n_movies.cumsum() - n_movies, -negated_sizes),
    )

    def select_candidates(cell_batches: Iterator[Cells]) -> Batches:
        buffer, n_buffered = [], 0
        for cells in cell_batches:
            buffer.append(cells)
            n_buffered += len(cells.sums)
            if n_buffered >= RANKED_AT_ONCE:
                yield _select_top_k_candidates(buffer, audiences.value, k)
                buffer, n_buffered = [], 0
        if buffer:
            yield _select_top_k_candidates(buffer, audiences.value, k)

    use_symmetry = should_use_symmetry(
        int(n_movies.sum()), int(n_movies @ -negated_sizes), k
    )
    candidates = materialize(
        map_products(
            blocks.baskets(pairs),
            blocks.width,
            select_candidates,
            CO_RATED_PAIR_SCHEMA,
            halved=use_symmetry,
        )
    )
    id_lookup = blocks.movies.select("n", "movie_id")
    with_ids = join_lookup_tables(
        candidates, other_n=id_lookup.toDF("other_n", "other_id")
    ).join(id_lookup, "n")
    neighbours = top_per_group(with_ids, "movie_id", "jaccard", "other_id", k)
    return neighbours.select("movie_id", "place", "other_id", "n_common", "jaccard")
