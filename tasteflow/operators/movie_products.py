"""Multiply the user-movie matrix by its transpose without materializing a row for every co-rated pair.

Movies are indexed by descending user count and split into blocks of bounded width. Each task accumulates its users'
partial sums for a block-by-block tile in memory and shuffles only the non-zero ones, in stripes of a few movies. These
are then merged across tasks. Empty cells are skipped, so the cost scales with the number of co-rated pairs rather than
the square of the catalogue size.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.arrays import to_ragged
from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.operators.numbering import add_row_index
from tasteflow.session import task_count
from tasteflow.sources.storage import materialize

MAX_BLOCK_WIDTH = 4_096
STRIPE_HEIGHT = 128
CELLS_PER_BATCH = 2**15
# Scanning this many cells costs about as much as tracking and sorting the index of one update.
CELLS_PER_TRACKED_INDEX = 16

Batches = Iterator[pa.RecordBatch]


class MovieBlocks(NamedTuple):
    """Blocks of ``movies``, where each movie has an index ``n`` and a ``rarity`` (its negated user count)."""

    movies: DataFrame
    width: int

    @staticmethod
    def of(interactions: DataFrame, *aggregates: Column) -> "MovieBlocks":
        """Index the movies in materialized, distinct user-movie pairs, computing any extra ``aggregates`` per movie."""
        movie_stats = interactions.groupBy("movie_id").agg(
            (-F.count("*")).alias("rarity"), *aggregates
        )
        movies = add_row_index(movie_stats, ["rarity", "movie_id"], "n")
        n_movies = max(1, movies.count())
        return MovieBlocks(
            movies, math.ceil(n_movies / math.ceil(n_movies / MAX_BLOCK_WIDTH))
        )

    def baskets(self, interactions: DataFrame, **value_cols: str) -> DataFrame:
        """Collect sorted in-block movie offsets (``slots``) and aligned ``value_cols`` per user and ``block``."""
        slot = (F.col("n") % self.width).cast("smallint").alias("slots")
        # As an array element, a plain slot takes two bytes and a struct at least 24.
        entry = (
            F.struct(
                slot,
                *[F.col(column).alias(name) for name, column in value_cols.items()],
            )
            if value_cols
            else slot
        )
        array_exprs = (
            [f"entries.{name}" for name in ("slots", *value_cols)]
            if value_cols
            else ["entries AS slots"]
        )
        return materialize(
            join_lookup_tables(interactions, movie_id=self.movies)
            .groupBy("user_id", F.expr(f"int(n div {self.width}) AS block"))
            .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
            .selectExpr("user_id", "block", *array_exprs)
        )


class Cells(NamedTuple):
    """A stripe's positive ``sums`` in row-major COO format, with movie indices in ``numbers`` (rows) and ``others``."""

    numbers: np.ndarray
    others: np.ndarray
    sums: np.ndarray

    def mirrored(self) -> "Cells":
        """Return the transpose of the off-diagonal cells, in row-major order."""
        order = np.argsort(self.others, kind="stable")
        order = order[(self.numbers != self.others)[order]]
        return Cells(self.others[order], self.numbers[order], self.sums[order])


class SparseAccumulator:
    """Accumulates per-cell ``sums``. Draining takes time proportional to the number of updates, not of cells."""

    def __init__(self, n_cells: int, dtype: type):
        self.sums = np.zeros(n_cells, dtype)
        self._noted = [np.zeros(0, int)]
        self._n_added = 0

    def add(self, cells: np.ndarray, amounts: np.ndarray | int) -> None:
        """Add ``amounts`` at the given cell indices, which may contain duplicates."""
        np.add.at(self.sums, cells, np.asarray(amounts, self.sums.dtype))
        self._n_added += len(cells)
        if self._is_sparse():
            self._noted.append(cells)

    def drain(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted indices of the updated cells and their sums, and reset the accumulator."""
        if self._is_sparse():
            tracked_cells = np.sort(np.concatenate(self._noted))
            cells = tracked_cells[np.diff(tracked_cells, prepend=-1) > 0]
        else:
            cells = np.flatnonzero(self.sums != 0)
        sums = self.sums[cells]
        self.sums[cells], self._noted, self._n_added = 0, self._noted[:1], 0
        return cells, sums

    def _is_sparse(self) -> bool:
        return self._n_added * CELLS_PER_TRACKED_INDEX <= len(self.sums)


def group_batches_by_key(
    batches: Batches, *keys: str
) -> Iterator[tuple[tuple[int, ...], Batches]]:
    """Group consecutive rows by ``keys``, yielding each group's key values and batches. Keys must be non-negative."""

    def iter_keyed_slices() -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
        for batch in batches:
            key_values = np.column_stack([batch[key] for key in keys])
            starts = np.flatnonzero(np.diff(key_values, axis=0, prepend=-1).any(axis=1))
            for start, end in pairwise([*starts, len(batch)]):
                yield tuple(key_values[start].tolist()), batch[start:end]

    return (
        (key_values, map(itemgetter(1), group))
        for key_values, group in groupby(iter_keyed_slices(), itemgetter(0))
    )


def join_baskets_by_user(baskets: DataFrame, other_baskets: DataFrame) -> DataFrame:
    """Join two sets of baskets on ``user_id``, prefixing the right side's non-key columns with ``other_``."""
    renamed = other_baskets.withColumnsRenamed(
        {name: f"other_{name}" for name in other_baskets.drop("user_id").columns}
    )
    return baskets.join(renamed.hint("merge"), "user_id")


def iter_entry_pairs(
    baskets: pa.RecordBatch, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield left, right and cell indices of all pairs in :func:`join_baskets_by_user` rows, chunked by left entry."""
    (sizes, slots), (other_sizes, other_slots) = to_ragged(baskets["slots"]), to_ragged(
        baskets["other_slots"]
    )
    order = np.argsort(slots, kind="stable")
    row_offsets = slots.astype(np.intp) * width
    basket_indices = np.repeat(np.arange(len(baskets)), sizes)[order]
    pair_ranges = (
        order,
        (other_sizes.cumsum() - other_sizes)[basket_indices],
        other_sizes[basket_indices],
    )
    split_points = 1 + np.flatnonzero(
        np.diff(other_sizes[basket_indices].cumsum() // CELLS_PER_BATCH)
    )
    for left_indices, starts, lengths in zip(
        *(np.split(values, split_points) for values in pair_ranges)
    ):
        right_indices = np.repeat(
            starts - lengths.cumsum() + lengths, lengths
        ) + np.arange(lengths.sum())
        left_indices = np.repeat(left_indices, lengths)
        yield left_indices, right_indices, row_offsets.take(
            left_indices
        ) + other_slots.take(right_indices)


def plan_tile_partitions(n_tasks: int) -> tuple[Column, Callable[[Column], Column]]:
    """Return the number of shards a tile may need, and a function that maps a shard to its partition id.

    Blocks are sorted by descending popularity, so the n-th holds at most 1/n of the interactions.
    """
    n_shards = F.ceil(n_tasks / (F.col("block") + 1) / (F.col("other_block") + 1))
    return n_shards, lambda shard: F.pmod(
        F.hash("block", "other_block") + shard, F.lit(n_tasks)
    ).cast("int")


def _compute_partial_tile_sums(
    width: int, weighted: bool, halved: bool, batches: Batches
) -> Batches:
    """Compute partial sums from baskets sorted by tile, and emit the non-zero cells of each stripe.

    Cells are encoded as row and column indices. These repeat, so they compress in the shuffle, unlike flat indices.
    """
    accumulator = SparseAccumulator(width * width, np.float64 if weighted else np.int32)
    for (block, other_block), tile_batches in group_batches_by_key(
        batches, "block", "other_block"
    ):
        for baskets in tile_batches:
            weights, other_weights = (
                to_ragged(baskets[name])[1] if weighted else None
                for name in ("weights", "other_weights")
            )
            for left_indices, right_indices, cells in iter_entry_pairs(baskets, width):
                accumulator.add(
                    cells,
                    (
                        weights[left_indices] * other_weights[right_indices]
                        if weighted
                        else 1
                    ),
                )
        cells, sums = accumulator.drain()
        if halved and block == other_block:
            is_upper = cells // width <= cells % width
            cells, sums = cells[is_upper], sums[is_upper]
        if len(cells):
            slots, other_slots = (
                values.astype(np.int16)
                for values in np.divmod(cells.astype(np.int32), width)
            )
            stripes, rows = np.divmod(slots, STRIPE_HEIGHT)
            offsets = np.flatnonzero(np.diff(stripes, prepend=-1, append=-1)).astype(
                np.int32
            )
            columns = {
                "first_n": block * width
                + stripes[offsets[:-1]].astype(np.int32) * STRIPE_HEIGHT,
                "first_other_n": np.full(
                    len(offsets) - 1, other_block * width, np.int32
                ),
                "rows": pa.ListArray.from_arrays(offsets, rows),
                "columns": pa.ListArray.from_arrays(offsets, other_slots),
                "sums": pa.ListArray.from_arrays(offsets, sums),
            }
            yield pa.record_batch(columns)


def _merge_stripe_sums(width: int, halved: bool, batches: Batches) -> Iterator[Cells]:
    """Merge the partial sums one stripe at a time. If ``halved``, each stripe is followed by its transpose."""
    accumulator = SparseAccumulator(STRIPE_HEIGHT * width, np.float64)
    for (row_offset, column_offset), stripe_batches in group_batches_by_key(
        batches, "first_n", "first_other_n"
    ):
        for batch in stripe_batches:
            rows, columns, sums = (
                to_ragged(batch[name])[1] for name in ("rows", "columns", "sums")
            )
            accumulator.add(rows.astype(np.int32) * width + columns, sums)
        cells, sums = accumulator.drain()
        rows, columns = np.divmod(cells[sums > 0], width)
        merged = Cells(row_offset + rows, column_offset + columns, sums[sums > 0])
        stripes = (merged, merged.mirrored()) if halved else (merged,)
        yield from (stripe for stripe in stripes if len(stripe.sums))


def should_use_symmetry(n_movies: int, n_links: int, k: int) -> bool:
    """Check that ``k`` rows per movie per transposed stripe total fewer than ``n_links``. A long tail fails this."""
    return k * n_movies * math.ceil(n_movies / STRIPE_HEIGHT) < n_links


def map_products(
    baskets: DataFrame,
    width: int,
    map_func: Callable[[Iterator[Cells]], Batches],
    schema: str,
    n_tasks: int | None = None,
    halved: bool = False,
) -> DataFrame:
    """Apply ``map_func`` to the positive dot products of each movie pair's ``weights`` over their common users.

    For unweighted baskets, these are co-occurrence counts. Each of the ``n_tasks`` shuffles its own partial sums.
    If ``halved``, only the upper triangle is shuffled. ``map_func`` still receives both triangles, but a movie's pairs
    are then spread across all stripes.
    """
    n_tasks = n_tasks or task_count(baskets.sparkSession)
    weighted = "weights" in baskets.columns
    n_shards, shard_to_partition = plan_tile_partitions(n_tasks)
    cells_schema = f"rows array<smallint>, columns array<smallint>, sums array<{'double' if weighted else 'int'}>"
    return (
        join_baskets_by_user(baskets, baskets)
        .where(F.col("block") <= F.col("other_block") if halved else F.lit(True))
        .repartitionById(
            n_tasks, shard_to_partition(F.pmod(F.xxhash64("user_id"), n_shards))
        )
        .sortWithinPartitions("block", "other_block")
        .mapInArrow(
            partial(_compute_partial_tile_sums, width, weighted, halved),
            f"first_n int, first_other_n int, {cells_schema}",
        )
        .repartitionById(n_tasks, F.expr(f"int(first_n div {STRIPE_HEIGHT})"))
        .sortWithinPartitions("first_n", "first_other_n")
        .mapInArrow(
            lambda batches: map_func(_merge_stripe_sums(width, halved, batches)), schema
        )
    )
