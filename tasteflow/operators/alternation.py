"""Alternating least squares (ALS) implemented as Spark aggregations.

Ratings are pre-aggregated per user and movie, which handles skew from hot users and duplicate rows. Movie vectors are
solved from partial sums computed across all tasks, which handles skew from hot movies. MLlib's ALS, by contrast, holds
all ratings of a movie in one task, supports only 32-bit ids and cannot warm-start from existing vectors.
"""

import gc
import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.arrays import (
    deserialize_rows,
    serialize_rows,
    to_list_array,
    to_matrix,
)
from tasteflow.functions.regression import Pairs, Ridge, Stacks
from tasteflow.functions.splits import TRAIN
from tasteflow.operators import least_squares
from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.operators.ratings import PAIR_KEYS, pair_totals
from tasteflow.session import compute_task_count
from tasteflow.sources.storage import (
    VersionedScratchTable,
    materialize,
    materialize_all,
    materialize_large_rows,
)

MIN_RATINGS_PER_TASK = 100_000
MAX_RATINGS_PER_TASK = 20_000_000
MIN_MOVIES_PER_REDUCER = 16
PAIRS_PER_BLOCK = 500_000
# Per-task memory limit for the moments of all movies. Vectors are smaller, so this also bounds their broadcast.
MAX_MOMENTS_BYTES = 128 * 1024 * 1024
# If the partial moments of all tasks fit within this limit, they are merged on the driver to avoid an extra stage.
MAX_GATHERED_BYTES = 32 * 1024 * 1024

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class AlsSolver(ABC):
    """ALS solver over prepared ratings for the given ``splits``. ``movies`` needs a vector for every rated movie."""

    splits: Sequence[str]

    @abstractmethod
    def fit_users(self, ridge: Ridge, movies: DataFrame) -> DataFrame:
        """Solve for the ``features`` of every user with a training rating."""

    @abstractmethod
    def iterate(
        self, ridge: Ridge, movies: DataFrame, iterations: int = 1
    ) -> DataFrame:
        """Run one or more ALS ``iterations``, each fitting the users and then the ``movies`` with training ratings.

        For each split, ``<split>_explained`` is the movie's sum of squared ratings minus its new sum of squared errors,
        over the fitted users. This gives an iteration's error without another pass over the data.
        """

    @property
    def _iterated_schema(self) -> str:
        return ", ".join(
            [
                "movie_id bigint, features array<double>",
                *map("{}_explained double".format, self.splits),
            ]
        )


def _solve_movies(
    ridge: Ridge, previous_vectors: np.ndarray, moments: Mapping[str, np.ndarray]
) -> dict[str, pa.Array]:
    vectors = previous_vectors.copy()
    is_rated = moments[TRAIN][:, 0] > 0
    vectors[is_rated] = ridge.solve(moments[TRAIN][is_rated])
    explained = {
        f"{split}_explained": ridge.explained(sums, vectors)
        for split, sums in moments.items()
    }
    return {"features": to_list_array(vectors), **explained}


@dataclass(frozen=True)
class JoinAlsSolver(AlsSolver):
    """Solver for catalogues of any size. Each half-iteration joins the pair ``totals`` to the fixed side's vectors."""

    totals: DataFrame

    def fit_users(self, ridge: Ridge, movies: DataFrame) -> DataFrame:
        training = self.totals.where(F.col("split_name") == TRAIN)
        return least_squares.fit_users(ridge, training, movies).select(
            "user_id", "features"
        )

    def iterate(
        self, ridge: Ridge, movies: DataFrame, iterations: int = 1
    ) -> DataFrame:
        scratch_table = VersionedScratchTable(movies.sparkSession)
        for _ in range(iterations):
            movies = scratch_table.advance(
                self._refit_movies, ridge, movies.select("movie_id", "features")
            )
        return movies

    def _refit_movies(self, ridge: Ridge, movies: DataFrame) -> DataFrame:
        users = materialize(self.fit_users(ridge, movies))
        splits = list(self.splits)

        def solve_partition(batches: Batches) -> Batches:
            for batch in batches:
                moments = {
                    split: to_matrix(batch[split], ridge.n_moments) for split in splits
                }
                solved = _solve_movies(
                    ridge, to_matrix(batch["features"], ridge.rank), moments
                )
                yield pa.record_batch({"movie_id": batch["movie_id"], **solved})

        movie_moments = (
            join_lookup_tables(self.totals, user_id=users)
            .groupBy("movie_id", "split_name")
            .agg(least_squares.moments(ridge, users))
            .groupBy("movie_id")
            .pivot("split_name", splits)
            .agg(F.first("moments"))
        )
        zero_filled = {
            split: F.coalesce(split, F.array_repeat(F.lit(0.0), ridge.n_moments))
            for split in splits
        }
        return (
            movies.join(movie_moments, "movie_id", "left")
            .withColumns(zero_filled)
            .mapInArrow(solve_partition, self._iterated_schema)
        )


def _rebatch_by_user(batches: Batches, n_pairs: int) -> Batches:
    """Regroup pairs sorted by user into batches of about ``n_pairs``, keeping each user in a single batch."""
    buffered, n_buffered = [], 0
    for batch in batches:
        if n_buffered >= n_pairs and (
            boundary := np.argmax(_dictionary_encode_ids(batch["user_id"])[1])
        ):
            yield pa.concat_batches([*buffered, batch[:boundary]])
            buffered = []
            n_buffered = 0
            batch = batch[boundary:]
        buffered.append(batch)
        n_buffered += len(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def _dictionary_encode_ids(ids: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct ids in order of first appearance, and the dictionary index of each input id."""
    encoded = ids.dictionary_encode(null_encoding="encode")
    return encoded.dictionary, np.asarray(encoded.indices)


def _build_block(rows: pa.RecordBatch, splits: Sequence[str]) -> dict[str, pa.Array]:
    """Build the columns of one :class:`BroadcastAlternation` block."""
    (user_ids, user_indices), (movie_ids, movie_indices) = _dictionary_encode_ids(
        rows["user_id"]
    ), _dictionary_encode_ids(rows["movie_id"])
    split_indices, n, total = (
        np.asarray(rows[name]) for name in ("split", "n", "total")
    )
    pairs = {
        split: Pairs(
            *(
                values[split_indices == index]
                for values in (user_indices, movie_indices, n, total)
            )
        )
        for index, split in enumerate(splits)
    }
    pairs_by_column = {"by_user": pairs[TRAIN]} | {
        split: pairs[split].swapped() for split in splits
    }
    return {
        "user_ids": pa.ListArray.from_arrays([0, len(user_ids)], user_ids),
        "movie_ids": pa.ListArray.from_arrays([0, len(movie_ids)], movie_ids),
        **{
            name: pa.array([column_pairs.stacks().to_bytes()])
            for name, column_pairs in pairs_by_column.items()
        },
    }


def _pack_blocks(
    splits: Sequence[str], n_subsets: int, n_pairs: int, batches: Batches
) -> Batches:
    """Yield the blocks of each ``subset``, excluding users with no training rating in that subset."""
    for pairs in _rebatch_by_user(batches, n_pairs):
        for subset in range(n_subsets):
            rows = pairs.filter(
                (np.asarray(pairs["subsets"]) >> subset & 1).astype(bool)
            )
            train_user_ids = (
                rows["user_id"]
                .filter(pc.equal(rows["split"], splits.index(TRAIN)))
                .unique()
            )
            if len(train_user_ids):
                block = _build_block(
                    rows.filter(pc.is_in(rows["user_id"], train_user_ids)), splits
                )
                yield pa.record_batch({"subset": [subset], **block})


def _fit_blocks(
    ridge: Ridge, batches: Batches, movie_ids: pa.Array, vectors: np.ndarray
) -> Iterator[tuple[pa.StructScalar, np.ndarray, np.ndarray]]:
    """Yield each block, the row indices of its movies in ``vectors``, and its fitted user vectors."""
    for batch in batches:
        for block in batch.to_struct_array():
            movie_indices = np.asarray(
                pc.index_in(block["movie_ids"].values, movie_ids)
            )
            stacks = Stacks.from_bytes(block["by_user"].as_py())
            n_users = len(block["user_ids"])
            # Implicit feedback needs all movie vectors, including those of movies not rated in this block.
            yield block, movie_indices, ridge.fit(
                stacks._replace(partners=movie_indices[stacks.partners]),
                n_users,
                vectors,
            )


def _reduce_gc_overhead() -> None:
    """Freeze existing objects so the Python worker's post-task GC skips them. A full scan can outlast the task."""
    if not gc.get_freeze_count():
        gc.freeze()


def _collect_vectors(ridge: Ridge, movies: DataFrame) -> tuple[pa.Array, np.ndarray]:
    ids, vectors = movies.select("movie_id", "features").toArrow().columns
    return ids.combine_chunks(), to_matrix(vectors, ridge.rank).copy()


@dataclass(frozen=True)
class BroadcastAlternation(AlsSolver):
    """Solver for catalogues that have been checked to be small enough to broadcast.

    Each row of ``blocks`` holds a group of ``user_ids``, the ``movie_ids`` they rated, and their pair totals as
    ``Stacks``: training totals in ``by_user``, and each split's totals by movie. Each task fits its users against the
    broadcast movie vectors and emits only partial sums per movie, so the ratings are not shuffled or sorted again.
    The partial sums are merged by ``n_reducers`` tasks, or on the driver without a shuffle if that is 0.
    """

    blocks: DataFrame
    n_reducers: int

    def fit_users(self, ridge: Ridge, movies: DataFrame) -> DataFrame:
        broadcast_movies = movies.sparkSession.sparkContext.broadcast(
            _collect_vectors(ridge, movies)
        )

        def fit_partition(batches: Batches) -> Batches:
            for block, _, user_vectors in _fit_blocks(
                ridge, batches, *broadcast_movies.value
            ):
                yield pa.record_batch(
                    {
                        "user_id": block["user_ids"].values,
                        "features": to_list_array(user_vectors),
                    }
                )

        training = self.blocks.select("user_ids", "movie_ids", "by_user")
        return training.mapInArrow(
            fit_partition, "user_id bigint, features array<double>"
        )

    def iterate(
        self, ridge: Ridge, movies: DataFrame, iterations: int = 1
    ) -> DataFrame:
        ids, vectors = _collect_vectors(ridge, movies)
        for _ in range(iterations):
            solved = self._refit_rated_movies(ridge, ids, vectors)
            vectors[np.asarray(pc.index_in(solved["movie_id"], ids))] = to_matrix(
                solved["features"], ridge.rank
            )
        explained = solved.drop_columns(["movie_id", "features"]).take(
            pc.index_in(ids, solved["movie_id"])
        )
        columns = [
            ids,
            to_list_array(vectors),
            *(column.fill_null(0.0) for column in explained.columns),
        ]
        return movies.sparkSession.createDataFrame(
            pa.table(columns, solved.column_names)
        ).coalesce(1)

    def _refit_rated_movies(
        self, ridge: Ridge, movie_ids: pa.Array, movie_vectors: np.ndarray
    ) -> pa.Table:
        broadcast_movies = self.blocks.sparkSession.sparkContext.broadcast(
            (movie_ids, movie_vectors)
        )
        splits = self.splits
        shape = len(movie_ids), len(splits), ridge.n_moments

        def compute_partial_moments(batches: Batches) -> Batches:
            _reduce_gc_overhead()
            sums = np.zeros(shape)
            for block, movie_indices, user_vectors in _fit_blocks(
                ridge, batches, *broadcast_movies.value
            ):
                for index, split in enumerate(splits):
                    stacks = Stacks.from_bytes(block[split].as_py())
                    sums[:, index] += ridge.moments(
                        stacks._replace(owners=movie_indices[stacks.owners]),
                        len(sums),
                        user_vectors,
                    )
            nonzero_indices = np.flatnonzero(sums.any(axis=(1, 2)))
            yield pa.record_batch(
                {
                    "row": nonzero_indices,
                    "moments": serialize_rows(sums[nonzero_indices]),
                }
            )

        def merge_and_solve(batches: Batches) -> Batches:
            (ids, vectors), sums, in_partition = (
                broadcast_movies.value,
                np.zeros(shape),
                np.zeros(shape[0], bool),
            )
            for batch in batches:
                movie_indices = np.asarray(batch["row"])
                moments = deserialize_rows(batch["moments"], shape[1:])
                in_partition[movie_indices] = True
                # Each task emits ascending indices. Add one ascending run at a time so that no index repeats.
                for start, end in pairwise(
                    [
                        0,
                        *1 + np.flatnonzero(np.diff(movie_indices) <= 0),
                        len(movie_indices),
                    ]
                ):
                    sums[movie_indices[start:end]] += moments[start:end]
            solved = _solve_movies(
                ridge,
                vectors[in_partition],
                dict(zip(splits, sums[in_partition].swapaxes(0, 1))),
            )
            yield pa.record_batch({"movie_id": ids.filter(in_partition), **solved})

        try:
            partial_moments = self.blocks.mapInArrow(
                compute_partial_moments, "row bigint, moments binary"
            )
            if not self.n_reducers:
                return pa.Table.from_batches(
                    merge_and_solve(partial_moments.toArrow().to_batches())
                )
            return (
                partial_moments.repartition(self.n_reducers, "row")
                .mapInArrow(merge_and_solve, self._iterated_schema)
                .toArrow()
            )
        finally:
            broadcast_movies.destroy()


def in_subset(subset: int) -> Column:
    """Return whether bit ``subset`` is set in a row's ``subsets`` bitmask."""
    return F.getbit("subsets", F.lit(subset)) == 1


def prepare_subset_solvers(
    ratings: DataFrame,
    n_subsets: int,
    n_ratings: int,
    n_movies: int,
    rank: int,
    splits: Sequence[str] = (TRAIN,),
) -> list[AlsSolver]:
    """Like :func:`prepare_als_solver`, for each of the ``subsets``. Ratings are sorted once even if subsets overlap."""
    moments_bytes = 8 * n_movies * Ridge(rank).n_moments * len(splits)
    if moments_bytes > MAX_MOMENTS_BYTES:
        totals = [
            pair_totals(ratings.where(in_subset(subset)), "split_name")
            for subset in range(n_subsets)
        ]
        return [
            JoinAlsSolver(splits, subset_totals)
            for subset_totals in materialize_all(*totals)
        ]

    # A user's row count grows only with the number of movies, so the check above bounds the size of a block.
    n_tasks = compute_task_count(
        ratings.sparkSession, n_ratings, MIN_RATINGS_PER_TASK, MAX_RATINGS_PER_TASK
    )
    split_index = (
        (F.array_position(F.lit(list(splits)), F.col("split_name")) - 1)
        .cast("tinyint")
        .alias("split")
    )
    keys = [F.col(key).cast("bigint") for key in PAIR_KEYS]
    stack_fields = ", ".join(f"{name} binary" for name in ("by_user", *splits))
    schema = f"subset bigint, user_ids array<bigint>, movie_ids array<bigint>, {stack_fields}"
    blocks = materialize_large_rows(
        pair_totals(
            ratings.select(
                *keys, F.col("rating").cast("double"), split_index, "subsets"
            ),
            "split",
            "subsets",
        )
        .repartition(n_tasks, "user_id")
        .sortWithinPartitions("user_id")
        .mapInArrow(partial(_pack_blocks, splits, n_subsets, PAIRS_PER_BLOCK), schema)
    )
    needs_reducers = n_tasks * moments_bytes > MAX_GATHERED_BYTES
    n_reducers = (
        math.ceil(min(n_tasks / 2, n_movies / MIN_MOVIES_PER_REDUCER))
        if needs_reducers
        else 0
    )
    blocks_by_subset = (
        blocks.where(F.col("subset") == subset) for subset in range(n_subsets)
    )
    return [
        BroadcastAlternation(splits, subset_blocks, n_reducers)
        for subset_blocks in blocks_by_subset
    ]


def prepare_als_solver(
    ratings: DataFrame,
    n_ratings: int,
    n_movies: int,
    rank: int,
    splits: Sequence[str] = (TRAIN,),
) -> AlsSolver:
    """Build a solver for ratings whose ``split_name`` is one of the ``splits``.

    ``n_ratings``, ``n_movies`` and ``rank`` must be known upper bounds.
    """
    return prepare_subset_solvers(
        ratings.withColumn("subsets", F.lit(1)), 1, n_ratings, n_movies, rank, splits
    )[0]
