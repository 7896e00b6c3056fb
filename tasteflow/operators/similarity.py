"""Nearest-neighbour search by cosine similarity of latent factor vectors."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.arrays import to_list_array, to_matrix
from tasteflow.functions.vectors import component_exprs, dot, array_from_exprs
from tasteflow.model import DEFAULT_SEED
from tasteflow.operators.matching import TopKSearch, find_top_matches
from tasteflow.operators.reports import top_per_group
from tasteflow.session import task_count

N_NEIGHBOURS = 10
SIMILARITY_DECIMALS = 9
WINDOW_STEP = 256
WINDOW_PADDING = 192
MIN_ROWS_PER_RANGE = 4_096
KEY_BITS = 63


def normalize_vectors(vectors: DataFrame, rank: int) -> DataFrame:
    """L2-normalize ``features``. Zero vectors have no direction and are dropped."""
    with_norm = vectors.withColumn(
        "length", F.sqrt(dot("features", "features", rank))
    ).where("length > 0")
    normalized = array_from_exprs(
        f"{component} / length" for component in component_exprs("features", rank)
    )
    return with_norm.withColumn("features", normalized).drop("length")


def nearest_neighbours(
    vectors: DataFrame, key: str, rank: int, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each vector, excluding itself.

    Returns the ``key`` column, ``place``, ``neighbour_id`` and ``similarity``.
    """
    unit_vectors = normalize_vectors(vectors, rank)
    self_pairs = unit_vectors.select(key, F.col(key).alias("neighbour_id"))
    search = TopKSearch(key, "neighbour_id", rank, k, SIMILARITY_DECIMALS)
    matches = find_top_matches(
        unit_vectors,
        unit_vectors.withColumnRenamed(key, "neighbour_id"),
        self_pairs,
        search,
    )
    return matches.withColumnRenamed("score", "similarity")


def _compute_z_order_keys(
    unit_vectors: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Compute each unit vector's Z-order key (Morton code) on a randomly rotated and shifted grid."""
    rank = unit_vectors.shape[1]
    rotation, _ = np.linalg.qr(rng.normal(size=(rank, rank)))
    cells = (
        (unit_vectors @ rotation + 1 + rng.uniform(0, 2, rank)) / 4 * 2**32
    ).astype(np.int64)
    keys = np.zeros(len(unit_vectors), dtype=np.int64)
    for bit_index in range(min(KEY_BITS, 32 * rank)):
        level, axis = divmod(bit_index, rank)
        keys = (keys << 1) | ((cells[:, axis] >> (31 - level)) & 1)
    return keys


def _sliding_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield consecutive chunks of rows, each with a window extending it by up to ``WINDOW_PADDING`` rows per side."""
    buffer, offset = pa.table({}), 0
    for batch in chain(batches, [None]):
        if batch is not None:
            carryover = (
                buffer.slice(max(0, offset - WINDOW_PADDING)).to_batches()
                if len(buffer)
                else []
            )
            buffer = pa.Table.from_batches([*carryover, batch])
            offset = min(offset, WINDOW_PADDING)
        while offset + (0 if batch is None else WINDOW_STEP + WINDOW_PADDING) < len(
            buffer
        ):
            start = max(0, offset - WINDOW_PADDING)
            yield buffer.slice(offset, WINDOW_STEP), buffer.slice(
                start, offset + WINDOW_STEP + WINDOW_PADDING - start
            )
            offset += WINDOW_STEP


def approximate_neighbours(
    vectors: DataFrame,
    key: str,
    rank: int,
    k: int = N_NEIGHBOURS,
    n_curves: int = 6,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Approximate :func:`nearest_neighbours` at a fixed cost per vector.

    Vectors are sorted along several space-filling curves and compared only within a sliding window on each curve.
    No bucketing is used, so many identical vectors cannot cause bucket skew. Similarities are exact, but some
    neighbours are missed: six curves give over 90% recall at rank 8, and higher ranks need more curves.
    """
    unit_vectors = normalize_vectors(vectors, rank)
    search = TopKSearch(key, "neighbour_id", rank, k, SIMILARITY_DECIMALS)

    @F.arrow_udf("array<bigint>")
    def z_order_udf(features: pa.Array) -> pa.Array:
        matrix = to_matrix(features, rank)
        rng = np.random.default_rng(seed)
        return to_list_array(
            np.column_stack(
                [_compute_z_order_keys(matrix, rng) for _ in range(n_curves)]
            )
        )

    def search_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries, window in _sliding_windows(batches):
            yield from search.run(queries, search.targets(window))

    sort_keys = ["curve", "position", key]
    n_ranges = min(
        task_count(unit_vectors.sparkSession),
        max(1, unit_vectors.count() * n_curves // MIN_ROWS_PER_RANGE),
    )
    matches = (
        unit_vectors.select(
            key,
            "features",
            F.posexplode(z_order_udf("features")).alias("curve", "position"),
        )
        .repartitionByRange(n_ranges, *sort_keys)
        .sortWithinPartitions(sort_keys)
        .select(
            key,
            "features",
            F.col(key).alias("neighbour_id"),
            F.array(key).alias("barred"),
        )
        .mapInArrow(search_windows, search.schema)
    )
    deduplicated = (
        matches.select(key, "neighbour_id", F.col("score").alias("similarity"))
        .repartition(key)
        .distinct()
    )
    top_k = top_per_group(deduplicated, key, "similarity", "neighbour_id", k)
    return top_k.select(key, "place", "neighbour_id", "similarity")
