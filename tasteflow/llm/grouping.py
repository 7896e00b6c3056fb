"""Group similar items using pairwise comparison in bounded-size tiles and connected components."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.llm.batches import Batches
from tasteflow.llm.rows import with_broadcast_hint
from tasteflow.operators.graph import link_to_component_roots
from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.session import task_count
from tasteflow.sources.storage import materialize

LINKS_SCHEMA = "high bigint, low bigint"
LINKS_PER_TASK = 1_000_000
MIN_BLOCK_LOAD = 1 / 8
# A non-core member paired with more blocks than this has too many replicas for one task to join to its data.
MAX_SEATS_PER_TASK = 10_000


def union_find(n_items: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest item in each item's component. Each vectorized pass runs all unions, then all finds."""
    roots = np.arange(n_items)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def spanning_links(
    ids: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an ``adjacency`` matrix to at most one link from each id to a lower id, preserving connectivity."""
    sorted_ids, ranks = np.unique(ids, return_inverse=True)
    roots = sorted_ids[
        union_find(
            len(sorted_ids),
            *(ranks[side] for side in np.nonzero(np.triu(adjacency, 1))),
        )
    ]
    return sorted_ids[roots < sorted_ids], roots[roots < sorted_ids]


def _contract_links(batches: Batches) -> Batches:
    """Contract a partition's links into star graphs with the same connected components."""
    if endpoints := [np.column_stack(batch.columns) for batch in batches]:
        ids, indices = np.unique(np.vstack(endpoints), return_inverse=True)
        roots = ids[union_find(len(ids), *indices.T)]
        yield pa.record_batch({"high": ids[roots < ids], "low": roots[roots < ids]})


def connected_components(links: DataFrame) -> DataFrame:
    """Return a materialized table linking each non-root id to its root, the lowest id in its component.

    Each task runs union-find on a bounded share of the links. With multiple tasks, their star graphs are then merged.
    """
    materialized_links = materialize(links)
    n_tasks = max(1, math.ceil(materialized_links.count() / LINKS_PER_TASK))
    star_links = materialized_links.repartition(n_tasks).mapInArrow(
        _contract_links, LINKS_SCHEMA
    )
    return (
        materialize(star_links)
        if n_tasks == 1
        else link_to_component_roots(materialize(star_links.distinct()))
    )


def with_component_id(
    df: DataFrame, root_links: DataFrame, output_col: str
) -> DataFrame:
    """Add the component root of each ``id`` as ``output_col``, given the output of :func:`connected_components`."""
    joined = df.join(
        with_broadcast_hint(root_links).withColumnRenamed("high", "id"), "id", "left"
    )
    return joined.withColumn(output_col, F.coalesce("low", "id")).drop("low")


def assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate materialized ``members`` so every pair in a ``group`` shares a ``tile``, unless both are ``in_core``.

    A group's core members are already known to be connected. Core and non-core members are hashed by ``id`` into blocks
    with a total ``load`` of at most about 1, and each tile holds one or two blocks. The tile count is therefore linear
    in the size of a huge group with few non-core members, and zero for a group with none. The non-core members of such
    a huge group become hot keys in the result.
    """
    in_core = F.col("in_core")
    n_noncore_blocks = F.col("n_stray_blocks")
    n_blocks = F.col("n_blocks")
    noncore_load, core_load = (
        F.sum(F.when(side, F.col("load")).otherwise(0)) for side in (~in_core, in_core)
    )
    # Comparing core members with each other is wasted work, so limit core blocks to the size of the non-core side.
    block_load = F.least(F.greatest(noncore_load, F.lit(MIN_BLOCK_LOAD)), F.lit(1))
    noncore_blocks = F.ceil(noncore_load)
    all_blocks = F.when(F.sum("load") <= 2 * block_load, 1).otherwise(
        noncore_blocks + F.ceil(core_load / block_load)
    )
    block_counts = F.least(noncore_blocks, all_blocks).alias(
        "n_stray_blocks"
    ), all_blocks.alias("n_blocks")
    layouts = materialize(
        members.groupBy("group").agg(*block_counts).where(n_noncore_blocks > 0)
    )
    block = F.when(
        in_core & (n_blocks > 1),
        n_noncore_blocks + F.pmod(F.xxhash64("id"), n_blocks - n_noncore_blocks),
    )
    tiles = (
        join_lookup_tables(members, group=layouts)
        .withColumn(
            "block", block.otherwise(F.pmod(F.xxhash64("id"), n_noncore_blocks))
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(in_core, n_noncore_blocks).otherwise(n_blocks) - 1
                )
            ),
        )
        .withColumn(
            "tile",
            F.array(
                "group", F.least("block", "partner"), F.greatest("block", "partner")
            ),
        )
        .select("tile", "block", "id", "in_core")
    )
    return (
        materialize(tiles.repartition("tile"))
        if layouts.where(n_blocks > MAX_SEATS_PER_TASK).count()
        else tiles
    )


def apply_per_tile(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each ``tile``.

    Tiles are compute-heavy for their size in bytes, so they are explicitly repartitioned across all tasks.
    """
    return (
        df.repartition(task_count(df.sparkSession), "tile")
        .groupBy("tile")
        .applyInArrow(func, schema)
    )
