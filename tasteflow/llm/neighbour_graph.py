"""Build a nearest-neighbour graph with NN-descent, refined until it captures the links above a cosine threshold.

See Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic similarity measures" (2011).
Neighbour lists are initialized from the leaves of random projection trees. Each iteration then compares the neighbours
of every vector pairwise. A list that is full of links doubles in capacity, since the vector may have more.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasteflow.functions.arrays import to_list_array
from tasteflow.llm.batches import Batches, balanced_slices, sizes_to_offsets
from tasteflow.llm.embeddings import to_unit_vectors
from tasteflow.llm.grouping import spanning_links
from tasteflow.llm.rows import with_broadcast_hint
from tasteflow.operators.broadcasts import MAX_BROADCAST_BYTES, BYTES_PER_VALUE
from tasteflow.operators.reports import union_all
from tasteflow.session import task_count
from tasteflow.sources.storage import materialize

TREE_DEPTH = 48
MEMBERS_PER_BATCH = 4_096
AUDIT_VALUES_PER_BATCH = MAX_BROADCAST_BYTES // BYTES_PER_VALUE
COSINES_PER_BATCH = 1 << 21
# Converged once an iteration grows both the saturated list count and the other lists' links by at most this fraction.
MIN_GAIN = 0.001
CANDIDATE_EDGES_SCHEMA = "id bigint, neighbour bigint, cosine double"


@dataclass(frozen=True)
class NNDescentSettings:
    """NN-descent parameters. Two vectors are linked if their cosine similarity is at least ``threshold``.

    A neighbour list's capacity is the first of ``list_sizes`` that exceeds its link count. If none does, it uses the
    last size and is saturated. Each attempt builds a forest of ``n_trees`` with leaves of ``leaf_size`` (several
    forests for a large table) and runs up to ``max_iterations`` iterations. Recall is measured by brute force on a
    sample, which grows until it has ``audit_size`` linked, unsaturated vectors. Attempts continue until the saturated
    and unsaturated vectors in the sample each reach ``target_recall``, up to ``max_attempts``.
    """

    threshold: float = 0.95
    list_sizes: tuple[int, ...] = (8, 16, 32, 64)
    n_trees: int = 8
    leaf_size: int = 1_024
    max_iterations: int = 10
    audit_size: int = 1_000
    target_recall: float = 0.99
    max_attempts: int = 8
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError(f"The threshold must lie between 0 and 1: {self}")

    def n_plantings(self, n_nodes: int) -> int:
        """Return the number of forests to build per attempt. Deeper trees split more pairs, so more are needed.

        Chosen so that a pair at the threshold is split in every tree with a probability of at most about 2^-n_trees.
        """
        p_same_leaf = (1 - math.acos(self.threshold) / math.pi) ** math.log2(
            n_nodes / self.leaf_size
        )
        return 1 if p_same_leaf >= 0.5 else math.ceil(-1 / math.log2(1 - p_same_leaf))


class NeighbourGraph(NamedTuple):
    """Directed ``edges`` from ``id`` to ``neighbour``, and the ``recall`` of the neighbour lists on the audit sample.

    An edge with a ``cosine`` is a neighbour list entry. The ``connects`` flag only means that a path of links joins the
    endpoints. Such edges keep dense clusters connected when their lists have no capacity for the links between them.
    """

    edges: DataFrame
    recall: float | None


def _compute_candidate_edges(
    ids: np.ndarray,
    vectors: np.ndarray,
    cutoffs: np.ndarray,
    settings: NNDescentSettings,
) -> list[tuple]:
    """Compare a small group of vectors pairwise and return the candidate edges above each vector's cosine cutoff."""
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -np.inf)
    adjacency = cosines >= settings.threshold
    sizes = np.array(settings.list_sizes)
    n_links = adjacency.sum(axis=1)
    capacity = sizes[np.searchsorted(sizes[:-1], n_links, "right")]
    max_k = min(capacity.max(), len(ids))
    rows = np.arange(len(ids))[:, None]
    nearest = np.argpartition(cosines, -max_k, axis=1)[:, -max_k:]
    nearest = nearest[rows, np.argsort(-cosines[rows, nearest], axis=1)]
    sources, ranks = np.nonzero(
        (np.arange(max_k) < capacity[:, None])
        & (cosines[rows, nearest] > cutoffs[:, None])
    )
    targets = nearest[sources, ranks]
    candidates = [(ids[sources], ids[targets], cosines[sources, targets])]
    if (n_links >= sizes[-1]).any() or (cutoffs >= settings.threshold).any():
        high_ids, low_ids = spanning_links(ids, adjacency)
        candidates.append((high_ids, low_ids, np.full(len(high_ids), np.nan)))
    return candidates


def _to_record_batch(candidates: list[tuple]) -> pa.RecordBatch:
    ids, neighbours, cosines = map(np.concatenate, zip(*candidates))
    return pa.record_batch(
        {
            "id": ids,
            "neighbour": neighbours,
            "cosine": pa.array(cosines, mask=np.isnan(cosines)),
        }
    )


def _generate_leaf_candidates(
    nodes: DataFrame, settings: NNDescentSettings, forest_index: int
) -> DataFrame:
    """Sort by random hyperplane hash and compare vectors within leaves, which are equal-sized regardless of density."""

    @F.arrow_udf("array<bigint>")
    def compute_tree_paths(embeddings: pa.Array) -> pa.Array:
        vectors = to_unit_vectors(embeddings)
        rng = np.random.default_rng([settings.seed, forest_index])
        trees = rng.normal(size=(settings.n_trees, vectors.shape[1], TREE_DEPTH))
        hashes = np.column_stack(
            [(vectors @ planes > 0) @ (1 << np.arange(TREE_DEPTH)) for planes in trees]
        )
        return to_list_array(np.arange(settings.n_trees) << TREE_DEPTH | hashes)

    def compare_leaves(batches: Batches) -> Batches:
        for batch in batches:
            for rows in balanced_slices(np.ones(len(batch), int), settings.leaf_size):
                # Deduplicate, since a slice that spans two trees may contain the same vector twice.
                ids, first_indices = np.unique(batch["id"][rows], return_index=True)
                vectors = to_unit_vectors(batch["embedding"][rows])[first_indices]
                yield _to_record_batch(
                    _compute_candidate_edges(
                        ids, vectors, np.full(len(ids), -np.inf), settings
                    )
                )

    return (
        nodes.select(
            "id", "embedding", F.explode(compute_tree_paths("embedding")).alias("path")
        )
        .repartitionByRange(task_count(nodes.sparkSession), "path", "id")
        .sortWithinPartitions("path", "id")
        .mapInArrow(compare_leaves, CANDIDATE_EDGES_SCHEMA)
    )


def _compare_neighbourhoods(batches: Batches, settings: NNDescentSettings) -> Batches:
    for batch in batches:
        sizes = np.asarray(pc.list_value_length(batch["circle"]))
        for rows in balanced_slices(sizes, MEMBERS_PER_BATCH):
            ids, cutoffs, embeddings = batch["circle"][rows].flatten().flatten()
            ids, cutoffs, vectors = (
                np.asarray(ids),
                np.asarray(cutoffs.fill_null(-np.inf)),
                to_unit_vectors(embeddings),
            )
            groups = [
                slice(*bounds) for bounds in pairwise(sizes_to_offsets(sizes[rows]))
            ]
            yield _to_record_batch(
                [
                    edges
                    for group in groups
                    for edges in _compute_candidate_edges(
                        ids[group], vectors[group], cutoffs[group], settings
                    )
                ]
            )


def _generate_neighbour_candidates(
    nodes: DataFrame, edges: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Run the local join: compare each vector's forward and reverse neighbours pairwise if any of them is new.

    Reverse neighbours are capped, preferring new ones and then the nearest.
    """
    entries = edges.where(F.isnotnull("cosine"))
    forward_edges = entries.selectExpr("id AS centre", "neighbour AS id", "is_new")
    rank = F.row_number().over(
        Window.partitionBy("neighbour").orderBy(
            F.desc("is_new"), F.desc("cosine"), "id"
        )
    )
    reverse_edges = entries.withColumn("place", rank).where(
        F.col("place") <= 2 * settings.list_sizes[0]
    )
    members = (
        forward_edges.union(reverse_edges.selectExpr("neighbour", "id", "is_new"))
        .groupBy("centre")
        .agg(F.collect_set("id").alias("ids"), F.bool_or("is_new").alias("has_news"))
        .where("has_news AND size(ids) > 1")
        .select("centre", F.explode("ids").alias("id"))
    )
    cutoffs = entries.where("is_last").selectExpr("id", "cosine AS floor")
    return (
        members.join(nodes.join(cutoffs, "id", "left"), "id")
        .repartition(task_count(nodes.sparkSession), "centre")
        .groupBy("centre")
        .agg(F.collect_list(F.struct("id", "floor", "embedding")).alias("circle"))
        .mapInArrow(
            partial(_compare_neighbourhoods, settings=settings), CANDIDATE_EDGES_SCHEMA
        )
    )


def _merge_candidate_edges(
    edges: DataFrame | None, candidates: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Merge candidate edges into the neighbour lists, flagging new entries and the last entry of each full list.

    A saturated list gains nothing by swapping one link for another, so its entries are never flagged as new.
    """
    all_edges = candidates.selectExpr(
        "*", "cosine IS NULL AS connects", "true AS is_new"
    )
    if edges is not None:
        all_edges = all_edges.union(
            edges.selectExpr("id", "neighbour", "cosine", "connects", "cosine IS NULL")
        )
    rank_window = Window.partitionBy("id").orderBy(F.desc("cosine"), "neighbour")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_links = F.count_if(F.col("cosine") >= settings.threshold).over(full_window)
    *smaller_sizes, max_size = settings.list_sizes
    limit = F.coalesce(
        *[F.when(F.col("n_links") < size, size) for size in smaller_sizes],
        F.lit(max_size),
    )
    return materialize(
        all_edges.repartition("id")
        .groupBy("id", "neighbour")
        .agg(
            F.max("cosine").alias("cosine"),
            F.max("connects").alias("connects"),
            F.min("is_new").alias("is_new"),
        )
        .withColumns({"place": F.row_number().over(rank_window), "n_links": n_links})
        .withColumns(
            {
                "cosine": F.when(F.col("place") <= limit, F.col("cosine")),
                "is_last": F.col("place") == limit,
            }
        )
        .withColumn("is_new", F.col("is_new") & (F.col("n_links") < max_size))
        .where("connects OR cosine IS NOT NULL")
        .drop("place", "n_links")
    )


def _run_nn_descent(
    nodes: DataFrame, edges: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Refine the edges until convergence or ``max_iterations``.

    Links in saturated lists are counted separately, as their volume would mask the progress of the other lists.
    """
    is_link = F.col("cosine") >= settings.threshold
    count_exprs = F.count("*"), F.count_if("is_new"), F.count_if("is_last")
    n_saturated = edges.where(is_link & F.col("is_last")).count()
    for _ in range(settings.max_iterations):
        edges = _merge_candidate_edges(
            edges, _generate_neighbour_candidates(nodes, edges, settings), settings
        )
        prev_n_saturated, (n_links, n_new, n_saturated) = (
            n_saturated,
            edges.where(is_link).agg(*count_exprs).first(),
        )
        n_old = n_links - n_new - n_saturated * settings.list_sizes[-1]
        if n_new <= n_old * MIN_GAIN and n_saturated <= prev_n_saturated * (
            1 + MIN_GAIN
        ):
            break
    return edges


def _count_exact_links(
    nodes: DataFrame, sample: pa.Table, settings: NNDescentSettings
) -> DataFrame:
    """Count the links of each vector in ``sample`` by comparing it with all ``nodes``."""
    sample_bc = nodes.sparkSession.sparkContext.broadcast(
        (np.asarray(sample["id"]), to_unit_vectors(sample["embedding"]))
    )

    def count_links(batches: Batches) -> Batches:
        ids, vectors = sample_bc.value
        counts = np.zeros(len(ids), np.int64)
        for batch in batches:
            for rows in balanced_slices(
                np.full(len(batch), len(ids)), COSINES_PER_BATCH
            ):
                counts += (
                    to_unit_vectors(batch["embedding"][rows]) @ vectors.T
                    >= settings.threshold
                ).sum(axis=0)
        yield pa.record_batch({"id": ids[counts > 0], "n_close": counts[counts > 0]})

    partial_counts = nodes.select("embedding").mapInArrow(
        count_links, "id bigint, n_close bigint"
    )
    link_counts = (
        partial_counts.groupBy("id")
        .agg((F.sum("n_close") - 1).alias("due"))
        .where("due > 0")
    )
    result = materialize(
        link_counts.withColumn("saturated", F.col("due") >= settings.list_sizes[-1])
    )
    sample_bc.destroy()
    return result


def audit_links(nodes: DataFrame, settings: NNDescentSettings) -> DataFrame:
    """Compute by brute force the exact link count (``due``) and ``saturated`` flag of each linked ``id`` in a sample.

    The sample grows, one size-limited broadcast at a time, until it has ``audit_size`` linked, unsaturated vectors or
    covers all vectors. Rarer links therefore cost more to audit, and the result is empty only if there are no links.
    """
    n_nodes, dim = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    bucket = F.pmod(F.xxhash64("id", F.lit(settings.seed)), n_nodes)
    max_step = math.ceil(AUDIT_VALUES_PER_BATCH / dim)
    results, start, n_unsaturated = [], 0, 0
    while start < n_nodes and n_unsaturated < settings.audit_size:
        n_needed = start * (settings.audit_size - n_unsaturated) // (n_unsaturated + 1)
        end = start + min(n_needed + settings.audit_size, max_step)
        if len(
            sample := nodes.where(bucket.between(start, end - 1))
            .select("id", "embedding")
            .toArrow()
        ):
            results.append(_count_exact_links(nodes, sample, settings))
            n_unsaturated += results[-1].where("NOT saturated").count()
        start = end
    return materialize(union_all(results))


def audited_recall(found: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the mean recall (``n_found / due``) over the audit sample, or None if it has no links.

    Saturated and unsaturated vectors are averaged separately and the lower mean is returned, so that a dense cluster
    cannot mask missed links.
    """
    counts = (
        found.join(with_broadcast_hint(ground_truth.select("id")), "id")
        .groupBy("id")
        .agg(F.sum("n_found").alias("n_found"))
    )
    recall = F.avg(F.zeroifnull("n_found") / F.col("due")).alias("share")
    return (
        ground_truth.join(counts, "id", "left")
        .groupBy("saturated")
        .agg(recall)
        .agg(F.round(F.min("share"), 6))
        .first()[0]
    )


def _list_recall(
    edges: DataFrame, ground_truth: DataFrame, settings: NNDescentSettings
) -> float | None:
    """Return the recall of the neighbour lists alone, capping expected link counts at the largest list size."""
    found = edges.where(F.col("cosine") >= settings.threshold).selectExpr(
        "id", "1 AS n_found"
    )
    return audited_recall(
        found,
        ground_truth.withColumn("due", F.least("due", F.lit(settings.list_sizes[-1]))),
    )


def build_neighbour_graph(
    nodes: DataFrame, settings: NNDescentSettings, ground_truth: DataFrame | None = None
) -> NeighbourGraph:
    """Build the graph of one or more materialized ``nodes``, each with a unique ``id`` and a valid ``embedding``.

    Pass an existing :func:`audit_links` result as ``ground_truth`` to avoid recomputing it.
    """
    ground_truth = (
        audit_links(nodes, settings) if ground_truth is None else ground_truth
    )
    edges = None
    n_forests = settings.n_plantings(nodes.count())
    for attempt in range(settings.max_attempts):
        for forest_index in range(attempt * n_forests, (attempt + 1) * n_forests):
            edges = _merge_candidate_edges(
                edges,
                _generate_leaf_candidates(nodes, settings, forest_index),
                settings,
            )
        edges = _run_nn_descent(nodes, edges, settings)
        recall = _list_recall(edges, ground_truth, settings)
        if recall is None or recall >= settings.target_recall:
            break
    return NeighbourGraph(edges, recall)
