"""Cluster near-duplicate embeddings using the links of a :mod:`neighbour_graph`.

Identical vectors are deduplicated into a single graph node. A node whose links fill the longest neighbour list is
saturated and lies in a dense cluster. Links within and between dense clusters are counted exactly rather than
enumerated, so their vector pairs are never materialized as rows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteflow.llm.embeddings import (
    to_unit_vectors,
    deduplicate_vectors,
    row_cosines,
    filter_valid_vectors,
)
from tasteflow.llm.grouping import (
    LINKS_SCHEMA,
    connected_components,
    assign_tiles,
    apply_per_tile,
    spanning_links,
    union_find,
    with_component_id,
)
from tasteflow.llm.neighbour_graph import (
    NNDescentSettings,
    audit_links,
    audited_recall,
    build_neighbour_graph,
)
from tasteflow.llm.rows import with_broadcast_hint
from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.operators.reports import union_all
from tasteflow.sources.storage import materialize

VECTORS_PER_BLOCK = 1_024
# Prevents floating-point error from assigning a borderline vector to a core.
CORE_MARGIN = 1e-9
# Prevents floating-point error from pruning a cluster pair that is only just close enough to link. In radians.
REACH_MARGIN = 1e-5


def _fingerprint() -> Column:
    """Return a 128-bit hash of the embedding, used as a join key for identical vectors."""
    return F.concat_ws(
        " ", *[F.hex(F.xxhash64(F.lit(seed), "embedding")) for seed in (0, 1)]
    ).alias("fingerprint")


def _get_neighbour_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return a row per link endpoint with the other endpoint's vector count, skipping links between saturated nodes."""
    node_attrs = with_broadcast_hint(nodes.select("id", "n_copies", "saturated"))
    directed_links = links.selectExpr("stack(2, high, low, low, high) AS (id, other)")
    return (
        directed_links.join(
            node_attrs.toDF("other", "n_links", "other_saturated"), "other"
        )
        .join(node_attrs, "id")
        .where("NOT (saturated AND other_saturated)")
        .selectExpr("id", "n_links", "1L AS n_found")
    )


def _cosine_to_centre() -> Column:
    @F.arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(row_cosines(to_unit_vectors(left), to_unit_vectors(right)))

    return cosine("embedding", "centre")


def _group_candidate_clusters(
    saturated_nodes: DataFrame, threshold: float
) -> DataFrame:
    """Assign clusters that could link to the same ``group``, using the ``centre`` of the group's largest cluster.

    Two clusters cannot link if the angle between their centres exceeds both angular radii plus the threshold angle.
    """

    def find_candidate_links(tile: pa.Table) -> pa.Table:
        centres = to_unit_vectors(tile["centre"])
        radii = np.arccos(np.asarray(tile["least_cosine"]).clip(-1, 1))
        gaps = np.arccos((centres @ centres.T).clip(-1, 1)) - radii[:, None] - radii
        is_candidate = gaps <= math.acos(threshold) + REACH_MARGIN
        return pa.table(
            list(spanning_links(np.asarray(tile["id"]), is_candidate)), ["high", "low"]
        )

    centres = materialize(
        saturated_nodes.groupBy("cluster").agg(
            F.min_by("embedding", "id").alias("centre")
        )
    )
    cluster_aggs = F.min(_cosine_to_centre()).alias("least_cosine"), F.count("*").alias(
        "size"
    )
    cluster_stats = (
        join_lookup_tables(saturated_nodes, cluster=centres)
        .groupBy("cluster")
        .agg(*cluster_aggs)
    )
    clusters = materialize(
        centres.join(cluster_stats, "cluster").withColumnRenamed("cluster", "id")
    )
    all_pairs_cols = {
        "group": F.lit(0),
        "in_core": F.lit(False),
        "load": F.lit(1 / VECTORS_PER_BLOCK),
    }
    tiles = join_lookup_tables(
        assign_tiles(clusters.select("id").withColumns(all_pairs_cols)), id=clusters
    )
    grouped = with_component_id(
        clusters,
        connected_components(apply_per_tile(tiles, find_candidate_links, LINKS_SCHEMA)),
        "group",
    )
    group_centres = materialize(
        grouped.groupBy("group").agg(
            F.max_by("centre", F.struct("size", "id")).alias("centre")
        )
    )
    return materialize(
        join_lookup_tables(
            grouped.selectExpr("id AS cluster", "group"), group=group_centres
        )
    )


def _link_saturated_nodes(
    saturated_nodes: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return partial counts of the links among saturated nodes, to be summed per node, and the linked cluster pairs.

    Vectors within half the threshold angle of a group's centre are guaranteed to link with each other. They form the
    group's core, so only pairs with at least one non-core vector need to be compared.
    """

    def count_links(tile: pa.Table) -> pa.Table:
        vectors = to_unit_vectors(tile["embedding"])
        blocks = np.asarray(tile["block"])
        in_core = np.asarray(tile["in_core"])
        _, first_block, second_block = tile["tile"][0].as_py()
        pair_mask = (
            ~np.eye(len(tile), dtype=bool)
            if first_block == second_block
            else blocks[:, None] != blocks
        )
        adjacency = (
            (vectors @ vectors.T >= threshold) & pair_mask & ~np.outer(in_core, in_core)
        )
        clusters, labels = np.unique(tile["cluster"], return_inverse=True)
        roots = union_find(
            len(clusters),
            *(
                labels[idx]
                for idx in np.nonzero(adjacency & (labels[:, None] < labels))
            ),
        )
        counts = {
            "n_links": adjacency @ np.asarray(tile["n_copies"]),
            "n_found": adjacency.sum(axis=1),
        }
        return pa.table(
            {
                "id": tile["id"],
                **counts,
                "high": clusters[labels],
                "low": clusters[roots[labels]],
            }
        )

    in_core = _cosine_to_centre() >= math.cos(math.acos(threshold) / 2) + CORE_MARGIN
    grouped_nodes = join_lookup_tables(
        saturated_nodes, cluster=_group_candidate_clusters(saturated_nodes, threshold)
    )
    members = materialize(
        grouped_nodes.select(
            "group", "cluster", "id", "n_copies", in_core.alias("in_core")
        )
    )

    core_nodes = members.where("in_core")
    core_aggs = (
        F.sum("n_copies").alias("core_size"),
        F.count("*").alias("n_nodes"),
        F.min("cluster").alias("low"),
    )
    core_counts = join_lookup_tables(
        core_nodes, group=materialize(core_nodes.groupBy("group").agg(*core_aggs))
    ).selectExpr(
        "id",
        "core_size - n_copies AS n_links",
        "n_nodes - 1 AS n_found",
        "cluster AS high",
        "low",
    )
    tile_assignments = assign_tiles(
        members.withColumn("load", F.lit(1 / VECTORS_PER_BLOCK))
    )
    tiles = join_lookup_tables(
        tile_assignments,
        id=saturated_nodes.select("id", "cluster", "n_copies", "embedding"),
    )
    tile_counts = apply_per_tile(
        tiles, count_links, f"id bigint, n_links bigint, n_found bigint, {LINKS_SCHEMA}"
    )
    link_counts = materialize(
        core_counts.union(tile_counts)
        .groupBy("id", "high", "low")
        .agg(*_link_count_aggregates())
    )
    return (
        link_counts.select("id", "n_links", "n_found"),
        link_counts.where("high > low").select("high", "low").distinct(),
    )


def _link_count_aggregates() -> list[Column]:
    """Return sum aggregates for ``n_links`` (all linked vectors) and ``n_found`` (distinct linked vectors)."""
    return [F.sum(name).alias(name) for name in ("n_links", "n_found")]


def _cluster_vectors(
    distinct_vectors: DataFrame, edges: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Return the ``id``, ``fingerprint``, ``component_id``, ``n_links`` and ``n_found`` of each distinct vector."""
    is_link = F.col("cosine") >= settings.threshold
    endpoint_cols = ("id", "neighbour")
    link_cols = F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias(
        "low"
    )
    components = connected_components(
        edges.where(is_link | F.col("connects")).select(*link_cols)
    )
    saturated_ids = edges.where(is_link & F.col("is_last")).select(
        "id", F.lit(True).alias("saturated")
    )
    flagged_nodes = distinct_vectors.join(
        with_broadcast_hint(saturated_ids), "id", "left"
    ).fillna({"saturated": False})
    nodes = materialize(with_component_id(flagged_nodes, components, "cluster"))
    partial_counts = [
        nodes.selectExpr("id", "n_copies - 1 AS n_links", "0L AS n_found"),
        _get_neighbour_links(nodes, edges.where(is_link).select(*link_cols).distinct()),
    ]
    if saturated_ids.count():
        dense_counts, cluster_links = _link_saturated_nodes(
            nodes.where("saturated"), settings.threshold
        )
        partial_counts.append(dense_counts)
        merged = join_lookup_tables(
            nodes,
            "left",
            cluster=connected_components(cluster_links).withColumnRenamed(
                "high", "cluster"
            ),
        )
        nodes = merged.withColumn("cluster", F.coalesce("low", "cluster"))
    link_counts = union_all(partial_counts).groupBy("id").agg(*_link_count_aggregates())
    return nodes.select(
        "id", _fingerprint(), F.col("cluster").alias("component_id")
    ).join(link_counts, "id")


def embedding_duplicates(
    vectors: DataFrame, settings: NNDescentSettings = NNDescentSettings()
) -> DataFrame:
    """Cluster near-duplicate embeddings and return each vector's ``n_links``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the lowest id in the vector's connected component, and ``kept`` marks the vector with that id.
    Pairs below the similarity threshold are never linked, and ``audited_recall`` estimates the fraction of qualifying
    pairs that were found. It is null if an exhaustive comparison showed that no two distinct vectors link.

    A vector gets no links if it is null or zero, has a null or non-finite element, or does not have the most common
    dimension. Rows with a null id are dropped, and rows that share an id are deduplicated to the greatest embedding.
    """
    vectors = deduplicate_vectors(vectors)
    valid_vectors, _, n_valid = filter_valid_vectors(vectors)
    if n_valid:
        copy_counts = valid_vectors.groupBy("embedding").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("n_copies")
        )
        distinct_vectors = materialize(copy_counts)
        audit = audit_links(distinct_vectors, settings)
        clustered = materialize(
            _cluster_vectors(
                distinct_vectors,
                build_neighbour_graph(distinct_vectors, settings, audit).edges,
                settings,
            )
        )
        recall = audited_recall(clustered, audit)
        cluster_lookup = clustered.drop("id", "n_found")
        assignments = join_lookup_tables(
            valid_vectors.select("vec_id", _fingerprint()), fingerprint=cluster_lookup
        )
    else:
        assignments = valid_vectors.selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
        recall = None
    return (
        vectors.select("vec_id")
        .join(assignments, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0L) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
        .withColumn("audited_recall", F.lit(recall).cast("double"))
    )
