from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tasteflow.llm.embedding_duplicates import embedding_duplicates
from tasteflow.llm.neighbour_graph import NNDescentSettings, build_neighbour_graph
from tasteflow.sources.storage import materialize
from tests.llm.support import (
    EMBEDDING_SCHEMA,
    collect_by_id,
    reference_connected_components,
    table,
)
from tests.llm.test_nearest import INVALID_VECTORS, l2_normalize

EMBEDDING_DIM = 12


def make_cluster(rng, size, spread):
    return l2_normalize(
        l2_normalize(rng.normal(size=EMBEDDING_DIM))
        + spread * rng.normal(size=(size, EMBEDDING_DIM))
    )


def exact_adjacency_matrix(matrix):
    return (l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.95) & ~np.eye(
        len(matrix), dtype=bool
    )


def reference_duplicate_groups(matrix):
    adjacency = exact_adjacency_matrix(matrix)
    group_ids = reference_connected_components(
        range(len(matrix)), zip(*np.nonzero(adjacency))
    )
    return {
        key: (key, adjacency[key].sum(), group_ids[key], group_ids[key] == key)
        for key in range(len(matrix))
    }


def collect_duplicate_groups(result):
    return {key: row[:4] for key, row in collect_by_id(result).items()}


def test_groups_match_brute_force_for_pairs_chains_duplicates_and_invalid_rows(spark):
    rng = np.random.default_rng(0)
    angles = np.cumsum([0.31, 0.31, 0.3175, 0.3177, 0.31, 0.2, 0.05])
    chain = np.pad(
        np.column_stack([np.cos(angles), np.sin(angles)]),
        [(0, 0), (0, EMBEDDING_DIM - 2)],
    )
    parts = [rng.normal(size=(300, EMBEDDING_DIM)), chain, 7 * chain[:2]]
    parts += [make_cluster(rng, size, 0.03) for size in (2, 3, 20, 90)]
    matrix = rng.permutation(np.vstack([*parts, np.repeat(parts[-2][:1], 150, axis=0)]))
    rows = list(enumerate(matrix.tolist()))
    invalid = dict(enumerate(INVALID_VECTORS * 2, 5_000))
    vectors = table(
        spark,
        [*rows, *rows[:9], *invalid.items(), (None, rows[0][1])],
        EMBEDDING_SCHEMA,
    )
    result = embedding_duplicates(
        vectors.withColumns({"id": F.lit(1), "n_links": F.lit("x")})
    )
    assert collect_duplicate_groups(result) == reference_duplicate_groups(matrix) | {
        key: (key, 0, key, True) for key in invalid
    }
    assert result.first().audited_recall == 1


def test_link_counts_are_exact_beyond_max_neighbour_list_size(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr("tasteflow.llm.embedding_duplicates.VECTORS_PER_BLOCK", 25)
    rng = np.random.default_rng(1)
    tight = make_cluster(rng, 120, 0.01)
    loose = make_cluster(rng, 120, 0.045)
    matrix = rng.permutation(
        np.vstack(
            [rng.normal(size=(60, EMBEDDING_DIM)), tight, loose, loose[:5], tight[:5]]
        )
    )
    result = embedding_duplicates(
        table(spark, enumerate(matrix.tolist()), EMBEDDING_SCHEMA),
        NNDescentSettings(list_sizes=(4, 8)),
    )
    assert collect_duplicate_groups(result) == reference_duplicate_groups(matrix)


def test_bridge_edges_merge_dense_clusters(spark, monkeypatch):
    monkeypatch.setattr("tasteflow.llm.embedding_duplicates.VECTORS_PER_BLOCK", 100)
    rng = np.random.default_rng(3)
    angles = np.repeat([0, 0.34, 0.68, 2], 150)
    # A single edge connects the first cluster to the second, and another connects the second to the third.
    angles[[70, 220, 230, 370]] = 0.015, 0.325, 0.355, 0.665
    matrix = np.column_stack(
        [
            np.cos(angles),
            np.sin(angles),
            0.002 * rng.normal(size=(600, EMBEDDING_DIM - 2)),
        ]
    )
    assert exact_adjacency_matrix(matrix)[150:300].sum() == 150 * 149 + 2
    settings = NNDescentSettings(list_sizes=(4, 8), leaf_size=24)
    result = embedding_duplicates(
        table(spark, enumerate(matrix.tolist()), EMBEDDING_SCHEMA), settings
    )
    assert tuple(result.agg(F.count_if("kept"), F.sum("n_links")).first()) == (
        2,
        exact_adjacency_matrix(matrix).sum(),
    )
    assert collect_duplicate_groups(result) == reference_duplicate_groups(matrix)
    assert result.first().audited_recall == 1


def test_nn_descent_recovers_missed_edges_and_audit_reports_recall(spark):
    rng = np.random.default_rng(2)
    matrix = np.vstack(
        [make_cluster(rng, size, 0.055) for size in [2] * 100 + [25] * 8]
    )
    nodes = materialize(
        table(spark, enumerate(matrix.tolist()), "id bigint, embedding array<double>")
    )
    adjacency = exact_adjacency_matrix(matrix)
    low_recall_settings = NNDescentSettings(
        n_trees=2, leaf_size=6, max_iterations=0, max_attempts=1
    )

    def measure_recall_and_max_degree(settings):
        edges, audited_recall = build_neighbour_graph(nodes, settings)
        ids, neighbours = np.array(
            edges.where("cosine >= 0.95").select("id", "neighbour").collect()
        ).T
        n_found = np.bincount(ids, minlength=len(matrix))
        n_expected = adjacency.sum(axis=1)
        assert adjacency[ids, neighbours].all()
        assert audited_recall == pytest.approx(
            np.mean(n_found[n_expected > 0] / n_expected[n_expected > 0]), abs=1e-5
        )
        return audited_recall, n_found.max()

    assert measure_recall_and_max_degree(low_recall_settings)[0] < 0.7
    recall, max_degree = measure_recall_and_max_degree(
        replace(low_recall_settings, max_iterations=10, max_attempts=3)
    )
    assert recall >= 0.99 and max_degree > 16


@pytest.mark.parametrize(
    "n_dense", [0, 300], ids=["rare pairs", "rare pairs beside a dense cluster"]
)
def test_audit_sample_grows_to_detect_missed_rare_edges(spark, n_dense):
    rng = np.random.default_rng(4)
    base_vectors = l2_normalize(rng.normal(size=(1_000, 64)))
    near_duplicates = base_vectors[:8] + 0.033 * rng.normal(size=(8, 64))
    matrix = np.vstack(
        [
            near_duplicates,
            base_vectors,
            base_vectors[-1] + 0.002 * rng.normal(size=(n_dense, 64)),
        ]
    )
    assert exact_adjacency_matrix(matrix)[:16].sum() == 16
    nodes = materialize(
        table(spark, enumerate(matrix.tolist()), "id bigint, embedding array<double>")
    )
    low_recall_settings = NNDescentSettings(
        list_sizes=(2,),
        n_trees=1,
        leaf_size=6,
        max_iterations=0,
        audit_size=20,
        max_attempts=1,
    )
    edges, recall = build_neighbour_graph(nodes, low_recall_settings)
    assert recall == edges.where("cosine >= 0.95 AND id < 16").count() / 16 < 0.9


def test_tree_count_scales_with_table_size(spark):
    assert [
        NNDescentSettings().n_plantings(n_nodes)
        for n_nodes in (1, 50_000, 10**7, 10**8)
    ] == [1, 1, 3, 4]
    matrix = np.random.default_rng(5).normal(size=(1_000, EMBEDDING_DIM))
    nodes = materialize(
        table(spark, enumerate(matrix.tolist()), "id bigint, embedding array<double>")
    )
    edges, _ = build_neighbour_graph(
        nodes,
        NNDescentSettings(n_trees=1, leaf_size=4, max_iterations=0, max_attempts=1),
    )
    assert edges.groupBy("id").count().agg(F.max("count")).first()[0] > 4


def test_audited_recall_is_null_without_duplicates(spark):
    result = embedding_duplicates(
        table(spark, enumerate(np.eye(EMBEDDING_DIM).tolist()), EMBEDDING_SCHEMA)
    )
    assert {(row.kept, row.audited_recall) for row in result.collect()} == {
        (True, None)
    }


@pytest.mark.parametrize(
    "rows",
    [[], [(4, [1.0])], [(4, None)]],
    ids=["no rows", "one row", "nothing usable"],
)
def test_empty_or_single_row_input_has_no_duplicates(spark, rows):
    assert collect_duplicate_groups(
        embedding_duplicates(table(spark, rows, EMBEDDING_SCHEMA))
    ) == {key: (key, 0, key, True) for key, _ in rows}
