import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tasteflow.llm import nearest, queries
from tasteflow.llm.nearest import Quantised, nearest_neighbours
from tests.llm.support import EMBEDDING_SCHEMA, table
from tests.support import assert_same_rows

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 12,
    [np.nan] + [1.0] * 11,
    [-np.inf] + [1.0] * 11,
    [None] + [1.0] * 11,
    [1.0] * 5,
]


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def reference_neighbours(vectors, query_ids, k):
    rows = []
    unit_vectors = {key: l2_normalize(vector) for key, vector in vectors.items()}
    for query_id in query_ids:
        scored = [
            (-(candidate * unit_vectors[query_id]).sum(), key)
            for key, candidate in unit_vectors.items()
            if key != query_id
        ]
        rows += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(sorted(scored)[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("width", [1, 3, 64, 2_000])
def test_cosine_bounds_are_valid_and_tight(width):
    rng = np.random.default_rng(width)
    vectors = l2_normalize(
        np.vstack(
            [rng.normal(size=(100, width)), np.sign(rng.normal(size=(20, width)))]
        )
    )
    quantised = Quantised.of(np.arange(120), vectors)
    lower, upper = quantised.cosine_bounds(quantised)
    assert quantised.codes.dtype == np.int8 and (upper - lower).max() < 0.05
    assert (lower <= vectors @ vectors.T).all() and (vectors @ vectors.T <= upper).all()


@pytest.mark.parametrize(
    "limits", [{}, {"BLOCK_BYTES": 8 * 12 * 25, "CANDIDATES_PER_PRODUCT": 7}], ids=str
)
def test_neighbours_match_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(nearest, name, value)
    rng = np.random.default_rng(0)
    duplicate, centroid = rng.normal(size=(2, 12))
    matrix = [
        *rng.normal(size=(100, 12)) * 50,
        *[duplicate] * 80,
        *centroid + rng.normal(size=(60, 12)) * 1e-3,
    ]
    vectors = dict(zip(rng.permutation(240).tolist(), matrix))
    rows = [(key, vector.tolist()) for key, vector in vectors.items()]
    rows += [
        *rows[:20],
        (None, rows[0][1]),
        *((1_000 + 4 * i, vector) for i, vector in enumerate(INVALID_VECTORS)),
    ]
    embeddings = table(spark, rows, EMBEDDING_SCHEMA).withColumns(
        {"tile": F.lit(0), "score": F.lit("x")}
    )

    actual = sorted(
        nearest_neighbours(
            embeddings.where("vec_id % 4 = 0"), embeddings, k=5
        ).collect()
    )
    expected = reference_neighbours(vectors, range(0, 240, 4), k=5)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


def test_few_candidates_and_extreme_magnitudes(spark):
    embeddings = table(
        spark,
        [(1, [1e300, 0.0]), (2, [-1e-300, 0.0]), (3, [3e200, 4e200])],
        EMBEDDING_SCHEMA,
    )
    actual = sorted(
        nearest_neighbours(embeddings.where("vec_id = 1"), embeddings).collect()
    )
    assert actual == [(1, 1, 3, pytest.approx(0.6)), (1, 2, 2, -1.0)]


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(0, None)]],
    ids=["no rows", "only itself", "nothing usable"],
)
def test_returns_no_rows_without_valid_candidates(spark, rows):
    embeddings = table(spark, rows, EMBEDDING_SCHEMA)
    assert nearest_neighbours(embeddings, embeddings).collect() == []


def test_query_matches_reference_sql(spark, sample_data):
    with duckdb.connect() as connection:
        connection.register(
            "embeddings",
            queries.read_corpus_table(spark, sample_data, "embeddings").toArrow(),
        )
        expected = connection.sql(queries.NEAREST_EMBEDDINGS_SQL).df()
    assert_same_rows(queries.nearest_embeddings(spark, sample_data), expected)
