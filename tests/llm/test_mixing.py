import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tasteflow.llm import mixing, queries
from tasteflow.llm.mixing import plan_mix
from tests.llm.support import collect_by_id, table
from tests.support import get_executed_plan, to_pandas

SCHEMA = "doc_id bigint, text string, source string"


def make_corpus(docs_per_source):
    rng = random.Random(0)
    sources = [source for source, n in docs_per_source.items() for _ in range(n)]
    return [
        (doc_id, "w " * rng.randint(1, 40), source)
        for doc_id, source in enumerate(sources)
    ]


def assert_targets_are_met(allocation):
    rows = to_pandas(allocation)
    assert (rows.taken == rows.copies * rows["size"]).all() and rows.copies.between(
        0, 3
    ).all()
    for _, group in rows.groupby("source", dropna=False):
        assert (
            group.source_size == group["size"].sum()
        ).all() and group.copies.max() - group.copies.min() <= 1
        assert abs(group.taken.sum() - group.target.iloc[0]) <= group["size"].max() / 2


def test_targets_match_hand_computed_values(spark):
    # With sources sorted by code point, nulls last, the weights are 5, 2, 1, 5, 2, 1. "B" is capped first, then "a".
    sizes = {"a": 60, "B": 10, "z": 400, "é": 0, "🙂": 330, None: 200}
    docs = table(
        spark,
        [(0, "w\t" * size or None, source) for source, size in sizes.items()],
        SCHEMA,
    )
    rows = plan_mix(docs, (5, 2, 1)).allocation().collect()
    assert {row.source: row.size for row in rows} == sizes
    expected = {"B": 30, "a": 180, "z": 197.5, "é": 0, "🙂": 395, None: 197.5}
    assert {row.source: row.target for row in rows} == pytest.approx(expected)


def test_allocations_are_nested_across_budgets_and_match_sorted_prefix(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(mixing, "BITS_PER_LEVEL", 4)
    docs = table(
        spark, make_corpus({"web": 900, "books": 200, None: 300, "spam": 20}), SCHEMA
    )
    budgets = (0.2, 0.6, 1.0)
    mix = plan_mix(docs, {"web": 1, "books": 2, None: 1.5}, budgets)
    allocations = [
        to_pandas(mix.allocation(budget)).set_index("doc_id").sort_index()
        for budget in budgets
    ]
    assert (allocations[0].copies <= allocations[1].copies).all() and (
        allocations[1].copies <= allocations[2].copies
    ).all()
    for rows in allocations:
        assert_targets_are_met(rows)
        assert rows[rows.source == "spam"].copies.max() == 0
    sorted_allocation = (
        allocations[1]
        .join(to_pandas(mix.sizes).set_index("doc_id").draw)
        .sort_values("draw")
    )
    assert sorted_allocation.groupby(
        "source", dropna=False
    ).copies.is_monotonic_decreasing.all()
    with pytest.raises(ValueError, match="planned for the budgets"):
        mix.allocation(0.5)


def test_mixed_documents_match_allocation(spark):
    edge_cases = [
        (None, "no id", "a"),
        (900, None, "b"),
        (901, " \n", None),
        (902, "w " * 200_000, "c"),
    ]
    docs = table(
        spark,
        make_corpus({"a": 60, "b": 30, None: 20})
        + edge_cases
        + [(903, "again", "b")] * 3,
        SCHEMA,
    )
    docs = docs.withColumns(
        {
            name: F.lit(name)
            for name in ("rule", "source_key", "size", "draw", "origin", "salt")
        }
    )
    mix = plan_mix(docs, (5, 2, 1))
    mixed, expected = mix.apply(docs), Counter()
    for row in mix.allocation().collect():
        expected[row.doc_id] += row.copies
    assert mixed.columns == docs.columns and mixed.subtract(docs).isEmpty()
    assert Counter(row.doc_id for row in mixed.collect()) == expected


def test_salted_join_preserves_columns_with_conflicting_names(spark, no_broadcasts):
    docs = table(spark, make_corpus({"a": 60, "b": 30}), SCHEMA)
    docs = docs.withColumns(
        {name: F.lit(name) for name in ("origin", "salt", "n_salts")}
    )
    mixed = plan_mix(docs, (1, 1)).apply(docs)
    assert (
        mixed.columns == docs.columns
        and mixed.count() > 60
        and mixed.subtract(docs).isEmpty()
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, "a"), (2, "", None)]], ids=["no rows", "no words"]
)
def test_allocation_is_zero_for_empty_input(spark, rows):
    allocation = plan_mix(table(spark, rows, SCHEMA), (5, 2, 1)).allocation().collect()
    assert [(row.size, row.target, row.taken) for row in allocation] == [
        (0, 0, 0)
    ] * len(rows)


def test_query_is_deterministic_and_uses_no_python_udfs(
    spark, spark_settings, sample_data
):
    result = queries.source_mix(spark, sample_data)
    rows = to_pandas(result)
    assert_targets_are_met(rows)
    assert rows.groupby("source", dropna=False).target.first().sum() == pytest.approx(
        rows["size"].sum()
    )
    assert not any(
        keyword in get_executed_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    with spark_settings({"spark.sql.shuffle.partitions": "3"}):
        assert collect_by_id(queries.source_mix(spark, sample_data)) == collect_by_id(
            result
        )
