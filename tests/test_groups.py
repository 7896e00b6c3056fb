"""Tests for aggregating by user and movie with a bounded number of rows per task."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tasteflow.jobs.deliveries import _repartition_by_day, merge_ratings
from tasteflow.operators import groups
from tasteflow.operators.ratings import PAIR_KEYS, current_ratings
from tasteflow.plans import files, quality
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    to_pandas,
    run_sql,
    to_sorted_tuples,
    write_rows,
)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(groups, "MIN_ROWS_PER_TASK", 10)
    monkeypatch.setattr(groups, "MAX_ROWS_PER_TASK", 200)


@pytest.fixture
def skewed(spark):
    """Return a single partition with 2,000 ratings for one user-movie pair and one each for 4,000 other pairs."""
    df = spark.range(6_000, numPartitions=1).withColumn(
        "user_id", F.expr("greatest(id - 1999, 0)")
    )
    return df.selectExpr(
        "user_id",
        "user_id % 3 AS movie_id",
        "double(id % 5) AS rating",
        "id div 2 AS ts",
    )


def test_task_count_scales_and_hot_key_is_aggregated_separately(skewed, small_tasks):
    pair_groups = groups.Groups.of(skewed, PAIR_KEYS)
    assert (pair_groups.n_tasks, len(pair_groups.hot)) == (30, 1)
    counts = to_pandas(pair_groups.aggregate(skewed, F.count("*").alias("count")))
    assert_same_rows(counts, skewed.groupBy(PAIR_KEYS).count())


def test_fanout_rmse_repartitions_before_hash_aggregation(spark, awkward_data):
    report = quality.stored_model_rmse_fanout(spark, awkward_data)
    assert (
        "HashAggregate" not in get_executed_plan(report).split("REPARTITION_BY_NUM")[-1]
    )
    assert_same_rows(report, run_sql(awkward_data, quality.FANOUT_RMSE_SQL))


def test_latest_ratings_respect_max_rows_per_task(skewed, small_tasks):
    latest = to_pandas(
        current_ratings(skewed).withColumn("task", F.spark_partition_id())
    )
    assert len(latest) == 4_001 and latest.task.value_counts().max() <= 200
    assert latest[latest.user_id == 0][["rating", "ts"]].values.tolist() == [[4.0, 999]]


def test_delivered_file_is_not_sorted_in_a_single_task(
    spark, skewed, small_tasks, output
):
    expr = "concat(id, '::7::4.0::9') AS line_text"
    lines = spark.range(2_000, numPartitions=1).selectExpr(
        "'a.dat' file_name", "DATE '2024-01-31' delivered_on", expr
    )
    assert merge_ratings(skewed.limit(1), lines, output).count() == 2_001
    written = to_pandas(
        spark.read.parquet(f"{output}/deliveries").select("_metadata.file_path")
    )
    assert written.file_path.value_counts().max() < 400


def make_delivery_lines(spark, day, n_lines, user="id"):
    expr = f"concat({user}, '::7::4.0::', id) AS line_text"
    return spark.range(n_lines).selectExpr(
        "'a.dat' file_name", f"make_date(2024, 1, {day}) delivered_on", expr
    )


def test_repartition_by_day_balances_by_line_count_without_sampling(spark, small_tasks):
    lines = make_delivery_lines(spark, 1, 1_700).union(
        make_delivery_lines(spark, 2, 300)
    )
    repartitioned = _repartition_by_day(
        lines, {date(2024, 1, 1): 1_700, date(2024, 1, 2): 300}
    )
    assert "rangepartitioning" not in get_executed_plan(repartitioned)
    assert_same_rows(repartitioned, lines)
    tasks = to_pandas(
        repartitioned.select("delivered_on", F.spark_partition_id().alias("task"))
    )
    assert tasks.task.value_counts().max() < 250 and len(tasks.drop_duplicates()) == 11


def test_merge_skips_profiling_merged_parts_and_ingested_history(
    spark, skewed, small_tasks, output, monkeypatch
):
    def groups_of_spy(df, keys):
        result = original_groups_of(df, keys)
        profiles.append((df.count(), len(result.hot)))
        return result

    profiles = []
    original_groups_of = groups.Groups.of
    monkeypatch.setattr(groups.Groups, "of", groups_of_spy)
    monkeypatch.setattr("tasteflow.sources.upserts.PARTS_PER_COMPACTION", 3)
    merge_ratings(skewed, make_delivery_lines(spark, 1, 500, user="5"), output)
    assert profiles == [(6_000, 1), (500, 1)]

    merged = merge_ratings(
        skewed,
        make_delivery_lines(spark, 2, 30).union(make_delivery_lines(spark, 3, 40)),
        output,
    )
    assert profiles[2:] == [(530, 1), (40, 0)]
    merged = to_pandas(merged.withColumn("task", F.spark_partition_id()))
    assert merged.outcome.value_counts().to_dict() == {
        "unchanged": 4_001,
        "inserted": 40,
    }
    assert merged.task.value_counts().max() <= 200


@pytest.mark.parametrize("n_copies", [0, 2], ids=["empty history", "repeated history"])
def test_merge_handles_nulls_and_duplicate_rows(spark, tmp_path, n_copies):
    # Synthetic rows. The line with a null file name is valid; lines with null or empty text are malformed.
    history = [
        (1, 1, 3.0, 5),
        (1, 2, 3.0, 5),
        (None, 1, 3.0, 5),
        (1, None, 3.0, 5),
        (1, 3, None, 5),
        (1, 4, 3.0, None),
    ]
    lines = [
        ("a", "1::1::4::5"),
        ("a", "1::1::4::5"),
        (None, "2::1::1::0"),
        ("a", None),
        ("b", ""),
    ]
    write_rows(tmp_path, "ratings", [(*row, None) for row in history * n_copies])
    write_rows(
        tmp_path,
        "rating_lines",
        [(0, name, date(2024, 1, 1), text) for name, text in lines],
    )
    expected = (
        [(1, 1, 4.0, 5, "updated"), (1, 2, 3.0, 5, "unchanged")]
        if n_copies
        else [(1, 1, 4.0, 5, "inserted")]
    )
    assert to_sorted_tuples(files.merge_rating_deliveries(spark, str(tmp_path))) == [
        *expected,
        (2, 1, 1.0, 0, "inserted"),
    ]
