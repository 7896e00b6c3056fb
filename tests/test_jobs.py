"""Tests for the on-disk output and rerun behaviour of the loading, publishing and delivery jobs."""

from datetime import date
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tasteflow.jobs import deliveries, loading
from tasteflow.jobs.publishing import export_lines, read_recommendation_lines
from tasteflow.jobs.recommender import store_split_rows
from tasteflow.operators.reports import create_literal_table
from tasteflow.operators.splits import build_splits
from tasteflow.plans import files
from tasteflow.plans.inputs import read_movies, read_personal_ratings, read_ratings
from tasteflow.sources.tables import read_table
from tasteflow.sources.upserts import UpsertTable
from tests.support import assert_same_rows, to_pandas, run_sql


@pytest.fixture
def history(spark, awkward_data):
    return read_ratings(spark, awkward_data)


@pytest.fixture
def lines(spark, awkward_data):
    return read_table(spark, awkward_data, "rating_lines")


def test_every_line_is_loaded_or_quarantined_exactly_once(spark, lines, output):
    loading.load_ratings(lines, output)
    n_loaded = loading.load_ratings(lines, output).count()
    assert (
        0
        < n_loaded
        == lines.count() - loading.read_quarantined_lines(spark, output).count()
    )


def test_rerun_overwrites_quarantine_and_preserves_other_files(
    awkward_data, lines, output
):
    loading.quarantine_ratings(lines, output)
    Path(output, "notes.txt").write_text("keep me")
    assert_same_rows(
        loading.quarantine_ratings(lines, output),
        run_sql(awkward_data, files.MALFORMED_LINES_SQL),
    )
    assert Path(output, "notes.txt").exists()


def test_splits_are_partitioned_by_name_and_overwritten_on_rerun(
    spark, awkward_data, history, output
):
    splits = build_splits(history, read_personal_ratings(spark, awkward_data))
    store_split_rows(splits, output)
    store_split_rows(splits.where("split_name <> 'test'"), output, n_partitions=2)
    train = spark.read.parquet(f"{output}/splits/split_name=train")
    assert (
        train.count() == splits.where("split_name = 'train'").count()
        and len(train.inputFiles()) == 2
    )
    assert not Path(output, "splits", "split_name=test").exists()


def test_exported_lines_are_grouped_by_user_and_round_trip_exactly(spark, output):
    rows = [
        (user, rank, "A: b\tc", (1 / 3) ** (9 * rank))
        for rank in range(12, 0, -1)
        for user in range(30)
    ]
    recs = create_literal_table(
        spark, rows, "user_id bigint, place int, title string, score double"
    ).repartition(4)
    export_lines(recs.withColumn("user_id", -F.col("user_id")), output)
    export_lines(recs, output)

    text = "".join(
        path.read_text() for path in Path(output, "recommendation_lines").glob("part-*")
    )
    fields = [line.split("\t") for line in text.splitlines()]
    assert [
        [int(f[1]) for f in group] for _, group in groupby(fields, key=lambda f: f[0])
    ] == [list(range(1, 13))] * 30
    assert_same_rows(read_recommendation_lines(spark, output), recs, tolerance=0)


def test_merge_resumes_from_first_incomplete_delivery(
    spark, awkward_data, history, lines, output, monkeypatch
):
    def fail_on_april_delivery(table, df, label):
        if label.startswith("2024-04-01"):
            raise OSError("disk full")
        original_upsert(table, df, label)

    original_upsert = UpsertTable.upsert
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(UpsertTable, "upsert", fail_on_april_delivery)
        deliveries.merge_ratings(history, lines, output)
    committed_files = set(Path(output, "current_ratings").rglob("part-*"))

    assert_same_rows(
        deliveries.merge_ratings(history, lines, output),
        run_sql(awkward_data, files.MERGED_RATINGS_SQL),
    )
    assert committed_files < set(Path(output, "current_ratings").rglob("part-*"))
    quarantine = spark.read.parquet(f"{output}/deliveries/status=quarantined")
    malformed = run_sql(awkward_data, files.MALFORMED_LINES_SQL).drop(columns="line_id")
    assert_same_rows(quarantine.select(*malformed.columns), malformed)


DELIVERY_JOBS = [
    pytest.param(
        deliveries.merge_ratings, files.MERGED_RATINGS_SQL, id="current ratings"
    ),
    pytest.param(
        deliveries.count_deliveries,
        files.MOST_RATED_PER_DELIVERY_SQL,
        id="running counts",
    ),
]


@pytest.mark.parametrize(("job", "sql"), DELIVERY_JOBS)
def test_new_file_for_processed_date_is_ingested_exactly_once(
    awkward_data, history, lines, output, job, sql
):
    job(history, lines.where("file_name <> 'clean.dat'"), output)
    job(history, lines, output)
    assert_same_rows(job(history, lines, output), run_sql(awkward_data, sql))
    with pytest.raises(deliveries.ChangedFileError, match="clean.dat"):
        job(history, lines.where("line_id > 0"), output)


def test_incremental_top_k_matches_full_recount_for_small_k(
    spark, awkward_data, history, lines, output
):
    expected = run_sql(awkward_data, files.MOST_RATED_PER_DELIVERY_SQL).query(
        "place <= 6"
    )
    assert_same_rows(deliveries.count_deliveries(history, lines, output, k=6), expected)


@pytest.mark.parametrize(("job", "sql"), DELIVERY_JOBS)
def test_handles_late_and_duplicate_deliveries(
    awkward_data, history, lines, output, monkeypatch, job, sql
):
    monkeypatch.setattr("tasteflow.sources.upserts.PARTS_PER_COMPACTION", 2)
    for months in ([5], [4, 5], [2, 3, 4], [2]):
        batch = lines.where(
            F.col("delivered_on").isin([date(2024, month, 1) for month in months])
        )
        result = job(history, batch, output)
    assert_same_rows(result, run_sql(awkward_data, sql))


def test_catalogue_merge_is_idempotent(spark, awkward_data, output):
    inputs = read_movies(spark, awkward_data), read_table(
        spark, awkward_data, "movie_lines"
    )
    first, second = (
        to_pandas(deliveries.merge_catalogue_lines(*inputs, output, order="line_id"))
        for _ in range(2)
    )
    assert_same_rows(
        second,
        first.replace({"outcome": {"inserted": "unchanged", "updated": "unchanged"}}),
    )
