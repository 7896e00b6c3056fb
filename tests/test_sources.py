import gzip
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tasteflow.operators.reports import create_literal_table
from tasteflow.sources import storage, upserts
from tasteflow.sources.tables import read_replies
from tasteflow.sources.text import read_lines, read_numbered_lines
from tasteflow.sources.upserts import UpsertTable, newest_by, summed_by
from tests.support import to_sorted_tuples

SCHEMA = "key string, value bigint"


def test_read_lines_splits_on_lf_cr_or_crlf_and_keeps_empty_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one\r\n\ntwo\rthree")
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"four\n"))
    lines = read_lines(spark, str(tmp_path)).orderBy("position")
    assert [row.line_text for row in lines.collect()] == [
        "one",
        "",
        "two",
        "three",
        "four",
    ]


def test_line_order_and_numbers_are_preserved_across_file_splits(
    spark, spark_settings, tmp_path
):
    (tmp_path / "long.txt").write_text(
        "".join(f"{number}\n" for number in range(1, 3_001))
    )
    (tmp_path / "short.txt").write_text("1\n2\n")
    with spark_settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    ):
        ordered = read_lines(spark, str(tmp_path)).orderBy("position").collect()
        numbered = read_numbered_lines(spark, str(tmp_path)).collect()
    assert len({row.position.file_block_start for row in ordered}) > 10
    assert [int(row.line_text) for row in ordered] == [*range(1, 3_001), 1, 2]
    assert len(numbered) == 3_002 and all(
        row.line_id == int(row.line_text) for row in numbered
    )


def test_read_replies_parses_csv_form(spark, tmp_path):
    csv_path = tmp_path / "replies.csv"
    csv_path.write_text(
        'user_id,movie_id,title,score_text\n0,1,"A, ""B"" \\",4\n0,2,C,\n0,3,D, 5\n'
    )
    replies = read_replies(spark, str(csv_path)).select(
        "user_id", "movie_id", "score_text"
    )
    assert to_sorted_tuples(replies) == [(0, 1, "4"), (0, 2, None), (0, 3, " 5")]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = storage.ensure_checkpoint_dir(spark).removeprefix("file:")
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir in path for path in files)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = storage.materialize(spark.range(3))
    with storage.scratch_scope(spark):
        scoped_files = [
            path
            for df in storage.materialize_all(unscoped_df, unscoped_df)
            for path in df.inputFiles()
        ]
    assert scoped_files and not any(
        Path(urlparse(path).path).exists() for path in scoped_files
    )
    assert unscoped_df.count() == 3


def test_versioned_scratch_table_keeps_only_latest_version(spark):
    files = []

    def double_ids(df):
        doubled_df = storage.materialize(df.selectExpr("2 * id AS id"))
        files.append(df.inputFiles() + doubled_df.inputFiles())
        return doubled_df

    df = initial_df = storage.materialize(spark.range(3))
    scratch_table = storage.VersionedScratchTable(spark)
    for _ in range(3):
        df = scratch_table.advance(double_ids, df)
    remaining_files = {
        path for paths in files for path in paths if Path(urlparse(path).path).exists()
    }
    assert remaining_files == set(initial_df.inputFiles())
    assert sorted(row.id for row in df.collect()) == [0, 8, 16]


def test_write_table_refuses_to_overwrite_external_data(spark, tmp_path):
    (tmp_path / "ratings").mkdir()
    (tmp_path / "ratings" / "2024.dat").write_text("1::2::3::4\n")
    with pytest.raises(FileExistsError, match="not the output of an earlier run"):
        storage.write_table(spark.range(1), str(tmp_path / "ratings"))
    assert (tmp_path / "ratings" / "2024.dat").exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_write_if_absent_rewrites_only_uncommitted_tables(spark, output):
    storage.write_if_absent(spark, output, lambda: spark.range(1))
    assert storage.write_if_absent(spark, output, lambda: spark.range(2)).count() == 1
    Path(output, storage.SUCCESS_MARKER).unlink()
    assert storage.write_if_absent(spark, output, lambda: spark.range(3)).count() == 3


def test_upsert_is_idempotent_per_label_across_restarts(spark, output):
    for label, value in (("monday", 1), ("tuesday", 10), ("monday", 100)):
        table = UpsertTable(spark, output, SCHEMA, summed_by("key"))
        table.upsert(
            create_literal_table(spark, [("total", value), (label, value)], SCHEMA),
            label,
        )
    assert to_sorted_tuples(table.read()) == [
        ("monday", 1),
        ("total", 11),
        ("tuesday", 10),
    ]
    assert to_sorted_tuples(
        table.read(keys=create_literal_table(spark, [("total",)], "key string"))
    ) == [("total", 11)]
    assert to_sorted_tuples(table.batch("tuesday")) == [("total", 10), ("tuesday", 10)]


def test_upsert_table_ignores_uncommitted_batch(spark, output):
    UpsertTable(spark, output, SCHEMA, summed_by("key")).upsert(
        create_literal_table(spark, [("a", 1)], SCHEMA), "first"
    )
    next(Path(output).rglob(storage.SUCCESS_MARKER)).unlink()
    table = UpsertTable(spark, output, SCHEMA, summed_by("key"))
    assert not table.holds("first") and table.read().isEmpty()
    table.upsert(create_literal_table(spark, [("a", 2)], SCHEMA), "first")
    assert to_sorted_tuples(table.read()) == [("a", 2)]


@pytest.mark.parametrize(("merge", "expected"), [(summed_by, 55), (newest_by, None)])
def test_compaction_reduces_parts_read_and_preserves_data(
    spark, output, monkeypatch, merge, expected
):
    monkeypatch.setattr(upserts, "PARTS_PER_COMPACTION", 3)
    for batch_id, value in enumerate([*range(1, 11), None]):
        table = UpsertTable(spark, output, SCHEMA, merge("key"))
        table.upsert(
            create_literal_table(spark, [("a", value)], SCHEMA), f"batch-{batch_id}"
        )
    assert to_sorted_tuples(table.read()) == [("a", expected)]
    assert to_sorted_tuples(table.batch("batch-8")) == [("a", 9)]
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 3
