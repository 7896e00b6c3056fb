"""The toxic text and the password in these tests are synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table
from tests.llm.test_packing import assert_contiguous
from tests.llm.test_toxicity import LABELS_SCHEMA, labelled_text
from tests.test_lost_executors import lose_cached_blocks_and_shuffle_output

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, kept string"
NEAR_COPY, LEAKY, LONG = 500, 501, 502


def write_corpus_tables(spark, output_dir, docs, labels):
    table(spark, docs, SCHEMA).write.parquet(str(output_dir / "documents.parquet"))
    table(spark, labels, LABELS_SCHEMA).write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    texts = {doc_id: labelled_text(doc_id)[0] for doc_id in range(300)} | dict(
        enumerate(EDGE_CASE_TEXTS, 400)
    )
    texts[NEAR_COPY], texts[LONG] = texts[1] + " more", generate_text(
        20_000, seed=-1, vocabulary=300
    )
    texts[LEAKY] = (
        generate_text(50, seed=LEAKY, vocabulary=300) + " password=notARealOne123 end"
    )
    docs = [
        (key, text, None, ["a", "b", None][key % 3], text and len(text), "s", "k")
        for key, text in texts.items()
    ]
    docs = [
        (*doc[:4], doc[4] or None, *doc[5:])
        for doc in [*docs, docs[2], (None, *docs[3][1:])]
    ]
    labels = [(doc_id, labelled_text(doc_id)[1]) for doc_id in range(250)] + [
        (None, 1),
        (251, None),
    ]
    return write_corpus_tables(spark, tmp_path_factory.mktemp("corpus"), docs, labels)


@pytest.fixture(scope="module")
def finished(spark, data_dir, tmp_path_factory):
    stages_dir = str(tmp_path_factory.mktemp("stages"))
    return stages_dir, corpus_pipeline.run(spark, data_dir, stages_dir).collect()


def test_each_stage_processes_previous_stage_output(spark, data_dir, finished):
    stages_dir, pieces = finished
    stage_dfs = [
        spark.read.parquet(f"{stages_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    non_toxic, deduplicated, redacted, mixed = (df.collect() for df in stage_dfs)

    clean_ids = {doc_id for doc_id in range(300) if doc_id % 5} | {
        *range(400, 400 + len(EDGE_CASE_TEXTS)),
        LEAKY,
        LONG,
    }
    assert {row.doc_id for row in non_toxic} == clean_ids | {NEAR_COPY, None}
    assert sorted(row.doc_id for row in deduplicated) == sorted(clean_ids)
    (changed_row,) = set(redacted) - set(deduplicated)
    assert len(redacted) == len(deduplicated) and changed_row.doc_id == LEAKY
    assert changed_row.text.endswith(" [REDACTED] end") and changed_row.n_chars == len(
        changed_row.text
    )
    assert set(mixed) < set(redacted) and max(Counter(mixed).values()) == 3
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert_contiguous(pieces, 4_096)


def test_restart_skips_completed_stages(spark, data_dir, finished):
    stages_dir, pieces = finished
    files = set(Path(stages_dir).rglob("*.parquet"))
    assert sorted(corpus_pipeline.run(spark, data_dir, stages_dir).collect()) == sorted(
        pieces
    )
    assert set(Path(stages_dir).rglob("*.parquet")) == files


def test_executor_loss_does_not_change_result(spark, data_dir, finished, monkeypatch):
    def write_after_executor_loss(writer, *args, **kwargs):
        lose_cached_blocks_and_shuffle_output(spark)
        original_write(writer, *args, **kwargs)

    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(finished[1])


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus_tables(spark, tmp_path, [], [])
        ).collect()
        == []
    )
