import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tasteflow.llm import queries
from tasteflow.llm.seekable import CorruptTokenFileError, SeekableReader
from tasteflow.llm.token_files import (
    fetch_documents,
    read_token_files,
    write_token_files,
)
from tasteflow.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, unpack_token_ids, generate_text, table

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(100_000, seed=0),
    *(generate_text(30, seed) for seed in range(40)),
]
ROWS = [(7 * i - 50, text) for i, text in enumerate(TEXTS)] + [(2**40, "twice")] * 2


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text, end_id=2: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.fixture
def folder(spark, tokenizer_path, output):
    docs = table(spark, [*ROWS, (None, "no id")]).withColumns(
        {"shard": F.lit("x"), "frame": F.lit(0)}
    )
    assert (
        write_token_files(docs, output, tokenizer_path, end_id=2, n_shards=4).count()
        == 4
    )
    return output


def test_documents_round_trip_in_order_and_decode_with_standard_zstd(
    spark, folder, encode
):
    expected = [encode(text) for _, text in ROWS]
    rows = read_token_files(spark, folder).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in ROWS]
    assert [unpack_token_ids(row.ids) for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected))
    )

    compressed = b"".join(
        path.read_bytes() for path in sorted(Path(folder).glob("tokens-*"))
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for ids in expected for token in ids
    ]


def test_only_requested_frames_are_decompressed(spark, folder, encode):
    first_shard = Path(folder, "tokens-000000.zst")
    # Deliberately corrupt the frame of the first document, which contains only the end token.
    frame = zstandard.compress(b"\x02\x00")
    first_shard.write_bytes(
        first_shard.read_bytes().replace(frame, frame[:-2] + b"\x03\x00", 1)
    )
    doc_ids = table(
        spark, [(6,), (6,), (300,), (2**40,), (5,), (-99,), (None,)], "doc_id bigint"
    )
    fetched = sorted(
        (row.doc_id, unpack_token_ids(row.ids))
        for row in fetch_documents(doc_ids, folder).collect()
    )
    assert fetched == [
        (doc_id, encode(text)) for doc_id, text in ROWS if doc_id in (6, 300, 2**40)
    ]
    with pytest.raises(
        PythonException, match="Document -50 does not match its checksum"
    ):
        read_token_files(spark, folder).collect()
    for corrupted in (first_shard.read_bytes()[:-1], first_shard.read_bytes()[5:], b""):
        with pytest.raises(CorruptTokenFileError):
            SeekableReader(pa.BufferReader(corrupted))


def test_duplicate_rows_are_spread_across_shards_and_all_fetched(
    spark, tokenizer_path, encode, output
):
    docs = spark.range(3_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 1500, id) AS doc_id", "'one two' AS text"
    )
    manifest = write_token_files(docs, output, tokenizer_path, end_id=2, n_shards=15)
    assert manifest.agg(F.max("n_documents")).first()[0] < 500
    rows = read_token_files(spark, output).orderBy("start").collect()
    assert [row.doc_id for row in rows] == sorted(row.doc_id for row in docs.collect())
    assert [row.start for row in rows] == [
        i * len(encode("one two")) for i in range(3_000)
    ]
    fetched = (
        fetch_documents(spark.range(1_497, 1_502).toDF("doc_id"), output)
        .orderBy("start")
        .collect()
    )
    assert fetched == [row for row in rows if 1_497 <= row.doc_id < 1_502]


def test_supports_token_ids_beyond_16_bits_and_rejects_overwrite(
    spark, tokenizer_path, encode, tmp_path
):
    docs = table(spark, [(1, "one two")])
    output_uri = f"file://{tmp_path}/with space"
    write_token_files(docs, output_uri, tokenizer_path, end_id=70_000)
    with pytest.raises(FileExistsError, match="already holds token files"):
        write_token_files(docs, output_uri, tokenizer_path, end_id=2)
    assert unpack_token_ids(read_token_files(spark, output_uri).first().ids) == encode(
        "one two", 70_000
    )


def test_handles_empty_input(spark, tokenizer_path, output):
    assert write_token_files(
        table(spark, []), output, tokenizer_path, end_id=2
    ).isEmpty()
    assert (
        read_token_files(spark, output).isEmpty()
        and fetch_documents(table(spark, [(1, "")]), output).isEmpty()
    )


def test_token_file_contents_query_matches_reference_tokenizer(
    spark, sample_data, encode
):
    expected, start = [], 0
    for row in (
        queries.read_corpus_table(spark, sample_data).orderBy("doc_id").collect()
    ):
        ids = encode(row.text)
        expected.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(queries.token_file_contents(spark, sample_data).collect()) == expected
