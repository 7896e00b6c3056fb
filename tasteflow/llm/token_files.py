"""Write a tokenized corpus to :mod:`seekable` files, and read it back in full or by document id.

The output directory contains ``tokens-<number>.zst`` shards, range-partitioned by ascending ``doc_id``, and a Parquet
``manifest`` table that has one row per shard and is committed last. Documents are tokenized and compressed map-side,
so only compressed frames are shuffled. Tasks access the directory through ``pyarrow.fs``.
"""

import os
import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasteflow.llm.batches import (
    MEGABYTE,
    Batches,
    to_binary_array,
    sizes_to_offsets,
    positions_within_runs,
    chunk_text_batches,
)
from tasteflow.llm.rows import long_id, sanitized_text
from tasteflow.llm.seekable import SeekableReader, SeekableWriter, checksum
from tasteflow.llm.tokenizing import CHUNK_BYTES, TokenEncoder
from tasteflow.session import broadcast_with_code, task_count
from tasteflow.sources.storage import join_path, is_committed, write_table

COMPRESSION_LEVEL = 3
# The default is one shard per task, within these limits. Writers and readers hold a shard's seek table in memory.
MIN_DOCUMENTS_PER_SHARD = 200
MAX_DOCUMENTS_PER_SHARD = 1_000_000
SAMPLED_IDS_PER_SHARD = 64

FRAMES_SCHEMA = (
    "shard int, doc_id bigint, frame binary, n_tokens bigint, checksum bigint"
)
SHARDS_SCHEMA = "shard int, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint"
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def _to_absolute_path(path: str) -> str:
    return path if ":/" in path else os.path.abspath(path)


def _resolve_shard_path(base_dir: str, shard: int) -> tuple[FileSystem, str]:
    """Return a shard's file system and path. Unlike Hadoop, pyarrow requires URI paths to be percent-encoded."""
    path = join_path(base_dir, f"tokens-{shard:06d}.zst")
    return FileSystem.from_uri(quote(path, safe=":/@") if ":/" in path else path)


def _estimate_shard_bounds(docs: DataFrame, n_shards: int | None) -> np.ndarray:
    """Estimate the ids at which new shards start by sampling a fixed number of rows per shard, without reading text.

    A skewed id with enough rows to fill several shards becomes the lower bound of each of them.
    """
    n_docs = docs.count()
    min_shards = n_docs // MAX_DOCUMENTS_PER_SHARD + 1
    max_shards = n_docs // MIN_DOCUMENTS_PER_SHARD + 1
    n_shards = n_shards or max(
        min_shards, min(max_shards, task_count(docs.sparkSession))
    )
    sample = docs.select("doc_id").sample(
        min(1.0, SAMPLED_IDS_PER_SHARD * n_shards / max(n_docs, 1)), seed=0
    )
    ids = np.sort(sample.toArrow()["doc_id"])
    return (
        ids[np.unique(np.arange(1, n_shards) * len(ids) // n_shards)]
        if len(ids)
        else ids
    )


def _assign_shards(
    bounds: np.ndarray, doc_ids: np.ndarray, salts: np.ndarray
) -> np.ndarray:
    """Assign each document to a shard, using its salt to choose among shards that start with its id."""
    left = np.searchsorted(bounds, doc_ids)
    right = np.searchsorted(bounds, doc_ids, "right")
    return (right - salts % np.maximum(right - left, 1)).astype(np.int32)


def _compress_documents(
    docs: DataFrame, encoder: TokenEncoder, id_bytes: int, bounds: np.ndarray
) -> DataFrame:
    state_bc = broadcast_with_code(docs.sparkSession, (encoder, bounds))

    def compress_partition(batches: Batches) -> Batches:
        task_encoder, task_bounds = state_bc.value
        compressor = zstandard.ZstdCompressor(COMPRESSION_LEVEL)
        for chunk in chunk_text_batches(batches, CHUNK_BYTES):
            token_ids, offsets = task_encoder.encode(chunk["text"])
            payloads = to_binary_array(
                token_ids.astype(f"<u{id_bytes}"), offsets
            ).to_pylist()
            checksums = np.fromiter(map(checksum, payloads), np.int64)
            salts = checksums + np.asarray(chunk["origin"])
            columns = {
                "shard": _assign_shards(
                    task_bounds, np.asarray(chunk["doc_id"]), salts
                ),
                "doc_id": chunk["doc_id"],
                "frame": list(map(compressor.compress, payloads)),
                "n_tokens": np.diff(offsets),
                "checksum": checksums,
            }
            yield pa.record_batch(columns)

    # Salt with the source partition id: it is all that distinguishes duplicate rows, and it is stable across retries.
    return docs.withColumn("origin", F.spark_partition_id()).mapInArrow(
        compress_partition, FRAMES_SCHEMA
    )


def _write_shard(
    base_dir: str, shard: int, documents: Iterator[tuple], id_bytes: int
) -> pa.RecordBatch:
    """Write a shard to a temporary file and then rename it, so failed or retried tasks never publish a partial one."""
    file_system, path = _resolve_shard_path(base_dir, shard)
    file_system.create_dir(posixpath.dirname(path))
    temp_path = f"{path}.{uuid.uuid4().hex}.unfinished"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=MEGABYTE
    ) as stream:
        writer = SeekableWriter(stream, id_bytes)
        for _, *document in documents:
            writer.append(*document)
        writer.finish()
    file_system.move(temp_path, path)
    shard_stats = {
        "shard": pa.array([shard], pa.int32()),
        "first_doc_id": [writer.doc_ids[0]],
        "last_doc_id": [writer.doc_ids[-1]],
        "n_documents": [len(writer.doc_ids)],
        "n_tokens": [writer.n_tokens],
    }
    return pa.record_batch(shard_stats)


def write_token_files(
    docs: DataFrame,
    base_dir: str,
    tokenizer_path: str,
    end_id: int,
    n_shards: int | None = None,
) -> DataFrame:
    """Write each document's token ids, followed by ``end_id``, in ascending ``doc_id`` order and return the manifest.

    Null or empty text is written as just ``end_id``. Rows with a null ``doc_id`` cannot be looked up and are dropped.
    Rows with the same ``doc_id`` are all written consecutively, spanning multiple shards if needed. Raises
    ``FileExistsError`` if the directory already has a committed manifest.
    """
    base_dir, encoder = _to_absolute_path(base_dir), TokenEncoder(
        tokenizer_path, end_id
    )
    if is_committed(docs.sparkSession, join_path(base_dir, "manifest")):
        raise FileExistsError(
            f"{base_dir} already holds token files. Choose another folder."
        )
    id_bytes = 2 if encoder.largest_id < 1 << 16 else 4
    docs = docs.select(long_id("doc_id"), sanitized_text()).where(F.isnotnull("doc_id"))
    bounds = _estimate_shard_bounds(docs, n_shards)

    def write_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for shard, documents in groupby(rows, itemgetter(0)):
            yield _write_shard(base_dir, shard, documents, id_bytes)

    shards = (
        _compress_documents(docs, encoder, id_bytes, bounds)
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("doc_id", "n_tokens", "checksum")
        .mapInArrow(write_partition, SHARDS_SCHEMA)
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    return write_table(
        shards.withColumn("start", start_offset), join_path(base_dir, "manifest")
    )


def read_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read each shard's ``doc_id`` range, document and token counts, and ``start`` token offset in the corpus."""
    return spark.read.schema(f"{SHARDS_SCHEMA}, start bigint").parquet(
        join_path(_to_absolute_path(base_dir), "manifest")
    )


def _read_shard(
    base_dir: str, shard: int, start: int, wanted: np.ndarray | None = None
) -> Batches:
    file_system, path = _resolve_shard_path(base_dir, shard)
    with file_system.open_input_file(path) as file:
        reader = SeekableReader(file)
        selected = (
            np.arange(len(reader.doc_ids))
            if wanted is None
            else np.flatnonzero(np.isin(reader.doc_ids, wanted))
        )
        for rows, token_ids in reader.read(selected):
            n_tokens = reader.token_offsets[rows + 1] - reader.token_offsets[rows]
            columns = {
                "doc_id": reader.doc_ids[rows],
                "start": start + reader.token_offsets[rows],
                "n_tokens": n_tokens,
                "ids": to_binary_array(token_ids, sizes_to_offsets(n_tokens)),
            }
            yield pa.record_batch(columns)


def read_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read every document's ``start`` token offset in the corpus, ``n_tokens``, and ``ids`` as little-endian uint32.

    The read fails if any frame has a checksum mismatch.
    """
    base_dir = _to_absolute_path(base_dir)

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for shard_info in batch.to_pylist():
                yield from _read_shard(base_dir, **shard_info)

    shards = read_manifest(spark, base_dir).select("shard", "start")
    return shards.repartitionById(task_count(spark), "shard").mapInArrow(
        read_partition, DOCUMENTS_SCHEMA
    )


def fetch_documents(wanted: DataFrame, base_dir: str) -> DataFrame:
    """Like :func:`read_token_files`, but read and decompress only the frames for the doc_ids in ``wanted``."""
    base_dir, spark = _to_absolute_path(base_dir), wanted.sparkSession
    manifest_bc = spark.sparkContext.broadcast(
        read_manifest(spark, base_dir).toArrow().sort_by("shard")
    )

    @F.arrow_udf("array<bigint>")
    def find_manifest_rows(doc_ids: pa.Array) -> pa.Array:
        first_rows = np.searchsorted(manifest_bc.value["last_doc_id"], doc_ids)
        n_rows = (
            np.searchsorted(manifest_bc.value["first_doc_id"], doc_ids, "right")
            - first_rows
        )
        rows = np.repeat(first_rows, n_rows) + positions_within_runs(n_rows)
        return pa.ListArray.from_arrays(sizes_to_offsets(n_rows).astype(np.int32), rows)

    def fetch_from_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (shard_info,) = (
                manifest_bc.value.select(["shard", "start"])
                .take(batch["row"][:1])
                .to_pylist()
            )
            yield from _read_shard(
                base_dir, **shard_info, wanted=np.asarray(batch["doc_id"])
            )

    ids = (
        wanted.select(long_id("doc_id"))
        .dropna()
        .distinct()
        .withColumn("row", F.explode(find_manifest_rows("doc_id")))
    )
    return ids.groupBy("row").applyInArrow(fetch_from_shard, DOCUMENTS_SCHEMA)
