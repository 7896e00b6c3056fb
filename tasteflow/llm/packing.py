"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Pieces of equal length are interchangeable, so :mod:`bin_plans` plans the whole corpus from a length histogram. Spark
then numbers the pieces of each length and assigns them to sequences. Partitioning does not reduce packing efficiency.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasteflow.functions.names import unique_column_name
from tasteflow.llm.batches import (
    Batches,
    to_binary_array,
    sizes_to_offsets,
    positions_within_runs,
    chunk_text_batches,
)
from tasteflow.llm.bin_plans import BinAssigner, plan_bins
from tasteflow.llm.rows import long_id, sanitized_text
from tasteflow.llm.tokenizing import CHUNK_BYTES, TokenEncoder
from tasteflow.session import broadcast_with_code, task_count
from tasteflow.sources.storage import materialize


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``capacity`` tokens (the last may be shorter).

    Each piece has a ``doc_id``, an index ``piece``, its ``start`` in the document, its ``length`` and its token ``ids``
    as little-endian uint32. Every input row is treated as a document, even if its id is null or duplicated. A document
    without text yields only ``end_id``.
    """
    encoder = broadcast_with_code(
        docs.sparkSession, TokenEncoder(tokenizer_path, end_id)
    )

    def tokenize_and_split(batches: Batches) -> Batches:
        for chunk in chunk_text_batches(batches, CHUNK_BYTES):
            ids, offsets = encoder.value.encode(chunk["text"])
            n_tokens = np.diff(offsets)
            n_pieces = (n_tokens + capacity - 1) // capacity
            doc_idx = np.repeat(np.arange(len(chunk)), n_pieces)
            piece_idx = positions_within_runs(n_pieces)
            lengths = np.minimum(capacity, n_tokens[doc_idx] - piece_idx * capacity)
            columns = {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
                "ids": to_binary_array(ids, sizes_to_offsets(lengths)),
            }
            yield pa.record_batch(columns)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(long_id("doc_id"), sanitized_text()).mapInArrow(
        tokenize_and_split, schema
    )


def _length_histogram(buckets: DataFrame, capacity: int) -> np.ndarray:
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    counts = np.zeros(capacity + 1, np.int64)
    for value, n_pieces in buckets.groupBy(length).agg(F.sum("n_pieces")).collect():
        counts[value] = n_pieces
    if counts[0]:
        raise ValueError(
            f"{counts[0]:,} pieces have no length between 1 and {capacity}."
        )
    return counts


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence. Requires ``doc_id`` and ``length``.

    Sequences are numbered from 0 without gaps. Pieces of each length are numbered in salted buckets, so a heavily
    skewed length or id is spread across all tasks. The result is deterministic given the same input partitions.
    """
    spark = pieces.sparkSession
    salt = unique_column_name(pieces, "salt")
    base = unique_column_name(pieces, "before")
    salt_expr = F.pmod(
        F.xxhash64("doc_id", F.spark_partition_id()), F.lit(task_count(spark))
    )
    salted = materialize(pieces.withColumn(salt, salt_expr))
    n_preceding = F.sum("n_pieces").over(
        Window.partitionBy("length").orderBy(salt)
    ) - F.col("n_pieces")
    bucket_counts = salted.groupBy("length", salt).agg(F.count("*").alias("n_pieces"))
    buckets = materialize(bucket_counts.withColumn(base, n_preceding))
    assigner = broadcast_with_code(
        spark, BinAssigner(plan_bins(_length_histogram(buckets, capacity)))
    )

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def assign_sequences(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for lengths, ranks in batches:
            assignments = assigner.value.seat(np.asarray(lengths), np.asarray(ranks))
            yield pa.StructArray.from_arrays(assignments, ["sequence_id", "offset"])

    bucket_window = Window.partitionBy("length", salt).orderBy(
        *[salted[index] for index in range(len(pieces.columns))]
    )
    return (
        salted.join(buckets.drop("n_pieces"), ["length", salt])
        .withColumn(
            base,
            assign_sequences(
                "length", F.col(base) + F.row_number().over(bucket_window) - 1
            ),
        )
        .withColumns({name: F.col(base)[name] for name in ("sequence_id", "offset")})
        .to(
            pieces.drop("sequence_id", "offset")
            .schema.toNullable()
            .add("sequence_id", "long")
            .add("offset", "long")
        )
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Split documents with :func:`split_into_pieces` and assign the pieces to sequences with :func:`pack_pieces`."""
    return pack_pieces(
        split_into_pieces(docs, tokenizer_path, end_id, capacity), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated ``ids`` plus ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
