"""Exact substring deduplication: remove every passage that occurs earlier in the corpus, at byte granularity.

A single suffix array would be many times the size of the corpus. Identical windows have identical :mod:`anchors`, so
the array can instead be partitioned by anchor and built only for segments whose anchor occurs more than once:

1. Shuffle the anchors of all segments, without any text, to find the duplicated ones.
2. Shuffle the bytes of these candidate segments by anchor and sort their suffixes with :mod:`suffix_buckets`. A suffix
   in the same bucket as an earlier one is a duplicate. Hashes are used only for partitioning, never to test equality.
3. Join the duplicate spans back to their documents, which are shuffled once for both this step and the previous one.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.llm.anchors import split_into_segments
from tasteflow.llm.batches import (
    MEGABYTE,
    Batches,
    to_binary_array,
    to_byte_buffer,
    is_run_start,
    balanced_slices,
    sizes_to_offsets,
    positions_within_runs,
    chunk_text_batches,
)
from tasteflow.llm.rows import long_id, deduplicate_by_id
from tasteflow.llm.suffix_buckets import GRAM_BYTES, has_earlier_occurrence
from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.session import task_count
from tasteflow.sources.storage import materialize

ANCHORING_BYTES = 8 * MEGABYTE
CUTTING_BYTES = 2 * MEGABYTE
SORTING_BYTES = MEGABYTE // 4
# An anchor's segments are sorted together. Above this size it counts as skewed and its windows are shuffled separately.
MAX_ANCHOR_BYTES = 2 * MEGABYTE

ANCHORS_SCHEMA = (
    "anchor bigint, salt int, repeats boolean, doc_id bigint, start int, n_windows int"
)
SEGMENTS_SCHEMA = "key bigint, doc_id bigint, start int, n_windows int, text binary"
SPANS_SCHEMA = "doc_id bigint, start int, end int"
RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def _extract_anchors(batches: Batches, window: int) -> Batches:
    """Yield the anchor of each segment.

    Only an anchor's first occurrence in a chunk needs to be matched against other chunks, so the rest are salted.
    """
    for chunk in chunk_text_batches(batches, ANCHORING_BYTES):
        segments = split_into_segments(*to_byte_buffer(chunk["text"]), window)
        anchors = pd.Series(segments.anchors)
        doc_ids = np.asarray(chunk["doc_id"])[segments.texts]
        columns = {
            "anchor": segments.anchors,
            "salt": anchors.duplicated().to_numpy()
            * ((doc_ids + segments.starts).astype(np.int32) | 1),
            "repeats": anchors.duplicated(keep=False).to_numpy() | segments.periodic,
            "doc_id": doc_ids,
            "start": segments.starts.astype(np.int32),
            "n_windows": segments.n_windows.astype(np.int32),
        }
        yield pa.record_batch(columns)


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once, flagging skewed anchors as ``crowded``."""
    eligible_texts = texts.where(F.length("text") >= window)
    candidates = materialize(
        eligible_texts.mapInArrow(
            partial(_extract_anchors, window=window), ANCHORS_SCHEMA
        )
        .withColumn("n_met", F.expr("count(*) OVER (PARTITION BY anchor, salt)"))
        .where("repeats OR n_met > 1")
        .select("anchor", "doc_id", "start", "n_windows")
    )
    is_skewed = F.sum(F.col("n_windows") + window - 1) > MAX_ANCHOR_BYTES
    skewed_anchors = materialize(
        candidates.groupBy("anchor").agg(is_skewed.alias("crowded")).where("crowded")
    )
    return join_lookup_tables(candidates, "left", anchor=skewed_anchors).fillna(
        {"crowded": False}
    )


def _flatten(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten lists of structs into an array of parent row indices, followed by one array per field."""
    parent_idx = np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0)
    )
    return parent_idx, *map(np.asarray, lists.flatten().flatten())


def _gather_slices(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    offsets = sizes_to_offsets(lengths)
    return content[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]


def _is_null_or_duplicate(texts: pa.Array) -> np.ndarray:
    """Return a mask of the texts that are null or equal to an earlier text."""
    codes = np.asarray(texts.dictionary_encode().indices.fill_null(-1))
    return codes <= np.maximum.accumulate(np.append(-1, codes))[:-1]


def _extract_segment_bytes(batches: Batches, window: int) -> Batches:
    """Yield candidate segments with their bytes. Exact duplicates carry no bytes and can go to any partition.

    Segments of skewed anchors are checked window by window, and consecutive duplicate windows are merged back into one
    row. A passage thus costs one row per window only on its first occurrence in a chunk, however many documents contain it.
    """
    for chunk in chunk_text_batches(batches, CUTTING_BYTES):
        content, offsets = to_byte_buffer(chunk["text"])
        doc_idx, starts, n_windows, keys, is_skewed = _flatten(chunk["items"])
        doc_ids = np.asarray(chunk["doc_id"])[doc_idx]
        order = np.lexsort((starts, doc_ids))
        n_parts = np.where(is_skewed, n_windows, 1)
        n_windows = np.where(is_skewed, 1, n_windows)
        for block in balanced_slices(
            (n_parts * (n_windows + window - 1))[order], CUTTING_BYTES
        ):
            rows = np.repeat(order[block], n_parts[order[block]])
            part_starts = starts[rows] + positions_within_runs(n_parts[order[block]])
            lengths = n_windows[rows] + window - 1
            texts = to_binary_array(
                _gather_slices(content, offsets[doc_idx[rows]] + part_starts, lengths),
                sizes_to_offsets(lengths),
            )
            shuffle_keys = keys[rows]
            is_duplicate = _is_null_or_duplicate(texts)
            rehash = is_skewed[rows] & ~is_duplicate
            shuffle_keys[rehash] = [
                xxhash.xxh3_64_intdigest(text) >> 1
                for text in texts.filter(rehash).to_pylist()
            ]
            run_starts = np.flatnonzero(
                is_run_start(rows) | is_run_start(is_duplicate) | ~is_duplicate
            )
            columns = {
                "key": np.where(is_duplicate, doc_ids[rows], shuffle_keys)[run_starts],
                "doc_id": doc_ids[rows[run_starts]],
                "start": part_starts[run_starts].astype(np.int32),
                "n_windows": np.add.reduceat(
                    n_windows[rows], run_starts, dtype=np.int32
                ),
                "text": pc.if_else(is_duplicate, None, texts).take(run_starts),
            }
            yield pa.record_batch(columns)


def _find_repeated_spans(
    segments: pa.RecordBatch, is_duplicate: np.ndarray, window: int
) -> pa.RecordBatch:
    """Return the byte spans of the windows that duplicate an earlier window in these segments."""
    n_windows = np.asarray(segments["n_windows"])
    content, offsets = to_byte_buffer(segments["text"].filter(~is_duplicate))
    segment_idx = np.repeat(np.arange(len(segments)), n_windows)
    positions = positions_within_runs(n_windows)
    repeated = is_duplicate[segment_idx]
    suffixes = np.repeat(offsets[:-1], n_windows[~is_duplicate]) + positions[~repeated]
    repeated[~repeated] = has_earlier_occurrence(content, suffixes, window)
    extends_run = repeated & np.roll(repeated, 1) & (positions > 0)
    run_starts = np.flatnonzero(repeated & ~extends_run)
    run_ends = np.flatnonzero(repeated & ~np.roll(extends_run, -1))
    starts = np.asarray(segments["start"])[segment_idx[run_starts]]
    columns = {
        "doc_id": segments["doc_id"].take(segment_idx[run_starts]),
        "start": (starts + positions[run_starts]).astype(np.int32),
        "end": (starts + positions[run_ends] + window).astype(np.int32),
    }
    return pa.record_batch(columns)


def _find_repeats(batches: Batches, window: int) -> Batches:
    """Yield the duplicate spans in segments sorted by key and then by corpus position.

    A key may span chunks, so the segments of each chunk's last key are carried over and sorted again with the next.
    """
    carryover = []
    for batch in batches:
        for rows in balanced_slices(
            np.asarray(batch["n_windows"]) + window - 1, SORTING_BYTES
        ):
            segments = pa.concat_batches([*carryover, batch[rows]])
            keys = np.asarray(segments["key"])
            is_duplicate = _is_null_or_duplicate(segments["text"])
            yield _find_repeated_spans(segments, is_duplicate, window)
            carryover = [segments.filter((keys == keys[-1]) & ~is_duplicate)]


def _remove_spans(batches: Batches) -> Batches:
    for chunk in chunk_text_batches(batches, CUTTING_BYTES):
        content, offsets = to_byte_buffer(chunk["text"])
        doc_idx, starts, ends = _flatten(chunk["items"])
        # Leave a one-byte gap between texts so that adjacent spans are never merged across documents.
        doc_starts = offsets[:-1] + np.arange(len(chunk))
        starts = np.sort(doc_starts[doc_idx] + starts)
        ends = np.sort(doc_starts[doc_idx] + ends)
        is_new_span = starts > np.append(-1, ends)[:-1]
        doc_idx = doc_idx[is_new_span]
        starts = starts[is_new_span] - doc_starts[doc_idx]
        ends = ends[np.roll(is_new_span, -1)] - doc_starts[doc_idx]
        span_offsets = sizes_to_offsets(np.bincount(doc_idx, minlength=len(chunk)))
        bounds = (offsets[doc_idx, None] + np.column_stack([starts, ends])).ravel()
        keep_mask = np.repeat(
            np.arange(len(bounds) + 1) % 2 == 0,
            np.diff(bounds, prepend=0, append=len(content)),
        )
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        columns = {
            "doc_id": chunk["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": to_binary_array(
                content[keep_mask],
                offsets - sizes_to_offsets(ends - starts)[span_offsets],
            ),
        }
        yield pa.record_batch(columns)


def remove_repeats(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs earlier in the same text or in a lower doc_id.

    Returns each document's UTF-8 size ``n_bytes``, the maximal ``removed`` spans, the ``kept`` bytes, and those bytes
    decoded as ``text``, with U+FFFD for any split character. Duplicates are detected on the original input, may overlap
    their first occurrence, and never span documents. Null text is treated as empty, and text shorter than the window is
    left unchanged.

    Rows with a null id are dropped. Rows that share an id are deduplicated, keeping the greatest text in byte order.
    """
    if window < GRAM_BYTES:
        raise ValueError(f"The window must have {GRAM_BYTES} bytes or more.")
    n_tasks = task_count(docs.sparkSession)
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    texts = deduplicate_by_id(docs.select(long_id("doc_id"), content), "doc_id", "text")
    partitioned_texts = texts.repartition(n_tasks, "doc_id")

    def join_to_documents(items: DataFrame, *fields: str, how: str) -> DataFrame:
        items_by_doc = (
            items.repartition(n_tasks, "doc_id")
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct(*fields)))
        )
        return partitioned_texts.join(
            items_by_doc.toDF("doc_id", "items").hint("merge"), "doc_id", how
        )

    spans = (
        join_to_documents(
            _find_candidate_segments(texts, window),
            "start",
            "n_windows",
            "anchor",
            "crowded",
            how="inner",
        )
        .mapInArrow(partial(_extract_segment_bytes, window=window), SEGMENTS_SCHEMA)
        .repartition(n_tasks, "key")
        .sortWithinPartitions("key", "doc_id", "start")
        .mapInArrow(partial(_find_repeats, window=window), SPANS_SCHEMA)
    )
    cleaned = join_to_documents(spans, "start", "end", how="left").mapInArrow(
        _remove_spans, RESULT_SCHEMA
    )
    return cleaned.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
