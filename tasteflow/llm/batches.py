"""Utilities for chunking Arrow batches to bound task memory and for accessing text columns as byte buffers."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]
MEGABYTE = 1 << 20


def balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices of roughly equal total size, each exceeding ``limit`` by at most one item."""
    starts = np.cumsum(sizes) - sizes
    total = int(sizes.sum())
    n_slices = total // limit + 1
    boundaries = np.unique(
        [*np.searchsorted(starts, np.arange(n_slices) * total / n_slices), len(sizes)]
    )
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of up to roughly ``max_bytes`` each, without splitting any text."""
    return balanced_slices(np.asarray(pc.binary_length(texts)), max_bytes)


def chunk_text_batches(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Batches:
    """Split batches into chunks with up to roughly ``max_bytes`` in the ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], max_bytes)
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, and the string offsets. Nulls are not supported."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, content = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run sizes to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def is_run_start(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first key in each run of equal keys."""
    mask = np.ones(len(keys), bool)
    mask[1:] = keys[1:] != keys[:-1]
    return mask


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal keys."""
    return np.append(np.flatnonzero(is_run_start(keys)), len(keys))


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser, a well-mixed bijection."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
