"""Split texts into segments so that identical windows in any two texts fall into segments with the same anchor.

A window's anchor (its minimizer) is its minimum n-gram hash, which depends only on the window's bytes. Adjacent windows
usually share an anchor, and a segment is a run of such windows. See Schleimer, Wilkerson and Aiken, "Winnowing: local
algorithms for document fingerprinting" (2003).
"""

from typing import NamedTuple

import numpy as np

from tasteflow.llm.batches import is_run_start, splitmix64_hash
from tasteflow.llm.suffix_buckets import GRAM_BYTES, encode_byte_ngrams
from tasteflow.llm.words import SHINGLE_HASH_MULTIPLIER

# Number of windows processed at once. Sized to fit the CPU cache; also caps the segment length.
WINDOWS_PER_SLICE = 1 << 15


class Segments(NamedTuple):
    """Runs of ``n_windows`` consecutive windows, at byte offsets ``starts`` within the texts indexed by ``texts``.

    A segment is ``periodic`` if its anchor repeats. Only periodic segments can contain duplicate windows.
    """

    texts: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _hash_ngrams(content: np.ndarray, n_parts: int) -> np.ndarray:
    """Hash every n-gram of ``n_parts * GRAM_BYTES`` bytes."""
    part_hashes = splitmix64_hash(encode_byte_ngrams(content))
    n_grams = len(content) - n_parts * GRAM_BYTES + 1
    hashes = np.zeros(n_grams, np.uint64)
    for offset in range(0, n_parts * GRAM_BYTES, GRAM_BYTES):
        hashes += part_hashes[offset : offset + n_grams]
        hashes *= SHINGLE_HASH_MULTIPLIER
    return hashes


def _segment_slice(
    content: np.ndarray, is_boundary: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, anchor and periodic flag of each segment in a slice."""
    # An n-gram of about a third of the window rarely repeats by chance, but still yields long segments.
    n_parts = max(1, window // (3 * GRAM_BYTES))
    hashes = _hash_ngrams(content, n_parts)
    anchors = _sliding_minimum(hashes, window - n_parts * GRAM_BYTES + 1)
    is_start = is_run_start(anchors) | is_boundary[: len(anchors)]
    starts = np.flatnonzero(is_start)
    repeat_positions = np.flatnonzero(
        (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_start[1:]
    )
    periodic = np.zeros(len(starts), bool)
    periodic[np.searchsorted(starts, repeat_positions, "right") - 1] = True
    return starts, anchors[starts].view(np.int64), periodic


def split_into_segments(
    content: np.ndarray, offsets: np.ndarray, window: int
) -> Segments:
    """Split texts into segments that cover each window exactly once. Every text must be at least ``window`` bytes."""
    n_windows = len(content) - window + 1
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[offsets] = is_boundary[offsets[1:] - window + 1] = True
    slices = []
    for slice_start in range(0, n_windows, WINDOWS_PER_SLICE):
        starts, *rest = _segment_slice(
            content[slice_start : slice_start + WINDOWS_PER_SLICE + window - 1],
            is_boundary[slice_start:],
            window,
        )
        slices.append((slice_start + starts, *rest))
    starts, anchors, periodic = map(np.concatenate, zip(*slices))
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    within_text = starts + window <= offsets[text_indices + 1]
    columns = (
        text_indices,
        starts - offsets[text_indices],
        np.diff(starts, append=n_windows),
        anchors,
        periodic,
    )
    return Segments(*(column[within_text] for column in columns))
