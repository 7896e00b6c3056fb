"""Vectorised 64-bit hashing of words and word shingles for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tasteflow.functions.arrays import to_ragged
from tasteflow.llm.batches import (
    is_run_start,
    sizes_to_offsets,
    positions_within_runs,
    splitmix64_hash,
)

# An odd multiplier that makes a shingle's hash depend on word order: 2^64 divided by the golden ratio.
SHINGLE_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class HashLists(NamedTuple):
    """A ragged array with one list of unsigned hashes per text, stored as list ``sizes`` and flattened ``hashes``."""

    sizes: np.ndarray
    hashes: np.ndarray

    @staticmethod
    def from_arrow(column: pa.Array | pa.ChunkedArray) -> "HashLists":
        """Build from an Arrow column of bigint arrays."""
        sizes, hashes = to_ragged(column)
        return HashLists(sizes, hashes.view(np.uint64))

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow column of bigint arrays."""
        return pa.ListArray.from_arrays(
            sizes_to_offsets(self.sizes).astype(np.int32), self.hashes.view(np.int64)
        )

    def owners(self) -> np.ndarray:
        """Return the parent list index of each hash."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def lists(self) -> list[np.ndarray]:
        """Split the hashes into one array per list."""
        return np.split(self.hashes, np.cumsum(self.sizes)[:-1])

    def where(self, mask: np.ndarray) -> "HashLists":
        """Filter the lists by a boolean ``mask`` over the flattened hashes."""
        return HashLists(
            np.diff(sizes_to_offsets(mask)[sizes_to_offsets(self.sizes)]),
            self.hashes[mask],
        )

    def as_sets(self) -> "HashLists":
        """Sort and deduplicate each list."""
        sorted_hashes = np.concatenate([np.sort(hashes) for hashes in self.lists()])
        return HashLists(self.sizes, sorted_hashes).where(
            is_run_start(sorted_hashes) | is_run_start(self.owners())
        )


def hash_words(word_lists: pa.Array) -> HashLists:
    """Hash the words in each list, dropping empty strings. Each distinct word is hashed once."""
    words = word_lists.flatten()
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    hashed = HashLists(
        np.asarray(pc.list_value_length(word_lists)),
        vocab_hashes[np.asarray(encoded.indices)],
    )
    return hashed.where(np.asarray(pc.binary_length(words)) > 0)


def shingles(words: HashLists, width: int) -> HashLists:
    """Hash each sliding window of ``width`` words. A shorter text yields one shingle, or none if it has no words."""
    padded = np.insert(words.hashes, np.repeat(np.cumsum(words.sizes), width), 0)
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        window_hashes *= SHINGLE_HASH_MULTIPLIER
        window_hashes += padded[offset : offset + len(window_hashes)]
    sizes = np.maximum(words.sizes - width + 1, words.sizes > 0)
    starts = np.repeat(
        sizes_to_offsets(words.sizes + width)[:-1], sizes
    ) + positions_within_runs(sizes)
    return HashLists(sizes, splitmix64_hash(window_hashes[starts]))
