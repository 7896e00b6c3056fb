"""Suffix sorting to a fixed depth by bucket-pointer refinement.

See Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007). A bucket is a range of
the suffix array whose suffixes compare equal so far, and each suffix has a pointer to the start of its bucket.
"""

import numpy as np

from tasteflow.llm.batches import is_run_start

GRAM_BYTES = 8


def encode_byte_ngrams(content: np.ndarray) -> np.ndarray:
    """Encode the ``GRAM_BYTES`` bytes at each offset, zero-padded, as integers that preserve lexicographic order."""
    padded = np.append(content, np.zeros(GRAM_BYTES, np.uint8))
    return np.ndarray(len(content), ">u8", padded, strides=1).astype(np.uint64)


def bucket_pointers(content: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's 1-based bucket start in the suffix array, bucketing by the first ``depth`` bytes.

    The initial buckets group equal q-grams. Suffixes that share an n-byte prefix are then sorted by the pointers of
    the suffixes n bytes later. Those pointers have also just been refined, so each recursion level doubles n. All
    buckets in a level are refined together, which ensures that no pointer depends on bytes beyond ``depth``.
    """
    pointers = np.zeros(len(content) + depth, np.int64)

    def refine(suffixes: np.ndarray, positions: np.ndarray, prefix_len: int) -> None:
        """Split buckets whose ``suffixes``, at ``positions`` in the suffix array, share ``prefix_len`` bytes."""
        offset = min(prefix_len, depth - prefix_len)
        keys = (
            pointers[suffixes] << 32 | pointers[suffixes + offset]
            if prefix_len
            else encode_byte_ngrams(content)
        )
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_bucket_start = is_run_start(keys[order])
        del keys, order
        pointers[suffixes] = np.maximum.accumulate(positions * is_bucket_start)
        is_tied = ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        prefix_len += offset or GRAM_BYTES
        if prefix_len < depth and is_tied.any():
            refine(suffixes[is_tied], positions[is_tied], prefix_len)

    all_suffixes = np.arange(len(content), dtype=np.int32)
    refine(all_suffixes, all_suffixes + 1, 0)
    return pointers[: len(content)]


def has_earlier_occurrence(
    content: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Flag each entry of ``starts`` whose ``length``-byte substring duplicates that of an earlier entry."""
    buckets = bucket_pointers(content, length)[starts]
    indices = np.arange(len(starts))
    first_index = np.full(len(content) + 1, len(starts))
    np.minimum.at(first_index, buckets, indices)
    return first_index[buckets] < indices
