"""Vectorized SuperMinHash signatures, LSH banding and exact Jaccard similarity checks.

See Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from tasteflow.llm.batches import splitmix64_hash
from tasteflow.llm.words import SHINGLE_HASH_MULTIPLIER, HashLists

# Slot indices must fit in one byte.
MAX_SLOTS = 256
FRACTION_BITS = 32
UNSET = np.iinfo(np.int64).max
# False negative rate for a pair exactly at the similarity threshold. It drops sharply for more similar pairs.
MAX_MISS_RATE = 1e-5
# Bounds memory use: each element needs one byte per slot for its permutation.
ELEMENTS_AT_ONCE = 100_000
CELLS_PER_PRODUCT = 1 << 22


def _update_signatures(
    signatures: np.ndarray, rng_states: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update the signatures of ``set_ids`` in place. Elements seed their own ``rng_states`` and advance in lockstep."""
    n_sets, n_slots = signatures.shape
    perms = np.tile(np.arange(n_slots, dtype=np.uint8), len(rng_states))
    offsets = np.arange(len(rng_states)) * n_slots
    active_sets = np.bincount(set_ids, minlength=n_sets) > 0
    for step in range(n_slots):
        rng_states = rng_states + SHINGLE_HASH_MULTIPLIER
        fractions, random_bits = (
            splitmix64_hash(rng_states)
            .view(np.uint32)
            .reshape(-1, 2)
            .T.astype(np.int64)
        )
        # One step of each element's Fisher-Yates shuffle.
        swap_indices = offsets + step + (random_bits * (n_slots - step) >> 32)
        slots = perms[swap_indices]
        perms[swap_indices] = perms[offsets + step]
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * n_slots + slots,
            step << FRACTION_BITS | fractions,
        )
        can_decrease = signatures[active_sets].max(axis=1) >> FRACTION_BITS > step
        if not can_decrease.any():
            return
        if not can_decrease.all():
            active_sets[active_sets] = can_decrease
            is_active = active_sets[set_ids]
            rng_states = rng_states[is_active]
            set_ids = set_ids[is_active]
            offsets = offsets[is_active]


def super_minhash(sets: HashLists, n_slots: int) -> np.ndarray:
    """Compute one signature row per set, holding each slot's minimum value over the set's elements.

    Each element visits the slots in its own random order and assigns the j-th a value between j and j + 1. It is
    therefore likely to supply the minimum for only one slot, which reduces variance. Processing of a set stops once no
    later step can lower any of its slots, which takes a single step for large sets.
    """
    signatures = np.full((len(sets.sizes), n_slots), UNSET)
    set_ids = sets.owners()
    for start in range(0, len(set_ids), ELEMENTS_AT_ONCE):
        chunk = slice(start, start + ELEMENTS_AT_ONCE)
        _update_signatures(signatures, sets.hashes[chunk], set_ids[chunk])
    return signatures


class Banding(NamedTuple):
    """LSH banding: two sets are candidates if their signatures match in all ``width`` slots of any of ``n_bands``."""

    n_bands: int
    width: int

    @staticmethod
    def for_similarity(similarity: float) -> "Banding":
        """Choose the widest bands that satisfy ``MAX_MISS_RATE``, to minimize false positives."""
        choices = [
            Banding(MAX_SLOTS // width, width) for width in range(MAX_SLOTS, 0, -1)
        ]
        return next(
            (
                banding
                for banding in choices
                if banding.miss_rate(similarity) <= MAX_MISS_RATE
            ),
            choices[-1],
        )

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity share no band, assuming independent slots."""
        return (1 - similarity**self.width) ** self.n_bands

    def buckets(self, sets: HashLists) -> np.ndarray:
        """Return one row of LSH bucket keys per set, hashing each band's values and position."""
        signatures = super_minhash(sets, self.n_bands * self.width).view(np.uint64)
        slot_hashes = splitmix64_hash(
            signatures * MAX_SLOTS + np.arange(signatures.shape[1], dtype=np.uint64)
        )
        return (
            slot_hashes.reshape(-1, self.n_bands, self.width).sum(axis=2).view(np.int64)
        )


def pairwise_jaccard_matches(sets: HashLists, min_percent: int) -> np.ndarray:
    """Check whether each pair of different sets has a Jaccard similarity of at least ``min_percent`` percent.

    Intersection sizes come from multiplying a binary incidence matrix by its transpose. The matrix needs columns only
    for elements that occur in more than one set.
    """
    elements = pd.factorize(sets.hashes)[0]
    n_sets = len(sets.sizes)
    is_shared = np.bincount(elements) > 1
    columns = (np.cumsum(is_shared) - 1)[elements[is_shared[elements]]]
    set_ids = sets.owners()[is_shared[elements]]
    n_columns = np.count_nonzero(is_shared)
    block_width = CELLS_PER_PRODUCT // n_sets
    intersection_sizes = np.zeros((n_sets, n_sets), np.int64)
    for start in range(0, n_columns, block_width):
        in_block = (start <= columns) & (columns < start + block_width)
        matrix = np.zeros((n_sets, min(block_width, n_columns - start)), np.float32)
        matrix[set_ids[in_block], columns[in_block] - start] = 1
        intersection_sizes += (matrix @ matrix.T).astype(np.int64)
    return 100 * intersection_sizes >= min_percent * (
        sets.sizes[:, None] + sets.sizes - intersection_sizes
    )
