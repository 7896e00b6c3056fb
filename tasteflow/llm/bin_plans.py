"""Bin packing on a histogram of item lengths.

Bins with identical contents are grouped into one pattern, so time and memory scale with the bin capacity rather than
the number of items. ``counts[length]`` is the number of items of each length from 0 to the capacity.
"""

from bisect import bisect_left, insort
from collections import Counter
from operator import itemgetter
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A group of ``n_bins`` identical bins, whose ``contents`` are (item length, items per bin) pairs."""

    contents: tuple[tuple[int, int], ...]
    n_bins: int


def _find_dominant_completion(counts: np.ndarray, free_space: int) -> list[int] | None:
    """Return the item lengths of a dominant completion for a bin's ``free_space``, or None if none is found.

    A completion is dominant if any other completion can be partitioned into subsets that fit in place of its items.
    Swapping the two never overfills a bin, so some optimal packing uses the dominant one. Uses the dominance tests of
    Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem" (1990).
    """
    lengths = np.flatnonzero(counts[: free_space + 1])
    if not len(lengths):
        return []
    items = np.repeat(lengths, np.minimum(counts[lengths], 3))
    largest = int(lengths[-1])
    max_items = np.count_nonzero(np.cumsum(items[:3]) <= free_space)
    if largest == free_space or max_items == 1:
        return [largest]
    if max_items == 3:
        return None
    pair_indices = (
        np.minimum(
            np.searchsorted(items, free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    larger = items[pair_indices >= 0]
    smaller = items[pair_indices[pair_indices >= 0]]
    dominated_by_largest = larger + smaller <= largest
    if dominated_by_largest.all():
        return [largest]
    if (
        larger[-1] == largest
        and (dominated_by_largest | (smaller <= smaller[-1])).all()
    ):
        return [largest, int(smaller[-1])]
    return None


def fix_dominant_bins(counts: np.ndarray) -> tuple[list[BinPattern], np.ndarray]:
    """Return bins of up to three items that provably belong to an optimal packing, and the remaining histogram."""
    counts, capacity, fixed_patterns, prev_n_fixed = (
        counts.copy(),
        len(counts) - 1,
        [],
        None,
    )
    while len(fixed_patterns) != prev_n_fixed:
        prev_n_fixed = len(fixed_patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length]:
                counts[length] -= 1
                completion = _find_dominant_completion(counts, capacity - length)
                counts[length] += 1
                if completion is None:
                    break
                # Removing items only removes alternatives, so the pattern stays dominant until its items run out.
                contents = Counter([length, *completion])
                n_bins = min(
                    int(counts[item]) // n_per_bin
                    for item, n_per_bin in contents.items()
                )
                counts[list(contents)] -= n_bins * np.array(list(contents.values()))
                fixed_patterns.append(BinPattern(tuple(contents.items()), n_bins))
    return fixed_patterns, counts


def best_fit_decreasing(counts: np.ndarray) -> list[BinPattern]:
    """Pack items longest first, placing each in the fullest bin that can hold it."""
    open_bins = [(len(counts) - 1, BinPattern((), int(counts.sum())))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_remaining = int(counts[length])
        while n_remaining:
            free_space, pattern = open_bins.pop(
                bisect_left(open_bins, length, key=itemgetter(0))
            )
            # The selected bin remains the best fit for items of this length until no more of them fit.
            n_per_bin = min(free_space // length, n_remaining)
            n_filled = min(pattern.n_bins, n_remaining // n_per_bin)
            n_remaining -= n_filled * n_per_bin
            insort(
                open_bins,
                (
                    free_space - n_per_bin * length,
                    BinPattern((*pattern.contents, (length, n_per_bin)), n_filled),
                ),
            )
            if n_filled < pattern.n_bins:
                insort(
                    open_bins,
                    (
                        free_space,
                        BinPattern(pattern.contents, pattern.n_bins - n_filled),
                    ),
                )
    return [pattern for _, pattern in open_bins if pattern.contents]


def plan_bins(counts: np.ndarray) -> list[BinPattern]:
    """Reduce the problem by fixing dominant bins, then pack the remaining items with best-fit decreasing."""
    fixed_patterns, remaining_counts = fix_dominant_bins(counts)
    return fixed_patterns + best_fit_decreasing(remaining_counts)


class BinAssigner:
    """Maps the n-th item of each length to its bin and offset in a packing plan."""

    def __init__(self, plan: list[BinPattern]):
        runs, first_bin = [], 0
        for contents, n_bins in plan:
            offset = 0
            for length, n_per_bin in contents:
                runs.append((length, first_bin, offset, n_per_bin, n_per_bin * n_bins))
                offset += n_per_bin * length
            first_bin += n_bins
        columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T.copy()
        self._lengths, self._first_bins, self._offsets, self._each, n_slots = columns
        self._first_seats = np.cumsum(n_slots) - n_slots

    def seat(
        self, lengths: np.ndarray, item_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's bin and offset, given its length and zero-based index among items of that length."""
        slots = (
            self._first_seats[np.searchsorted(self._lengths, lengths)] + item_indices
        )
        run_indices = np.searchsorted(self._first_seats, slots, "right") - 1
        relative_bins, positions = np.divmod(
            slots - self._first_seats[run_indices], self._each[run_indices]
        )
        return (
            self._first_bins[run_indices] + relative_bins,
            self._offsets[run_indices] + positions * lengths,
        )
