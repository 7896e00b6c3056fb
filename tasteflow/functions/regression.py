"""Batched ridge regression for solving many small problems within a task.

A factor vector's normal equations consist of sums over its ratings (sufficient statistics, called moments here): the
rating count, the ``rank`` sums of rating times fixed factor, and the upper triangle of the fixed factors' Gram matrix.
Moments are additive across tasks, so no single task needs all of a movie's ratings.
"""

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

REFIT_REGULARIZATION = 0.1
# With extremely large factors, a smaller penalty would be lost to float64 rounding and leave the system singular.
MIN_RELATIVE_PENALTY = 1e-14
# Groups are bucketed by size using this ratio, then padded to a common length within each bucket.
SIZE_GROWTH_FACTOR = 1.3
# Sized so that a batch fits in the CPU cache.
PAIRS_PER_BATCH = 8_192


def _downcast_lossless(values: np.ndarray) -> np.ndarray:
    """Downcast to a compact dtype that represents the values exactly, or return them unchanged."""
    with np.errstate(all="ignore"):
        candidates = (
            values.astype(dtype)
            for dtype in (np.uint8, np.uint16, np.uint32, np.float32)
        )
        return next(
            (
                candidate
                for candidate in candidates
                if np.array_equal(candidate, values)
            ),
            values,
        )


class Stacks(NamedTuple):
    """:class:`Pairs` batched for matrix multiplication. The layout is factor-independent, so iterations can reuse it.

    Each batch groups ``owners`` with similar pair counts, one per row, padded with pairs whose ``n`` is 0.
    Batches are flattened and concatenated, with their dimensions stored in ``shapes``.
    """

    shapes: np.ndarray
    owners: np.ndarray
    partners: np.ndarray
    n: np.ndarray
    total: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize all arrays losslessly to a single binary column value."""
        buffer = io.BytesIO()
        for values in self:
            np.save(buffer, _downcast_lossless(values))
        return buffer.getvalue()

    @staticmethod
    def from_bytes(payload: bytes) -> "Stacks":
        """Deserialize the output of :meth:`to_bytes`."""
        buffer = io.BytesIO(payload)
        return Stacks(*(np.load(buffer) for _ in Stacks._fields))

    def regressions(
        self, fixed_factors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the owner indices, rating counts, design matrices and targets for each batch.

        A pair with n ratings contributes its fixed factor vector and its mean rating, both scaled by sqrt(n).
        """
        padded_factors = np.vstack([fixed_factors, np.zeros(fixed_factors.shape[1])])
        owner_offset = pair_offset = 0
        for n_rows, n_cols in self.shapes.tolist():
            pair_slice = slice(pair_offset, pair_offset + n_rows * n_cols)
            counts = self.n[pair_slice].astype(np.float64)
            targets = self.total[pair_slice].astype(np.float64)
            design = padded_factors.take(
                np.where(
                    counts > 0, self.partners[pair_slice], np.intp(len(fixed_factors))
                ),
                axis=0,
            )
            repeated_pairs = np.flatnonzero(counts > 1)
            sqrt_counts = np.sqrt(counts[repeated_pairs])
            design[repeated_pairs] *= sqrt_counts[:, None]
            targets[repeated_pairs] /= sqrt_counts
            owners = self.owners[owner_offset : owner_offset + n_rows]
            n_ratings = counts.reshape(n_rows, n_cols).sum(axis=1)
            yield owners, n_ratings, design.reshape(
                n_rows, n_cols, -1
            ), targets.reshape(n_rows, n_cols)
            owner_offset = owner_offset + n_rows
            pair_offset = pair_slice.stop


class Pairs(NamedTuple):
    """User-movie pairs with their rating count (``n``) and rating sum (``total``).

    ``owners`` are row indices into the factors being fitted; ``partners`` index the other side's fixed factors.
    """

    owners: np.ndarray
    partners: np.ndarray
    n: np.ndarray
    total: np.ndarray

    def swapped(self) -> "Pairs":
        """Return the same pairs with ``owners`` and ``partners`` swapped."""
        return Pairs(self.partners, self.owners, self.n, self.total)

    def stacks(self) -> Stacks:
        """Group pairs by owner into padded batches, so one matrix multiplication covers a whole batch."""
        sizes = np.bincount(self.owners)
        order = np.argsort(
            self.owners.astype(np.min_scalar_type(len(sizes))), kind="stable"
        )
        starts = sizes.cumsum() - sizes
        size_buckets = np.log1p(sizes) // np.log(SIZE_GROWTH_FACTOR)
        shapes, owners, pair_indices = [], [order[:0]], [order[:0]]
        for size_bucket in np.unique(size_buckets[sizes > 0]):
            members = np.flatnonzero(size_buckets == size_bucket)
            offsets = np.arange(sizes[members].max())
            batch_size = max(1, PAIRS_PER_BATCH // len(offsets))
            shapes += [
                (min(batch_size, len(members) - start), len(offsets))
                for start in range(0, len(members), batch_size)
            ]
            valid_mask = offsets < sizes[members, None]
            owners.append(members)
            pair_indices.append(
                np.where(
                    valid_mask,
                    order.take(starts[members, None] + offsets * valid_mask),
                    len(order),
                ).ravel()
            )
        pair_indices = np.concatenate(pair_indices)
        padded = (
            np.append(values, 0).take(pair_indices)
            for values in (self.partners, self.n, self.total)
        )
        return Stacks(np.array(shapes, np.intp), np.concatenate(owners), *padded)


class Ridge(NamedTuple):
    """Ridge solver minimizing each vector's sum of squared errors + ``regularization`` * rating count * squared norm.

    ``background`` is a weight for implicit feedback, where pairs are unique. Every fixed factor vector receives this
    additional weight, and unobserved pairs are treated as zero ratings.
    """

    rank: int
    regularization: float = REFIT_REGULARIZATION
    background: float = 0.0

    @property
    def n_moments(self) -> int:
        """Number of moments per factor vector."""
        return 1 + self.rank + self.rank * (self.rank + 1) // 2

    def background_moments(self, gram: np.ndarray) -> np.ndarray:
        """Compute the term added to every owner's moments from the Gram matrix of the fixed factors, rated or not."""
        return np.concatenate(
            [
                np.zeros(1 + self.rank),
                self.background * gram[np.triu_indices(self.rank)],
            ]
        )

    def moments(
        self, batches: Stacks, n_owners: int, fixed_factors: np.ndarray
    ) -> np.ndarray:
        """Compute each owner's partial moments from ``fixed_factors``."""
        rows, columns = np.triu_indices(self.rank)
        moments = np.tile(
            self.background_moments(fixed_factors.T @ fixed_factors), (n_owners, 1)
        )
        for owners, n_ratings, design, targets in batches.regressions(fixed_factors):
            moments[owners] += np.column_stack(
                [
                    n_ratings,
                    (targets[:, None] @ design)[:, 0],
                    (design.mT @ design)[:, rows, columns],
                ]
            )
        return moments

    def solve(self, moments: np.ndarray) -> np.ndarray:
        """Solve the regularized normal equations for each row of moments."""
        n_ratings, rhs, gram = self._unpack(moments)
        return self._solve_systems(gram, n_ratings, rhs)

    def fit(
        self, batches: Stacks, n_owners: int, fixed_factors: np.ndarray
    ) -> np.ndarray:
        """Fit owners whose pairs are all in ``batches``. Equivalent to :meth:`moments` followed by :meth:`solve`."""
        factors = np.zeros((n_owners, self.rank))
        background_gram = self.background * (fixed_factors.T @ fixed_factors)
        for owners, n_ratings, design, targets in batches.regressions(fixed_factors):
            if design.shape[1] < self.rank and not self.background:
                # With fewer pairs than dimensions, the dual system (one unknown per pair) is smaller than the primal.
                factors[owners] = (
                    self._solve_systems(design @ design.mT, n_ratings, targets)[:, None]
                    @ design
                )[:, 0]
            else:
                factors[owners] = self._solve_systems(
                    design.mT @ design + background_gram,
                    n_ratings,
                    (targets[:, None] @ design)[:, 0],
                )
        return factors

    def explained(self, moments: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Return each vector's explained sum of squares: the sum of squared ratings minus the sum of squared errors."""
        _, rhs, gram = self._unpack(moments)
        return 2 * np.vecdot(factors, rhs) - np.einsum(
            "gi,gij,gj->g", factors, gram, factors
        )

    def _unpack(self, moments: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, columns = np.triu_indices(self.rank)
        gram_indices = np.empty((self.rank, self.rank), dtype=np.intp)
        gram_indices[rows, columns] = gram_indices[columns, rows] = np.arange(
            1 + self.rank, self.n_moments
        )
        return (
            moments[:, 0],
            moments[:, 1 : 1 + self.rank],
            moments.take(gram_indices, axis=1),
        )

    def _solve_systems(
        self, matrices: np.ndarray, n_ratings: np.ndarray, rhs: np.ndarray
    ) -> np.ndarray:
        diagonal = np.arange(rhs.shape[1])
        penalties = np.maximum(
            self.regularization * n_ratings,
            MIN_RELATIVE_PENALTY * np.einsum("gii->g", matrices),
        )
        matrices[:, diagonal, diagonal] += penalties[:, None]
        return (1 + self.background) * np.linalg.solve(matrices, rhs[:, :, None])[
            :, :, 0
        ]
