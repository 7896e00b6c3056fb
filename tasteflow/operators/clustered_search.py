"""Approximate top-k search by dot product that prunes clusters of targets unlikely to contain a top-k result.

Each cluster is enclosed in an ellipsoid, which gives an upper bound on the scores of its members. A query probes the
clusters in descending order of bound and stops when no remaining bound exceeds its current k-th best score. A query
that excludes many targets probes more clusters, so exclusions do not shorten its results. The only approximation is
that the bound ignores the outer shell of each ellipsoid, as few members lie there in any one direction.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tasteflow.functions.arrays import to_matrix, to_ragged
from tasteflow.operators.matching import ArrowRows, TopKSearch, TargetVectors

CLUSTER_COUNT_FACTOR = 1.5
SAMPLE_PER_CLUSTER = 32
LLOYD_ITERATIONS = 4
ASSIGNMENT_BATCH_SIZE = 1_024
MAX_CLUSTER_SIZE = 1_024
QUERY_BATCH_SIZE = 4_096


def _assign_to_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids * centroids).sum(axis=1) / 2
    batches = np.split(
        vectors, range(ASSIGNMENT_BATCH_SIZE, len(vectors), ASSIGNMENT_BATCH_SIZE)
    )
    return np.concatenate(
        [(batch @ centroids.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )


def _k_means(vectors: np.ndarray) -> list[np.ndarray]:
    """Return the row indices of each cluster. Oversized clusters, e.g. of many identical vectors, are split."""
    n_clusters = math.ceil(CLUSTER_COUNT_FACTOR * math.sqrt(len(vectors)))
    sample = np.random.default_rng(0).permutation(vectors)[
        : SAMPLE_PER_CLUSTER * n_clusters
    ]
    centroids = sample[:n_clusters]
    for _ in range(LLOYD_ITERATIONS):
        _, labels, sizes = np.unique(
            _assign_to_centroids(sample, centroids),
            return_inverse=True,
            return_counts=True,
        )
        centroids = np.column_stack(
            [np.bincount(labels, values) / sizes for values in sample.T]
        )
    labels = _assign_to_centroids(vectors, centroids)
    clusters = np.split(np.argsort(labels, kind="stable"), np.bincount(labels).cumsum())
    return [
        rows[i : i + MAX_CLUSTER_SIZE]
        for rows in clusters
        for i in range(0, len(rows), MAX_CLUSTER_SIZE)
    ]


class ClusteredTargets(NamedTuple):
    """A cluster index over ``targets``, with bounding ellipsoids defined by ``centres`` and ``shapes``.

    ``members`` holds the row indices of each cluster. ``homes`` maps each row to its cluster, and ``seats`` to its
    position within that cluster.
    """

    targets: TargetVectors
    members: list[np.ndarray]
    homes: np.ndarray
    seats: np.ndarray
    centres: np.ndarray
    shapes: np.ndarray

    @staticmethod
    def of(targets: TargetVectors) -> "ClusteredTargets":
        """Build the index. Each ellipsoid is its cluster's covariance, scaled to enclose all members."""
        n_targets, rank = targets.vectors.shape
        members = _k_means(targets.vectors) if n_targets else []
        labels, positions = np.zeros((2, n_targets), np.intp)
        centroids = np.zeros((len(members), rank))
        shapes = np.zeros((len(members), rank, rank))
        for cluster, rows in enumerate(members):
            labels[rows], positions[rows], centroids[cluster] = (
                cluster,
                range(len(rows)),
                targets.vectors[rows].mean(axis=0),
            )
            offsets = targets.vectors[rows] - centroids[cluster]
            scatter = offsets.T @ offsets
            shapes[cluster] = (
                scatter
                * np.vecdot(
                    offsets @ np.linalg.pinv(scatter, hermitian=True), offsets
                ).max()
            )
        return ClusteredTargets(targets, members, labels, positions, centroids, shapes)

    def bounds(self, queries: np.ndarray, scale: float) -> np.ndarray:
        """Return each query's maximum score within each ellipsoid, after scaling the ellipsoid by ``scale``.

        A cluster with barely more members than dimensions has them all on its boundary, so it is shrunk less or not
        at all.
        """
        boundary_weight = (
            np.minimum(1, 2 * queries.shape[1] / np.bincount(self.homes)) ** 2
        )
        outer_products = (queries[:, :, None] * queries[:, None, :]).reshape(
            len(queries), -1
        )
        squared_extents = outer_products @ self.shapes.reshape(len(self.shapes), -1).T
        return queries @ self.centres.T + (
            scale + (1 - scale) * boundary_weight
        ) * np.sqrt(squared_extents.clip(min=0))


class _TopKBuffer:
    """The running top-k ``scores`` and target ``rows`` for a batch of queries, with each query's lowest score first."""

    def __init__(
        self, vectors: np.ndarray, barred: pa.Array, index: ClusteredTargets, k: int
    ):
        self._vectors = vectors
        self._clustered = index
        self._k = k
        self.scores = np.full((len(vectors), k), -np.inf)
        self.rows = np.zeros((len(vectors), k), np.intp)
        (n_excluded, excluded_ids), target_ids = to_ragged(barred), index.targets.ids
        rows = np.searchsorted(target_ids, excluded_ids).clip(max=len(target_ids) - 1)
        matched = np.flatnonzero(target_ids[rows] == excluded_ids)
        matched = matched[np.argsort(index.homes[rows[matched]])]
        self._barring = np.repeat(np.arange(len(vectors)), n_excluded)[matched]
        self._barred_seats = index.seats[rows[matched]]
        self._barred_from = np.searchsorted(
            index.homes[rows[matched]], np.arange(len(index.members) + 1)
        )

    def visit(self, cluster: int, query_idx: np.ndarray) -> None:
        """Score a cluster for the given queries and update their top k. ``query_idx`` must be in ascending order."""
        members = self._clustered.members[cluster]
        exclusions = slice(*self._barred_from[cluster : cluster + 2])
        scores = self._vectors[query_idx] @ self._clustered.targets.vectors[members].T
        positions = np.searchsorted(query_idx, self._barring[exclusions]).clip(
            max=len(query_idx) - 1
        )
        is_active = query_idx[positions] == self._barring[exclusions]
        scores[positions[is_active], self._barred_seats[exclusions][is_active]] = (
            -np.inf
        )

        improved = scores.max(axis=1) > self.scores[query_idx, 0]
        query_idx = query_idx[improved]
        row_idx = np.arange(np.count_nonzero(improved))[:, None]
        merged_scores = np.hstack([self.scores[query_idx], scores[improved]])
        top_k = np.argpartition(merged_scores, len(members), axis=1)[:, len(members) :]
        previous_rows = self.rows[query_idx[:, None], top_k.clip(max=self._k - 1)]
        self.rows[query_idx] = np.where(
            top_k < self._k, previous_rows, members.take(top_k - self._k, mode="clip")
        )
        self.scores[query_idx] = merged_scores[row_idx, top_k]


@dataclass(frozen=True)
class ClusteredSearch(TopKSearch):
    """An approximate :class:`TopKSearch` that returns full-length results with exact scores.

    It may miss a few targets unless ``reach``, the ellipsoid scale factor, is 1.
    """

    reach: float = 0.7

    def targets(self, table: pa.Table) -> ClusteredTargets:
        """Build a cluster index over the distinct targets of an Arrow table."""
        return ClusteredTargets.of(super().targets(table))

    def run(
        self, queries: ArrowRows, targets: ClusteredTargets
    ) -> Iterator[pa.RecordBatch]:
        """Search ``targets`` for a batch of queries, excluding the target ids that each query lists in ``barred``."""
        if targets.members:
            for start in range(0, len(queries), QUERY_BATCH_SIZE):
                yield self._best_first(queries.slice(start, QUERY_BATCH_SIZE), targets)

    def _best_first(
        self, queries: ArrowRows, index: ClusteredTargets
    ) -> pa.RecordBatch:
        """Run a best-first search, doubling the number of clusters considered per query in each iteration.

        Within an iteration, each cluster is scored once for all queries that probe it.
        """
        vectors = to_matrix(queries["features"], self.rank)
        top_k = _TopKBuffer(vectors, queries["barred"], index, self.k)
        bounds = index.bounds(vectors, self.reach)
        order = np.argsort(-bounds, axis=1)
        row_idx = np.arange(len(vectors))[:, None]
        probe_start = 0
        probe_end = 2 + 2 * self.k * len(index.members) // len(index.homes)
        while (
            should_probe := bounds[row_idx, order[:, probe_start:probe_end]]
            > top_k.scores[:, :1]
        ).any():
            probes = np.sort(
                order[:, probe_start:probe_end][should_probe] * len(vectors)
                + np.nonzero(should_probe)[0]
            )
            clusters, probe_queries = np.divmod(probes, len(vectors))
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(clusters, prepend=-1)), len(probes)]
            ):
                top_k.visit(clusters[start], probe_queries[start:end])
            probe_start, probe_end = probe_end, 2 * probe_end

        target_ids, features = index.targets
        scores = sum(
            x[:, None] * y.take(top_k.rows) for x, y in zip(vectors.T, features.T)
        )
        if self.decimals is not None:
            scores = scores.round(self.decimals)
        scores[np.isinf(top_k.scores)] = -np.inf
        ranked = np.lexsort((top_k.rows, -scores))
        rows = top_k.rows[row_idx, ranked]
        scores = scores[row_idx, ranked]
        query_idx, positions = valid = np.nonzero(scores > -np.inf)
        query_ids = np.asarray(queries[self.query_key])
        return pa.record_batch(
            [
                query_ids[query_idx],
                positions.astype(np.int32) + 1,
                target_ids[rows[valid]],
                scores[valid],
            ],
            names=[self.query_key, "place", self.target_key, "score"],
        )
