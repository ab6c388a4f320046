"""Task-level routines for the pivot-distance index: pivot fitting, score bounds and per-shard search.

An *annulus* holds vectors that share their nearest pivot and lie within a range of distances from it (Jagadish et al.,
"iDistance", 2005). Bounds use floating point and are padded to cover rounding error. Scores are exact integers.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridelens.llm.arrays import Ragged, bounded_slices, concat_ranges

# Sentinel below any valid score. Marks empty top-k slots and is the threshold for queries with fewer than k candidates.
NO_SCORE = np.iinfo(np.int64).min

_TOLERANCE = 1e-6
_MAX_CELLS_PER_BATCH = 1 << 21
_KMEANS_ITERATIONS = 8


def to_padded_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert integer lists to zero-padded matrix rows.

    Components beyond ``dimensions`` are truncated, since they would only be multiplied by zero.
    """
    lists = Ragged.of_lengths(
        vectors.flatten().to_numpy(), pc.list_value_length(vectors).to_numpy()
    )
    col_indices = concat_ranges(0, lists.lengths)
    matrix = np.zeros((len(lists), dimensions), np.int64)
    in_bounds = col_indices < dimensions
    matrix[lists.rows()[in_bounds], col_indices[in_bounds]] = lists.values[in_bounds]
    return matrix


def row_slices(num_rows: int, columns: int) -> list[slice]:
    """Split rows into batches that limit the size of a matrix with the given number of columns."""
    return list(bounded_slices(np.full(num_rows, columns), _MAX_CELLS_PER_BATCH))


def norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(float), axis=1)


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        norms(vectors)[:, None] ** 2
        + norms(pivots) ** 2
        - 2 * vectors.astype(float) @ pivots.T
    )
    return np.sqrt(squared_distances.clip(min=0))


def fit_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Fit up to ``max_pivots`` k-means centroids, initialized from the first rows and rounded to integers."""
    pivots = np.unique(sample[:max_pivots], axis=0).astype(float)
    for _ in range(_KMEANS_ITERATIONS):
        batches = row_slices(len(sample), len(pivots))
        assignments = np.concatenate(
            [distances(sample[batch], pivots).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(pivots)
        counts = np.bincount(assignments, minlength=len(pivots))
        np.add.at(sums, assignments, sample.astype(float))
        pivots = np.rint(sums[counts > 0] / counts[counts > 0, None])
    return pivots


@dataclass(frozen=True)
class Outlines:
    """Per-annulus pruning statistics: ``pivot``, ``inner`` and ``outer`` radius, and maximum norm (``longest``)."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    @classmethod
    def of(cls, annuli: pa.Table) -> "Outlines":
        return cls(
            *(
                annuli[name].to_numpy()
                for name in ("pivot", "inner", "outer", "longest")
            )
        )

    def bounds(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Compute an upper bound on the inner product for each query and annulus.

        By the triangle inequality, the distance from query q to a vector x is at least the gap between the annulus
        and q's distance to the pivot, and 2<q, x> = |q|^2 + |x|^2 - |q - x|^2. The score of x also cannot exceed
        that of its pivot by more than |q| times its radius.
        """
        pivot_ids, inverse = np.unique(self.pivot, return_inverse=True)
        query_norm = norms(queries)[:, None]
        radius = distances(queries, pivots[pivot_ids])[:, inverse]
        gap = np.maximum(self.inner - radius, radius - self.outer).clip(min=0)
        gap_bound = (query_norm**2 + self.longest**2 - gap**2) / 2
        pivot_bound = (queries.astype(float) @ pivots[pivot_ids].T)[
            :, inverse
        ] + query_norm * self.outer
        tightest_bound = np.minimum(
            np.minimum(gap_bound, pivot_bound), query_norm * self.longest
        )
        return (
            tightest_bound + _TOLERANCE * (query_norm + self.longest + self.outer) ** 2
        )

    def homes(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """For each query, return the index of the closest annulus around its nearest pivot."""
        radius = distances(queries, pivots)[:, self.pivot]
        gap = np.maximum(self.inner - radius, radius - self.outer)
        return np.where(
            radius == radius.min(axis=1, keepdims=True), gap, np.inf
        ).argmin(axis=1)


class TopKCandidates:
    """Running top-k candidates per query, in rank order. Scores below a query's threshold can be pruned."""

    def __init__(self, thresholds: np.ndarray, k: int) -> None:
        self.floors = thresholds.copy()
        self.scores = np.full((len(thresholds), k), NO_SCORE)
        self.ids = np.zeros((len(thresholds), k), np.int64)
        self.compared = np.zeros(len(thresholds), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the top k of the given queries with their scores against a shared batch of candidates."""
        self.compared[query_idx] += len(ids)
        meets_threshold = scores.max(axis=1) >= self.floors[query_idx]
        query_idx = query_idx[meets_threshold]
        scores = scores[meets_threshold]
        kth_score = self.scores[query_idx, -1:]
        kth_id = self.ids[query_idx, -1:]
        improves_top_k = (
            (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        ).any(axis=1)
        query_idx = query_idx[improves_top_k]
        scores = scores[improves_top_k]

        all_ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        all_scores = np.hstack([self.scores[query_idx], scores])
        top_idx = np.lexsort([all_ids, ~all_scores])[:, : self.ids.shape[1]]
        self.ids[query_idx], self.scores[query_idx] = (
            np.take_along_axis(a, top_idx, 1) for a in (all_ids, all_scores)
        )
        self.floors[query_idx] = np.maximum(
            self.floors[query_idx], self.scores[query_idx, -1]
        )


class Shard:
    """An index shard containing consecutive annuli and their vectors."""

    def __init__(
        self, annuli: pa.Table, pivots: np.ndarray, component: np.dtype
    ) -> None:
        self._pivots = pivots
        self._outlines = Outlines.of(annuli)
        self._ids = [
            np.frombuffer(packed.as_buffer(), np.int64) for packed in annuli["ids"]
        ]
        self._vectors = [
            np.frombuffer(packed.as_buffer(), component).reshape(-1, pivots.shape[1])
            for packed in annuli["vectors"]
        ]

    def search(
        self,
        queries: np.ndarray,
        self_ids: np.ndarray | None,
        thresholds: np.ndarray,
        k: int,
    ) -> TopKCandidates:
        """Find each query's top k, scanning annuli by descending upper bound until none can reach its k-th score.

        The rank limit doubles on each iteration so that queries scanning the same annulus share a matrix product.
        """
        bounds = self._outlines.bounds(queries, self._pivots)
        top_k = TopKCandidates(thresholds, k)
        ranks = np.argsort(np.argsort(-bounds, axis=1), axis=1)
        max_query_norm = norms(queries).max()
        start_rank, end_rank = 0, 1
        while (
            scan_mask := (ranks >= start_rank)
            & (ranks < end_rank)
            & (bounds >= top_k.floors[:, None])
        ).any():
            for annulus in np.flatnonzero(scan_mask.any(axis=0)):
                query_idx = np.flatnonzero(
                    scan_mask[:, annulus] & (bounds[:, annulus] >= top_k.floors)
                )
                ids = self._ids[annulus]
                max_abs_sum = max_query_norm * self._outlines.longest[annulus]
                scores = _inner_products(
                    queries[query_idx], self._vectors[annulus], max_abs_sum
                )
                if self_ids is not None:
                    scores[self_ids[query_idx, None] == ids] = NO_SCORE
                top_k.offer(query_idx, ids, scores.astype(np.int64))
            start_rank, end_rank = end_rank, 2 * end_rank
        return top_k


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, max_abs_sum: float
) -> np.ndarray:
    """Compute inner products using the fastest dtype that is exact for sums up to ``max_abs_sum``."""
    dtype = (
        float if max_abs_sum < 2**52 else np.int64 if max_abs_sum < 2**62 else object
    )
    return queries.astype(dtype) @ vectors.astype(dtype).T
