"""Histogram-based gradient-boosted decision trees for binary classification (Friedman, 2001), using Newton steps.

Trees are complete and stored as arrays, so traversal takes one vectorized operation per level for a batch of rows.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 32
# Split finding samples from the rows whose absolute residual exceeds this tolerance. Leaf values use all rows.
_CONVERGENCE_TOLERANCE = 0.005


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as arrays with one row per tree.

    Node ``i`` branches to ``2 * i + 2`` if its feature exceeds its threshold, otherwise to ``2 * i + 1``.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        values = rows.ravel()
        row_starts = np.arange(len(rows)) * rows.shape[1]
        total = np.zeros(len(rows))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.zeros(len(rows), np.int64)
            for _ in range(len(features).bit_length()):
                node = (
                    2 * node
                    + 1
                    + (values[row_starts + features[node]] > thresholds[node])
                )
            total += leaves[node - len(features)]
        return total


def fit(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 120,
    depth: int = 6,
    learning_rate: float = 0.25,
    feature_share: float = 0.4,
    l2: float = 1.0,
    max_split_samples: int = 10_000,
    seed: int = 0,
) -> BoostedTrees:
    """Fit the ensemble by minimising the logistic loss.

    Each tree samples a ``feature_share`` fraction of the features so that no single feature dominates. Split finding
    uses at most ``max_split_samples`` rows per tree.
    """
    rng = np.random.default_rng(seed)
    edges = np.array([_bin_edges(column) for column in rows.T])
    bins = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, rows.T)
        ],
        np.uint8,
    )
    features = np.zeros((n_trees, 2**depth - 1), np.int64)
    thresholds = np.zeros((n_trees, 2**depth - 1), rows.dtype)
    leaves = np.zeros((n_trees, 2**depth))
    log_odds = np.zeros(len(rows))
    row_indices = np.arange(len(rows))
    for tree in range(n_trees):
        probability = 1 / (1 + np.exp(-log_odds))
        gradient, hessian = labels - probability, probability * (1 - probability)
        sampled_cols = rng.choice(
            len(bins), max(1, round(feature_share * len(bins))), replace=False
        )
        sampled_rows = rng.permutation(
            np.flatnonzero(np.abs(gradient) > _CONVERGENCE_TOLERANCE)
        )[:max_split_samples]
        sampled_bins = bins[np.ix_(sampled_cols, sampled_rows)]
        grad_hess, node = (gradient[sampled_rows], hessian[sampled_rows]), np.zeros(
            len(rows), np.int64
        )
        for level in range(depth):
            hist_offsets = node[sampled_rows] * _BINS
            gains = [
                _compute_split_gains(hist_offsets + bin_ids, 2**level, *grad_hess, l2)
                for bin_ids in sampled_bins
            ]
            best_col, best_bin = np.divmod(np.hstack(gains).argmax(axis=1), _BINS)
            nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            features[tree, nodes], thresholds[tree, nodes] = (
                sampled_cols[best_col],
                edges[sampled_cols[best_col], best_bin],
            )
            node = 2 * node + (
                bins[sampled_cols[best_col][node], row_indices] > best_bin[node]
            )
        grad_sum, hess_sum = (
            np.bincount(node, weights, 2**depth) for weights in (gradient, hessian)
        )
        leaves[tree] = learning_rate * grad_sum / (hess_sum + l2)
        log_odds += leaves[tree, node]
    return BoostedTrees(features, thresholds, leaves)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the inclusive upper edge of each bin. Low-cardinality columns get one bin per distinct value."""
    edges = np.unique(column)
    if len(edges) >= _BINS:
        edges = np.unique(
            np.quantile(column, np.linspace(0, 1, _BINS)[:-1], method="lower")
        )
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def _compute_split_gains(
    hist_indices: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l2: float,
) -> np.ndarray:
    """Return the loss reduction from splitting each node after each bin, up to a per-node constant."""
    grad_sum, hess_sum = (
        np.bincount(hist_indices, weights, n_nodes * _BINS)
        .reshape(n_nodes, _BINS)
        .cumsum(axis=1)
        for weights in (gradient, hessian)
    )
    return grad_sum**2 / (hess_sum + l2) + (grad_sum[:, -1:] - grad_sum) ** 2 / (
        hess_sum[:, -1:] - hess_sum + l2
    )
