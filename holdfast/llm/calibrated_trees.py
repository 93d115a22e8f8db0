"""Gradient-boosted trees for a bounded sample of dense rows, with isotonic calibration."""

from dataclasses import dataclass

import numpy as np

DEPTH = 3
BINS = 64
LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Trees:
    """Complete binary trees, one per array row. Node ``n`` has children ``2n`` and ``2n + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.leaves))
        nodes = np.ones((len(x), len(trees)), dtype=np.intp)
        for _ in range(DEPTH):
            values = np.take_along_axis(x, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[trees, nodes])
        return self.leaves[trees, nodes - 2**DEPTH].sum(axis=1)


@dataclass(frozen=True)
class CalibratedTrees:
    """Boosted trees and the isotonic calibration curve that maps margins to probabilities."""

    trees: Trees
    margins: np.ndarray
    chances: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.trees.margins(x), self.margins, self.chances)


def fit_calibrated_trees(
    x: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    folds: np.ndarray,
    rounds: int,
) -> CalibratedTrees:
    """Fit boosted trees on all rows and calibrate them on out-of-fold margins."""
    oof_margins = np.zeros(len(x))
    for fold in np.unique(folds):
        held_out = folds == fold
        oof_margins[held_out] = fit_boosted_trees(
            x[~held_out], labels[~held_out], rounds
        ).margins(x[held_out])
    return CalibratedTrees(
        fit_boosted_trees(x, labels, rounds),
        *fit_isotonic(oof_margins, labels, weights)
    )


def fit_boosted_trees(
    x: np.ndarray, labels: np.ndarray, rounds: int, learning_rate: float = 0.15
) -> Trees:
    """Fit trees on binned features using Newton boosting with log loss.

    Each tree uses a random half of the features, so no single feature dominates the model.
    """
    bin_edges = np.array([_compute_bin_edges(column) for column in x.T])
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, x.T)]
    )
    shape = (rounds, 2**DEPTH)
    rng = np.random.default_rng(0)
    trees = Trees(np.zeros(shape, dtype=np.intp), np.zeros(shape), np.zeros(shape))
    margins = np.zeros(len(x))
    for tree in range(rounds):
        probs = np.exp(-np.logaddexp(0, -margins))
        gradients, hessians = probs - labels, probs * (1 - probs)
        feature_subset = rng.permutation(len(bin_edges))[: (len(bin_edges) + 1) // 2]
        nodes = np.zeros(len(x), dtype=np.intp)
        for n_nodes in 2 ** np.arange(DEPTH):
            best_column, last_bin = _best_splits(
                bins[:, feature_subset], nodes, n_nodes, gradients, hessians
            )
            feature = feature_subset[best_column]
            trees.features[tree, n_nodes : 2 * n_nodes] = feature
            trees.thresholds[tree, n_nodes : 2 * n_nodes] = bin_edges[feature, last_bin]
            nodes = 2 * nodes + (
                bins[np.arange(len(x)), feature[nodes]] > last_bin[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, values, 2**DEPTH) for values in (gradients, hessians)
        )
        trees.leaves[tree] = -learning_rate * grad_sum / (hess_sum + LEAF_L2_PENALTY)
        margins += trees.leaves[tree, nodes]
    return trees


def fit_isotonic(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve with the pool adjacent violators algorithm; return its knots."""
    points, inverse = np.unique(x, return_inverse=True)
    point_weights = np.bincount(inverse, weights)
    sums = np.bincount(inverse, weights * y)
    pools = []
    for point, weight, total in zip(points, point_weights, sums):
        low = point
        while pools and pools[-1][3] / pools[-1][2] >= total / weight:
            low, _, pooled_weight, pooled_total = pools.pop()
            weight, total = weight + pooled_weight, total + pooled_total
        pools.append((low, point, weight, total))
    knots = {
        end: total / weight for low, high, weight, total in pools for end in (low, high)
    }
    return np.array(list(knots)), np.array(list(knots.values()))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges at midpoints between distinct values. The last is always infinite."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= BINS:
        midpoints = midpoints[np.linspace(0, len(midpoints) - 1, BINS - 1).astype(int)]
    return np.append(midpoints, np.full(BINS - len(midpoints), np.inf))


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split column and the last bin routed to its left child."""
    n_columns = bins.shape[1]
    cell_idx = (
        (nodes[:, None] * n_columns + np.arange(n_columns)) * BINS + bins
    ).ravel()

    def sum_by_child(values: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            cell_idx, np.repeat(values, n_columns), n_nodes * n_columns * BINS
        )
        left = sums.reshape(n_nodes, n_columns, BINS).cumsum(axis=2)
        return np.stack([left, left[..., -1:] - left])

    gains = (
        sum_by_child(gradients) ** 2 / (sum_by_child(hessians) + LEAF_L2_PENALTY)
    ).sum(axis=0)
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), BINS)
