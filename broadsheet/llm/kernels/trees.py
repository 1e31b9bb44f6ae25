"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

ROW_BATCH_SIZE = 4096


class BoostingConfig(NamedTuple):
    """Training hyperparameters. Split candidates come from at most ``n_bins`` quantile bins per feature."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    n_bins: int = 128
    l2: float = 1.0
    min_leaf_rows: int = 3
    min_gain: float = 1.0


class Forest(NamedTuple):
    """Tree ensemble in which node ``i`` routes a row to ``children[i, row[feature[i]] > threshold[i]]``.

    A leaf points to itself and adds its ``value`` to the log-odds.
    """

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees level by level for each batch of rows."""
        log_odds = np.full(len(features), self.base)
        for start in range(0, len(features), ROW_BATCH_SIZE):
            batch = features[start : start + ROW_BATCH_SIZE]
            nodes = np.tile(self.roots, (len(batch), 1))
            for _ in range(self.depth):
                goes_right = (
                    np.take_along_axis(batch, self.feature[nodes], axis=1)
                    > self.threshold[nodes]
                )
                nodes = self.children[nodes, goes_right.astype(np.intp)]
            log_odds[start : start + ROW_BATCH_SIZE] += self.value[nodes].sum(axis=1)
        return 1 / (1 + np.exp(-log_odds))


def boost(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    config: BoostingConfig,
) -> Forest:
    """Fit gradient-boosted trees using Newton steps on the log loss.

    Predictions are non-decreasing in features with constraint 1 and non-increasing in those with constraint -1. With
    no training rows, the model always predicts 0.5.
    """
    bin_edges = [
        _compute_bin_thresholds(values, config.n_bins) for values in features.T
    ]
    bins = np.stack(
        [
            np.searchsorted(edges, values)
            for edges, values in zip(bin_edges, features.T, strict=True)
        ],
        axis=1,
    )
    base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds, nodes = np.full(len(labels), base), []

    def grow_tree(
        row_indices: np.ndarray, depth: int, value_bounds: tuple[float, float]
    ) -> int:
        node = len(nodes)
        nodes.append(None)
        predicted = 1 / (1 + np.exp(-log_odds[row_indices]))
        gradients = predicted - labels[row_indices]
        hessians = predicted * (1 - predicted)
        split = depth and _find_best_split(
            bins[row_indices], gradients, hessians, constraints, value_bounds, config
        )
        if not split:
            value = config.learning_rate * np.clip(
                -gradients.sum() / (hessians.sum() + config.l2), *value_bounds
            )
            log_odds[row_indices] += value
            nodes[node] = (0, np.inf, (node, node), value)
            return node
        feature, split_bin, midpoint = split
        # For a constrained feature, bound both subtrees' leaf values at the midpoint to preserve monotonicity.
        lower = (value_bounds[0], midpoint)
        upper = (midpoint, value_bounds[1])
        child_bounds = {
            1: (lower, upper),
            -1: (upper, lower),
            0: (value_bounds, value_bounds),
        }[constraints[feature]]
        goes_left = bins[row_indices, feature] <= split_bin
        children = (
            grow_tree(row_indices[goes_left], depth - 1, child_bounds[0]),
            grow_tree(row_indices[~goes_left], depth - 1, child_bounds[1]),
        )
        nodes[node] = (feature, bin_edges[feature][split_bin], children, 0.0)
        return node

    roots = [
        grow_tree(np.arange(len(labels)), config.depth, (-np.inf, np.inf))
        for _ in range(config.n_trees)
    ]
    return Forest(
        base,
        config.depth,
        np.array(roots),
        *(np.array(column) for column in zip(*nodes, strict=True)),
    )


def _compute_bin_thresholds(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return thresholds halfway between each quantile and the next larger value."""
    if not len(values):
        return values
    distinct = np.unique(values)
    indices = np.unique(
        np.searchsorted(
            distinct, np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
        )
    )
    indices = indices[indices < len(distinct) - 1]
    return (distinct[indices] + distinct[indices + 1]) / 2


def _find_best_split(
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    constraints: np.ndarray,
    value_bounds: tuple[float, float],
    config: BoostingConfig,
) -> tuple[int, int, float] | None:
    """Return the feature, last left bin and midpoint of the child values for the best valid split, if any."""

    def compute_value_and_gain(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        value = np.clip(-sums[0] / (sums[1] + config.l2), *value_bounds)
        return value, -2 * sums[0] * value - (sums[1] + config.l2) * value**2

    histograms = [
        [np.bincount(column, weights, config.n_bins) for column in bins.T]
        for weights in (gradients, hessians, None)
    ]
    left = np.cumsum(histograms, axis=2)
    right = left[:, :, -1:] - left
    (left_value, left_gain), (right_value, right_gain) = compute_value_and_gain(
        left
    ), compute_value_and_gain(right)
    is_monotonic = constraints[:, None] * (right_value - left_value) >= 0
    is_valid = is_monotonic & (np.minimum(left[2], right[2]) >= config.min_leaf_rows)
    gains = np.where(is_valid, left_gain + right_gain - left_gain[:, -1:], -np.inf)
    best = np.unravel_index(gains.argmax(), gains.shape)
    return (
        (*best, (left_value[best] + right_value[best]) / 2)
        if gains[best] > config.min_gain
        else None
    )
