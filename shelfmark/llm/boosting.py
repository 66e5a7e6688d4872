"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays.

Trees are grown on histograms with second-order updates (Chen and Guestrin, 2016). Splits that violate a
constraint are rejected, and weight bounds are propagated to child nodes so that deeper leaves also satisfy it.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BINS = 256


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size and regularization."""

    trees: int = 40
    depth: int = 4
    learning_rate: float = 0.3
    leaf_penalty: float = 1.0
    min_leaf_rows: int = 3
    min_gain: float = 0.05


@dataclass(frozen=True)
class TreeEnsemble:
    """The nodes of all trees in parallel arrays. Leaves point to themselves, so traversal always takes ``depth`` steps."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, vectorized over all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return sigmoid(self.value[nodes].sum(axis=1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 * (1.0 + np.tanh(0.5 * log_odds))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    settings: BoostingSettings = BoostingSettings(),
) -> TreeEnsemble:
    """Fit an ensemble that is non-decreasing in features with constraint 1 and non-increasing in those with -1.

    The first tree is a single leaf with the smoothed base rate, so an empty training set always predicts 0.5.
    """
    builder = _TreeBuilder(features, np.asarray(monotone_constraints), settings)
    all_rows = np.arange(len(labels))
    roots = [
        builder.add_leaf(
            all_rows, np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
    ]
    for _ in range(settings.trees):
        probabilities = sigmoid(builder.log_odds)
        roots.append(
            builder.grow(
                all_rows,
                probabilities - labels,
                probabilities * (1 - probabilities),
                settings.depth,
            )
        )
    return TreeEnsemble(
        *map(np.array, zip(*builder.nodes, strict=True)),
        np.array(roots),
        settings.depth
    )


class _TreeBuilder:
    """Appends trees to a flat node list and keeps the training rows' log-odds up to date."""

    def __init__(
        self,
        features: np.ndarray,
        monotone_constraints: np.ndarray,
        settings: BoostingSettings,
    ) -> None:
        self.directions = monotone_constraints
        self.settings = settings
        self.thresholds = [_compute_split_thresholds(column) for column in features.T]
        self.bins = np.array(
            list(map(np.searchsorted, self.thresholds, features.T)), np.uint8
        )
        self.log_odds = np.zeros(len(features))
        self.nodes: list[tuple[int, float, int, int, float]] = []

    def add_leaf(self, rows: np.ndarray, value: float) -> int:
        """Add a leaf for the given rows and return its node index."""
        self.log_odds[rows] += value
        node_index = len(self.nodes)
        self.nodes.append((0, 0.0, node_index, node_index, value))
        return node_index

    def grow(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        depth: int,
        bounds: tuple[float, float] = (-np.inf, np.inf),
    ) -> int:
        """Grow a subtree for the given rows, with weights clipped to ``bounds``, and return its root index."""
        row_stats = [gradients[rows], hessians[rows], np.ones(len(rows))]
        totals = np.sum(row_stats, axis=1)
        weight, parent_gain = self._best_step(totals, bounds)
        if depth == 0:
            return self.add_leaf(rows, self.settings.learning_rate * weight)

        bins = self.bins.take(rows, axis=1)
        left_sums = np.cumsum(
            [
                [np.bincount(column, stat, _MAX_BINS) for column in bins]
                for stat in row_stats
            ],
            axis=2,
        )
        right_sums = totals[:, None, None] - left_sums
        left_weights, left_gains = self._best_step(left_sums, bounds)
        right_weights, right_gains = self._best_step(right_sums, bounds)
        is_monotone = self.directions[:, None] * (right_weights - left_weights) >= 0
        is_valid_split = is_monotone & (
            np.minimum(left_sums[2], right_sums[2])
            >= max(self.settings.min_leaf_rows, 1)
        )
        gains = np.where(
            is_valid_split, left_gains + right_gains - parent_gain, -np.inf
        )
        feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        if gains[feature, split_bin] <= self.settings.min_gain:
            return self.add_leaf(rows, self.settings.learning_rate * weight)

        midpoint = (
            left_weights[feature, split_bin] + right_weights[feature, split_bin]
        ) / 2
        lower_range = (bounds[0], midpoint)
        upper_range = (midpoint, bounds[1])
        bounds_by_child = {
            1: (lower_range, upper_range),
            0: (bounds, bounds),
            -1: (upper_range, lower_range),
        }[self.directions[feature]]
        rows_by_child = (
            rows[bins[feature] <= split_bin],
            rows[bins[feature] > split_bin],
        )
        children = [
            self.grow(child_rows, gradients, hessians, depth - 1, child_bounds)
            for child_rows, child_bounds in zip(
                rows_by_child, bounds_by_child, strict=True
            )
        ]
        self.nodes.append(
            (feature, self.thresholds[feature][split_bin], *children, 0.0)
        )
        return len(self.nodes) - 1

    def _best_step(
        self, sums: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaf weight (the Newton step clipped to ``bounds``) and its loss reduction."""
        gradient = sums[0]
        hessian = sums[1] + self.settings.leaf_penalty
        weight = np.clip(-gradient / hessian, *bounds)
        return weight, -weight * (gradient + weight * hessian / 2)


def _compute_split_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values as split thresholds.

    If there are too many, take half at evenly spaced ranks and half from the widest relative gaps.
    """
    unique_values = np.unique(values)
    midpoints = (unique_values[1:] + unique_values[:-1]) / 2
    if len(midpoints) < _MAX_BINS:
        return midpoints
    quantile_indices = np.linspace(0, len(midpoints) - 1, _MAX_BINS // 2).astype(int)
    widest_gap_indices = np.argsort(
        np.diff(unique_values)
        / np.maximum(np.abs(unique_values[1:]), np.abs(unique_values[:-1]))
    )[1 - _MAX_BINS // 2 :]
    return midpoints[np.union1d(quantile_indices, widest_gap_indices)]
