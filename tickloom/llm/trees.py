"""Gradient-boosted trees for binary classification, with monotonic constraints."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2_REGULARIZATION = 1.0
_MIN_LEAF_ROWS = 3
_MIN_GAIN = 1e-3


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as four parallel node arrays.

    A row moves from a node to `child`, or to `child + 1` if its `feature` value exceeds
    `threshold`. A leaf points to itself and has an infinite threshold, so traversal can be
    vectorized as `depth` steps over all rows and trees.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.child[nodes] + (values > self.threshold[nodes])
        return _logistic(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    num_trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.2,
) -> Forest:
    """Fit gradient-boosted trees with logistic loss to labels between 0 and 1.

    The predicted probability is non-decreasing in features with constraint 1, and non-increasing in
    those with -1. With no training rows, the model always predicts 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, np.asarray(monotone_constraints), learning_rate)
    margins, roots = np.full(len(labels), bias), []
    for _ in range(num_trees):
        predicted = _logistic(margins)
        roots.append(len(builder.nodes))
        margins += builder.add_tree(
            predicted - labels, predicted * (1 - predicted), depth
        )
    return Forest(
        bias, depth, np.array(roots), *map(np.array, zip(*builder.nodes, strict=True))
    )


class _TreeBuilder:
    """Builds trees from histograms over quantile bins, appending to a shared node list."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, learning_rate: float
    ):
        self._cuts = [_compute_bin_thresholds(column) for column in features.T]
        self._bins = np.array(
            [np.searchsorted(*pair) for pair in zip(self._cuts, features.T)]
        )
        self._directions = constraints
        self._learning_rate = learning_rate
        self.nodes: list[tuple[int, float, int, float] | None] = []

    def add_tree(
        self, gradient: np.ndarray, hessian: np.ndarray, depth: int
    ) -> np.ndarray:
        """Add a tree that takes one Newton step, and return its output for each row."""
        steps = np.zeros(len(gradient))
        pending = [(len(self.nodes), np.arange(len(gradient)), depth, -np.inf, np.inf)]
        self.nodes.append(None)
        while pending:
            node, rows, remaining_depth, low, high = pending.pop()
            grad_hess = gradient[rows], hessian[rows]
            split = (
                self._best_split(rows, *grad_hess, low, high)
                if remaining_depth
                else None
            )
            if split is None:
                step = (
                    self._learning_rate
                    * _leaf_value_and_gain(*map(np.sum, grad_hess), low, high)[0]
                )
                self.nodes[node], steps[rows] = (0, np.inf, node, step), step
                continue
            feature, split_bin, mid = split
            child = len(self.nodes)
            self.nodes[node] = (feature, self._cuts[feature][split_bin], child, 0.0)
            self.nodes += [None, None]
            # Under a monotonic constraint, `mid` bounds the leaf values of both subtrees.
            constraint = self._directions[feature]
            intervals = [(low, mid), (mid, high)]
            bounds = intervals[::constraint] if constraint else [(low, high)] * 2
            right_mask = self._bins[feature, rows] > split_bin
            pending.append((child, rows[~right_mask], remaining_depth - 1, *bounds[0]))
            pending.append(
                (child + 1, rows[right_mask], remaining_depth - 1, *bounds[1])
            )
        return steps

    def _best_split(
        self,
        rows: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
        low: float,
        high: float,
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, mean of the child values), or None."""
        bins = self._bins[:, rows]
        histograms = [
            [np.bincount(b, w, _BINS) for b in bins] for w in (gradient, hessian, None)
        ]
        left = np.cumsum(histograms, axis=2)
        right = left[:, :, -1:] - left
        left_value, left_gain = _leaf_value_and_gain(left[0], left[1], low, high)
        right_value, right_gain = _leaf_value_and_gain(right[0], right[1], low, high)
        gain = left_gain + right_gain - left_gain[:, -1:]
        gain[np.minimum(left[2], right[2]) < _MIN_LEAF_ROWS] = 0
        gain[self._directions[:, None] * (right_value - left_value) < 0] = 0
        best = np.unravel_index(gain.argmax(), gain.shape)
        if gain[best] < _MIN_GAIN:
            return None
        return *best, (left_value[best] + right_value[best]) / 2


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return fewer than `_BINS` thresholds, each midway from a quantile to the next larger value."""
    sorted_values = np.sort(column)
    quantiles = sorted_values[:: len(sorted_values) // (_BINS - 1) + 1]
    upper_indices = np.unique(np.searchsorted(sorted_values, quantiles, "right"))
    upper_indices = upper_indices[upper_indices < len(sorted_values)]
    return (sorted_values[upper_indices - 1] + sorted_values[upper_indices]) / 2


def _leaf_value_and_gain(
    gradient: np.ndarray, hessian: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within the bounds, and the resulting loss reduction."""
    value = np.clip(-gradient / (hessian + _L2_REGULARIZATION), low, high)
    return value, -value * (gradient + value * (hessian + _L2_REGULARIZATION) / 2)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
