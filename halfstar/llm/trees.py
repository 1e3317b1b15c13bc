"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays.

Splits are chosen from histograms by the second-order gain of Chen and Guestrin (2016).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

N_BINS = 256
LEAF_PENALTY = 1.0

# A feature index and the interval (low, high] in which its value must lie.
Condition = tuple[int, float, float]


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of the positive class, with add-one smoothing to keep the result finite."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as node arrays. A row goes `left` if its `feature` is at most the `threshold`.

    Leaves point to themselves, so all rows can traverse all trees in `depth` vectorised steps.
    """

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each row."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return self.base + self.value[nodes].sum(axis=1)

    def paths(self) -> Iterator[tuple[Condition, ...]]:
        """Yield the decision path to each non-root node, with one condition per feature."""
        stack = [(root, {}) for root in self.roots]
        while stack:
            node, intervals = stack.pop()
            if intervals:
                yield tuple(
                    (feature, *interval)
                    for feature, interval in sorted(intervals.items())
                )
            if self.left[node] != node:
                feature, threshold = int(self.feature[node]), float(
                    self.threshold[node]
                )
                low, high = intervals.get(feature, (-np.inf, np.inf))
                stack.append((self.left[node], intervals | {feature: (low, threshold)}))
                stack.append(
                    (self.right[node], intervals | {feature: (threshold, high)})
                )


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. `feature_share` is the fraction of features randomly sampled for each tree."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    min_leaf_rows: int = 5
    min_gain: float = 1.0
    feature_share: float = 1.0
    seed: int = 0

    def fit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        constraints: Sequence[int] | None = None,
    ) -> Forest:
        """Train a forest. Per-feature `constraints` make the margin non-decreasing (1) or non-increasing (-1)."""
        n_features = features.shape[1]
        builder = _TreeBuilder(self, features, labels, constraints or [0] * n_features)
        rng = np.random.default_rng(self.seed)
        n_sampled = max(1, round(self.feature_share * n_features))
        roots = [
            builder.add_tree(rng.permutation(n_features)[:n_sampled])
            for _ in range(self.n_trees)
        ]
        return Forest(
            prior_log_odds(labels),
            self.depth,
            np.array(roots),
            *map(np.array, zip(*builder.nodes))
        )


class _TreeBuilder:
    """Appends trees to a list of (feature, threshold, left, right, value) nodes and updates the training margins."""

    def __init__(
        self,
        config: BoostingConfig,
        features: np.ndarray,
        labels: np.ndarray,
        constraints: Sequence[int],
    ) -> None:
        self.nodes: list[tuple] = []
        self._settings = config
        self._columns = features.T
        self._labels = labels
        self._directions = constraints
        self._bins = [
            np.searchsorted(np.sort(x), x) * N_BINS // max(len(x), 1)
            for x in self._columns
        ]
        self._margins = np.full(len(labels), prior_log_odds(labels))

    def add_tree(self, features: np.ndarray) -> int:
        probabilities = sigmoid(self._margins)
        self._residuals, self._curvatures = (
            self._labels - probabilities,
            probabilities * (1 - probabilities),
        )
        return self._grow(
            np.arange(len(probabilities)),
            features,
            self._settings.depth,
            (-np.inf, np.inf),
        )

    @staticmethod
    def _leaf(
        residual_sum: np.ndarray, hessian_sum: np.ndarray, bounds: tuple
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within `bounds` and the resulting loss reduction."""
        value = np.clip(residual_sum / (hessian_sum + LEAF_PENALTY), *bounds)
        return value, value * residual_sum - value**2 * (hessian_sum + LEAF_PENALTY) / 2

    def _best_split(
        self, rows: np.ndarray, feature: int, bounds: tuple
    ) -> tuple[float, int, int, float]:
        """Return the best split on `feature` as (gain, feature, last left bin, midpoint of the child values)."""
        bins = self._bins[feature][rows]
        cum_count, cum_residual, cum_hessian = (
            np.bincount(bins, weights, N_BINS).cumsum()
            for weights in (None, self._residuals[rows], self._curvatures[rows])
        )
        left_value, left_gain = self._leaf(cum_residual, cum_hessian, bounds)
        right_value, right_gain = self._leaf(
            cum_residual[-1] - cum_residual, cum_hessian[-1] - cum_hessian, bounds
        )
        is_valid = np.minimum(cum_count, len(rows) - cum_count) >= max(
            self._settings.min_leaf_rows, 1
        )
        is_valid &= self._directions[feature] * (right_value - left_value) >= 0
        gains = np.where(is_valid, left_gain + right_gain, -np.inf)
        best_bin = gains.argmax()
        return (
            gains[best_bin],
            feature,
            best_bin,
            (left_value[best_bin] + right_value[best_bin]) / 2,
        )

    def _grow(
        self, rows: np.ndarray, features: np.ndarray, depth: int, bounds: tuple
    ) -> int:
        value, leaf_gain = self._leaf(
            self._residuals[rows].sum(), self._curvatures[rows].sum(), bounds
        )
        splits = [
            self._best_split(rows, feature, bounds) for feature in features if depth
        ]
        gain, feature, split_bin, midpoint = max(
            splits, key=lambda split: split[0], default=(-np.inf, 0, 0, 0.0)
        )
        if gain - leaf_gain < self._settings.min_gain:
            step = self._settings.learning_rate * value
            self._margins[rows] += step
            self.nodes.append((0, 0.0, len(self.nodes), len(self.nodes), step))
        else:
            # Under a monotonic constraint, the midpoint bounds the leaf values of both subtrees.
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            child_bounds = {1: (lower, upper), 0: (bounds, bounds), -1: (upper, lower)}[
                self._directions[feature]
            ]
            left_mask = self._bins[feature][rows] <= split_bin
            values = self._columns[feature][rows]
            left = self._grow(rows[left_mask], features, depth - 1, child_bounds[0])
            right = self._grow(rows[~left_mask], features, depth - 1, child_bounds[1])
            self.nodes.append(
                (
                    feature,
                    (values[left_mask].max() + values[~left_mask].min()) / 2,
                    left,
                    right,
                    0.0,
                )
            )
        return len(self.nodes) - 1
