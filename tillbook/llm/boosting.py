"""Gradient-boosted trees for binary classification, and isotonic calibration of their scores.

Both are fitted in memory on a bounded sample of feature rows. The fitted models are a few flat
arrays, which are sent to the executors for vectorised batch scoring.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.texts import to_list_array


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def to_feature_array(features: np.ndarray) -> pa.Array:
    """Convert a feature matrix to an `array<double>` column."""
    return to_list_array(
        features.ravel(), np.arange(len(features) + 1) * features.shape[1]
    )


def collect_examples(examples: DataFrame, num_features: int) -> dict[str, np.ndarray]:
    """Collect a bounded sample as arrays, sorted to be independent of partitioning. `features` becomes a matrix."""
    table = examples.toArrow()
    columns = {
        name: table[name].to_numpy()
        for name in table.column_names
        if name != "features"
    }
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    order = np.lexsort([*features.T, *columns.values()])
    return {
        name: values[order]
        for name, values in (columns | {"features": features}).items()
    }


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as parallel arrays with one entry per node. A leaf is its own left and right child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row. Traversal is vectorised over rows and trees, one level per iteration."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            left_mask = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(left_mask, self.left[nodes], self.right[nodes])
        return self.base + self.value[nodes].sum(axis=1)


@dataclass(frozen=True)
class GradientBoosting:
    """Histogram-based Newton boosting with logistic loss (Chen and Guestrin, "XGBoost", 2016)."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    bins: int = 128
    l2: float = 1.0
    min_leaf_rows: int = 2

    def fit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        constraints: Sequence[int],
        prior: float,
    ) -> Forest:
        """Fit a forest with per-feature monotonic `constraints`: 1 non-decreasing, -1 non-increasing, 0 none.

        `prior` acts as the label of one pseudo-example, so it is the prediction when there are no examples.
        """
        positive_rate = (labels.sum() + prior) / (len(labels) + 1)
        base_margin = float(np.log(positive_rate / (1 - positive_rate)))
        builder = _TreeBuilder(self, features, np.asarray(constraints))
        margins = np.full(len(labels), base_margin)
        roots = []
        for _ in range(self.trees):
            roots.append(len(builder.nodes))
            predicted = sigmoid(margins)
            margins += builder.grow(
                np.arange(len(labels)),
                predicted - labels,
                predicted * (1 - predicted),
                self.depth,
            )
        return Forest(
            *map(np.array, zip(*builder.nodes)),
            np.array(roots),
            self.depth,
            base_margin,
        )


def _thresholds(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return fewer than `num_bins` split thresholds, each the midpoint of two adjacent distinct values."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    return (
        midpoints
        if len(midpoints) < num_bins
        else midpoints[np.linspace(0, len(midpoints) - 1, num_bins - 1).astype(int)]
    )


class _TreeBuilder:
    """Appends trees to `nodes`, as tuples of feature, threshold, left child, right child and value."""

    def __init__(
        self, settings: GradientBoosting, features: np.ndarray, constraints: np.ndarray
    ):
        self.nodes: list[tuple] = []
        self._settings = settings
        self._features = features
        self._directions = constraints
        self._thresholds = [_thresholds(column, settings.bins) for column in features.T]
        binned = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self._thresholds, features.T)
            ]
        )
        self._cells = binned + np.arange(len(constraints)) * settings.bins

    def grow(
        self,
        rows,
        gradients,
        hessians,
        depth: int,
        low: float = -np.inf,
        high: float = np.inf,
    ) -> np.ndarray:
        """Append a tree fitted on `rows`, with leaf weights in [`low`, `high`], and return its value for each row."""
        node_id = len(self.nodes)
        weight, _ = self._weight_and_gain(gradients.sum(), hessians.sum(), low, high)
        values = np.full(len(rows), self._settings.learning_rate * weight)
        self.nodes.append(
            (0, 0.0, node_id, node_id, self._settings.learning_rate * weight)
        )
        if depth and (split := self._best_split(rows, gradients, hessians, low, high)):
            feature, threshold, mid_weight = split
            # After a split on a constrained feature, bound both subtrees at `mid_weight` to preserve monotonicity.
            lower = (low, mid_weight)
            upper = (mid_weight, high)
            inherited = (low, high)
            child_bounds = {
                1: (lower, upper),
                -1: (upper, lower),
                0: (inherited, inherited),
            }[self._directions[feature]]
            left_mask = self._features[rows, feature] <= threshold
            children = []
            for mask, bounds in zip([left_mask, ~left_mask], child_bounds):
                children.append(len(self.nodes))
                values[mask] = self.grow(
                    rows[mask], gradients[mask], hessians[mask], depth - 1, *bounds
                )
            self.nodes[node_id] = (feature, threshold, *children, 0.0)
        return values

    def _weight_and_gain(self, gradient, hessian, low: float, high: float):
        regularised_hessian = hessian + self._settings.l2
        weight = np.clip(-gradient / regularised_hessian, low, high)
        return weight, -(gradient * weight + regularised_hessian * weight**2 / 2)

    def _best_split(
        self, rows, gradients, hessians, low: float, high: float
    ) -> tuple[int, float, float] | None:
        """Return the feature, threshold and mean child weight of the highest-gain split that meets the constraints."""
        num_features = len(self._directions)
        num_bins = self._settings.bins
        bin_indices = self._cells[rows].ravel()
        weights = [
            None,
            np.repeat(gradients, num_features),
            np.repeat(hessians, num_features),
        ]
        left = (
            np.stack(
                [np.bincount(bin_indices, w, num_features * num_bins) for w in weights]
            )
            .reshape(3, num_features, num_bins)
            .cumsum(2)
        )
        total = left[:, :, -1:]
        right = total - left
        left_weight, left_gain = self._weight_and_gain(*left[1:], low, high)
        right_weight, right_gain = self._weight_and_gain(*right[1:], low, high)
        gains = left_gain + right_gain - self._weight_and_gain(*total[1:], low, high)[1]
        gains[np.minimum(left[0], right[0]) < self._settings.min_leaf_rows] = 0
        gains[self._directions[:, None] * (right_weight - left_weight) < 0] = 0
        best = feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] < 1e-9:
            return None
        return (
            int(feature),
            self._thresholds[feature][split_bin],
            (left_weight[best] + right_weight[best]) / 2,
        )


@dataclass(frozen=True)
class Isotonic:
    """A non-decreasing, piecewise linear mapping from margins to observed positive rates."""

    margins: np.ndarray
    shares: np.ndarray

    @staticmethod
    def fit(margins: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Fit with pool adjacent violators (PAVA): merge adjacent blocks until positive rates strictly increase."""
        distinct, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        blocks = []
        for max_margin, positives, count in zip(
            distinct, np.bincount(inverse, labels), counts
        ):
            min_margin = max_margin
            while blocks and blocks[-1][2] * count >= positives * blocks[-1][3]:
                min_margin, _, prev_positives, prev_count = blocks.pop()
                positives = positives + prev_positives
                count = count + prev_count
            blocks.append((min_margin, max_margin, positives, count))
        table = np.array(blocks).reshape(-1, 4)
        return Isotonic(table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2))

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities, blending in 0.1% of the raw score to preserve ranking in flat segments."""
        raw = sigmoid(margins)
        return (
            0.999 * np.interp(margins, self.margins, self.shares) + 0.001 * raw
            if len(self.margins)
            else raw
        )
