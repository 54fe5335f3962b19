"""Test gradient-boosted trees and isotonic calibration on synthetic data."""

import numpy as np
import pytest

from tillbook.llm.boosting import GradientBoosting, Forest, Isotonic, sigmoid


def reference_forest_score(forest: Forest, row: np.ndarray) -> float:
    total = forest.base
    for node in forest.roots:
        while forest.left[node] != node:
            node = (
                forest.left[node]
                if row[forest.feature[node]] <= forest.threshold[node]
                else forest.right[node]
            )
        total += forest.value[node]
    return total


def test_learns_feature_interaction_and_matches_reference_scores():
    features = np.random.default_rng(0).random((3000, 3))
    labels = ((features[:, 0] > 0.4) ^ (features[:, 1] > 0.7)).astype(int)
    forest = GradientBoosting().fit(
        features[:2000], labels[:2000], [0, 0, 0], prior=0.5
    )
    margins = forest.margins(features[2000:])
    assert np.mean((margins > 0) == labels[2000:]) > 0.97
    assert margins[:50] == pytest.approx(
        [reference_forest_score(forest, row) for row in features[2000:2050]]
    )


@pytest.mark.parametrize("direction", [1, -1])
def test_monotonic_constraint_holds_on_non_monotonic_data(direction):
    rng = np.random.default_rng(1)
    features = rng.random((2000, 2))
    labels = (
        rng.random(2000) < 0.5 + 0.45 * np.sin(9 * features[:, 0] + 5 * features[:, 1])
    ).astype(int)
    grid = np.stack(
        np.meshgrid(np.linspace(0, 1, 80), np.linspace(0, 1, 30)), axis=-1
    ).reshape(-1, 2)

    def compute_margin_diffs(constraints: list[int]) -> np.ndarray:
        forest = GradientBoosting(depth=4).fit(features, labels, constraints, prior=0.5)
        return direction * np.diff(forest.margins(grid).reshape(30, 80))

    assert compute_margin_diffs([0, 0]).min() < -0.1
    constrained_diffs = compute_margin_diffs([direction, 0])
    assert constrained_diffs.min() >= -1e-12 and constrained_diffs.max() > 0.1


@pytest.mark.parametrize(
    ("labels", "is_positive"), [([], True), ([0, 0, 0], False), ([1], True)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(labels, is_positive):
    forest = GradientBoosting().fit(
        np.ones((len(labels), 2)), np.array(labels), [0, 1], prior=0.9
    )
    assert (forest.margins(np.array([[0.0, 0.0], [5.0, 5.0]])) > 0).tolist() == [
        is_positive
    ] * 2


def test_calibration_pools_violators_and_ties():
    calibrator = Isotonic.fit(
        np.array([1.0, 2, 3, 4, 4, 5, 6]), np.array([0, 1, 0, 0, 1, 1, 1])
    )
    scores = calibrator.probabilities(np.array([-9.0, 1, 2, 4, 4.5, 5, 9]))
    assert scores == pytest.approx([0, 0, 0.5, 0.5, 0.75, 1, 1], abs=0.001)
    assert (np.diff(scores) > 0).all()
    assert Isotonic.fit(np.array([]), np.array([])).probabilities(
        np.array([1.0])
    ) == sigmoid(np.array([1.0]))
