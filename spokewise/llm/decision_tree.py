"""A small decision tree for binary classification using Gini impurity (Breiman et al., 1984)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """An internal node that selects a subtree by comparing one feature to a threshold."""

    feature: int
    threshold: float
    at_most: "Tree"
    above: "Tree"


Tree = Split | bool


def fit_tree(features: np.ndarray, labels: np.ndarray, max_depth: int) -> Tree:
    """Fit a tree to a feature matrix. Leaves predict the majority class, or ``True`` on a tie."""
    can_split = max_depth > 0 and labels.any() and not labels.all()
    candidates = [
        (impurity, feature, threshold)
        for feature, values in enumerate(features.T if can_split else [])
        for impurity, threshold in _candidate_splits(values, labels)
    ]
    if not candidates:
        return bool(2 * labels.sum() >= len(labels))
    _, feature, threshold = min(candidates)
    is_left = features[:, feature] <= threshold
    left, right = (
        fit_tree(features[mask], labels[mask], max_depth - 1)
        for mask in (is_left, ~is_left)
    )
    return left if left == right else Split(feature, float(threshold), left, right)


def predict_tree(tree: Tree, features: Sequence[float]) -> bool:
    """Predict the label for a single feature vector."""
    while not isinstance(tree, bool):
        tree = tree.at_most if features[tree.feature] <= tree.threshold else tree.above
    return tree


def _candidate_splits(values: np.ndarray, labels: np.ndarray) -> zip:
    """Return ``(impurity, threshold)`` for each split between consecutive distinct values."""
    distinct, bins = np.unique(values, return_inverse=True)
    n_left = np.bincount(bins).cumsum()[:-1]
    n_pos_left = np.bincount(bins, labels).cumsum()[:-1]
    n_right = len(labels) - n_left
    n_pos_right = labels.sum() - n_pos_left
    impurity = n_pos_left * (1 - n_pos_left / n_left) + n_pos_right * (
        1 - n_pos_right / n_right
    )
    return zip(impurity, (distinct[:-1] + distinct[1:]) / 2)
