"""A small classification tree (CART with Gini impurity) that is applied as a column expression."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    feature: str
    threshold: float
    at_most: "Tree"
    above: "Tree"


Tree = Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    first: str | None = None,
) -> Tree:
    """Fit a tree to boolean ``labels``. Ties go to the earlier feature, and balanced or empty leaves predict true.

    A node splits only on the feature named by ``first`` until that feature is constant, so splits on other features
    are learned separately for each of its values.
    """
    majority_label = bool(2 * labels.sum() >= len(labels))
    if not max_depth or labels.all() or not labels.any():
        return majority_label
    candidate_features = [first] if first and np.ptp(features[first]) else features
    splits = {
        name: _best_threshold(features[name], labels) for name in candidate_features
    }
    feature = min(splits, key=lambda name: splits[name][0])
    impurity, threshold = splits[feature]
    if impurity == np.inf:
        return majority_label
    left, right = (
        fit_tree(
            {name: values[mask] for name, values in features.items()},
            labels[mask],
            max_depth - 1,
            first,
        )
        for mask in (features[feature] <= threshold, features[feature] > threshold)
    )
    return left if left == right else Split(feature, threshold, left, right)


def predict_with_tree(tree: Tree, features: Mapping[str, Column]) -> Column:
    if not isinstance(tree, Split):
        return F.lit(tree)
    is_left = features[tree.feature] <= tree.threshold
    return F.when(is_left, predict_with_tree(tree.at_most, features)).otherwise(
        predict_with_tree(tree.above, features)
    )


def _best_threshold(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the best split's weighted Gini impurity and its threshold, the midpoint between two adjacent values."""
    order = np.argsort(values, kind="stable")
    values, n_samples = values[order], len(values)
    n_left = np.arange(1, n_samples)
    left_positives = np.cumsum(labels[order])[:-1]
    n_right = n_samples - n_left
    right_positives = labels.sum() - left_positives
    impurity = left_positives * (1 - left_positives / n_left) + right_positives * (
        1 - right_positives / n_right
    )
    impurity[values[1:] == values[:-1]] = np.inf
    best_index = impurity.argmin()
    return (
        impurity[best_index].round(9),
        float(values[best_index] + values[best_index + 1]) / 2,
    )
