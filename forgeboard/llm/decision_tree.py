"""A decision tree classifier, trained on a small table and applied as one Spark expression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Split:
    """An internal node: rows with ``feature <= threshold`` go to ``below``, others to ``above``."""

    feature: str
    threshold: float
    below: Tree
    above: Tree


Tree = Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int = 7,
    min_leaf: int = 2,
) -> Tree:
    """Fit a tree by Gini impurity, taking the first of tied splits. A tied leaf predicts False."""
    best_split = None
    best_impurity = _gini_impurity(labels) - 1e-9
    for name, values in features.items() if max_depth else ():
        distinct = np.unique(values)
        for threshold in (distinct[:-1] + distinct[1:]) / 2:
            below = values <= threshold
            impurity = _gini_impurity(labels[below]) + _gini_impurity(labels[~below])
            if (
                impurity < best_impurity
                and min_leaf <= below.sum() <= len(below) - min_leaf
            ):
                best_split = (name, float(threshold), below)
                best_impurity = impurity
    if best_split is None:
        return bool(2 * labels.sum() > len(labels))

    def fit_subtree(mask: np.ndarray) -> Tree:
        child_features = {name: values[mask] for name, values in features.items()}
        return fit_tree(child_features, labels[mask], max_depth - 1, min_leaf)

    name, threshold, mask = best_split
    below = fit_subtree(mask)
    above = fit_subtree(~mask)
    return below if below == above else Split(name, threshold, below, above)


def predict_tree(tree: Tree, features: Mapping[str, Column]) -> Column:
    if not isinstance(tree, Split):
        return lit(tree)
    is_below = features[tree.feature] <= tree.threshold
    return when(is_below, predict_tree(tree.below, features)).otherwise(
        predict_tree(tree.above, features)
    )


def _gini_impurity(labels: np.ndarray) -> float:
    return labels.sum() * (1 - labels.mean()) if len(labels) else 0.0
