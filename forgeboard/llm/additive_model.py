"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Features are discretised into quantile bins. The log-odds are a sum of lookups: one table per
feature, and one per selected feature pair. Cyclic gradient boosting updates each table with a
shallow tree that is fitted to the current residuals and may split only on that table's features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

Term = tuple[int, ...]


@dataclass(frozen=True)
class Boosting:
    max_bins: int = 32
    cycles: int = 100
    pair_cycles: int = 40
    n_pairs: int = 6
    depth: int = 2
    learning_rate: float = 0.1
    # L2 regularisation added to each leaf's Hessian; shrinks leaves with few rows towards zero.
    ridge: float = 2.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. ``tables`` maps each feature index, or index pair, to per-bin log-odds."""

    edges: tuple[np.ndarray, ...]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probability(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, boosting: Boosting = Boosting()
) -> AdditiveModel:
    """Fit to an (n_rows, n_features) matrix and 0/1 labels. With no rows, predictions are 0.5."""
    edges = tuple(
        _compute_bin_edges(column, boosting.max_bins) for column in features.T
    )
    bins = _bin_features(features, edges)
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)
    tables: dict[Term, np.ndarray] = {}

    def fit_next_tree(term: Term) -> tuple[np.ndarray, float, np.ndarray]:
        shape = [len(edges[feature]) + 1 for feature in term]
        flat_bins = np.ravel_multi_index([bins[feature] for feature in term], shape)
        probs = _sigmoid(log_odds)
        residuals, hessians = (
            np.bincount(flat_bins, weights, int(np.prod(shape))).reshape(shape)
            for weights in (labels - probs, probs * (1 - probs))
        )
        depth = max(boosting.depth // len(term), 1)
        return *_fit_tree(residuals, hessians, depth, boosting.ridge), flat_bins

    def boost(terms: Sequence[Term], cycles: int) -> None:
        for term in list(terms) * cycles:
            leaves, _, flat_bins = fit_next_tree(term)
            tables[term] = tables.get(term, 0) + boosting.learning_rate * leaves
            np.add(
                log_odds,
                boosting.learning_rate * leaves.ravel()[flat_bins],
                out=log_odds,
            )

    boost([(feature,) for feature in range(len(edges))], boosting.cycles)
    # Rank pairs by the gain of a single tree fitted to the residuals of the main effects.
    pairs = sorted(
        combinations(range(len(edges)), 2), key=lambda pair: -fit_next_tree(pair)[1]
    )
    boost(pairs[: boosting.n_pairs], boosting.pair_cycles)
    return AdditiveModel(edges, intercept, tables)


def _fit_tree(
    residuals: np.ndarray, hessians: np.ndarray, depth: int, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit a tree to residual and Hessian histograms; return its per-bin Newton step and its gain.

    Each level splits all axes at once, since an interaction may not show on either axis alone.
    """
    step = residuals.sum() / (hessians.sum() + ridge)
    child_sums = zip(_corner_sums(residuals), _corner_sums(hessians)) if depth else ()
    gains = np.asarray(
        sum(residual**2 / (hessian + ridge) for residual, hessian in child_sums)
    )
    if gains.max(initial=0) <= step * residuals.sum():
        return np.full(residuals.shape, step), step * residuals.sum()

    # When splits tie across empty bins, pick the middle one to maximise the margin.
    best_splits = np.argwhere(gains == gains.max())
    splits = best_splits[len(best_splits) // 2] + 1
    leaves = np.empty(residuals.shape)
    total_gain = 0.0
    for region in product(*[(slice(split), slice(split, None)) for split in splits]):
        leaves[region], gain = _fit_tree(
            residuals[region], hessians[region], depth - 1, ridge
        )
        total_gain += gain
    return leaves, total_gain


def _corner_sums(histogram: np.ndarray) -> list[np.ndarray]:
    """Return the sums of the halves or quadrants for every way of splitting each axis once."""
    corners = [histogram]
    for axis in range(histogram.ndim):
        prefix_sums = [
            np.split(np.cumsum(corner, axis), [-1], axis) for corner in corners
        ]
        corners = [side for left, total in prefix_sums for side in (left, total - left)]
    return corners


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at quantiles and at the widest gaps."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    n_gaps = max_bins // 8
    quantile_indices = np.linspace(0, len(midpoints) - 1, max_bins - n_gaps + 1)[
        1:-1
    ].astype(int)
    widest_gap_indices = np.argsort(-np.diff(distinct), kind="stable")[:n_gaps]
    return midpoints[np.union1d(quantile_indices, widest_gap_indices)]


def _bin_features(
    features: np.ndarray, edges: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.searchsorted(bin_edges, column)
        for bin_edges, column in zip(edges, features.T)
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
