"""Gradient-boosted trees, fitted on a bounded sample and evaluated as one column expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

N_TREES = 30
MAX_DEPTH = 4
LEARNING_RATE = 0.4

_L2 = 1.0
_MIN_GAIN = 1.0


@dataclass(frozen=True)
class Split:
    """A tree node that routes rows with ``feature <= limit`` to ``low`` and others to ``high``."""

    feature: int
    limit: int
    low: Tree
    high: Tree


type Tree = Split | float


def fit_trees(
    features: np.ndarray, labels: np.ndarray, n_trees: int = N_TREES
) -> list[Tree]:
    """Fit boosted trees with logistic loss, each taking a Newton step on the current residuals."""
    trees, margins = [], np.zeros(len(features))
    for _ in range(n_trees):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(features, labels - probs, probs * (1 - probs), MAX_DEPTH)
        )
        margins += _predict(trees[-1], features)
    return trees


def predict_margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the predicted log odds for each row of a feature matrix."""
    return sum(_predict(tree, features) for tree in trees)


def margin_column(trees: list[Tree], features: Column) -> Column:
    """Build an expression that computes the predicted log odds from a feature array column."""

    def compile_tree(tree: Tree) -> Column:
        if not isinstance(tree, Split):
            return F.lit(tree)
        is_low = features[tree.feature] <= tree.limit
        return F.when(is_low, compile_tree(tree.low)).otherwise(compile_tree(tree.high))

    return F.aggregate(
        F.array([*map(compile_tree, trees)]), F.lit(0.0), lambda acc, x: acc + x
    )


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds."""
    inputs = np.stack([margins, np.ones_like(margins)])
    prior = np.array([1.0, 0.0])
    # Smooth the labels to avoid overconfidence on a perfectly separable sample.
    labels = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    # Use an upper bound on the Hessian so that every step decreases the loss.
    inv_hessian = np.linalg.inv(inputs @ inputs.T / 4 + _L2 * np.eye(2))
    coefs, step = prior, np.ones(2)
    while np.abs(step).max() > 1e-6:
        step = inv_hessian @ (
            inputs @ (labels - sigmoid(coefs @ inputs)) - _L2 * (coefs - prior)
        )
        coefs = coefs + step
    return float(coefs[0]), float(coefs[1])


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _grow_tree(
    features: np.ndarray, residual: np.ndarray, hessian: np.ndarray, depth: int
) -> Tree:
    splits = (
        [_find_best_split(column, residual, hessian) for column in features.T]
        if depth
        else [(0, 0)]
    )
    best_feature = max(range(len(splits)), key=lambda i: splits[i][0])
    gain, threshold = splits[best_feature]
    if gain < _MIN_GAIN:
        return float(LEARNING_RATE * residual.sum() / (hessian.sum() + _L2))
    is_low = features[:, best_feature] <= threshold
    children = (
        _grow_tree(features[m], residual[m], hessian[m], depth - 1)
        for m in (is_low, ~is_low)
    )
    return Split(best_feature, threshold, *children)


def _find_best_split(
    values: np.ndarray, residual: np.ndarray, hessian: np.ndarray
) -> tuple[float, int]:
    """Return the gain and threshold of the best split on one feature."""
    thresholds, bins = np.unique(values, return_inverse=True)
    cum_resid = np.cumsum(np.bincount(bins, residual))
    cum_hess = np.cumsum(np.bincount(bins, hessian))
    scores = cum_resid**2 / (cum_hess + _L2) + (cum_resid[-1] - cum_resid) ** 2 / (
        cum_hess[-1] - cum_hess + _L2
    )
    return scores.max() - scores[-1], int(thresholds[scores.argmax()])


def _predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.limit
    return np.where(is_low, _predict(tree.low, features), _predict(tree.high, features))
