"""Gradient-boosted trees for binary classification, fit on a bounded sample, scored in Spark SQL.

Trees are grown on binned features with second-order gains, as in Chen and Guestrin, "XGBoost",
2016. A fitted model is a sum of nested IF expressions, so scoring a table needs no Python UDF.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, expr

_BINS = 64
_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0
# Minimum split gain, set above the gain typically produced by noise.
_MIN_GAIN = 4.0


class Split(NamedTuple):
    """An internal tree node. Leaves are stored as plain floats."""

    feature: int
    threshold: float
    at_most: "Split | float"
    above: "Split | float"


class BoostedTrees(NamedTuple):
    """A tree ensemble whose predictions sum to the log odds of the positive class."""

    trees: list[Split | float]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each row of a feature matrix."""
        return sum(_predict_tree(tree, features) for tree in self.trees)

    def log_odds_column(self, features_col: str) -> Column:
        """Return the log odds as a Spark expression over the array column ``features_col``."""
        return expr(" + ".join(_tree_to_sql(tree, features_col) for tree in self.trees))


def fit_trees(
    features: np.ndarray, labels: np.ndarray, n_trees: int = 30, depth: int = 4
) -> BoostedTrees:
    """Fit a model on finite ``features`` and 0/1 ``labels``. Empty input gives zero log odds."""
    n_positives = float(labels.sum())
    trees = [float(np.log((n_positives + 1) / (len(labels) - n_positives + 1)))]
    if not len(labels):
        return BoostedTrees(trees)
    thresholds = np.quantile(features, np.arange(1, _BINS + 1) / _BINS, axis=0).T
    bin_ids = np.column_stack(
        [
            i * _BINS + edges.searchsorted(features[:, i])
            for i, edges in enumerate(thresholds)
        ]
    )
    log_odds = np.full(len(labels), trees[0])
    for _ in range(n_trees):
        probs = sigmoid(log_odds)
        trees.append(
            _grow_tree(features, bin_ids, labels - probs, probs * (1 - probs), depth)
        )
        log_odds += _predict_tree(trees[-1], features)
    return BoostedTrees(trees)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def sigmoid_column(log_odds: Column) -> Column:
    """Convert a column of log odds to probabilities."""
    return 1 / (1 + exp(-log_odds))


def _grow_tree(
    features: np.ndarray,
    bin_ids: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Split | float:
    resid_sum = residuals.sum()
    hess_sum = hessians.sum()
    if depth:
        n_features = bin_ids.shape[1]
        left_resid, left_hess = (
            np.bincount(
                bin_ids.ravel(), np.repeat(values, n_features), n_features * _BINS
            )
            .reshape(n_features, _BINS)
            .cumsum(axis=1)
            for values in (residuals, hessians)
        )
        gains = _structure_score(left_resid, left_hess) + _structure_score(
            resid_sum - left_resid, hess_sum - left_hess
        )
        if gains.max() - _structure_score(resid_sum, hess_sum) > _MIN_GAIN:
            feature = int(gains.argmax()) // _BINS
            is_left = bin_ids[:, feature] <= gains.argmax()
            threshold = (
                features[is_left, feature].max() + features[~is_left, feature].min()
            ) / 2
            left, right = (
                _grow_tree(
                    features[mask],
                    bin_ids[mask],
                    residuals[mask],
                    hessians[mask],
                    depth - 1,
                )
                for mask in (is_left, ~is_left)
            )
            return Split(feature, float(threshold), left, right)
    return float(_LEARNING_RATE * resid_sum / (hess_sum + _L2_PENALTY))


def _structure_score(resid_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
    return resid_sum**2 / (hess_sum + _L2_PENALTY)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_left = features[:, tree.feature] <= tree.threshold
    return np.where(
        is_left,
        _predict_tree(tree.at_most, features),
        _predict_tree(tree.above, features),
    )


def _tree_to_sql(tree: Split | float, features_col: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    left_sql = _tree_to_sql(tree.at_most, features_col)
    right_sql = _tree_to_sql(tree.above, features_col)
    return f"IF({features_col}[{tree.feature}] <= {tree.threshold!r}D, {left_sql}, {right_sql})"
