"""Gradient-boosted trees for binary classification, fitted on a small table and scored in SQL."""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlake.llm.spans import total

_TREES_SCHEMA = (
    "array<struct<feature: array<int>, limit: array<double>, leaves: array<double>>>"
)
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees.

    Node n routes a row to 2n + 2 if its feature exceeds the split threshold, otherwise to 2n + 1.
    """

    trees: tuple[dict, ...]
    depth: int

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row of ``features``."""
        margins = np.zeros(len(features))
        for tree in self.trees:
            node = np.zeros(len(features), np.int64)
            for _ in range(self.depth):
                values = features[np.arange(len(node)), np.take(tree["feature"], node)]
                node = 2 * node + 1 + (values > np.take(tree["limit"], node))
            margins += np.take(tree["leaves"], node - (2**self.depth - 1))
        return margins

    def margin(self, features: Column) -> Column:
        """Build a column expression that predicts the log odds from an array of features."""

        def score_tree(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                exceeds_threshold = (
                    features[tree["feature"][node]] > tree["limit"][node]
                )
                return 2 * node + 1 + exceeds_threshold.cast("int")

            node = F.aggregate(F.lit([0] * self.depth), F.lit(0), descend)
            return tree["leaves"][node - (2**self.depth - 1)]

        return total(
            F.transform(
                F.from_json(F.lit(json.dumps(self.trees)), _TREES_SCHEMA), score_tree
            )
        )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    rounds: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the log loss (Friedman, 2001; Chen and Guestrin, 2016)."""
    binned = [np.unique(column, return_inverse=True) for column in features.T]
    trees, margins = [], np.zeros(len(labels))
    for _ in range(rounds):
        probs = logistic(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        tree, node = {"feature": [], "limit": []}, np.zeros(len(labels), np.int64)
        for level in range(depth):
            feature, threshold = _find_best_splits(
                binned, node, 2**level, residuals, hessians
            )
            tree["feature"] += feature.tolist()
            tree["limit"] += threshold.tolist()
            node = 2 * node + (
                features[np.arange(len(node)), feature[node]] > threshold[node]
            )
        residual_sums, hessian_sums = (
            np.bincount(node, weights, 2**depth) for weights in (residuals, hessians)
        )
        leaves = learning_rate * residual_sums / (hessian_sums + _L2_PENALTY)
        trees.append(tree | {"leaves": leaves.tolist()})
        margins += leaves[node]
    return BoostedTrees(tuple(trees), depth)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate held-out margins to log odds (Platt, 1999)."""
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = logistic(design @ coefficients)
        hessian = (design.T * (probs * (1 - probs))) @ design + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - probs))
    return tuple(coefficients.tolist())


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _find_best_splits(
    binned: list,
    node: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    gains, thresholds = [], []
    for values, bins in binned:
        histogram_idx, histogram_size = node * len(values) + bins, num_nodes * len(
            values
        )
        residual_sums, hessian_sums = (
            np.bincount(histogram_idx, weights, histogram_size)
            .reshape(num_nodes, -1)
            .cumsum(axis=1)
            for weights in (residuals, hessians)
        )
        gain = residual_sums**2 / (hessian_sums + _L2_PENALTY)
        gain += (residual_sums[:, -1:] - residual_sums) ** 2 / (
            hessian_sums[:, -1:] - hessian_sums + _L2_PENALTY
        )
        gains.append(gain.max(axis=1))
        thresholds.append(values[gain.argmax(axis=1)])
    feature = np.argmax(gains, axis=0)
    return feature, np.array(thresholds)[feature, np.arange(num_nodes)]
