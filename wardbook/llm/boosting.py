"""Gradient-boosted trees that are fitted on a bounded sample and scored by built-in functions.

Every level of a tree asks the same question of all its nodes. A tree is therefore a few features,
their cuts and a table of leaves, and the whole model enters a query plan as three constant arrays.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, lit

from wardbook.llm.arrays import numeric_array_literal

LEARNING_RATE = 0.4
_L2_REGULARIZATION = 1.0


class BoostedTrees(NamedTuple):
    """A row for each tree: its ``features`` and ``cuts`` by level, and its ``leaves``' log odds."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, trees: int, depth: int
    ) -> "BoostedTrees":
        """Minimise logistic loss by Newton steps, one tree to a step."""
        binned = [np.unique(column, return_inverse=True) for column in rows.T]
        by_level = (trees, depth)
        model = cls(
            np.zeros(by_level, int), np.zeros(by_level), np.zeros((trees, 2**depth))
        )
        log_odds = np.zeros(len(rows))
        for tree in range(trees):
            predicted = _sigmoid(log_odds)
            slopes = labels - predicted, predicted * (1 - predicted)
            leaf = np.zeros(len(rows), int)
            for level in range(depth):
                splits = [
                    _find_best_split(leaf, 2**level, *column, slopes)
                    for column in binned
                ]
                feature = max(range(len(splits)), key=splits.__getitem__)
                model.features[tree, level], model.cuts[tree, level] = (
                    feature,
                    splits[feature][1],
                )
                leaf = 2 * leaf + (rows[:, feature] > splits[feature][1])
            gradient, curvature = (
                np.bincount(leaf, slope, 2**depth) for slope in slopes
            )
            model.leaves[tree] = (
                LEARNING_RATE * gradient / (curvature + _L2_REGULARIZATION)
            )
            log_odds += model.leaves[tree, leaf]
        return model

    def calibrated(self, rows: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Rescale the log odds to fit rows that were not trained on, by Platt's method."""
        design = np.column_stack([self._log_odds(rows), np.ones(len(rows))])
        soft_labels = np.where(
            labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
        )
        weights = np.zeros(2)
        for _ in range(25):
            predicted = _sigmoid(design @ weights)
            curvature = design.T * (
                predicted * (1 - predicted)
            ) @ design + _L2_REGULARIZATION * np.eye(2)
            weights += np.linalg.solve(curvature, design.T @ (soft_labels - predicted))
        return self._replace(
            leaves=weights[0] * self.leaves + weights[1] / len(self.leaves)
        )

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of each row of a sample."""
        return _sigmoid(self._log_odds(rows))

    def probability(self, row: Column) -> Column:
        """The probability of an array of features, which should be cheap to refer to."""
        trees, depth = self.features.shape
        features = numeric_array_literal(self.features.ravel(), "int")
        cuts, leaves = (
            numeric_array_literal(part.ravel(), "double")
            for part in (self.cuts, self.leaves)
        )

        def add_tree(log_odds: Column, tree: Column) -> Column:
            leaf = tree
            for level in range(depth):
                question = tree * depth + level
                leaf = 2 * leaf + (row[features[question]] > cuts[question]).cast("int")
            return log_odds + leaves[leaf]

        log_odds = aggregate(
            numeric_array_literal(range(trees), "int"), lit(0.0), add_tree
        )
        return 1 / (1 + exp(-log_odds))

    def _log_odds(self, rows: np.ndarray) -> np.ndarray:
        trees, depth = self.features.shape
        leaf = (rows[:, self.features] > self.cuts) @ 2 ** np.arange(depth)[::-1]
        return self.leaves[np.arange(trees), leaf].sum(axis=1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _find_best_split(
    leaf: np.ndarray,
    leaves: int,
    values: np.ndarray,
    bins: np.ndarray,
    slopes: tuple[np.ndarray, np.ndarray],
) -> tuple[float, float]:
    """The greatest gain from cutting all leaves at one value of a feature, and that value."""
    cell = leaf * len(values) + bins
    cells = leaves * len(values)
    gradient, curvature = (
        np.bincount(cell, slope, cells).reshape(leaves, -1).cumsum(axis=1)
        for slope in slopes
    )
    above = (gradient[:, -1:] - gradient) ** 2 / (
        curvature[:, -1:] - curvature + _L2_REGULARIZATION
    )
    gains = (gradient**2 / (curvature + _L2_REGULARIZATION) + above).sum(axis=0)
    return gains.max(), values[gains.argmax()]
