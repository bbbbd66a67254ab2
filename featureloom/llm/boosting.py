"""Gradient-boosted trees, trained on a bounded sample and evaluated as a column expression."""

import json
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from featureloom.llm.pu_learning import sigmoid
from featureloom.llm.spans import let
from featureloom.operators.storable import Storable

# L2 regularization added to each leaf's Hessian sum, so small leaves do not get extreme values.
_LEAF_PENALTY = 1.0
_CALIBRATION_STEPS = 50


@dataclass(frozen=True)
class BoostedTrees(Storable):
    """An ensemble of complete binary trees, one per array row, whose leaf values sum to log-odds.

    Node ``i`` has children ``2 i + 1`` and ``2 i + 2``. A sample goes to the right child if the
    feature at index ``slots[i]`` exceeds the split threshold ``cuts[i]``.
    """

    slots: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    bias: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        step: float = 0.3,
    ) -> Self:
        """Fit trees sequentially, each taking a Newton step on the ensemble's logistic loss."""
        bin_values, bins = zip(
            *(np.unique(column, return_inverse=True) for column in features.T)
        )
        bins = np.array(bins).T
        margins = np.zeros(len(labels))
        trees = []
        for _ in range(n_trees):
            probs = sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            node, split_features, thresholds = np.zeros(len(labels), int), [], []
            for level in range(depth):
                feature_idx, bin_idx = _find_best_splits(
                    bins, node, 2**level, residuals, hessians
                )
                node = 2 * node + (
                    bins[np.arange(len(node)), feature_idx[node]] > bin_idx[node]
                )
                split_features += list(feature_idx)
                thresholds += [
                    bin_values[f][min(b, len(bin_values[f]) - 1)]
                    for f, b in zip(feature_idx, bin_idx)
                ]
            leaf_sums = [
                np.bincount(node, weights, 2**depth)
                for weights in (residuals, hessians)
            ]
            leaf_values = step * leaf_sums[0] / (leaf_sums[1] + _LEAF_PENALTY)
            margins += leaf_values[node]
            trees.append((split_features, thresholds, leaf_values))
        return cls(*map(np.array, zip(*trees)))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> Self:
        """Return a copy calibrated on held-out labels using Platt scaling (Platt, 1999)."""
        n_positive = labels.sum()
        n_negative = (1 - labels).sum()
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        design = np.column_stack([self.margins(features), np.ones(len(labels))])
        coef = np.zeros(2)
        for _ in range(_CALIBRATION_STEPS):
            probs = sigmoid(design @ coef)
            hessian = (design.T * probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
            coef += np.linalg.solve(hessian, design.T @ (targets - probs))
        return replace(
            self,
            leaves=self.leaves * coef[0],
            bias=float(self.bias * coef[0] + coef[1]),
        )

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row of a feature matrix."""
        trees = np.arange(len(self.leaves))
        rows = np.arange(len(features))[:, None]
        node = np.zeros((len(features), len(trees)), int)
        for _ in range(self._depth()):
            node = (
                2 * node
                + 1
                + (features[rows, self.slots[trees, node]] > self.cuts[trees, node])
            )
        return self.leaves[trees, node - self.slots.shape[1]].sum(1) + self.bias

    def probability(self, features: Column) -> Column:
        """Predict the probability for an array column, embedding the trees as a single literal."""
        tree_rows = zip(self.slots.tolist(), self.cuts.tolist(), self.leaves.tolist())
        trees = F.from_json(
            F.lit(
                json.dumps(
                    [dict(zip(("slots", "cuts", "leaves"), tree)) for tree in tree_rows]
                )
            ),
            "array<struct<slots: array<int>, cuts: array<double>, leaves: array<double>>>",
        )

        def predict_tree(tree: Column, values: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (values[tree.slots[node]] > tree.cuts[node]).cast("int")
                )

            node = F.aggregate(
                F.lit(list(range(self._depth()))), F.lit(0), select_child
            )
            return tree.leaves[node - self.slots.shape[1]]

        def predict_margin(values: Column) -> Column:
            return F.aggregate(
                trees,
                F.lit(self.bias),
                lambda acc, tree: acc + predict_tree(tree, values),
            )

        return 1 / (1 + F.exp(-let(features, predict_margin)))

    def _depth(self) -> int:
        return self.slots.shape[1].bit_length()


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature index and last left bin of the highest-gain split per node in a level."""
    shape = (n_nodes, bins.shape[1], bins.max() + 1)
    flat_idx = np.ravel_multi_index(
        (node[:, None], np.arange(shape[1]), bins), shape
    ).ravel()
    cum_resid, cum_hess = (
        np.bincount(flat_idx, weights.repeat(shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(2)
        for weights in (residuals, hessians)
    )
    left_gain = cum_resid**2 / (cum_hess + _LEAF_PENALTY)
    right_gain = (cum_resid[..., -1:] - cum_resid) ** 2 / (
        cum_hess[..., -1:] - cum_hess + _LEAF_PENALTY
    )
    return np.divmod((left_gain + right_gain).reshape(n_nodes, -1).argmax(1), shape[2])
