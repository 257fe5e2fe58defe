"""Gradient-boosted trees on binary features, evaluated as a single SQL expression.

Each row's features are packed into a bitmask. Spark aggregates the examples into counts per
bitmask, and the trees are fitted to that small table. The trees are oblivious (Dorogush, Ershov
and Gulin, 2018): each level splits on one feature, so the feature values form the leaf index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from twinledger.llm.calibration import sigmoid

_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of oblivious trees, each with a split feature per level and a value per leaf."""

    features: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        bitmasks: np.ndarray,
        positives: np.ndarray,
        totals: np.ndarray,
        num_trees: int = 60,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit by Newton boosting on logistic loss, given positive and total counts per bitmask."""
        feature_values = bitmasks >> np.arange(63)[:, None] & 1
        features = np.zeros((num_trees, depth), int)
        leaves = np.zeros((num_trees, 1 << depth))
        margins = np.zeros(len(bitmasks))
        for tree in range(num_trees):
            probs = sigmoid(margins)
            derivatives = positives - totals * probs, totals * probs * (1 - probs)
            leaf_ids = np.zeros(len(bitmasks), int)
            for level in range(depth):
                splits = [
                    _newton_step(leaf_ids | row << level, *derivatives, depth)
                    for row in feature_values
                ]
                features[tree, level] = best_feature = np.argmax(
                    [gain for gain, _ in splits]
                )
                leaf_ids |= feature_values[best_feature] << level
                leaves[tree] = learning_rate * splits[best_feature][1]
            margins += leaves[tree, leaf_ids]
        return cls(features, leaves)

    def margins(self, bitmasks: np.ndarray) -> np.ndarray:
        feature_values = bitmasks[:, None, None] >> self.features & 1
        leaf_ids = (feature_values << np.arange(self.features.shape[1])).sum(axis=2)
        return self.leaves[np.arange(len(self.leaves)), leaf_ids].sum(axis=1)

    def margin_sql(self, bitmask: str) -> str:
        """Return the SQL equivalent of :meth:`margins` for the column or variable ``bitmask``."""
        trees_sql = ", ".join(
            f"struct(array({', '.join(map(str, features))}) AS features, "
            f"array({', '.join(f'{value!r}D' for value in leaves)}) AS leaves)"
            for features, leaves in zip(self.features.tolist(), self.leaves.tolist())
        )
        leaf_id_sql = " + ".join(
            f"{1 << level} * getbit({bitmask}, tree.features[{level}])"
            for level in range(self.features.shape[1])
        )
        return f"aggregate(array({trees_sql}), 0D, (total, tree) -> total + tree.leaves[{leaf_id_sql}])"


def _newton_step(
    leaf_ids: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[float, np.ndarray]:
    """Return the gain and optimal leaf values for the given leaf assignment."""
    gradient_sums = np.bincount(leaf_ids, gradients, 1 << depth)
    leaf_values = gradient_sums / (
        np.bincount(leaf_ids, hessians, 1 << depth) + _LEAF_L2_PENALTY
    )
    return gradient_sums @ leaf_values, leaf_values
