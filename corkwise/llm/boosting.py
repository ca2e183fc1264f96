"""Gradient-boosted trees over boolean features, compiled to a single SQL expression.

Training (Friedman, 2001, with Newton steps) uses only the distinct feature combinations of a
bounded sample, with their positive and negative label counts.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_RIDGE = 1.0
_MIN_GAIN = 0.5


class Split(NamedTuple):
    """An internal tree node. Leaves are represented as floats."""

    feature: int
    yes: "Split | float"
    no: "Split | float"


class FeatureCounts(NamedTuple):
    """Distinct boolean feature vectors with their positive and negative label counts."""

    features: np.ndarray
    positives: np.ndarray
    negatives: np.ndarray


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose scaled and shifted leaf sum is the log odds of the positive class."""

    trees: tuple[Split | float, ...]
    scale: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(
        cls,
        counts: FeatureCounts,
        n_trees: int = 30,
        max_depth: int = 5,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit the ensemble by minimising the logistic loss."""
        trees = []
        margins = np.zeros(len(counts.features))
        for _ in range(n_trees):
            trees.append(
                _grow_tree(
                    counts.features,
                    *_loss_derivatives(counts, margins),
                    max_depth,
                    learning_rate,
                )
            )
            margins += _predict_tree(trees[-1], counts.features)
        return cls(tuple(trees))

    def calibrated(self, held_out: FeatureCounts) -> "BoostedTrees":
        """Refit the scale and shift on held-out examples using Platt scaling (Platt, 1999)."""
        margins = self._margins(held_out.features)
        design = np.column_stack([margins, np.ones(len(margins))])
        prior = np.array([1.0, 0.0])
        weights = np.zeros(2)
        for _ in range(50):
            neg_grad, hess_diag = _loss_derivatives(held_out, design @ weights)
            hessian = design.T * hess_diag @ design + _RIDGE * np.eye(2)
            weights += np.linalg.solve(
                hessian, design.T @ neg_grad - _RIDGE * (weights - prior)
            )
        return BoostedTrees(self.trees, *weights.tolist())

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.scale * self._margins(features) + self.shift)

    def sql(self, feature_sql: Callable[[int], str]) -> str:
        """Return SQL for the predicted probability, given each feature's boolean expression."""

        def to_sql(node: Split | float) -> str:
            if isinstance(node, Split):
                return f"IF({feature_sql(node.feature)}, {to_sql(node.yes)}, {to_sql(node.no)})"
            return f"{node!r}D"

        margin = " + ".join(map(to_sql, self.trees))
        return f"1 / (1 + exp(-({self.scale!r}D * ({margin}) + {self.shift!r}D)))"

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _loss_derivatives(
    counts: FeatureCounts, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and Hessian diagonal of the loss, per feature vector."""
    probs = sigmoid(margins)
    n_examples = counts.positives + counts.negatives
    return counts.positives - n_examples * probs, n_examples * probs * (1 - probs)


def _grow_tree(
    features: np.ndarray,
    neg_grad: np.ndarray,
    hess_diag: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Split | float:
    def score_leaf(neg_grad_sum, hess_sum):
        return neg_grad_sum**2 / (hess_sum + _RIDGE)

    split_scores = sum(
        score_leaf(neg_grad @ mask, hess_diag @ mask) for mask in (features, ~features)
    )
    best = int(split_scores.argmax())
    if (
        depth == 0
        or split_scores[best] - score_leaf(neg_grad.sum(), hess_diag.sum()) < _MIN_GAIN
    ):
        return float(learning_rate * neg_grad.sum() / (hess_diag.sum() + _RIDGE))
    masks = features[:, best], ~features[:, best]
    return Split(
        best,
        *(
            _grow_tree(features[m], neg_grad[m], hess_diag[m], depth - 1, learning_rate)
            for m in masks
        ),
    )


def _predict_tree(node: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(node, Split):
        return np.full(len(features), node)
    return np.where(
        features[:, node.feature],
        _predict_tree(node.yes, features),
        _predict_tree(node.no, features),
    )
