"""Gradient-boosted trees trained on count-weighted rows of small integer features, compiled to SQL."""

from dataclasses import dataclass

import numpy as np

_L2 = 1.0


@dataclass(frozen=True)
class Split:
    """A split node: rows whose ``feature`` is at most ``limit`` go ``below``. Leaves are floats."""

    feature: int
    limit: int
    below: "Split | float"
    above: "Split | float"


Tree = Split | float


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    below_mask = features[:, tree.feature] <= tree.limit
    return np.where(
        below_mask, predict(tree.below, features), predict(tree.above, features)
    )


def to_sql(tree: Tree, features: str) -> str:
    """Compile the tree to a SQL expression over the SQL array ``features``."""
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    below = to_sql(tree.below, features)
    above = to_sql(tree.above, features)
    return f"CASE WHEN {features}[{tree.feature}] <= {tree.limit} THEN {below} ELSE {above} END"


def fit_boosted_trees(
    features: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    n_trees: int = 30,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> list[Tree]:
    """Fit trees by Newton boosting on the logistic loss. Each row represents ``totals`` examples."""
    margins, trees = np.zeros(len(features)), []
    for _ in range(n_trees):
        probs = sigmoid(margins)
        residuals = positives - totals * probs
        hessians = totals * probs * (1 - probs)
        trees.append(
            _grow_tree(features, learning_rate * residuals, hessians, max_depth)
        )
        margins += predict(trees[-1], features)
    return trees


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, max_depth: int
) -> Tree:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = residual_sum**2 / (hessian_sum + _L2) + 0.1
    best_split = None
    for feature, values in enumerate(features.T if max_depth and len(features) else ()):
        r, h = (
            np.cumsum(np.bincount(values, weights)) for weights in (residuals, hessians)
        )
        gains = r**2 / (h + _L2) + (residual_sum - r) ** 2 / (hessian_sum - h + _L2)
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(residual_sum / (hessian_sum + _L2))
    below_mask = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(features[m], residuals[m], hessians[m], max_depth - 1)
        for m in (below_mask, ~below_mask)
    )
    return Split(*best_split, *children)


def platt_scaling(
    margins: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> list[float]:
    """Fit the slope and intercept that map margins to probabilities, regularised towards 1 and 0."""
    inputs = np.column_stack([margins, np.ones_like(margins)])
    prior = np.array([1.0, 0.0])
    coefs = prior.copy()
    for _ in range(50):
        probs = sigmoid(inputs @ coefs)
        gradient = inputs.T @ (positives - totals * probs) - _L2 * (coefs - prior)
        hessian = inputs.T * (totals * probs * (1 - probs)) @ inputs + _L2 * np.eye(2)
        coefs += np.linalg.solve(hessian, gradient).clip(-0.25, 0.25)
    return coefs.tolist()


def threshold_for_precision(
    probs: np.ndarray, positives: np.ndarray, totals: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that achieves ``precision``, or 2 (reject all) if none does."""
    for threshold in [0.5, *np.unique(probs[probs > 0.5]) - 1e-9]:
        selected = probs >= threshold
        if (
            selected.any()
            and positives[selected].sum() >= precision * totals[selected].sum()
        ):
            return float(threshold)
    return 2.0
