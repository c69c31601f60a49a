"""A small classification tree for numeric features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Node:
    """Rows with ``feature`` up to ``limit`` go to ``low``; a leaf has only an answer."""

    answer: bool
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def _impurity(answers: np.ndarray) -> float:
    share = answers.mean() if len(answers) else 0.0
    return len(answers) * share * (1 - share)


def fit(rows: np.ndarray, answers: np.ndarray, depth: int = 4) -> Node:
    """Splits by the lowest Gini impurity until the answers agree or ``depth`` is reached."""
    leaf = Node(bool(answers.mean() > 0.5))
    best = (_impurity(answers) - 1e-9, -1, 0.0)
    if depth:
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for limit in (values[1:] + values[:-1]) / 2:
                low = rows[:, feature] <= limit
                best = min(best, (_impurity(answers[low]) + _impurity(answers[~low]), feature, float(limit)))
    _, feature, limit = best
    if feature < 0:
        return leaf
    low = rows[:, feature] <= limit
    return Node(leaf.answer, feature, limit, fit(rows[low], answers[low], depth - 1), fit(rows[~low], answers[~low], depth - 1))


def predict(tree: Node, rows: np.ndarray) -> np.ndarray:
    """The answer for every row."""
    if tree.feature < 0:
        return np.full(len(rows), tree.answer)
    return np.where(rows[:, tree.feature] <= tree.limit, predict(tree.low, rows), predict(tree.high, rows))
