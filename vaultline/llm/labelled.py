"""Bounded samples of labelled documents, and probabilities from raw scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.tables import hashed_sample

#: Longer texts are left out of training samples, which keeps samples small.
MAX_TRAINING_CHARS = 50_000


def labelled_sample(
    docs: DataFrame, labels: DataFrame, per_label: int, max_chars: int = MAX_TRAINING_CHARS
) -> list[tuple[str, int]]:
    """Texts and labels of at most ``per_label`` documents for each of the
    labels 0 and 1, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``label``; NULL labels, labels without a
    document and texts of more than ``max_chars`` are left out.
    """
    picked = [hashed_sample(labels.filter(F.col("label") == v), "doc_id", per_label) for v in (0, 1)]
    chosen = picked[0].union(picked[1]).select("doc_id", "label")
    text = F.coalesce("text", F.lit("")).alias("text")
    rows = (
        docs.select("doc_id", text)
        .filter(F.length("text") <= max_chars)
        .join(F.broadcast(chosen), "doc_id")
        .orderBy("doc_id")
        .select("text", "label")
    )
    return [(r.text, int(r.label)) for r in rows.collect()]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, balanced: bool = False, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression with the constant term first, by
    Newton's method; ``balanced`` gives both labels the same total weight."""
    x = np.column_stack([np.ones(len(x)), x])
    share = y.mean() if len(y) else 0.5
    importance = np.where(y == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9)) if balanced else np.ones(len(y))
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = sigmoid(x @ weights)
        slope = x.T @ (importance * (y - p)) - penalty * weights
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def predict_logistic(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return sigmoid(weights[0] + x @ weights[1:])
