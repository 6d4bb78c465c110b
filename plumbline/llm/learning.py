"""Shared training utilities for small models: bounded sampling and logistic regression."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

NEWTON_STEPS = 100


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Return up to `max_rows` rows with the lowest hash of `keys`, regardless of partitioning.

    Rows are prefiltered by a hash threshold, so the final top-k sees only a few extra rows.
    """
    key_hash = xxhash64(*keys)
    row_count = df.count()
    if row_count <= max_rows:
        return df
    fraction = (max_rows + 6 * math.sqrt(max_rows) + 6) / row_count
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit weighted logistic regression to targets in [0, 1], L2-regularized towards `prior`."""

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        log_loss = weights @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + ridge / 2 * np.sum((coefficients - prior) ** 2)

    coefficients = prior.astype(float)
    for _ in range(NEWTON_STEPS):
        predicted = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (predicted - targets)) + ridge * (
            coefficients - prior
        )
        hessian = (features.T * (weights * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(prior)), gradient)
        if gradient @ step < 1e-9:
            break
        current_loss = loss(coefficients)
        while loss(coefficients - step) > current_loss:
            step /= 2
        coefficients = coefficients - step
    return coefficients
