"""Two small logistic regression models that MLlib cannot express, for inputs of bounded size."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

L1_PENALTY = 0.3
L2_PENALTY = 0.05

_MAX_PASSES = 200
_PASSES_PER_FULL_PASS = 20
_TOLERANCE = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_sparse_logistic(
    features: pa.ListArray,
    labels: np.ndarray,
    n_features: int,
    penalty: Iterable[tuple[int, int, float]] = (),
    l1: float = L1_PENALTY,
    l2: float = L2_PENALTY,
) -> tuple[float, list[float]]:
    """Fit an intercept and non-negative weights to rows given as lists of active feature indices.

    Coordinate descent minimises the sum of the log loss, an elastic net penalty and ``w'Pw``, where
    ``penalty`` lists the entries of the symmetric matrix ``P``. An extra negative example with no
    features keeps the intercept negative when there is no training data.
    """
    col_indices = features.flatten().to_numpy()
    row_indices = features.value_parent_indices().to_numpy()[
        np.argsort(col_indices, kind="stable")
    ]
    rows_by_feature = np.split(
        row_indices, np.cumsum(np.bincount(col_indices, minlength=n_features))[:-1]
    )
    penalty_hessian = defaultdict(dict)
    for i, j, entry in penalty:
        penalty_hessian[i][j] = 2 * entry

    labels = np.append(labels, False).astype(float)
    intercept = 0.0
    weights = [0.0] * n_features
    logits = np.zeros(len(labels))
    largest_step = 0.0
    for iteration in range(_MAX_PASSES):
        while (
            abs(step := _newton_step(sigmoid(logits), labels, l2 * intercept, l2))
            > _TOLERANCE
        ):
            intercept = intercept + step
            logits = logits + step
        # Most passes update only the active set: the few features with non-zero weights.
        is_full_pass = (
            largest_step < _TOLERANCE or iteration % _PASSES_PER_FULL_PASS == 0
        )
        probs, largest_step = sigmoid(logits), 0.0
        for feature in range(n_features) if is_full_pass else np.flatnonzero(weights):
            rows, weight, hessian_row = (
                rows_by_feature[feature],
                weights[feature],
                penalty_hessian.get(feature, {}),
            )
            gradient = (
                l1
                + l2 * weight
                + sum(entry * weights[f] for f, entry in hessian_row.items())
            )
            step = _newton_step(
                probs[rows], labels[rows], gradient, l2 + hessian_row.get(feature, 0)
            )
            if step := max(step, -weight):
                weights[feature] += step
                logits[rows] += step
                probs[rows], largest_step = sigmoid(logits[rows]), max(
                    largest_step, abs(step)
                )
        if is_full_pass and largest_step < _TOLERANCE:
            break
    return intercept, weights


def fit_calibration(
    logits: np.ndarray, n_true: np.ndarray, n_false: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling to logits and their label counts, returning the scale and shift."""
    counts = n_true + n_false
    inputs = np.column_stack([logits, np.ones(len(logits))])
    # Label smoothing keeps the scale finite when the classes are perfectly separable.
    targets = n_true * (n_true.sum() + 1) / (n_true.sum() + 2) + n_false / (
        n_false.sum() + 2
    )
    coefs = np.zeros(2)
    for _ in range(_MAX_PASSES):
        probs = sigmoid(inputs @ coefs)
        hessian = inputs.T * (counts * probs * (1 - probs)) @ inputs + np.eye(2)
        coefs += np.clip(
            np.linalg.solve(hessian, inputs.T @ (targets - counts * probs)), -1, 1
        )
    return float(coefs[0]), float(coefs[1])


def _newton_step(
    probs: np.ndarray, labels: np.ndarray, gradient: float, hessian: float
) -> float:
    """Return the clipped Newton step for one coefficient, given the derivatives of its penalty."""
    step = (labels.sum() - probs.sum() - gradient) / (
        (probs * (1 - probs)).sum() + hessian
    )
    return min(max(float(step), -1.0), 1.0)
