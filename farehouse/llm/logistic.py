"""Logistic regression on sparse features, with probability calibration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from farehouse.llm.words import lengths_to_offsets


@dataclass(frozen=True)
class SparseRows:
    """Row-major sparse matrix stored as non-zero ``values``, their ``columns`` and per-row entry ``counts``."""

    counts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def stack(cls, matrices: Sequence[SparseRows]) -> SparseRows:
        """Vertically stack one or more matrices of the same width."""
        arrays = zip(
            *((matrix.counts, matrix.columns, matrix.values) for matrix in matrices),
            strict=True,
        )
        return cls(*map(np.concatenate, arrays), matrices[0].width)

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one entry per column."""
        sums = np.zeros(len(self.counts))
        is_nonempty = self.counts > 0
        sums[is_nonempty] = np.add.reduceat(
            self.values * vector[self.columns],
            lengths_to_offsets(self.counts)[:-1][is_nonempty],
        )
        return sums

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a vector with one entry per row of the original matrix."""
        return np.bincount(
            self.columns, self.values * np.repeat(vector, self.counts), self.width
        )


@dataclass(frozen=True)
class LogisticModel:
    coefficients: np.ndarray
    intercept: float

    def margins(self, features: SparseRows) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        return features.times(self.coefficients) + self.intercept

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return sigmoid(self.margins(features))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_logistic(
    features: SparseRows,
    labels: np.ndarray,
    weights: np.ndarray,
    *,
    steps: int,
    ridge: float = 0.0,
    lasso: float | None = None,
) -> LogisticModel:
    """Minimize the weighted log loss using accelerated gradient descent with backtracking line search.

    ``ridge`` is the L2 penalty. ``lasso`` is the L1 penalty and also constrains coefficients to be non-negative,
    which selects a sparse set of features that predict label 1. With no training rows, the model predicts 0.5.
    """

    def compute_loss(params: np.ndarray, margins: np.ndarray) -> float:
        return (
            weights @ (np.logaddexp(0, margins) - labels * margins)
            + ridge / 2 * params[1:] @ params[1:]
        )

    params = lookahead = np.zeros(features.width + 1)
    margins = lookahead_margins = np.zeros(len(labels))
    step_size = 1.0
    for step in range(steps):
        residuals = weights * (sigmoid(lookahead_margins) - labels)
        gradient = np.append(
            residuals.sum(),
            features.transposed_times(residuals) + ridge * lookahead[1:],
        )
        lookahead_loss = compute_loss(lookahead, lookahead_margins)
        step_size = min(1.2 * step_size, 1e3)
        while True:
            trial = lookahead - step_size * gradient
            if lasso is not None:
                trial[1:] = np.maximum(trial[1:] - step_size * lasso, 0)
            trial_margins = features.times(trial[1:]) + trial[0]
            delta = trial - lookahead
            if (
                compute_loss(trial, trial_margins)
                <= lookahead_loss
                + gradient @ delta
                + delta @ delta / (2 * step_size)
                + 1e-9
            ):
                break
            step_size /= 2
        momentum = step / (step + 3)
        lookahead = trial + momentum * (trial - params)
        lookahead_margins = trial_margins + momentum * (trial_margins - margins)
        params, margins = trial, trial_margins
    return LogisticModel(params[1:], params[0])


def calibrate(
    model: LogisticModel, features: SparseRows, labels: np.ndarray, weights: np.ndarray
) -> LogisticModel:
    """Calibrate the model's log odds on held-out rows using Platt scaling.

    The model is returned unchanged unless both classes are present.
    """
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    if not (num_positive and num_negative):
        return model
    targets = np.where(
        labels > 0, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    margins = SparseRows(
        np.ones(len(labels), np.int64),
        np.zeros(len(labels), np.int64),
        model.margins(features),
        1,
    )
    calibrator = fit_logistic(margins, targets, weights, steps=200)
    (scale,) = calibrator.coefficients
    return LogisticModel(
        scale * model.coefficients, scale * model.intercept + calibrator.intercept
    )
