"""Probability calibration and threshold selection for classifier margins."""

from typing import NamedTuple, Self

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class LogisticCalibration(NamedTuple):
    """A logistic model that maps margins to probabilities."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> Self:
        """Fit with Platt scaling. Smoothed targets keep the parameters finite on separable data."""
        num_positives = np.count_nonzero(labels)
        targets = np.where(
            labels, 1 - 1 / (num_positives + 2), 1 / (len(labels) - num_positives + 2)
        )
        inputs = np.column_stack([margins, np.ones(len(margins))])

        def loss(params: np.ndarray) -> float:
            return np.sum(
                np.logaddexp(0, inputs @ params) - targets * (inputs @ params)
            )

        params = np.zeros(2)
        for _ in range(40):
            probs = sigmoid(inputs @ params)
            hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
            newton_step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
            params = min(
                (params + newton_step / 4**attempt for attempt in range(5)), key=loss
            )
        return cls(*params.tolist())

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)


def find_recall_threshold(positive_scores: np.ndarray, recall: float) -> float:
    """Return the highest threshold with an expected recall of at least ``recall`` on unseen data.

    A new score is equally likely to fall into any interval between the sorted held-out scores.
    Returns 0 if there are too few held-out scores to guarantee the recall.
    """
    cutoff_rank = int((1 - recall) * (len(positive_scores) + 1) + 1e-9)
    return float(np.sort(positive_scores)[cutoff_rank - 1]) if cutoff_rank else 0.0
