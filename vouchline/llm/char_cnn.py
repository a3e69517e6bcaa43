"""A small character-level CNN over a string and its surrounding context, implemented in NumPy.

Characters are embedded and convolved. Activations are max- and mean-pooled separately over the
left context, the string and the right context, and a linear layer maps them to a single margin.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple, Self

import numpy as np

from vouchline.llm.calibration import sigmoid

BEFORE_CHARS = 28
VALUE_CHARS = 48
AFTER_CHARS = 12

_ALPHABET = 128
_EMBEDDING = 12
_SPAN = 5
_FILTERS = 32
_NUM_POSITIONS = BEFORE_CHARS + VALUE_CHARS + AFTER_CHARS - _SPAN + 1
_VALUE_START = BEFORE_CHARS - _SPAN // 2
_POOLING_REGIONS = (
    slice(0, _VALUE_START),
    slice(_VALUE_START, _VALUE_START + VALUE_CHARS),
    slice(_VALUE_START + VALUE_CHARS, _NUM_POSITIONS),
)
_BATCH_SIZE = 64


def encode(findings: Sequence[tuple[str, str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Encode each ``(before, value, after)`` finding as fixed-width rows of ASCII codes.

    Long values span multiple rows to avoid truncation. Also returns each row's finding index.
    """
    rows, finding_indices = [], []
    for index, (before, value, after) in enumerate(findings):
        left = before[-BEFORE_CHARS:].rjust(BEFORE_CHARS, "\0")
        right = after[:AFTER_CHARS].ljust(AFTER_CHARS, "\0")
        last_start = max(len(value) - VALUE_CHARS, 0)
        for start in [*range(0, last_start, VALUE_CHARS), last_start]:
            rows.append(
                left
                + value[start : start + VALUE_CHARS].ljust(VALUE_CHARS, "\0")
                + right
            )
            finding_indices.append(index)
    codes = np.frombuffer("".join(rows).encode("ascii", "replace"), np.uint8)
    return codes.reshape(-1, _NUM_POSITIONS + _SPAN - 1), np.array(finding_indices, int)


class CharCNN(NamedTuple):
    """A character-level CNN, stored as a tuple of its parameter arrays."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        steps: int = 500,
        learning_rate: float = 0.01,
    ) -> Self:
        """Minimize the logistic loss with Adam, sampling mini-batches with a fixed seed."""
        rng = np.random.default_rng(0)
        model = cls._initial(rng)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in model] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch = rng.integers(len(rows), size=_BATCH_SIZE)
            grads = model.gradients(rows[batch], labels[batch])
            step_size = (
                learning_rate
                * (1 - 0.9 * step / steps)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for param, grad, m, v in zip(model, grads, first_moments, second_moments):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-8)
        return model

    def margins(self, findings: Sequence[tuple[str, str, str]]) -> np.ndarray:
        """Return each finding's margin, taking the maximum over its encoded rows."""
        rows, finding_indices = encode(findings)
        margins = np.full(len(findings), -np.inf)
        for start in range(0, len(rows), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            pooled = _pool_activations(self._convolve(rows[batch])[1])
            np.maximum.at(
                margins, finding_indices[batch], pooled @ self.weights + self.bias
            )
        return margins

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> Self:
        """Return the gradient of the mean logistic loss with respect to each parameter."""
        patches, activations = self._convolve(rows)
        pooled = _pool_activations(activations)
        grad_logits = (sigmoid(pooled @ self.weights + self.bias) - labels) / len(rows)

        grad_pooled = np.outer(grad_logits, self.weights).reshape(
            len(rows), len(_POOLING_REGIONS), 2, _FILTERS
        )
        grad_activations = np.empty_like(activations)
        row_indices, filter_indices = np.indices((len(rows), _FILTERS))
        for region, (grad_max, grad_mean) in zip(
            _POOLING_REGIONS, grad_pooled.transpose(1, 2, 0, 3)
        ):
            grad_activations[:, region] = grad_mean[:, None] / (
                region.stop - region.start
            )
            max_positions = region.start + activations[:, region].argmax(axis=1)
            grad_activations[row_indices, max_positions, filter_indices] += grad_max
        grad_conv = (grad_activations * (activations > 0)).reshape(-1, _FILTERS)

        grad_patches = (grad_conv @ self.filters.T).reshape(
            len(rows), _NUM_POSITIONS, _SPAN, _EMBEDDING
        )
        grad_embedded = np.zeros((*rows.shape, _EMBEDDING), grad_conv.dtype)
        for offset in range(_SPAN):
            grad_embedded[:, offset : offset + _NUM_POSITIONS] += grad_patches[
                :, :, offset
            ]
        one_hot = np.eye(_ALPHABET, dtype=grad_conv.dtype)[rows.ravel()]
        return type(self)(
            one_hot.T @ grad_embedded.reshape(-1, _EMBEDDING),
            patches.T @ grad_conv,
            grad_conv.sum(axis=0),
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        )

    def _convolve(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        windows = np.lib.stride_tricks.sliding_window_view(rows, _SPAN, axis=1)
        patches = self.embeddings.take(windows, axis=0).reshape(-1, _SPAN * _EMBEDDING)
        activations = np.maximum(patches @ self.filters + self.filter_biases, 0)
        return patches, activations.reshape(len(rows), _NUM_POSITIONS, _FILTERS)

    @classmethod
    def _initial(cls, rng: np.random.Generator) -> Self:
        """Initialize with small random values, clustering embeddings by character class."""
        shapes = (
            (_ALPHABET, _EMBEDDING),
            (_SPAN * _EMBEDDING, _FILTERS),
            _FILTERS,
            6 * _FILTERS,
            1,
        )
        model = cls(*(0.1 * rng.standard_normal(shape, np.float32) for shape in shapes))
        for dim, char_class in enumerate((ascii_lowercase, ascii_uppercase, digits)):
            model.embeddings[list(char_class.encode()), dim] += 1
        return model


def _pool_activations(activations: np.ndarray) -> np.ndarray:
    pooled = [
        pool_fn(activations[:, region], axis=1)
        for region in _POOLING_REGIONS
        for pool_fn in (np.max, np.mean)
    ]
    return np.hstack(pooled)
