"""The gap-weighted subsequence kernel on words, and its Nyström approximation.

Two words are similar if they share subsequences of three symbols, which need not be contiguous; each
skipped symbol decays a subsequence's weight (Lodhi et al., "Text Classification using String
Kernels", 2002). This makes the kernel robust to inserted and deleted characters. Each word is
padded with start and end markers, which count as symbols.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa

from vouchline.llm.arrays import (
    NUM_CODE_POINTS,
    sizes_to_offsets,
    to_code_points,
    to_binary_array,
    is_letter,
)

DECAY = 0.6
ALPHABET_SIZE = 128

# Longer runs of letters are split into several words, since the cost is cubic in word length.
MAX_LETTERS = 20

_IGNORED, _BLANK, _START, _END, _FIRST_LETTER = range(5)
# Punctuation that delimits words. All other punctuation is ignored, as in "d.o.l.t" or "do*lt".
_SEPARATORS = ',;:!?/()[]{}"'
_MAX_CELLS_PER_BATCH = 1 << 19


def encode_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning their symbol strings and each text's offsets into them.

    Texts are lowercased, ignored characters are removed, and consecutive single-letter words are merged.
    """
    padded = [f" {text.lower()} " for text in texts]
    symbols = _build_symbol_table().take(to_code_points("".join(padded)))
    symbols[sizes_to_offsets([len(text) for text in padded])[:-1]] = _START
    symbols = symbols[symbols != _IGNORED]

    is_separator = symbols < _FIRST_LETTER
    is_single_letter = is_separator[:-2] & ~is_separator[1:-1] & is_separator[2:]
    is_word_start = np.concatenate([[False], is_separator[:-1] & ~is_separator[1:]])[
        : len(symbols)
    ]
    is_word_start[3:-1] &= ~(is_single_letter[:-2] & is_single_letter[2:])

    letters = symbols[~is_separator]
    is_boundary = np.append(is_word_start[~is_separator], True)
    word_offsets = np.flatnonzero(is_boundary)
    for long_word in np.flatnonzero(np.diff(word_offsets) > MAX_LETTERS):
        is_boundary[
            word_offsets[long_word] : word_offsets[long_word + 1] : MAX_LETTERS
        ] = True
    word_offsets = np.flatnonzero(is_boundary)

    separator_positions = np.flatnonzero(is_separator)
    text_start_indices = np.flatnonzero(symbols[separator_positions] == _START)
    text_offsets = np.append(
        separator_positions[text_start_indices] - text_start_indices, len(letters)
    )
    return to_binary_array(letters, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def batch_by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length words as row indices and symbols with start and end markers."""
    if not len(words):
        return
    _, offsets_buffer, data_buffer = words.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(words) + 1, 8 * words.offset)
    letters = np.frombuffer(data_buffer, np.uint8)
    lengths = np.diff(offsets)
    for length in np.flatnonzero(np.bincount(lengths)):
        bucket = np.flatnonzero(lengths == length)
        for rows in np.array_split(
            bucket, len(bucket) * (length + 2) ** 2 // _MAX_CELLS_PER_BATCH + 1
        ):
            padded = np.empty((len(rows), length + 2), np.int32)
            padded[:, 0], padded[:, -1] = _START, _END
            padded[:, 1:-1] = letters[offsets[rows, None] + np.arange(length)]
            yield rows, padded


@dataclass(frozen=True)
class KernelSum:
    """A weighted sum of normalised landmark kernels, expanded into one weight per subsequence.

    Evaluation cost is independent of the number of landmarks.
    """

    codes: np.ndarray
    weights: np.ndarray

    def __call__(self, words: pa.Array) -> np.ndarray:
        weight_table = np.zeros(ALPHABET_SIZE**3, np.float32)
        weight_table[self.codes] = self.weights
        sums = np.empty(len(words), np.float32)
        for rows, symbols in batch_by_length(words):
            codes, decays = _extract_subsequences(symbols)
            sums[rows] = np.einsum(
                "ws,s->w", weight_table.take(codes), decays
            ) / _compute_kernel_norms(symbols)
        return sums


class NystromMap:
    """Maps words to low-dimensional vectors whose dot products approximate the normalised kernel.

    The approximation is exact when either word is a landmark (Williams and Seeger, "Using the
    Nyström Method to Speed Up Kernel Machines", 2001).
    """

    def __init__(self, landmarks: pa.Array) -> None:
        codes = [
            _extract_subsequences(symbols)[0].ravel()
            for _, symbols in batch_by_length(landmarks)
        ]
        self._codes = np.unique(np.concatenate(codes))
        self._columns = np.full(ALPHABET_SIZE**3, len(self._codes), np.int32)
        self._columns[self._codes] = np.arange(len(self._codes))
        self._landmarks = np.empty((len(landmarks), len(self._codes)), np.float32)
        for rows, vectors in self._unit_vectors(landmarks):
            self._landmarks[rows] = vectors
        eigenvalues, eigenvectors = np.linalg.eigh(
            (self._landmarks @ self._landmarks.T).astype(np.float64)
        )
        self._whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Return the normalised kernel matrix between the words and the landmarks."""
        similarities = np.empty((len(words), len(self._landmarks)))
        for rows, vectors in self._unit_vectors(words):
            similarities[rows] = vectors @ self._landmarks.T
        return similarities

    def __call__(self, words: pa.Array) -> np.ndarray:
        return self.kernel(words) @ self._whitening

    def as_kernel_sum(self, weights: np.ndarray) -> KernelSum:
        """Return a callable that computes the dot product of a word's features with ``weights``."""
        return KernelSum(self._codes, self._whitening @ weights @ self._landmarks)

    def _unit_vectors(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and normalised weights for the subsequences that occur in a landmark."""
        num_columns = len(self._codes) + 1
        for rows, symbols in batch_by_length(words):
            for chunk in np.array_split(np.arange(len(rows)), len(rows) // 128 + 1):
                codes, decays = _extract_subsequences(symbols[chunk])
                flat_indices = (
                    self._columns[codes] + num_columns * np.arange(len(chunk))[:, None]
                )
                weights = decays / _compute_kernel_norms(symbols[chunk])[:, None]
                sums = np.bincount(
                    flat_indices.ravel(), weights.ravel(), len(chunk) * num_columns
                )
                yield rows[chunk], sums.reshape(-1, num_columns)[:, :-1].astype(
                    np.float32
                )


@cache
def _build_symbol_table() -> np.ndarray:
    """Map code points to symbols: one each for a-z, with other letters hashed into the rest."""
    code_points = np.arange(NUM_CODE_POINTS, dtype="<u4")
    first_shared = _FIRST_LETTER + 26
    table = np.where(
        is_letter(),
        first_shared + code_points % (ALPHABET_SIZE - first_shared),
        _IGNORED,
    )
    table[ord("a") : ord("z") + 1] = np.arange(_FIRST_LETTER, first_shared)
    table[np.strings.isspace(code_points.view("<U1"))] = _BLANK
    table[to_code_points(_SEPARATORS)] = _BLANK
    return table.astype(np.uint8)


@cache
def _position_triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all combinations of three positions in a word, and their decay weights."""
    triples = np.array(list(combinations(range(length), 3))).T
    return triples, (DECAY ** (triples[2] - triples[0] - 2)).astype(np.float32)


def _extract_subsequences(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    (first, second, third), decays = _position_triples(symbols.shape[1])
    codes = (symbols * ALPHABET_SIZE**2).take(first, axis=1)
    codes += (symbols * ALPHABET_SIZE).take(second, axis=1)
    codes += symbols.take(third, axis=1)
    return codes, decays


def _compute_kernel_norms(symbols: np.ndarray) -> np.ndarray:
    """Return the square root of each word's kernel with itself.

    Each pair of equal symbols, taken as the middle of a subsequence, contributes the product of the
    weighted matches before and after it.
    """
    distances = np.subtract.outer(*[np.arange(symbols.shape[1])] * 2)
    decays = np.tril(DECAY ** (distances - 1.0), -1).astype(np.float32)
    matches = (symbols[:, :, None] == symbols[:, None, :]).astype(np.float32)
    before = decays @ matches @ decays.T.copy()
    after = decays.T.copy() @ matches @ decays
    return np.sqrt(np.einsum("wij,wij,wij->w", matches, before, after))
