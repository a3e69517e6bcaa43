"""Array helpers shared by the text operators."""

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NUM_CODE_POINTS = 0x110000


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def is_letter() -> np.ndarray:
    """Return a boolean lookup table, indexed by code point, that is true for letters."""
    return np.strings.isalpha(np.arange(NUM_CODE_POINTS, dtype="<u4").view("<U1"))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy view of ``data`` as byte strings delimited by ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


class WordCache:
    """Memoizes an expensive per-word function, computing it once per distinct word.

    When the cache is full, the newer half is evicted, since frequent words tend to appear early.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 40 << 20
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._values = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the function's value for each of ``words``."""
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        cache_to_distinct = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(cache_to_distinct >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[cache_to_distinct[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        values = self._values.take(cache_indices).take(encoded.indices)
        while self._words.nbytes + self._values.nbytes > self._max_bytes and len(
            self._words
        ):
            half = len(self._words) // 2
            self._words, self._values = self._words[:half], self._values[:half]
        return values
