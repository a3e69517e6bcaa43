"""Elias-Fano encoding of a non-decreasing sequence, with random access.

Each of ``n`` values below ``u`` is split into high and low bits. The low ``log2(u / n)`` bits are
stored verbatim, and value ``i`` sets bit ``i + high part`` of a bit vector. This takes about
``2 + log2(u / n)`` bits per value, within one bit of the lower bound. Reading value ``i`` is a
select query for the ``i``-th set bit, which starts from a 32-bit position sampled at every 256th
set bit (Vigna, "Quasi-Succinct Indices", 2013).
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO, Self

import numpy as np

SAMPLE_INTERVAL = 256

# The bit vector uses fewer than three bits per value, and its positions must fit in 32 bits.
MAX_VALUES = 2**30

_WORD_DTYPE = np.dtype("<u8")
_SAMPLE_DTYPE = np.dtype("<u4")
# Header fields: value count, low bits per value, and the lengths of the three arrays.
_HEADER = struct.Struct("<5I")
_ONE = np.uint64(1)


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence of unsigned 64-bit values."""

    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode a non-empty, sorted array. Duplicate values are allowed."""
        values = np.asarray(values, _WORD_DTYPE)
        if not 0 < len(values) <= MAX_VALUES or (values[1:] < values[:-1]).any():
            raise ValueError(f"Expected 1 to {MAX_VALUES} values in ascending order")
        low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        value_bytes = values.view(np.uint8).reshape(-1, 8)
        lows = np.unpackbits(value_bytes, axis=1, count=low_bits, bitorder="little")
        positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(
            len(values)
        )
        highs = np.zeros(positions[-1] + 1, np.uint8)
        highs[positions] = 1
        samples = positions[::SAMPLE_INTERVAL].astype(_SAMPLE_DTYPE)
        return cls(len(values), low_bits, _words(lows), _words(highs), samples)

    @classmethod
    def read(cls, stream: BinaryIO) -> Self:
        """Deserialize a sequence written by :meth:`to_bytes`, advancing the stream past it."""
        count, low_bits, *lengths = _HEADER.unpack(stream.read(_HEADER.size))
        arrays = [
            np.frombuffer(stream.read(length * dtype.itemsize), dtype)
            for length, dtype in zip(lengths, (_WORD_DTYPE, _WORD_DTYPE, _SAMPLE_DTYPE))
        ]
        return cls(count, low_bits, *arrays)

    def to_bytes(self) -> bytes:
        """Serialize the header and the three arrays in little-endian byte order."""
        arrays = self.lows, self.highs, self.samples
        header = _HEADER.pack(self.count, self.low_bits, *map(len, arrays))
        return header + b"".join(array.tobytes() for array in arrays)

    def select(self, indices) -> np.ndarray:
        """Return the values at ``indices`` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"The sequence has {self.count} values")
        high_parts = (self._set_bits(indices) - indices).astype(_WORD_DTYPE)
        return high_parts << np.uint64(self.low_bits) | self._low_parts(indices)

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        word_idx, shift = np.divmod(
            (indices * self.low_bits).astype(_WORD_DTYPE), np.uint64(64)
        )
        bits = self.lows[word_idx] >> shift | self.lows[word_idx + _ONE] << _ONE << (
            63 - shift
        )
        return bits & np.uint64((1 << self.low_bits) - 1)

    def _set_bits(self, indices: np.ndarray) -> np.ndarray:
        """Find the positions of the set bits with the given ranks."""
        sample_idx, remaining = np.divmod(indices, SAMPLE_INTERVAL)
        word_idx, shift = np.divmod(
            self.samples[sample_idx].astype(_WORD_DTYPE), np.uint64(64)
        )
        bits = self.highs[word_idx] >> shift << shift
        pending = np.arange(len(indices))
        while len(
            pending := pending[np.bitwise_count(bits[pending]) <= remaining[pending]]
        ):
            remaining[pending] -= np.bitwise_count(bits[pending])
            word_idx[pending] += _ONE
            bits[pending] = self.highs[word_idx[pending]]

        positions = word_idx.astype(np.int64) * 64
        for width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(bits & np.uint64((1 << width) - 1))
            in_upper_half = lower_popcount <= remaining
            remaining -= lower_popcount * in_upper_half
            positions += width * in_upper_half
            bits = np.where(in_upper_half, bits >> np.uint64(width), bits)
        return positions


def _words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, plus a padding word so any read can safely span two words."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, 16 - len(packed) % 8)).view(_WORD_DTYPE)
