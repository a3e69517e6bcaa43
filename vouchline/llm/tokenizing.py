"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from vouchline.llm.arrays import WordCache, sizes_to_offsets, to_binary_array
from vouchline.llm.tasks import decoded

# Token ids are passed between operators as binary values packed with this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 4096
# True for bytes that cannot start a whitespace character in UTF-8.
_IS_WORD_START_BYTE = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)
_PROBE_TEXT = "It's one of the  2048 (or so) Tests,\n \n in the naïve 文 字 way .\t The end ".encode()


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and its end-of-document token id.

    The definition is serialized with the job, so executors do not need a copy of the file.
    """

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> Self:
        """Load the file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id)

    @property
    def largest_id(self) -> int:
        """The largest token id that :meth:`encode` can return."""
        return max(_get_encoder(self.definition).largest_id, self.end_id)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the text offsets.

        The tokenizer adds no special tokens, and padding and truncation are disabled.
        """
        token_ids, offsets = _get_encoder(self.definition).encode(texts)
        return np.insert(token_ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def token_ids_to_binary(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the token ids between consecutive ``offsets`` into binary values of :data:`TOKEN_ID_DTYPE`."""
    return to_binary_array(
        token_ids.astype(TOKEN_ID_DTYPE, copy=False), offsets * TOKEN_ID_DTYPE.itemsize
    ).cast(pa.binary())


class _CachingEncoder:
    """Caches token ids per distinct word, which is several times faster than encoding full texts.

    Texts are split before each space that starts a word. Tokenizers that pre-tokenize into words never
    merge across these boundaries. If a tokenizer does so on the probe text, the encoder falls back to
    encoding full texts.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._memo = WordCache(self._encode_each)
        can_encode_by_word = np.array_equal(
            self._by_word([_PROBE_TEXT])[0], self._whole([_PROBE_TEXT])[0]
        )
        self.encode = self._by_word if can_encode_by_word else self._whole

    def _by_word(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        space_positions = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_positions[_IS_WORD_START_BYTE[data[space_positions + 1]]]] = (
            True
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        token_ids = self._memo(to_binary_array(data, word_offsets))
        token_offsets = sizes_to_offsets(token_ids.value_lengths().to_numpy())
        return (
            token_ids.flatten().to_numpy(),
            token_offsets[np.searchsorted(word_offsets, text_offsets)],
        )

    def _whole(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        token_ids = self._encode_each(pa.array(texts, pa.large_binary()))
        return token_ids.flatten().to_numpy(), sizes_to_offsets(
            token_ids.value_lengths().to_numpy()
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        id_chunks = [np.empty(0, TOKEN_ID_DTYPE)]
        sizes = []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = list(
                map(decoded, texts[start : start + _WORDS_PER_CALL].to_pylist())
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            id_chunks.append(np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE))
            sizes += map(len, id_lists)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes).astype(np.int32), np.concatenate(id_chunks)
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return a cached encoder, so tasks on the same worker reuse the tokenizer and its word cache."""
    return _CachingEncoder(definition)
