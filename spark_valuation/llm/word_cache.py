"""Cache token ids per distinct word to avoid re-encoding every occurrence in a corpus."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spark_valuation.llm import arrays

# The standard pre-tokenization pattern for byte-level tokenizers. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_LISTS = pa.list_(pa.int32())

# Maps an array of non-null strings to one list of token ids per string.
EncodeFn = Callable[[pa.Array], pa.ListArray]

_CACHED_WORDS = 1 << 20
_SLOTS = 1 << 22
_WORDS_PER_TEXT = 64


def _build_split_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that `SPLIT_PATTERN` always splits, regardless of context.

    These are non-whitespace followed by a space or newline, and a letter or digit followed by punctuation.
    """
    is_boundary = np.zeros((256, 256), dtype=bool)
    is_boundary[:, list(b" \n")] = True
    is_boundary[
        [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()], :
    ] = False
    is_boundary[
        np.ix_(
            list((string.ascii_letters + string.digits).encode()),
            list(string.punctuation.encode()),
        )
    ] = True
    return is_boundary.ravel()


class WordCache:
    """Wrap an encoder that splits on `SPLIT_PATTERN`, returning the same ids but encoding only cache misses.

    Words are looked up by hash, then compared in full to detect collisions. The cache is cleared at
    about a million words. `token_bytes` maps each token id to its length in bytes.
    """

    def __init__(self, encode: EncodeFn, token_bytes: Mapping[int, int]):
        self._encode = encode
        self._cuts = _build_split_boundary_table()
        self._token_bytes = np.zeros(max(token_bytes) + 1, dtype=np.int32)
        self._token_bytes[list(token_bytes)] = list(token_bytes.values())
        self._clear()

    def _clear(self) -> None:
        self._words, self._ids = pa.array([b""]), pa.array([[]], ID_LISTS)
        self._slots = np.zeros(_SLOTS, dtype=np.int32)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = arrays.flatten_texts(texts)
        is_boundary = self._can_cut(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = arrays.binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = arrays.flatten_lists(
            self._look_up(words.dictionary).take(words.indices)
        )
        return arrays.list_array(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _can_cut(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        return is_boundary

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > _CACHED_WORDS:
            self._clear()
        slots = arrays.hash_texts(words) % _SLOTS
        cache_indices = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(cache_indices), words))
        cache_indices[misses] = self._slots[slots[misses]] = len(
            self._words
        ) + np.arange(len(misses))
        uncached_words = words.take(misses)
        self._ids = pa.concat_arrays([self._ids, self._encode_together(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._ids.take(cache_indices)

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        """Encode words, concatenating them where the encoder will re-split them to amortize its per-string overhead."""
        data, word_offsets = arrays.flatten_texts(words)
        is_text_boundary = ~self._can_cut(data)[word_offsets]
        is_text_boundary[::_WORDS_PER_TEXT] = True
        ids, _ = arrays.flatten_lists(
            self._encode(
                arrays.binary_array(data, word_offsets[is_text_boundary]).cast(
                    pa.string()
                )
            )
        )
        return arrays.list_array(
            ids,
            np.searchsorted(
                arrays.lengths_to_offsets(self._token_bytes[ids]), word_offsets
            ),
        )
