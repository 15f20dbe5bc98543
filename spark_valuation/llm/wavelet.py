"""Token shard file format: a compressed wavelet matrix (Claude, Navarro and Ordonez 2015).

A file consists of a header and one checksummed Zstandard frame. All numbers are little-endian.

    header    the magic `WAVELET1`, then four uint64 counts: documents, non-null ids, tokens, symbols
    frame     int64 document ids; int64 document lengths; uint32 token id of each symbol, most frequent
              first; and one bit plane of uint64 words per symbol bit, most significant bit first

Numbering symbols by frequency needs fewer planes than raw token ids and makes the high-order planes
sparse. Tokens are stored only in the planes, which support access, count and occurrence queries.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from spark_valuation.llm.arrays import lengths_to_offsets

_MAGIC = b"WAVELET1"
_HEADER_FORMAT = "<8s4Q"


def _popcount_low_bits(words: np.ndarray, n_bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(
        words & (np.uint64(1) << n_bits.astype(np.uint64)) - np.uint64(1)
    ).astype(np.int64)


class BitPlane:
    """A bit vector packed into 64-bit words, with a per-word rank index. It always ends in at least one padding bit."""

    def __init__(self, words: np.ndarray, size: int):
        self.words, self.size = words, size
        self._ones_before = lengths_to_offsets(np.bitwise_count(words))
        self.n_zeros = size - int(self._ones_before[-1])

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.packbits(bits, bitorder="little")
        return cls(
            np.pad(packed, (0, 8 * (len(bits) // 64 + 1) - len(packed))).view("<u8"),
            len(bits),
        )

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            self.words.view(np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        return self._ones_before[positions >> 6] + _popcount_low_bits(
            self.words[positions >> 6], positions & 63
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        prefix_counts = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self._ones_before)) - self._ones_before
        )
        word_indices = np.searchsorted(prefix_counts, ranks, side="right") - 1
        words = self.words[word_indices] if bit else ~self.words[word_indices]
        ranks_in_word = ranks - prefix_counts[word_indices]
        bit_offsets = np.zeros_like(ranks)
        for step in (32, 16, 8, 4, 2, 1):
            bit_offsets += step * (
                _popcount_low_bits(words, bit_offsets + step) <= ranks_in_word
            )
        return 64 * word_indices + bit_offsets

    def down(self, bits: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, which orders this plane's zeros before its ones."""
        ones_before = self.rank(positions)
        return np.where(bits, self.n_zeros + ones_before, positions - ones_before)

    def up(self, bit: bool, positions: np.ndarray) -> np.ndarray:
        return self.select(bit, positions - self.n_zeros if bit else positions)


@dataclass(frozen=True)
class WaveletMatrix:
    """A wavelet matrix over a sequence of token ids. Each query result costs one rank or select per plane."""

    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_symbol = np.zeros(len(counts), dtype=np.min_scalar_type(len(alphabet)))
        token_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols, planes = token_to_symbol[tokens], []
        for shift in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
            bits = symbols & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        return cls(alphabet.astype("<u4"), planes)

    def tokens(self) -> np.ndarray:
        """Decode the full token sequence by inverting each plane's permutation."""
        symbols = np.zeros(
            self.planes[0].size, dtype=np.min_scalar_type(len(self.alphabet))
        )
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            restored = np.empty_like(symbols)
            restored[np.flatnonzero(~bits)] = symbols[: plane.n_zeros]
            restored[np.flatnonzero(bits)] = symbols[plane.n_zeros :] | (1 << shift)
            symbols = restored
        return self.alphabet[symbols]

    def access(self, positions: np.ndarray) -> np.ndarray:
        symbols = np.zeros_like(positions)
        for plane in self.planes:
            bits = plane.at(positions)
            symbols = 2 * symbols + bits
            positions = plane.down(bits, positions)
        return self.alphabet[symbols]

    def count(self, token: int) -> int:
        return len(self._descend(token)[1])

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        path, leaf_range = self._descend(token)
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for plane, bit in reversed(path):
            positions = plane.up(bit, positions)
        return positions

    def _descend(self, token: int) -> tuple[list[tuple[BitPlane, bool]], range]:
        """Return the token's bit in each plane and the contiguous range of its occurrences at the leaf level."""
        matches = np.flatnonzero(self.alphabet == token)
        if not len(matches):
            return [], range(0)
        path = [
            (plane, digit == "1")
            for plane, digit in zip(
                self.planes, np.binary_repr(matches[0], len(self.planes))
            )
        ]
        bounds = np.array([0, self.planes[0].size])
        for plane, bit in path:
            bounds = plane.down(bit, bounds)
        return path, range(*bounds)


@dataclass(frozen=True)
class Shard:
    """A sequence of complete tokenized documents. Documents with a null id come last."""

    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix

    def to_bytes(self) -> bytes:
        non_null_ids = self.doc_ids.drop_null().to_numpy()
        alphabet = self.matrix.alphabet
        sections = [
            non_null_ids.astype("<i8"),
            np.diff(self.bounds).astype("<i8"),
            alphabet,
        ]
        body = b"".join(
            section.tobytes()
            for section in (*sections, *(plane.words for plane in self.matrix.planes))
        )
        header = struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            len(self.doc_ids),
            len(non_null_ids),
            self.bounds[-1],
            len(alphabet),
        )
        return header + zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            body
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        magic, n_docs, n_ids, n_tokens, n_symbols = struct.unpack_from(
            _HEADER_FORMAT, content
        )
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        body = np.frombuffer(
            zstandard.decompress(content[struct.calcsize(_HEADER_FORMAT) :]), np.uint8
        )
        non_null_ids, lengths, alphabet, words = np.split(
            body, np.cumsum([8 * n_ids, 8 * n_docs, 4 * n_symbols])
        )
        planes = [
            BitPlane(row, n_tokens)
            for row in words.copy().view("<u8").reshape(-1, n_tokens // 64 + 1)
        ]
        doc_ids = pa.concat_arrays(
            [pa.array(non_null_ids.view("<i8")), pa.nulls(n_docs - n_ids, pa.int64())]
        )
        return cls(
            doc_ids,
            lengths_to_offsets(lengths.view("<i8")),
            WaveletMatrix(alphabet.view("<u4"), planes),
        )
