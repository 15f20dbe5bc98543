"""Byte-level BPE encoding and decoding from a rank file.

Text is split into pre-tokens by a regex. Pre-tokens that are already in the vocabulary are looked up with
a minimal perfect hash. The rest start as a linked list of bytes, and adjacent pairs are merged in rank
order using a heap, so even a multi-megabyte pre-token takes O(n log n) steps.
"""

from __future__ import annotations

import base64
import itertools
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from spark_valuation.llm import arrays
from spark_valuation.llm.perfect_hash import PerfectHash
from spark_valuation.llm.word_cache import ID_LISTS, SPLIT_PATTERN, WordCache

_DECODE_BATCH_TOKENS = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file. Each line holds a base64-encoded token and its rank, which is also its id."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


def byte_pair_merge(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost first on ties, until no pair is in the vocabulary."""
    size, get_rank = len(piece), ranks.get
    # Parts are indexed by their start offset. A part merged into its left neighbour has a `next_pos` of -1.
    next_pos = [*range(1, size + 1), -1]
    prev_pos = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(piece[pos : pos + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_pos[start]
        if middle < 0 or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, -1, start
        if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], end))
        if end < size and (rank := get_rank(piece[start : next_pos[end]])) is not None:
            heappush(heap, (rank, start, next_pos[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(next_pos) if end > 0]


class BpeCodec:
    """Executor-side BPE encoder and decoder for Arrow arrays."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        # Python's regex engines use different Unicode versions than `tokenizers`, so their letter classes differ.
        self._ranks = ranks
        self._splitter = Split(Regex(pattern), "removed", invert=True)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        hashes = arrays.hash_texts(pa.array(list(ranks), pa.binary()))
        self._hash = PerfectHash(hashes)
        self._id_in_slot = np.empty(len(ranks), dtype=np.int32)
        self._id_in_slot[self._hash.slots(hashes)] = list(ranks.values())
        self._encode = self._split_and_merge
        if pattern == SPLIT_PATTERN:
            self._encode = WordCache(
                self._split_and_merge,
                {rank: len(token) for rank, token in id_to_token.items()},
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._encode(texts.fill_null(""))

    def _split_and_merge(self, texts: pa.Array) -> pa.ListArray:
        matches = [
            [piece for piece, _ in self._splitter.pre_tokenize_str(text)]
            for text in np.asarray(texts)
        ]
        pieces = pa.array(itertools.chain.from_iterable(matches), pa.binary())
        candidate_ids = self._id_in_slot[self._hash.slots(arrays.hash_texts(pieces))]
        misses = np.flatnonzero(pc.not_equal(self._tokens.take(candidate_ids), pieces))
        merged = pa.array(
            [
                byte_pair_merge(piece, self._ranks)
                for piece in np.asarray(pieces.take(misses))
            ],
            ID_LISTS,
        )

        merged_ids, merged_offsets = arrays.flatten_lists(merged)
        lengths = np.ones(len(pieces), dtype=np.int64)
        lengths[misses] = np.diff(merged_offsets)
        ids = np.repeat(candidate_ids, lengths)
        piece_offsets = arrays.lengths_to_offsets(lengths)
        ids[arrays.concat_ranges(piece_offsets[misses], lengths[misses])] = merged_ids
        return arrays.list_array(
            ids, piece_offsets[arrays.lengths_to_offsets(list(map(len, matches)))]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = arrays.flatten_lists(id_lists)
        tokens = (
            self._tokens.take(ids)
            if np.all((ids >= 0) & (ids < len(self._tokens)))
            else None
        )
        if tokens is None or tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        data, token_offsets = arrays.flatten_texts(tokens)
        return arrays.binary_array(data, token_offsets[offsets])


class BytePairEncoding:
    """BPE column expressions for one vocabulary. They are evaluated per row and require no shuffle.

    Only the input column is read, and empty input produces empty output. Rank ties merge the leftmost pair.
    There are no special tokens. Null or empty text encodes to no ids, and null ids decode to empty bytes.
    Texts are never truncated, and duplicate rows are preserved. Letter classes follow the Unicode
    version of the installed `tokenizers` package, which evaluates the regex.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs all 256 single bytes")
        self._codec = arrays.WorkerSingleton(
            spark, lambda vocab: BpeCodec(vocab, pattern), dict(ranks)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids."""
        codec = self._codec

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(codec.get().encode, arrays.iter_text_slices(batches))

        return encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes, which may end mid-character. Unknown ids raise an error."""
        codec = self._codec

        @arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for row_slice in arrays.slice_by_size(
                    pc.list_value_length(batch).fill_null(0).to_numpy(),
                    _DECODE_BATCH_TOKENS,
                ):
                    yield codec.get().decode(batch[row_slice])

        return decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single UDF, returning a struct of `ids` and the `decoded` bytes."""
        codec = self._codec

        @arrow_udf("ids array<int>, decoded binary")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in map(codec.get().encode, arrays.iter_text_slices(batches)):
                yield pa.StructArray.from_arrays(
                    [ids, codec.get().decode(ids)], ["ids", "decoded"]
                )

        return round_trip(text)
