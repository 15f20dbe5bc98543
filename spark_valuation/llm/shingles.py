"""Build the rows of the document-by-shingle matrix: each text's set of word n-grams, as 64-bit hashes."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spark_valuation.llm import arrays


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingles as one flat array, plus the offsets of each text.

    Only ASCII letters are lowercased. A text with fewer than `width` words yields one shingle, and a text
    with no words yields none.
    """
    data, text_offsets = arrays.flatten_texts(pc.ascii_lower(texts))
    starts, lengths, word_offsets = arrays.find_word_spans(data, text_offsets)
    n_words = np.diff(word_offsets)
    # Zero-pad every text so that a short one still fills a window.
    word_hashes = np.insert(
        arrays.hash_spans(data, starts, lengths), np.repeat(word_offsets[1:], width), 0
    )
    window_hashes = np.zeros(max(len(word_hashes) - width, 0), dtype=np.uint64)
    for i, multiplier in enumerate(arrays.splitmix64(np.arange(1, width + 1)) | 1):
        window_hashes += multiplier * word_hashes[i : i + len(window_hashes)]

    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    shingles = window_hashes[
        arrays.concat_ranges(
            word_offsets[:-1] + width * np.arange(len(texts)), n_windows
        )
    ]
    offsets = arrays.lengths_to_offsets(n_windows)
    for start, end in itertools.pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, dtype=bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
