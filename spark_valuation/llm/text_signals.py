"""Language-agnostic surface features that distinguish prose from low-quality text."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from spark_valuation.llm import arrays

# ASCII character classes to count.
_CHAR_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "symbols": "#*$%&<>^~{}\\",
    "separators": "|\t",
    "exclamations": "!?",
    "stops": ".,;:",
    "line_breaks": "\n",
}
SIGNALS = (
    *_CHAR_CLASSES,
    "shouted_words",
    "long_words",
    "stuttered_words",
    "repeated_triples",
)
# Smoothing term added to each text's word count, so that very short texts do not produce extreme rates.
_PLAIN_WORDS = 4
_LONG_WORD_BYTES = 20


def text_signals(text: Column | str) -> Column:
    """Compute the `SIGNALS` array over the full text, as per-word rates clipped to 1. Null is treated as empty."""

    @arrow_udf("array<float>")
    def signals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rates in map(measure, arrays.iter_text_slices(batches)):
            yield arrays.list_array(
                rates.ravel(), len(SIGNALS) * np.arange(len(rates) + 1)
            )

    return signals(text)


def measure(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.flatten_texts(texts)
    class_table = bytes(
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES.values()) if chr(b) in chars),
            255,
        )
        for b in range(256)
    )
    classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    counts = [
        _count_per_segment(classes == class_id, offsets)
        for class_id in range(len(_CHAR_CLASSES))
    ]

    starts, lengths, word_offsets = arrays.find_word_spans(data, offsets)
    text_ids = arrays.offsets_to_segment_ids(word_offsets)
    # Salt the word hashes per text so that repeats only match within the same text.
    hashes = (
        arrays.hash_spans(data, starts, lengths)
        ^ arrays.splitmix64(np.arange(len(texts)))[text_ids]
    )
    is_uppercase = (lengths > 1) & (
        classes[starts + (lengths > 1)] == SIGNALS.index("capitals")
    )
    repeats_previous = np.append(False, hashes[1:] == hashes[:-1])
    counts += [
        _count_per_segment(mask, word_offsets)
        for mask in (is_uppercase, lengths >= _LONG_WORD_BYTES, repeats_previous)
    ]

    in_same_text = text_ids[2:] == text_ids[:-2]
    trigram_ids = (
        pa.array((hashes[:-2] + 3 * hashes[1:-1] + 9 * hashes[2:])[in_same_text])
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_repeat = np.diff(np.maximum.accumulate(trigram_ids), prepend=-1) == 0
    counts.append(
        np.bincount(text_ids[2:][in_same_text][is_repeat], minlength=len(texts))
    )
    return np.minimum(
        np.column_stack(counts) / (np.diff(word_offsets)[:, None] + _PLAIN_WORDS), 1
    ).astype(np.float32)


def _count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
