"""Language identification by cross-parsing entropy.

Each language is modeled as a suffix automaton over a labelled reference text. A document is parsed into the
longest matches that the automaton accepts, and encoding a match in a reference text of n bytes costs log2(n)
bits. The predicted language is the one that needs the fewest bits per byte: the one with the fewest phrases,
adjusted for languages with less reference text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    greatest,
    shiftrightunsigned,
    xxhash64,
)

from spark_valuation.llm import arrays
from spark_valuation.llm.cross_parsing import (
    ChunkMatrix,
    normalize_text_bytes,
    build_suffix_automaton,
)
from spark_valuation.operators.bounded import broadcast_if_small
from spark_valuation.storage import materialize

UNDETERMINED = "und"
SAMPLE_ROWS = 1000
MAX_LANGUAGE_BYTES = 1 << 17
MAX_MODEL_BYTES = 1 << 22
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Maps each language, in code-point order, to the length and suffix automaton of its reference text."""

    automata: dict[str, tuple[int, np.ndarray]]

    def predict(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct of `lang_pred`, its `score` and its cross entropy `bits_per_byte`, using the full text.

        The score is the predicted language's softmax probability over -z, where z is a language's excess bits over
        the minimum, divided by the square root of that minimum. Ties go to the first language. The result is `und`
        with score 0 if the text is null or has no letters, or if the model has no languages. Only `text` is read,
        so duplicate texts get the same prediction. Empty input returns no rows.
        """
        broadcast_automata = spark.sparkContext.broadcast(self.automata)

        @arrow_udf("lang_pred string, score double, bits_per_byte double")
        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                _predict_languages(texts, broadcast_automata.value)
                for texts in arrays.iter_text_slices(batches)
            )

        return predict_batches(text)


def fit_language_model(
    training_df: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    language_bytes: int = MAX_LANGUAGE_BYTES,
    model_bytes: int = MAX_MODEL_BYTES,
) -> LanguageModel:
    """Fit a model on deduplicated `text` and `lang` pairs, ignoring rows with a null language or no letters.

    Args:
        sample_rows: approximate number of rows to sample per language, selected by text hash.
        language_bytes: maximum length of a language's reference text, split evenly across the sampled rows.
        model_bytes: maximum total length of all reference texts, so more languages means less text for each. The
            model uses at most 36 bytes per reference byte, which bounds the data collected and broadcast.
    """
    valid_df = training_df.select("lang", "text").where(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    hashed_df = valid_df.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 11) / float(1 << 53)
    )
    # Sample at least one text per language, even if it has only one distinct text with many duplicates.
    cutoff = greatest(F.min("draw"), sample_rows / approx_count_distinct("draw")).alias(
        "cutoff"
    )
    cutoffs = materialize(hashed_df.groupBy("lang").agg(cutoff))
    n_languages = cutoffs.count()
    max_bytes = min(language_bytes, model_bytes // max(n_languages, 1))

    def fit_automaton(group: pa.Table) -> pa.Table:
        reference_text = _build_reference_text(
            group.sort_by("draw")["text"].combine_chunks(), max_bytes
        )
        transitions = build_suffix_automaton(reference_text).ravel()
        automaton = arrays.list_array(transitions, np.array([0, len(transitions)]))
        return pa.table(
            {
                "lang": group["lang"][:1],
                "n_bytes": [len(reference_text)],
                "automaton": automaton,
            }
        )

    sample_df = (
        hashed_df.join(broadcast_if_small(cutoffs, n_languages), "lang")
        .where("draw <= cutoff")
        .distinct()
    )
    automata_df = sample_df.groupBy("lang").applyInArrow(
        fit_automaton, "lang string, n_bytes long, automaton array<int>"
    )
    return LanguageModel(
        {
            lang.as_py(): (n_bytes.as_py(), automaton.values.to_numpy().reshape(-1, 3))
            for lang, n_bytes, automaton in zip(
                *automata_df.toArrow().sort_by("lang").columns, strict=True
            )
        }
    )


def _build_reference_text(texts: pa.Array, max_bytes: int) -> bytes:
    """Concatenate up to `max_bytes` bytes: short texts in full, and equal slices from the middle of longer ones."""
    data, offsets = normalize_text_bytes(texts)
    lengths = np.diff(offsets)
    sorted_lengths = np.sort(lengths)
    quota = (
        (max_bytes - arrays.lengths_to_offsets(sorted_lengths)[:-1])
        // np.arange(len(texts), 0, -1)
    ).max()
    slice_lengths = np.minimum(lengths, max(quota, 64))
    return data[
        arrays.concat_ranges(
            offsets[:-1] + (lengths - slice_lengths) // 2, slice_lengths
        )[:max_bytes]
    ].tobytes()


def _predict_languages(
    texts: pa.Array, automata: dict[str, tuple[int, np.ndarray]]
) -> pa.StructArray:
    lang_indices = np.full(len(texts), len(automata))
    scores = np.zeros(len(texts))
    entropies = np.full(len(texts), np.nan)
    valid_rows = np.flatnonzero(
        pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
    )
    if automata and len(valid_rows):
        data, offsets = normalize_text_bytes(texts.take(valid_rows))
        chunks = ChunkMatrix(data, offsets)
        bits = np.array(
            [
                chunks.count_phrases(transitions) * np.log2(n + 256)
                for n, transitions in automata.values()
            ]
        )
        min_bits = bits.min(axis=0)
        lang_indices[valid_rows], entropies[valid_rows] = bits.argmin(
            axis=0
        ), min_bits / np.diff(offsets)
        scores[valid_rows] = 1 / np.exp((min_bits - bits) / np.sqrt(min_bits)).sum(
            axis=0
        )
    columns = [
        pa.array([*automata, UNDETERMINED]).take(lang_indices),
        scores,
        pa.array(entropies, from_pandas=True),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "bits_per_byte"])
