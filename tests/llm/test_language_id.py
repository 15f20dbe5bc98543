"""Tests for cross-parsing against substring search, and for language ID accuracy on synthetic languages."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from spark_valuation.llm import arrays
from spark_valuation.llm.cross_parsing import (
    CHUNK_BYTES,
    ChunkMatrix,
    normalize_text_bytes,
    build_suffix_automaton,
)
from spark_valuation.llm.language_id import fit_language_model
from tests.llm.samples import collect_row_counts, generate_prose

SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "ka lo mü ner st ach",
    "cc": "да ни ко ст ор",
    "dd": "東 京 晴 れ は",
}
LABELLED_SCHEMA = "lang string, text string"


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    n_phrases = 0
    for chunk in (
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    ):
        while chunk:
            length = 1
            while length < len(chunk) and chunk[: length + 1] in reference:
                length += 1
            chunk, n_phrases = chunk[length:], n_phrases + 1
    return n_phrases


def test_phrase_counts_match_greedy_substring_search():
    rng = random.Random(12)
    for reference in [
        b"",
        b"a",
        b"aaaaaaa",
        *(bytes(rng.choices(b"ab ", k=300)) for _ in range(10)),
    ]:
        texts = [
            reference * 3,
            *(
                bytes(rng.choices(b"aabb  c", k=size))
                for size in (0, 1, 511, 512, 513, 1500)
            ),
        ]
        chunks = ChunkMatrix(*arrays.flatten_texts(pa.array(texts)))
        assert chunks.count_phrases(build_suffix_automaton(reference)).tolist() == [
            count_greedy_phrases(t, reference) for t in texts
        ]


def test_normalization_keeps_only_letters_and_single_spaces():
    normalized = arrays.binary_array(
        *normalize_text_bytes(pa.array(["Où, 12  EST-il?", None, "x"]))
    )
    assert normalized.cast(pa.string()).to_pylist() == [" où est il ", " ", " x "]


@pytest.fixture(scope="module")
def labelled(table):
    rng = random.Random(13)
    doc_counts = {"aa": 600, "bb": 60, "cc": 10, "dd": 1}
    records = [
        (lang, generate_prose(rng, 60, SYLLABLES[lang]))
        for lang, count in doc_counts.items()
        for _ in range(count)
    ]
    return table(
        [
            *records,
            *records[-1:] * 400,
            (None, "no label"),
            ("ee", None),
            ("ee", "123"),
        ],
        LABELLED_SCHEMA,
    )


def test_predicts_language_of_unseen_text_and_und_without_letters(
    spark, table, labelled
):
    rng = random.Random(14)
    records = [
        (lang, generate_prose(rng, 12, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(50)
    ]
    # The prediction must use the full text, not just a prefix.
    records.append(
        (
            "bb",
            generate_prose(rng, 3000, SYLLABLES["aa"])
            + generate_prose(rng, 1000, SYLLABLES["bb"]) * 900,
        )
    )
    test_df = table(
        [
            *records,
            records[0],
            *[("und", text) for text in (None, "", " \n", "12 + 3 = 15 ✓")],
        ],
        LABELLED_SCHEMA,
    )
    prediction = fit_language_model(
        labelled.selectExpr("*", "1 AS draw"), sample_rows=100
    ).predict(spark, "text")
    for row in (
        test_df.select("lang", prediction.alias("found"))
        .select("lang", "found.*")
        .collect()
    ):
        assert row.lang_pred == row.lang
        assert row.score == 0 if row.lang == "und" else 0.5 < row.score <= 1


def test_model_respects_size_limit_and_is_independent_of_partitioning(labelled):
    automata, repartitioned_automata = (
        fit_language_model(labelled.repartition(n), model_bytes=8000).automata
        for n in (1, 5)
    )
    assert list(automata) == list(SYLLABLES)
    assert sum(size for size, _ in automata.values()) <= 8000
    assert all(
        (automata[lang][1] == repartitioned_automata[lang][1]).all()
        for lang in automata
    )


def test_ties_break_alphabetically_and_empty_model_predicts_und(spark, table):
    tied_df = table([("zz", "same text"), ("yy", "same text")], LABELLED_SCHEMA)
    empty_df = table([], LABELLED_SCHEMA)
    for model, expected in [
        (fit_language_model(tied_df), ("yy", 0.5)),
        (fit_language_model(empty_df), ("und", 0.0)),
    ]:
        prediction = model.predict(spark, "text").alias("found")
        assert collect_row_counts(
            tied_df.select(prediction), "found.lang_pred", "found.score"
        ) == {expected: 2}
        assert empty_df.select(prediction).count() == 0
