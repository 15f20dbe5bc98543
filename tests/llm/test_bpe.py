"""Tests for byte-level BPE and its perfect hash, using tiktoken as the reference encoder."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from spark_valuation.llm import arrays, word_cache
from spark_valuation.llm.bpe import BytePairEncoding, BpeCodec, read_ranks
from spark_valuation.llm.perfect_hash import PerfectHash
from spark_valuation.llm.word_cache import SPLIT_PATTERN
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return read_ranks(tokenizer_dir / "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def codec(ranks):
    return BpeCodec(ranks)


@pytest.fixture(scope="module")
def expected(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("size", [1, 2, 3, 100, 50_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    hashes = arrays.splitmix64(np.arange(size))
    assert sorted(PerfectHash(hashes).slots(hashes)) == list(range(size))


@settings(max_examples=150, deadline=None)
@given(
    texts=st.lists(
        st.text(" \n\t\r\x1c\x85\xa0 　ab'sltv9.!éàÅ東👩", max_size=30), max_size=5
    )
)
def test_word_splitting_preserves_token_ids(codec, expected, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
        expected(text) for text in texts
    ]


def test_pretokenization_matches_tiktoken_across_unicode_blocks(codec, expected):
    characters = (
        chr(code) for code in range(0, 0x40000, 7) if not 0xD800 <= code < 0xE000
    )
    # The contraction stays unsplit only after a letter, a digit or whitespace.
    texts = [f"{character}'s" for character in characters]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        expected(text) for text in texts
    ]


def test_long_whitespace_run_round_trips(codec):
    text = "a" + " " * 300_000 + "b\n\n"
    assert codec.decode(codec.encode(pa.array([text]))).to_pylist() == [text.encode()]


def test_cache_overflow_and_hash_collisions_preserve_token_ids(
    ranks, expected, monkeypatch
):
    monkeypatch.setattr(word_cache, "_CACHED_WORDS", 150)
    monkeypatch.setattr(word_cache, "_SLOTS", 16)
    small_cache_codec = BpeCodec(ranks)
    rng = random.Random(1)
    for text in (generate_prose(rng, 100) for _ in range(6)):
        assert small_cache_codec.encode(pa.array([text])).to_pylist() == [
            expected(text)
        ]


def test_custom_split_pattern_is_applied_to_full_text(ranks):
    pattern = r"(\S+\s*)|\s+"
    text = "One thing, and\n then another."
    reference = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    assert BpeCodec(ranks, pattern).encode(pa.array([text])).to_pylist() == [
        reference.encode_ordinary(text)
    ]


@pytest.mark.parametrize("unknown", [-1, 60_000])
def test_decode_rejects_unknown_token_id(codec, unknown):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([[5, unknown]]))


def test_edge_case_rows_match_tiktoken_and_round_trip(
    spark, documents, ranks, expected
):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (99, "twice"),
        (99, "twice"),
        (100, "ab" * 100_000),
    ]
    records.append((101, generate_prose(random.Random(2), 2000) * 400))
    encoding = BytePairEncoding(spark, ranks)
    encoded_df = documents(records, "coded").select(
        "text", encoding.encode("text").alias("ids")
    )
    rows = (
        encoded_df.withColumn("decoded", encoding.decode("ids")).toArrow().to_pylist()
    )
    assert len(rows) == len(records)
    for row in rows:
        assert row["ids"] == expected(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
    assert documents([]).select(encoding.round_trip("text")).collect() == []
