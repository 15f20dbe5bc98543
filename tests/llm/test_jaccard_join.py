"""Tests for the Jaccard similarity join and its helpers against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from spark_valuation.llm import jaccard_blocks, jaccard_tiles
from spark_valuation.llm.components import connected_components
from spark_valuation.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    ascii_lower,
    generate_prose,
    words,
)


def brute_force_clusters(records, width=5, threshold=Fraction(4, 5)) -> Counter:
    shingles = {}
    for doc_id, text in records:
        tokens = words(ascii_lower(text))
        shingles[doc_id] = {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, bool(tokens)))
        }
    component, n_links = {doc_id: {doc_id} for doc_id in shingles}, Counter()
    for a, b in itertools.combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            n_links.update([a, b])
            if component[a] is not component[b]:
                component |= dict.fromkeys(
                    merged := component[a] | component[b], merged
                )
    return Counter(
        (doc_id, len(shingles[doc_id]), min(component[doc_id]), n_links[doc_id], 1)
        for doc_id in shingles
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randrange(2)] = [
            f"new{rng.randrange(5)}"
        ] * rng.randrange(2)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    vocab = [f"w{n}" for n in range(400)]
    dense_base = generate_prose(rng, 150)
    sparse_base = generate_prose(rng, 90)
    shared_prefix = generate_prose(rng, 60)
    long_text = generate_prose(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[
            "Few WORDS here",
            "few words\nhere",
            "few words",
            "Éa",
            "éa",
            "so so so so so so",
            "so so so so so",
        ],
        *[
            long_text,
            apply_random_edits(rng, long_text, 200),
            long_text[: len(long_text) // 2],
        ],
        *[apply_random_edits(rng, dense_base, 1) for _ in range(120)],
        *[apply_random_edits(rng, sparse_base, rng.randint(0, 5)) for _ in range(120)],
        *[
            f"{shared_prefix} {generate_prose(rng, rng.randint(1, 60))}"
            for _ in range(120)
        ],
        # A chain where only adjacent documents match, then sets of 40, 50 and 51 shingles to test the threshold.
        *[" ".join(vocab[start : start + 44]) for start in range(0, 200, 4)],
        *[" ".join(vocab[300 : 300 + n]) for n in (44, 54, 55)],
        *[generate_prose(rng, rng.randint(1, 80)) for _ in range(100)],
    ]
    return list(
        zip(
            rng.sample(range(-500, 10**12), len(texts) - 2) + [-7, 0],
            texts,
            strict=True,
        )
    )


@pytest.mark.parametrize(
    ("width", "threshold", "panel_rows"),
    [(5, "0.8", 1024), (5, "0.8", 16), (2, "0.5", 24)],
)
def test_components_and_link_counts_match_brute_force(
    documents, corpus, width, threshold, panel_rows
):
    joined_df = jaccard_join(
        documents(corpus, "size", "block", "identity"),
        width,
        float(threshold),
        panel_rows,
    )
    assert collect_row_counts(joined_df) == brute_force_clusters(
        corpus, width, Fraction(threshold)
    )


@pytest.fixture
def dealt(monkeypatch) -> list:
    """Spy on `_deal_to_tiles` to capture the DataFrame of rows that the join assigns to tiles."""
    captured = []
    original = jaccard_tiles._deal_to_tiles
    monkeypatch.setattr(
        jaccard_tiles,
        "_deal_to_tiles",
        lambda *args: captured.append(original(*args)) or captured[0],
    )
    return captured


def test_large_sparse_cluster_is_split_into_bounded_tiles_with_few_hot_columns(
    documents, dealt, monkeypatch
):
    monkeypatch.setattr(jaccard_blocks, "_HOT_COLUMNS", 30)
    rng = random.Random(20)
    base_text = generate_prose(rng, 80)
    records = [
        (doc_id, apply_random_edits(rng, base_text, rng.randint(1, 4)))
        for doc_id in range(600)
    ]
    assert collect_row_counts(
        jaccard_join(documents(records), panel_rows=50)
    ) == brute_force_clusters(records)
    assert (
        max(collect_row_counts(dealt[0], "block", "low_panel", "high_panel").values())
        < 3 * 50
    )


def test_clique_links_are_counted_without_matrix_multiplication(documents, dealt):
    base_text = generate_prose(random.Random(6), 100)
    joined_df = jaccard_join(
        documents([(n, f"{base_text} visitor{n}") for n in range(3000)]), panel_rows=100
    )
    assert collect_row_counts(joined_df, "component_id", "n_links") == {(0, 2999): 3000}
    assert dealt[0].count() == 0


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(documents):
    text = generate_prose(random.Random(7), 100)
    expected = [
        (1, text),
        (4, "a longer text under one id"),
        (5, None),
        (6, None),
        (None, text),
        (None, text),
    ]
    docs_df = documents(
        [*expected, (1, text), (2, f"{text} more"), (4, "shorter")],
        "row",
        "place",
        "component_id",
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_row_counts(deduped_df) == Counter(
        (*record, "extra", "extra", "extra") for record in expected
    )


@pytest.mark.parametrize("records", [[], [(1, None), (2, "")]])
def test_input_without_shingles_has_no_links(documents, records):
    assert collect_row_counts(jaccard_join(documents(records))) == brute_force_clusters(
        records
    )


def test_overlap_counts_are_correct_across_column_chunks(monkeypatch):
    monkeypatch.setattr(jaccard_tiles, "_DENSE_CELLS", 200)
    rng = random.Random(8)
    sets = [rng.sample(range(300), rng.randrange(40)) for _ in range(30)]
    expected = np.array([[len(set(a) & set(b)) for a in sets] for b in sets])
    assert (
        np.triu(jaccard_tiles.overlap_counts(pa.array(sets)), 1) == np.triu(expected, 1)
    ).all()


def test_connected_components_handles_long_paths_with_random_ids(table):
    nodes = random.Random(9).sample(range(1000), 120)
    paths = [nodes[:100], nodes[100:]]
    edges_df = table(
        [edge for path in paths for edge in itertools.pairwise(path)],
        "node long, other long",
    )
    expected = {node: min(path) for path in paths for node in path if node != min(path)}
    assert dict(connected_components(edges_df).collect()) == expected


def test_overlap_counts_combine_rare_and_frequent_columns():
    rng = random.Random(10)
    sets = [
        {*rng.sample(range(20), 10), *rng.sample(range(20, 2000), rng.randrange(20))}
        for _ in range(600)
    ]
    expected = np.array([[len(a & b) for a in sets] for b in sets])
    actual = jaccard_tiles.overlap_counts(pa.array(list(map(sorted, sets))))
    assert ((actual == expected) | np.eye(len(sets), dtype=bool)).all()


def test_tile_is_skipped_when_all_pairs_share_an_earlier_block(monkeypatch):
    calls, original = [], jaccard_tiles.overlap_counts
    monkeypatch.setattr(
        jaccard_tiles,
        "overlap_counts",
        lambda sets: calls.append(sets) or original(sets),
    )
    common_fields = {
        "weight": 1,
        "panel": 0,
        "low_panel": 0,
        "high_panel": 0,
        "clique": None,
        "shingles": [7, 8, 9],
    }
    earlier_blocks = [[1, 2], [2, 3], [1, 3]]
    tile = pa.Table.from_pylist(
        [
            {"doc_id": n, "earlier_blocks": blocks, **common_fields}
            for n, blocks in enumerate(earlier_blocks)
        ]
    )
    assert not len(jaccard_tiles.find_tile_edges(tile, Fraction(4, 5)))
    assert [sets.to_pylist() for sets in calls] == [earlier_blocks]
