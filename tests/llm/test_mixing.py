"""Tests for source mixing against hand-computed targets, and for the invariants of dependent rounding."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from spark_valuation.llm.mixing import Mixture, pivotal_sample
from tests.llm.samples import collect_row_counts, words

DOCS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_pivotal_sampling_preserves_total_and_expected_values():
    sizes = [9, 1, 4, 30, 2, 7]
    initial_masses = [2.7, 0.9, 2.0, 3.0, 1.0, 6.3]
    outcomes = []
    for seed in range(20_000):
        masses = list(initial_masses)
        residual_index = pivotal_sample(sizes, masses, np.random.default_rng(seed))
        assert all(
            mass in (0, size)
            for i, (mass, size) in enumerate(zip(masses, sizes))
            if i != residual_index
        )
        outcomes.append(masses)
    assert np.sum(outcomes, axis=1) == pytest.approx(sum(initial_masses))
    assert np.mean(outcomes, axis=0) / sizes == pytest.approx(
        np.divide(initial_masses, sizes), abs=0.015
    )


@pytest.fixture(scope="module")
def records():
    rng = random.Random(19)
    counts = {
        "hot": 900,
        "mid": 300,
        None: 200,
        "small": 100,
        "tiny": 3,
        "unweighted": 20,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    base_records = [
        (doc_id, source, "w " * rng.randint(1, 40))
        for doc_id, source in enumerate(sources)
    ]
    return [
        *base_records,
        base_records[0],
        (None, "mid", "no id"),
        (5000, "mid", None),
        (5001, "blank", " "),
    ]


@pytest.fixture(scope="module")
def weights(table):
    return table(
        [
            ("hot", 1),
            ("mid", 2),
            (None, 1),
            ("small", 2),
            ("tiny", 9),
            ("blank", 1),
            ("absent", 1),
        ],
        WEIGHTS_SCHEMA,
    )


def test_each_source_meets_target_within_half_a_document(table, records, weights):
    plan = Mixture(fan_in=8).plan(table(records, DOCS_SCHEMA), weights).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc_id, len(words(text))) for doc_id, _, text in records
    )
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    # 'small' reaches its cap only after the excess budget of 'tiny' is redistributed.
    budget_per_weight = (
        source_sizes.total() - 3 * source_sizes["tiny"] - 3 * source_sizes["small"]
    ) / 4
    targets = {
        "hot": budget_per_weight,
        "mid": 2 * budget_per_weight,
        None: budget_per_weight,
        "small": 3 * source_sizes["small"],
        "tiny": 3 * source_sizes["tiny"],
    }
    for row in plan:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets.get(row.source, 0)),
        )
        assert abs(sampled_sizes[row.source] - row.target) <= 20


def test_mix_matches_plan_regardless_of_partitioning(table, records, weights):
    docs_df = table(records, DOCS_SCHEMA).selectExpr(
        "*", "1 AS key", "2 AS copies", "3 AS row"
    )
    planned_copies = Counter()
    for row in Mixture().plan(docs_df, weights).collect():
        planned_copies[(row.doc_id,)] += row.copies
    mixed_df = Mixture().mix(docs_df.repartition(5), weights)
    assert mixed_df.columns == docs_df.columns
    assert (
        collect_row_counts(mixed_df, "doc_id")
        == +planned_copies
        != collect_row_counts(Mixture(seed=1).mix(docs_df, weights), "doc_id")
    )


def test_oversampling_is_capped_at_max_copies(table, weights):
    plan_df = Mixture(scale=10).plan(
        table([(1, "hot", "w " * 500_000), (2, "mid", "w")], DOCS_SCHEMA), weights
    )
    assert collect_row_counts(plan_df, "doc_id", "taken") == Counter(
        [(1, 1_500_000), (2, 3)]
    )


def test_empty_input_returns_empty_mix(table, weights):
    assert Mixture().mix(table([], DOCS_SCHEMA), weights).count() == 0
