"""Tests for exact deduplication against an in-memory reference implementation."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spark_valuation.llm import exact_dedup
from spark_valuation.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    ascii_lower,
    has_python_operator,
)

TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    *["Same", "sAME", "Été", "été", "ÉTé", "same "],
    *["x" * 1_000_000 + suffix for suffix in "aAb"],
    *[f"{'one beginning and one length ' * 4}{n % 40:03}" for n in range(100)],
    *["A third of ALL rows", "a third of all rows"] * 40,
]
RECORDS = [
    *enumerate(TEXTS),
    (500, "twice"),
    (500, "twice"),
    (None, "same"),
    (None, "no id"),
    (None, "No id"),
]
RECORDS += [RECORDS[len(TEXTS) - 1], (None, TEXTS[-1])]


def brute_force_dedup(select_id) -> Counter:
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in RECORDS:
        groups[ascii_lower(text)].append(doc_id)
    for content, ids in groups.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(content.encode()).hexdigest()
        expected.update(
            (doc_id, keep_id, len(ids), i == ids.index(keep_id), digest)
            for i, doc_id in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize(
    ("keep", "best", "slice_rows"),
    [("smallest", min, 500), ("largest", max, 7), ("smallest", min, 1)],
)
def test_dedup_matches_brute_force_for_any_slice_size(
    documents, keep, best, slice_rows
):
    docs_df = documents(RECORDS, "row", "content", "slice", "kept", "odd.name")
    expected = brute_force_dedup(best)
    assert (
        collect_row_counts(find_exact_duplicates(docs_df, keep, slice_rows)) == expected
    )
    deduped_df = drop_exact_duplicates(docs_df, keep, slice_rows)
    assert deduped_df.columns == docs_df.columns
    actual = Counter(
        (row.doc_id, hashlib.sha256(ascii_lower(row.text).encode()).hexdigest())
        for row in deduped_df.collect()
    )
    assert actual == Counter(
        (doc_id, digest) for doc_id, _, _, is_kept, digest in expected if is_kept
    )
    assert set(collect_row_counts(deduped_df, "doc_id", "text")) <= set(RECORDS)


def test_skewed_group_is_split_with_one_range_shuffle_and_no_python_udf(documents):
    ranked_df = exact_dedup._rank_within_slices(
        documents(enumerate(["same"] * 3000)), "smallest", 100
    )
    plan = ranked_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange rangepartitioning") == 1
        and "Exchange hashpartitioning" not in plan
    )
    assert not has_python_operator(ranked_df)
    assert ranked_df.agg(F.max("group_size")).first()[0] < 200


@pytest.mark.parametrize("doc_id", [7, None])
def test_identical_rows_are_split_across_slices_and_one_is_kept(documents, doc_id):
    docs_df = documents([(doc_id, "same")] * 3000).repartition(30)
    assert (
        exact_dedup._rank_within_slices(docs_df, "smallest", 100)
        .agg(F.max("group_size"))
        .first()[0]
        < 600
    )
    actual = collect_row_counts(
        find_exact_duplicates(docs_df, slice_rows=100), "keep_id", "group_size", "kept"
    )
    assert actual == {(doc_id, 3000, True): 1, (doc_id, 3000, False): 2999}


def test_empty_input_returns_no_rows(documents):
    assert (
        find_exact_duplicates(documents([])).count()
        == drop_exact_duplicates(documents([])).count()
        == 0
    )
