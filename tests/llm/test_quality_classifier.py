"""Tests for the quality classifier on synthetic prose and spam, and for shrinkage of its site priors."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from spark_valuation.llm.quality_classifier import (
    QualityClassifier,
    add_site_priors,
    parse_site,
)
from tests.llm.samples import EDGE_CASE_TEXTS, collect_row_counts, generate_prose

DOCS_SCHEMA = "doc_id long, host string, path string, text string"
LABELS_SCHEMA = "doc_id long, quality int"
EVIDENCE_SCHEMA = "host string, path string, text_score double"


def generate_spam_text(rng: random.Random, noise_ratio: float) -> str:
    """Generate prose with the given fraction of its words corrupted."""
    return " ".join(
        f"{word}$" if i < 100 * noise_ratio else word
        for i, word in enumerate(generate_prose(rng, 100).split())
    )


def test_site_prior_decides_only_ambiguous_texts(table):
    rng, records, labels = random.Random(15), [], []
    for doc_id in range(1200):
        host = doc_id % 12
        is_good = rng.random() < (0.9 if host < 6 else 0.1)
        records.append(
            (
                doc_id,
                f"h{host}",
                "p",
                generate_spam_text(rng, rng.gauss(0.2 if is_good else 0.6, 0.12)),
            )
        )
        labels.append((doc_id, int(is_good)))
    cases = {
        (2000, "h0", 0.4): True,
        (2001, "h9", 0.4): False,
        (2002, "h0", 1.0): False,
        (2003, "h9", 0.0): True,
    }
    records += [
        (doc_id, host, "p", generate_spam_text(rng, noise_ratio))
        for doc_id, host, noise_ratio in cases
    ]

    scored_df = QualityClassifier(max_examples=500).score(
        table(records, DOCS_SCHEMA), table(labels[:700], LABELS_SCHEMA)
    )
    predictions = {row.doc_id: row for row in scored_df.collect()}
    assert [predictions[doc_id].kept for doc_id, _, _ in cases] == list(cases.values())
    n_correct_with_priors = sum(
        predictions[doc_id].kept == quality for doc_id, quality in labels[700:]
    )
    assert (
        n_correct_with_priors
        > sum(
            (predictions[doc_id].text_score >= 0.5) == quality
            for doc_id, quality in labels[700:]
        )
        > 450
    )


def test_small_site_priors_shrink_toward_parent(table):
    rng, records = random.Random(16), [
        ("tiny", "p", 0.0),
        ("tiny", "q", 0.0),
        ("h0", "rare", 1.0),
        ("alone", "p", 1.0),
    ]
    for host in range(10):
        for path, shift in enumerate((-0.1, 0, 0.1)):
            records += [
                (f"h{host}", f"p{path}", float(rng.random() < 0.15 + host / 13 + shift))
                for _ in range(200)
            ]
    priors = {
        (row.host, row.path): row
        for row in add_site_priors(table(records, EVIDENCE_SCHEMA)).collect()
    }
    corpus_mean = sum(score for _, _, score in records) / len(records)
    assert priors["alone", "p"].path_prior == pytest.approx(corpus_mean)
    assert priors["h0", "rare"].path_prior == pytest.approx(0.15, abs=0.05)
    assert (
        priors["h0", "rare"].path_prior < priors["tiny", "p"].path_prior < corpus_mean
    )
    assert (
        priors["h0", "p0"].path_prior
        < priors["h0", "rare"].path_prior
        < priors["h0", "p2"].path_prior
    )


def test_priors_equal_corpus_mean_without_between_site_variance(table):
    records = [(f"h{n % 5}", f"p{n % 3}", float(n % 4 > 0)) for n in range(600)]
    priors = add_site_priors(table(records, EVIDENCE_SCHEMA)).collect()
    assert [row.path_prior for row in priors] == pytest.approx([0.75] * 600)


def test_classifies_edge_case_rows_individually_and_preserves_columns(table):
    rng = random.Random(17)
    good_records = [(n, "h", "p", generate_prose(rng, 80)) for n in range(40)]
    spam_records = [(n, "h", "p", generate_spam_text(rng, 1)) for n in range(40, 60)]
    labels = [(n, int(n < 40)) for n in range(60)] + [(1, None), (None, 0)]
    good_records += [
        good_records[0],
        (None, None, None, generate_prose(rng, 80)),
        (70, "h", None, generate_prose(rng, 200_000)),
        (71, "h", "p", None),
    ]
    spam_records += [
        spam_records[0],
        (None, None, None, generate_spam_text(rng, 1)),
        (70, "h", None, generate_spam_text(rng, 1)),
    ]
    docs_df = (
        table(good_records + spam_records, DOCS_SCHEMA)
        .repartition(3)
        .selectExpr("*", "1 AS key", "2 AS row", "3 AS kept")
    )
    filtered_df = QualityClassifier().keep(docs_df, table(labels, LABELS_SCHEMA))
    assert filtered_df.columns == docs_df.columns
    assert collect_row_counts(filtered_df) == Counter(
        (*record, 1, 2, 3) for record in good_records
    )


@pytest.mark.parametrize(("texts", "labels"), [([], []), (EDGE_CASE_TEXTS, [(4, 0)])])
def test_keeps_all_rows_when_training_labels_lack_a_class(table, texts, labels):
    docs_df = table([(n, "h", "p", text) for n, text in enumerate(texts)], DOCS_SCHEMA)
    scored_df = QualityClassifier().score(docs_df, table(labels, LABELS_SCHEMA))
    assert collect_row_counts(scored_df, "score", "kept") == Counter(
        [(0.5, True)] * len(texts)
    )


def test_parse_site_extracts_host_and_first_path_segment(table):
    urls_df = table(
        [
            ("https://WWW.A.example/en/1?x=/y/",),
            ("http://b.example/page",),
            ("not a url",),
        ],
        "url string",
    )
    sites = collect_row_counts(urls_df.withColumns(parse_site("url")), "host", "path")
    assert set(sites) == {("a.example", "en"), ("b.example", ""), (None, None)}
