"""Integration tests that check the text jobs and corpus pipeline against SQL, reference libraries and labels."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from spark_valuation.llm import frames, jobs, jobs_sql
from spark_valuation.llm.bpe import read_ranks
from spark_valuation.llm.word_cache import SPLIT_PATTERN
from spark_valuation.operators.bounded import broadcast_if_small
from spark_valuation.sources.tables import read_table
from spark_valuation.storage import OutputFolder
from tests.llm.samples import EDGE_CASE_TEXTS, collect_row_counts, ascii_lower


@pytest.fixture(scope="module")
def sql(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "pages", "labels", "conversations"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return lambda statement: connection.execute(statement).fetchall()


@pytest.fixture(scope="module")
def multilingual(tokenizer_dir):
    ranks = read_ranks(tokenizer_dir / jobs.MULTILINGUAL_RANKS)
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.archive_pages, jobs_sql.ARCHIVE_PAGES),
        (jobs.link_near_copies, jobs_sql.LINK_NEAR_COPIES),
        (jobs.apply_quality_rules, jobs_sql.TEXT_MEASURES),
        (jobs.find_exact_copies, jobs_sql.FIND_EXACT_COPIES),
    ],
    ids=["archives", "near copies", "measures", "exact copies"],
)
def test_job_matches_reference_sql(spark, data_dir, sql, job, statement):
    actual_df = job(spark, data_dir)
    expected = sql(statement)
    assert collect_row_counts(
        actual_df, *actual_df.columns[: len(expected[0])]
    ) == Counter(expected)


def test_sharded_token_ids_match_reference_tokenizer(
    spark, data_dir, sql, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / jobs.SHARD_TOKENIZER))
    expected = Counter()
    offset = 0
    for doc_id, text in sql("SELECT doc_id, text FROM documents ORDER BY doc_id"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected[doc_id, offset, len(ids), zlib.crc32(ids)] += 1
        offset += len(ids)
    assert collect_row_counts(jobs.shard_token_ids(spark, data_dir)) == expected


def test_token_ids_match_tiktoken_and_round_trip(spark, data_dir, sql, multilingual):
    expected = Counter()
    for doc_id, text, digest in sql("SELECT doc_id, text, sha256(text) FROM documents"):
        ids = multilingual.encode_ordinary(text)
        expected[
            doc_id,
            len(ids),
            hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            digest,
        ] += 1
    assert collect_row_counts(jobs.encode_and_decode(spark, data_dir)) == expected


def test_language_id_is_accurate_on_holdout_set(spark, data_dir, sql):
    labels = dict(sql("SELECT doc_id, lang FROM documents"))
    predictions = jobs.identify_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )


def test_quality_classifier_is_accurate_on_holdout_set(spark, data_dir, sql):
    train_labels_df = read_table(spark, data_dir, "labels").filter("doc_id % 2 = 0")
    scored_df = jobs.CLASSIFIER.score(
        read_table(spark, data_dir, "documents"), train_labels_df
    )
    predictions = dict(scored_df.select("doc_id", "kept").collect())
    holdout_labels = sql("SELECT doc_id, quality FROM labels WHERE doc_id % 2 = 1")
    assert (
        np.mean([predictions[doc_id] == quality for doc_id, quality in holdout_labels])
        > 0.97
    )


def test_quality_scores_and_mix_plan_cover_all_documents(spark, small_dir):
    scores_df = jobs.score_quality(spark, small_dir)
    plan_df = jobs.plan_source_mix(spark, small_dir)
    assert (
        collect_row_counts(scores_df, "doc_id")
        == collect_row_counts(plan_df, "doc_id")
        == collect_row_counts(read_table(spark, small_dir, "documents"), "doc_id")
    )
    assert plan_df.selectExpr("sum(taken) / sum(size)").first()[0] == pytest.approx(
        1, abs=0.03
    )


def test_builds_one_example_per_assistant_reply(spark, data_dir, sql):
    expected = sql(
        "SELECT conv_id, length(text) FROM conversations WHERE role = 'assistant'"
    )
    assert collect_row_counts(
        jobs.format_conversations(spark, data_dir), "conv_id", "loss_chars"
    ) == Counter(expected)


def test_write_and_training_jobs_handle_empty_input(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "pages"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    for job in (
        jobs.shard_token_ids,
        jobs.archive_pages,
        jobs.identify_languages,
        jobs.plan_source_mix,
    ):
        assert job(spark, str(tmp_path)).collect() == []


def test_weights_cycle_in_code_point_order_with_nulls_last(table):
    sources_df = table(
        [(source,) for source in ("b", None, "é", "B", "a", "b")], "source string"
    )
    assert dict(jobs.build_cyclic_weights(sources_df).collect()) == {
        "B": 1,
        "a": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_each_pipeline_stage_produces_expected_output(
    spark, data_dir, sql, multilingual, tmp_path
):
    encoded_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    stage_outputs = OutputFolder(spark, str(tmp_path))
    filtered, exact_deduped, near_deduped, mixed = (
        stage_outputs.read(name).collect() for name, _ in corpus_pipeline.STAGES[:-1]
    )
    filtered_ids, labels = {row.doc_id for row in filtered}, sql(
        "SELECT doc_id, quality FROM labels"
    )
    assert (
        np.mean([(doc_id in filtered_ids) == quality for doc_id, quality in labels])
        > 0.97
    )
    assert sorted(exact_deduped) == sorted(
        {ascii_lower(row.text): row for row in sorted(filtered)}.values()
    )

    near_dedup_sql = jobs_sql.LINK_NEAR_COPIES.replace(
        "FROM documents", f"FROM '{tmp_path}/exact_dedup/*/*.parquet'"
    )
    assert sorted(row.doc_id for row in near_deduped) == sorted(
        {component for _, _, component, _ in sql(near_dedup_sql)}
    )
    assert len(near_deduped) < len(exact_deduped) < len(filtered)
    assert set(mixed) < set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3
    decoded = Counter(
        (row.doc_id, multilingual.decode(row.ids)) for row in encoded_df.collect()
    )
    assert decoded == Counter((row.doc_id, row.text) for row in mixed)


def test_pipeline_output_is_unchanged_with_broadcast_disabled(
    spark, small_dir, monkeypatch
):
    expected = collect_row_counts(
        corpus_pipeline.run(spark, small_dir), "doc_id", "n_tokens"
    )
    monkeypatch.setattr(broadcast_if_small, "__defaults__", (-1,))
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    assert (
        collect_row_counts(corpus_pipeline.run(spark, small_dir), "doc_id", "n_tokens")
        == expected
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
def test_stages_handle_edge_case_rows_and_column_name_collisions(
    spark, small_dir, table, output, texts
):
    records = [
        (doc_id, text, None, None, None)
        for n, text in enumerate(texts)
        for doc_id in (n, n, None)
    ]
    docs_df = table(
        records, "doc_id long, text string, lang string, source string, n_chars long"
    )
    docs_df = docs_df.selectExpr(
        "*",
        *[
            f"1 AS {name}"
            for name in ("row", "key", "size", "kept", "copies", "ids", "host")
        ],
    )
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = output.write(name, stage(spark, docs_df, small_dir))
    assert bool(docs_df.count()) == bool(texts)
