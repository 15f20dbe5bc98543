"""Jobs that run the text operators on a data directory with production settings.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality), `pages`
(page_id, url, html) and `conversations` (conv_id, turn, role, text). Vocabulary files are
loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, crc32

from spark_valuation.llm import chat, warc
from spark_valuation.llm.bpe import BytePairEncoding, read_ranks
from spark_valuation.llm.exact_dedup import find_exact_duplicates
from spark_valuation.llm.jaccard_join import jaccard_join
from spark_valuation.llm.language_id import fit_language_model
from spark_valuation.llm.mixing import Mixture
from spark_valuation.llm.quality_classifier import QualityClassifier
from spark_valuation.llm.quality_rules import clean_lines
from spark_valuation.llm.token_shards import write_token_shards
from spark_valuation.operators.ordering import add_row_index
from spark_valuation.sources.tables import read_with_min_parallelism, read_table
from spark_valuation.storage import OutputFolder, scratch_table

SHARD_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# Documents have no URL, so `source` is used as the host and `lang` as the path.
CLASSIFIER = QualityClassifier(host="source", path="lang")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_min_parallelism(spark, data_dir, "documents")


def _vocabulary_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_multilingual_encoding(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairEncoding:
    return BytePairEncoding(
        spark, read_ranks(_vocabulary_path(MULTILINGUAL_RANKS, tokenizer_dir))
    )


def build_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources in code-point order, nulls last."""
    indexed_sources = add_row_index(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    return indexed_sources.selectExpr("source", "place % 3 + 1 AS weight")


def shard_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token ids to `token_shards`, then read back each document's location and checksum."""
    shard_dir = OutputFolder(spark, output_dir).next_path("token_shards")
    tokenizer_file = _vocabulary_path(SHARD_TOKENIZER, tokenizer_dir)
    shards = write_token_shards(
        read_table(spark, data_dir, "documents"),
        shard_dir,
        tokenizer_file,
        EOS_TOKEN_ID,
    )
    return shards.documents(with_ids=False)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in `archives` and read them back, logging corrupt byte ranges to `quarantine`."""
    output = OutputFolder(spark, output_dir)
    archive_dir = output.next_path("archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    entries = scratch_table(warc.read_archives(spark, archive_dir, with_payloads=False))
    output.write("quarantine", warc.filter_corrupt_ranges(entries))
    return warc.filter_valid_records(entries).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def link_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_join(_read_documents(spark, data_dir)).drop("n_rows")


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per document and flag whether enough text remains after removing low-quality lines."""
    return clean_lines(_read_documents(spark, data_dir)).drop("clean_text")


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through the multilingual tokenizer and return digests of the ids and decoded text."""
    round_trip = (
        load_multilingual_encoding(spark, tokenizer_dir)
        .round_trip("text")
        .alias("coded")
    )
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", round_trip)
        .selectExpr(
            "doc_id",
            "bigint(size(coded.ids)) AS n_tokens",
            "sha2(concat_ws(',', cast(coded.ids AS array<string>)), 256) AS ids_sha256",
            "sha2(coded.decoded, 256) AS decoded_sha256",
        )
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of all, flagging the other third as `held_out`."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    prediction = model.predict(spark, "text").alias("found")
    predictions_df = _read_documents(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), prediction
    )
    return predictions_df.select("doc_id", "held_out", "found.*")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, based on its text and its source's label history."""
    return CLASSIFIER.score(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the one with the largest id as kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant reply, with the preceding turns as context."""
    return chat.build_chat_examples(read_table(spark, data_dir, "conversations"))


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many times to sample each document for a corpus-sized mixture with source weights 1, 2, 3, 1, ..."""
    docs = _read_documents(spark, data_dir)
    return Mixture().plan(docs, build_cyclic_weights(docs))
