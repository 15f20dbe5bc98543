"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve the input schema, regardless of column names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from spark_valuation.llm import jobs
from spark_valuation.llm.exact_dedup import drop_exact_duplicates
from spark_valuation.llm.jaccard_join import drop_near_duplicates
from spark_valuation.llm.mixing import Mixture
from spark_valuation.operators.bounded import ensure_min_partitions
from spark_valuation.sources.tables import read_table
from spark_valuation.storage import OutputFolder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on `labels`. Null text counts as empty; duplicates score the same."""
    return jobs.CLASSIFIER.keep(
        ensure_min_partitions(docs), read_table(spark, sf_dir, "labels")
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the largest id. Null text counts as empty."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Rows with a null id are retained."""
    return drop_near_duplicates(ensure_min_partitions(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting each row up to three times with its id. Drops rows with no words."""
    return Mixture().mix(ensure_min_partitions(docs), jobs.build_cyclic_weights(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into `ids`. Null text produces no tokens."""
    ids = jobs.load_multilingual_encoding(spark).encode("text").alias("ids")
    encoded = ensure_min_partitions(docs).select("doc_id", "lang", "source", ids)
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on `documents`. Each stage's output is written under its name and read back for the next."""
    output = OutputFolder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.write(name, stage(spark, docs, sf_dir))
    return docs
