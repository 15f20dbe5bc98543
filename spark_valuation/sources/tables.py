"""Readers for the input tables, each stored as a `NAME.parquet` file or directory under the data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from spark_valuation.operators.shaping import nan_to_null, union_with_label
from spark_valuation.storage import compute_files_digest, get_size_bytes

# Spark's minimum split size is twice this, so a table with fewer bytes per core leaves half the cores idle.
_BYTES_PER_CORE = 2 << 20


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored. Missing numeric values may be null or NaN."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, predicate: Column | None = None
) -> DataFrame:
    """Read a table, converting NaN to null.

    The conversion blocks predicate pushdown on the converted columns, so `predicate` is also applied to
    the raw values, where it can skip row groups. It must therefore not select for nulls.
    """
    raw_df = read_raw(spark, data_dir, name)
    return (
        nan_to_null(raw_df)
        if predicate is None
        else nan_to_null(raw_df.filter(predicate)).filter(predicate)
    )


def read_with_min_parallelism(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning across all cores only if it has just a few small files."""
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    has_few_files = 2 * len(df.inputFiles()) <= n_cores
    is_small = (
        has_few_files
        and get_size_bytes(spark, f"{data_dir}/{name}.parquet")
        <= n_cores * _BYTES_PER_CORE
    )
    return df.repartition(n_cores) if is_small else df


def compute_table_digests(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, str]:
    """Return a digest for each table that changes whenever its files change."""
    return {
        name: compute_files_digest(spark, f"{data_dir}/{name}.parquet")
        for name in names
    }


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, including files that are added later."""
    reader = spark.readStream.schema(read_raw(spark, data_dir, name).schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    return nan_to_null(reader.parquet(f"{data_dir}/{{{name}.parquet}}"))


def read_listings(
    spark: SparkSession, data_dir: str, predicate: Column | None = None
) -> DataFrame:
    """Read the sales history: the union of the monthly exports, typed but not cleaned."""
    return read_table(spark, data_dir, "listings", predicate)


def read_holdout(
    spark: SparkSession, data_dir: str, predicate: Column | None = None
) -> DataFrame:
    """Read the holdout set: the raw export for the month following the sales history."""
    return read_table(spark, data_dir, "holdout_listings", predicate)


def read_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "districts")


def read_train_and_test(
    spark: SparkSession, data_dir: str, predicate: Column | None = None
) -> DataFrame:
    """Union the sales history and the holdout month, labelled 'train' and 'test' in the `split` column."""
    splits = {
        "train": read_listings(spark, data_dir, predicate),
        "test": read_holdout(spark, data_dir, predicate),
    }
    return union_with_label(splits, "split")
