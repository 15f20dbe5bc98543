"""Detect and remove duplicate rows and keys. Duplicates are combined map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, struct, xxhash64

from spark_valuation.functions.columns import row_fingerprint, quoted
from spark_valuation.operators.bounded import broadcast_if_small
from spark_valuation.storage import materialize


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `n_copies`. Nulls compare as equal."""
    return df.groupBy(*map(quoted, df.columns)).agg(count("*").alias("n_copies"))


def drop_rare_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate a materialized table with few duplicates, shuffling and comparing only rows that share a hash."""
    hashed = df.withColumn("_hash", row_fingerprint(df.columns)["high"])
    duplicate_hashes = materialize(
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    if not (n_hashes := duplicate_hashes.count()):
        return df
    unique_df, candidates_df = (
        hashed.join(broadcast_if_small(duplicate_hashes, n_hashes), "_hash", how)
        for how in ("anti", "semi")
    )
    return unique_df.union(candidates_df.distinct()).drop("_hash")


def project_distinct(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Compute `df.distinct().select(*columns)`, shuffling a row fingerprint instead of the other columns."""
    return (
        df.select(row_fingerprint(df.columns).alias("_row"), *columns)
        .distinct()
        .drop("_row")
    )


def find_cross_key_duplicates(
    df: DataFrame, key: str, report_columns: Sequence[str]
) -> DataFrame:
    """Find groups of rows that differ only in `key` and have at least two distinct non-null keys."""
    fingerprint = row_fingerprint([name for name in df.columns if name != key]).alias(
        "_content"
    )
    per_key = df.groupBy(fingerprint, *report_columns, key).agg(
        count("*").alias("_copies")
    )
    groups = per_key.groupBy("_content", *report_columns).agg(
        F.min(key).alias("first_key"),
        F.max(key).alias("last_key"),
        count(key).alias("n_keys"),
        F.sum("_copies").alias("n_rows"),
    )
    return groups.filter(col("n_keys") > 1).select(
        "first_key", "last_key", "n_keys", "n_rows", *report_columns
    )


def precedence_key(df: DataFrame, precedence: Sequence[str]) -> Column:
    """Return a sort key that orders rows by the `precedence` columns, nulls first.

    Ties are broken by a hash of the non-null values, so the result depends neither on input order
    nor on null columns added by merging with other schemas.
    """
    return struct(
        *precedence, xxhash64(*map(quoted, sorted(df.columns))).alias("content")
    )


def get_latest_per_key(df: DataFrame, key: str, precedence: Sequence[str]) -> DataFrame:
    """Return the row with the highest `precedence_key` for each key."""
    window = Window.partitionBy(key).orderBy(precedence_key(df, precedence).desc())
    return (
        df.withColumn("_place", row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )
