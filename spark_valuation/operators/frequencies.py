"""Value frequencies for string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, row_number

from spark_valuation.operators.shaping import unpivot_columns


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `n_rows` per `column_name` and non-null `category`. Counts are partially aggregated before the shuffle."""
    unpivoted = unpivot_columns(df, columns, "category").filter(
        col("category").isNotNull()
    )
    return unpivoted.groupBy("column_name", "category").agg(count("*").alias("n_rows"))


def with_column_totals(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Add `column_total`, the sum of each column's value counts, by broadcasting one total per column."""
    totals = counts.groupBy("column_name").agg(F.sum("n_rows").alias("column_total"))
    return df.join(broadcast(totals), "column_name")


def value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the value counts with `row_share`, each value's fraction of its column's non-null values."""
    counts = value_counts(df, columns)
    return with_column_totals(counts, counts).selectExpr(
        *counts.columns, "n_rows / column_total AS row_share"
    )


def top_k_counts(counts: DataFrame, k: int) -> DataFrame:
    """Return each column's top k value counts with their `category_rank`, breaking ties in code-point order.

    Spark applies the rank limit before the shuffle, so each task emits at most k values per column.
    """
    window = Window.partitionBy("column_name").orderBy(desc("n_rows"), "category")
    return counts.withColumn("category_rank", row_number().over(window)).filter(
        col("category_rank") <= k
    )


def top_values(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Return each column's k most frequent values with their cumulative share of its non-null values."""
    counts = value_counts(df, columns)
    running_total = F.sum("n_rows").over(
        Window.partitionBy("column_name").orderBy("category_rank")
    )
    return with_column_totals(top_k_counts(counts, k), counts).select(
        "column_name",
        "category_rank",
        "category",
        "n_rows",
        (running_total / col("column_total")).alias("covered_share"),
    )
