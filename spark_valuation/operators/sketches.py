"""Single-pass approximate aggregations using mergeable sketches, whose size is independent of the row count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    xxhash64,
)

from spark_valuation.functions.columns import quoted
from spark_valuation.operators.bounded import cap_partitions, small_table
from spark_valuation.operators.frequencies import top_k_counts, value_counts
from spark_valuation.operators.profiling import aggregate_per_column
from spark_valuation.operators.shaping import unpivot_columns

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations out.
_HLL_LOG2_REGISTERS = 14
# A frequent-items sketch with m slots has a count error of at most 3.5 n / m and a load factor of 0.75.
_COUNT_ERROR_FACTOR = 3.5
_LOAD_FACTOR = 0.75
_MERGE_GROUPS = 64


def approx_quantile(
    column: Column | str, probabilities: float | Sequence[float], rank_error: float
) -> Column:
    """Return an approximate quantile aggregate with a relative rank error below `rank_error`.

    The sketch is sized for a quarter of that error, which leaves headroom for merging partial sketches.
    """
    return percentile_approx(column, probabilities, math.ceil(4 / rank_error))


def approx_quantile_table(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return the exact `n_values` and the quantile `estimate` for each column and probability `q`."""
    statistics = {
        "n_values": F.count("value"),
        "estimates": approx_quantile("value", list(probabilities), rank_error),
    }
    summary_df = aggregate_per_column(cap_partitions(df), columns, statistics)
    exploded_df = summary_df.select(
        "*", posexplode(lit(list(probabilities))).alias("i", "q")
    )
    return exploded_df.select(
        "column_name", "q", "n_values", get("estimates", "i").alias("estimate")
    )


def approx_distinct_counts(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Estimate each column's distinct count per value of `group_col`, and for the whole table under 'all'.

    The table is scanned once; the overall estimate comes from merging the per-group sketches.
    """
    # Hash the values first, because the sketch ignores nulls and empty strings.
    sketches = [
        hll_sketch_agg(xxhash64(quoted(name)), _HLL_LOG2_REGISTERS).alias(name)
        for name in columns
    ]
    sketches_df = (
        cap_partitions(df)
        .groupBy(col(group_col).alias("scope"))
        .agg(F.count("*").alias("n_rows"), *sketches)
    )
    estimates_df = (
        unpivot_columns(sketches_df, columns, "sketch", keep=["scope", "n_rows"])
        .withColumn("scope", explode(array("scope", lit("all"))))
        .groupBy("column_name", "scope")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"),
        )
    )
    # Add zero counts so that empty input still produces the 'all' rows.
    zeros_df = small_table(
        df.sparkSession,
        [(name, "all", 0, 0) for name in columns],
        estimates_df.schema.toDDL(),
    )
    totals = [F.sum(name).alias(name) for name in ("n_rows", "estimate")]
    return estimates_df.union(zeros_df).groupBy("column_name", "scope").agg(*totals)


def approx_top_values(
    df: DataFrame, columns: Sequence[str], k: int, count_error: float
) -> DataFrame:
    """Estimate the top k non-null values per column, with counts accurate to `count_error` times the row count.

    The sketch only reports values whose frequency exceeds its error bound. Columns with fewer than k
    such values and a long, flat tail fall back to exact counts.
    """
    n_slots = 2 ** math.ceil(math.log2(max(_COUNT_ERROR_FACTOR / count_error, 2 * k)))
    max_items_tracked = int(n_slots * _LOAD_FACTOR)
    values_df = unpivot_columns(cap_partitions(df), columns, "category").filter(
        col("category").isNotNull()
    )
    # Merge in two stages so that no single task receives all of these large sketches.
    top_k_df = (
        values_df.groupBy(
            "column_name", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .agg(
            F.count("*").alias("n"),
            expr(f"approx_top_k_accumulate(category, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        )
        .selectExpr("column_name", "n", f"approx_top_k_estimate(sketch, {k}) AS top")
    )

    estimates, fallback_columns = [], []
    for name, n, top_values in top_k_df.collect():
        if len(top_values) == k or sum(count for _, count in top_values) == n:
            estimates += [(name, value, count) for value, count in top_values]
        else:
            fallback_columns.append(name)
    counts_df = small_table(
        df.sparkSession, estimates, "column_name string, category string, n_rows bigint"
    )
    if fallback_columns:
        counts_df = counts_df.unionByName(value_counts(df, fallback_columns))
    return top_k_counts(counts_df, k).selectExpr(
        "column_name", "category_rank", "category", "n_rows AS estimate"
    )
