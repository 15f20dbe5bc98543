"""Column profiling. Each profile aggregates all of its columns in the same pass."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    inline,
    isnull,
    least,
    lit,
    stddev_samp,
)

from spark_valuation.functions.columns import quoted, string_array_literal
from spark_valuation.operators.bounded import small_table
from spark_valuation.operators.ordering import report_rank
from spark_valuation.operators.quantiles import Quantile, aggregate_with_quantiles
from spark_valuation.operators.shaping import (
    columns_of_type,
    unpivot_columns,
    union_by_name,
    pad_groups,
)

# Columns with a null fraction at or above this threshold are too sparse to keep.
SPARSE_THRESHOLD = 0.95


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], aggregations: Mapping[str, Column | Quantile]
) -> DataFrame:
    """Aggregate each numeric column, returning one row per `column_name` even if the input is empty.

    Aggregations can reference `value`, `is_null` and `position` (the column's index in `columns`).
    """
    values_df = _explode_cells(
        df, [f"double({quoted(name)})" for name in columns]
    ).withColumn("is_null", isnull("value"))
    n_rows = (
        df.count()
        if any(isinstance(agg, Quantile) for agg in aggregations.values())
        else None
    )
    summary_df = aggregate_with_quantiles(
        pad_groups(values_df, "position", range(len(columns))),
        ["position"],
        aggregations,
        group_size=n_rows,
    )
    return summary_df.select(
        string_array_literal(columns)[col("position")].alias("column_name"),
        *aggregations,
    )


def _explode_cells(df: DataFrame, expressions: Iterable[str]) -> DataFrame:
    return df.selectExpr(
        f"posexplode(array({', '.join(expressions)})) AS (position, value)"
    )


def null_counts(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return `data_type`, `n_rows`, `num_null` and `prop_null` (null for empty input) per group and column."""
    column_types = {
        name: data_type for name, data_type in df.dtypes if name not in keys
    }
    non_null_counts = expr(
        f"array({', '.join(f'count({quoted(name)})' for name in column_types)})"
    )
    totals_df = df.groupBy(*keys).agg(
        count("*").alias("n_rows"), non_null_counts.alias("filled")
    )
    names = string_array_literal(column_types).alias("column_name")
    data_types = string_array_literal(column_types.values()).alias("data_type")
    return totals_df.select(
        *keys, "n_rows", inline(arrays_zip(names, data_types, "filled"))
    ).selectExpr(
        *map(quoted, keys),
        *("column_name", "data_type", "n_rows", "n_rows - filled AS num_null"),
        "try_divide(n_rows - filled, n_rows) AS prop_null",
    )


def ranked_null_counts(df: DataFrame) -> DataFrame:
    """Rank columns by descending null count, with each column's null fraction and the table's total null count."""
    return null_counts(df).select(
        "column_name",
        "data_type",
        "num_null",
        "prop_null",
        coalesce(col("prop_null") >= SPARSE_THRESHOLD, lit(False)).alias("is_sparse"),
        report_rank(desc("num_null"), "column_name").alias("null_rank"),
        F.sum("num_null").over(Window.partitionBy()).alias("total_nulls"),
    )


def describe(df: DataFrame) -> DataFrame:
    """Return each column's type and non-null count, plus mean, sample stddev, min, max and quartiles for doubles."""
    statistics = {
        "mean_value": avg("value"),
        "std_value": stddev_samp("value"),
        "min_value": F.min("value"),
        **{f"q{percent}": Quantile("value", percent / 100) for percent in (25, 50, 75)},
        "max_value": F.max("value"),
    }
    counts_df = null_counts(df).selectExpr(
        "column_name", "data_type", "n_rows", "n_rows - num_null AS non_null"
    )
    double_columns = columns_of_type(df, "double")
    if not double_columns:
        return counts_df.withColumns(
            dict.fromkeys(statistics, lit(None).cast("double"))
        )
    return counts_df.join(
        broadcast(aggregate_per_column(df, double_columns, statistics)),
        "column_name",
        "left",
    )


def quantile_table(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return the exact `quantile_value` for each column and probability `q`."""
    statistics = {
        f"level{i}": Quantile("value", q) for i, q in enumerate(probabilities)
    }
    summary_df = aggregate_per_column(
        df, columns, {"n_values": count("value"), **statistics}
    )
    pairs = arrays_zip(
        lit(list(probabilities)).alias("q"), array(*statistics).alias("quantile_value")
    )
    return summary_df.select("*", inline(pairs)).select(
        "column_name", "q", "n_values", "quantile_value"
    )


def cardinality(df: DataFrame) -> DataFrame:
    """Return the exact distinct count of each column, counting null as a value.

    Columns of the same type are exploded into (column, value) pairs, so that one partial aggregation
    covers many columns and each column's values are distributed across all tasks.
    """

    def count_distinct_values(data_type: str) -> DataFrame:
        names = columns_of_type(df, data_type)
        distinct_df = _explode_cells(df, map(quoted, names)).distinct()
        distinct_counts_df = distinct_df.groupBy("position").agg(
            count("*").alias("n"), count("value").alias("n_filled")
        )
        return distinct_counts_df.withColumn(
            "column_name", string_array_literal(names)[col("position")]
        )

    counts_df = union_by_name(
        map(count_distinct_values, sorted({data_type for _, data_type in df.dtypes}))
    )
    all_columns_df = small_table(df.sparkSession, zip(df.columns), "column_name string")
    return all_columns_df.join(broadcast(counts_df), "column_name", "left").selectExpr(
        "column_name",
        "coalesce(n, 0) AS n_distinct",
        "coalesce(n > n_filled, false) AS has_null",
    )


def histograms(df: DataFrame, columns: Sequence[str], n_bins: int = 20) -> DataFrame:
    """Count values in equal-width bins between each column's min and max, including empty bins.

    The last bin includes its upper edge. A constant column gets a range of width 1, and a column
    with no non-null values produces no rows.
    """
    min_max_df = aggregate_per_column(
        df, columns, {"low": F.min("value"), "high": F.max("value")}
    )
    ranges = {
        name: (low, high) if low < high else (low - 0.5, high + 0.5)
        for name, low, high in min_max_df.collect()
        if low is not None
    }
    bin_edges = [
        (
            name,
            i,
            low + i * (high - low) / n_bins,
            low + (i + 1) * (high - low) / n_bins,
        )
        for name, (low, high) in ranges.items()
        for i in range(n_bins)
    ]
    bins_df = small_table(
        df.sparkSession,
        bin_edges,
        "column_name string, bin_no int, bin_low double, bin_high double",
    )
    if not ranges:
        return bins_df.withColumn("n_values", lit(0).cast("bigint"))

    bin_positions_df = df.select(
        *[
            (n_bins * (col(quoted(name)) - low) / (high - low)).alias(name)
            for name, (low, high) in ranges.items()
        ]
    )
    counts_df = (
        unpivot_columns(bin_positions_df, ranges, "place")
        .filter(col("place").isNotNull())
        .groupBy(
            "column_name",
            least(floor("place"), lit(n_bins - 1)).cast("int").alias("bin_no"),
        )
        .agg(count("*").alias("n_values"))
    )
    return bins_df.join(broadcast(counts_df), ["column_name", "bin_no"], "left").fillna(
        {"n_values": 0}
    )
