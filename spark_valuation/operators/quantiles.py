"""Grouped aggregation with exact, linearly interpolated quantiles for groups of any size.

Spark's `percentile` holds a group's distinct values in one buffer, so it is used only when the
largest group is known to fit. Otherwise, the target ranks are found by histogram refinement: count
the values per bin, keep the bin containing the rank, and subdivide it until it has one distinct value.
Only bin counts are shuffled, so a skewed group with a third of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    floor,
    lit,
    log2,
    posexplode,
    sequence,
    signum,
    struct,
    when,
)

from spark_valuation.functions.columns import quoted
from spark_valuation.operators.bounded import broadcast_if_small
from spark_valuation.storage import materialize

# Maximum number of values a single task buffers for one group, across all of its columns.
BUFFER_VALUES = 1_000_000
_BINS_PER_DOUBLING = 1024
_BINS_PER_RANGE = 8192
_SMALLEST_EXPONENT = -1075


class Quantile(NamedTuple):
    """The value at zero-based position q * (n - 1) of a column's n sorted non-null values."""

    column: str
    q: float


def median(column: str) -> Quantile:
    return Quantile(column, 0.5)


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Column | Quantile],
    *,
    group_size: int | None = None,
) -> DataFrame:
    """Aggregate like `groupBy(keys).agg(...)`, with support for exact `Quantile` aggregations.

    The input is scanned more than once, so materialize it if it is expensive to compute. NaN must
    already be converted to null. `group_size` is an upper bound on the rows per group, if known.
    """
    quantiles = {
        name: agg for name, agg in aggregations.items() if isinstance(agg, Quantile)
    }
    native_aggs = [
        agg.alias(name) for name, agg in aggregations.items() if name not in quantiles
    ]
    if quantiles and group_size is None:
        group_size = _max_group_size(df, keys)
    if not quantiles or group_size * len(_levels_by_column(quantiles)) <= BUFFER_VALUES:
        summary_df = df.groupBy(*keys).agg(
            *native_aggs, *_in_memory_quantiles(quantiles)
        )
    else:
        results_df = _binned_quantiles(df, keys, quantiles)
        if keys or native_aggs:
            groups_df = df.groupBy(*keys).agg(count("*").alias("_rows"), *native_aggs)
            results_df = groups_df.unionByName(results_df, allowMissingColumns=True)
        summary_df = results_df.groupBy(*keys).agg(
            *[
                first(quoted(name), ignorenulls=True).alias(name)
                for name in aggregations
            ]
        )
    return summary_df.selectExpr(*map(quoted, [*keys, *aggregations]))


def _max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    if not keys:
        return df.count()
    return (
        df.groupBy(*keys).agg(count("*").alias("_rows")).agg(F.max("_rows")).first()[0]
        or 0
    )


def _levels_by_column(quantiles: Mapping[str, Quantile]) -> dict[str, list[float]]:
    probabilities: dict[str, list[float]] = {}
    for column, q in dict.fromkeys(quantiles.values()):
        probabilities.setdefault(column, []).append(float(q))
    return probabilities


def _in_memory_quantiles(quantiles: Mapping[str, Quantile]) -> list[Column]:
    """Build `percentile` expressions. Quantiles of the same column share an aggregate, which Spark computes once."""
    probabilities = _levels_by_column(quantiles)
    sql_literals = {
        column: ", ".join(f"{q!r}D" for q in qs) for column, qs in probabilities.items()
    }
    return [
        expr(
            f"percentile({quoted(column)}, array({sql_literals[column]}))[{probabilities[column].index(q)}] AS {quoted(name)}"
        )
        for name, (column, q) in quantiles.items()
    ]


def _binned_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Return one row per group, column and probability, with the quantile in each output column that requests it."""
    probabilities = _levels_by_column(quantiles)
    columns = list(probabilities)
    value_array = array(*[col(quoted(column)).cast("double") for column in columns])
    # Struct equality is null-safe for its fields, so the joins preserve groups with null keys.
    values_df = (
        df.select(*keys, posexplode(value_array).alias("_source", "_value"))
        .select(struct(*keys, "_source").alias("series"), col("_value").alias("value"))
        .filter(col("value").isNotNull())
    )

    targets_df = materialize(
        _find_initial_bins(values_df, list(probabilities.values()))
    )
    while n_unresolved := targets_df.filter("low < high").count():
        targets_df = materialize(_refine_bins(values_df, targets_df, n_unresolved))

    bounds_df = targets_df.groupBy("series", "q", "fraction").agg(
        F.min("low").alias("low"), F.max("low").alias("high")
    )
    interpolated = expr("if(low = high, low, (1 - fraction) * low + fraction * high)")
    return bounds_df.select(
        *[col("series")[key].alias(key) for key in keys],
        *[
            when(
                (col("series._source") == columns.index(column)) & (col("q") == q),
                interpolated,
            ).alias(name)
            for name, (column, q) in quantiles.items()
        ],
    )


def _find_initial_bins(
    values_df: DataFrame, probabilities: list[list[float]]
) -> DataFrame:
    """Find the bin and within-bin rank for the floor and ceiling ranks of each quantile.

    Logarithmic bins avoid an extra pass to compute the range and are robust to outliers.
    """
    magnitude = floor((log2(F.abs("value")) - _SMALLEST_EXPONENT) * _BINS_PER_DOUBLING)
    bins_df = _count_bins(
        values_df, ["series"], coalesce(signum("value") * magnitude, lit(0.0))
    )
    return (
        bins_df.withColumn("n", F.sum("size").over(Window.partitionBy("series")))
        .withColumn("q", explode(lit(probabilities)[col("series._source")]))
        .withColumn("position", expr("q * (n - 1)"))
        .withColumn("rank", explode(sequence(floor("position"), ceil("position"))))
        .filter("rank >= before AND rank < before + size")
        .selectExpr(
            "series",
            "q",
            "position - floor(position) AS fraction",
            "rank - before AS rank",
            "low",
            "high",
            "size",
        )
    )


def _refine_bins(
    values_df: DataFrame, targets_df: DataFrame, n_unresolved: int
) -> DataFrame:
    """Subdivide target bins with multiple distinct values. Bins that fit in one task are split into single values."""
    unresolved_df = targets_df.filter("low < high").withColumnsRenamed(
        {"low": "start", "high": "stop", "size": "inside"}
    )
    ranges_df = unresolved_df.select("series", "start", "stop", "inside").distinct()
    candidates_df = values_df.join(
        broadcast_if_small(ranges_df, n_unresolved), "series"
    ).filter("value BETWEEN start AND stop")
    sub_bin_key = expr(
        f"if(inside <= {BUFFER_VALUES}, value, floor((value - start) / (stop - start) * {_BINS_PER_RANGE}))"
    )
    refined_df = (
        _count_bins(candidates_df, ["series", "start"], sub_bin_key)
        .join(broadcast_if_small(unresolved_df, n_unresolved), ["series", "start"])
        .filter("rank >= before AND rank < before + size")
        .withColumn("rank", expr("rank - before"))
    )
    return targets_df.filter("low = high").unionByName(
        refined_df.select(*targets_df.columns)
    )


def _count_bins(values_df: DataFrame, scope: list[str], bin_key: Column) -> DataFrame:
    """Return each bin's count, min and max, and the cumulative count of the preceding bins."""
    bins_df = values_df.groupBy(*scope, bin_key.alias("bin")).agg(
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return bins_df.withColumn(
        "before",
        F.sum("size").over(Window.partitionBy(*scope).orderBy("bin")) - col("size"),
    )
