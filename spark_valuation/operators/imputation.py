"""Flagging and imputing missing values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull

from spark_valuation.functions.columns import quoted
from spark_valuation.operators.quantiles import median, aggregate_with_quantiles
from spark_valuation.schema import UNKNOWN


def fill_unknown(df: DataFrame) -> DataFrame:
    """Fill nulls in string columns with the 'Unknown' category."""
    return df.fillna(UNKNOWN)


def fill_values(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Fill each column's nulls with its given value, skipping missing columns and None values."""
    replacements = {
        name: value
        for name, value in values.items()
        if value is not None and name in df.columns
    }
    return df.fillna(replacements) if replacements else df


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute exact medians. MLlib's Imputer is approximate and never averages the two middle values."""
    if not columns:
        return {}
    return (
        aggregate_with_quantiles(df, [], {name: median(name) for name in columns})
        .first()
        .asDict()
    )


def find_columns_with_nulls(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return the null count of each given column that contains nulls."""
    if not columns:
        return {}
    counts = df.selectExpr(
        *[f"count_if({quoted(name)} IS NULL)" for name in columns]
    ).first()
    return {name: count for name, count in zip(columns, counts, strict=True) if count}


def missing_flag_name(column: str) -> str:
    return f"{column}_was_missing"


def missing_flags(columns: Iterable[str]) -> dict[str, Column]:
    """Return a missing-value flag per column, keyed by flag name. Evaluate the flags before imputation."""
    return {missing_flag_name(name): isnull(quoted(name)) for name in columns}
