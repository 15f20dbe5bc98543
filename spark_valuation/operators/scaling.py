"""Z-score standardization using the population standard deviation, whereas MLlib's scaler uses the sample one."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from spark_valuation.operators.profiling import aggregate_per_column


class ScalerStats(NamedTuple):
    """A column's mean and standard deviation. Both are None without non-null values; `std` is 1 for a constant column."""

    mean: float | None
    std: float | None


def fit_scalers(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalerStats]:
    if not columns:
        return {}
    statistics = {
        "mean": expr("if(min(value) = max(value), min(value), avg(value))"),
        "std": expr("if(min(value) = max(value), 1D, stddev_pop(value))"),
    }
    scalers = {
        name: ScalerStats(mean, std)
        for name, mean, std in aggregate_per_column(df, columns, statistics).collect()
    }
    return {name: scalers[name] for name in columns}


def standardize_columns(
    scalers: Mapping[str, ScalerStats], suffix: str = ""
) -> dict[str, Column]:
    """Return z-score expressions keyed by output column name, for use with `withColumns`."""
    return {
        name + suffix: (col(name) - lit(mean)) / lit(std)
        for name, (mean, std) in scalers.items()
    }
