"""Helpers for column selection, schema alignment, unions and unpivoting. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import StructType

from spark_valuation.functions.columns import quoted


def columns_of_type(df: DataFrame, *data_types: str) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type in data_types]


def nan_to_null(df: DataFrame) -> DataFrame:
    float_columns = set(columns_of_type(df, "double", "float"))
    return df.selectExpr(
        *[
            (
                f"nanvl({quoted(c)}, NULL) AS {quoted(c)}"
                if c in float_columns
                else quoted(c)
            )
            for c in df.columns
        ]
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    missing_columns = [
        name for name in dict.fromkeys(columns) if name not in df.columns
    ]
    if missing_columns:
        raise ValueError(f"required columns are absent: {', '.join(missing_columns)}")


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order, skipping any that are not in the DataFrame."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *[quoted(name) for name in columns if name in existing_columns]
    )


def align_columns(
    df: DataFrame, schema: StructType | str, fill: float | None = None
) -> DataFrame:
    """Select exactly the schema's columns, dropping extra ones and setting missing ones to `fill`."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    existing_columns = set(df.columns)
    return df.select(
        *[
            (
                col(quoted(f.name))
                if f.name in existing_columns
                else lit(fill).cast(f.dataType).alias(f.name)
            )
            for f in fields
        ]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, storing each one's mapping key in `label_col`."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def unpivot_columns(
    df: DataFrame, columns: Iterable[str], value_col: str, keep: Iterable[str] = ()
) -> DataFrame:
    """Unpivot `columns`, which must share a type, into rows of `keep`, `column_name` and `value_col`."""
    return df.unpivot(
        [quoted(name) for name in keep],
        [quoted(name) for name in columns],
        "column_name",
        value_col,
    )


def pad_groups(df: DataFrame, key: str, key_values: Iterable[str]) -> DataFrame:
    """Add a placeholder row of nulls for each key value, so that aggregations also report empty groups."""
    placeholders_df = df.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(key_values))).alias(key)
    )
    return union_by_name([df, placeholders_df])
