"""Helpers for comparing results with each other, with DuckDB and with output files."""

from __future__ import annotations

import csv
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

TABLES = (
    "listings",
    "holdout_listings",
    "export_files",
    "export_records",
    "districts",
    "boundary_files",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows in a sort order that tolerates floating-point rounding errors."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.field(i).type),
    )

    def sort_key(row: tuple) -> list:
        values = [
            float(f"{row[i]:.8g}") if isinstance(row[i], float) else row[i]
            for i in column_order
        ]
        return [(value is None, value) for value in values]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted_rows(actual), sorted_rows(expected), strict=True
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(x, rel=1e-9, abs=1e-9) if isinstance(x, float) else x
                for x in expected_row
            )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_csv_parts(folder: str) -> list[Path]:
    return sorted(Path(folder.removeprefix("file:")).glob("part-*.csv"))


def read_csv_folder(folder: str) -> list[dict[str, str]]:
    """Read all CSV part files in a folder with Python's `csv` module."""
    rows = []
    for part in list_csv_parts(folder):
        with part.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows
