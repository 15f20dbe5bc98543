"""Helpers for writing modified copies of a dataset. All modifications are synthetic and for testing only."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.comparing import TABLES


def read(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def write_copy(
    data_dir: str, target_dir: Path, **transforms: Callable[[pa.Table], pa.Table]
) -> str:
    """Copy each table to a directory of three Parquet files, applying any transform passed under its name."""
    for name in TABLES:
        table = read(data_dir, name)
        table = transforms[name](table) if name in transforms else table
        for part, row_indices in enumerate(np.array_split(np.arange(len(table)), 3)):
            add_file(target_dir, name, part, table.take(row_indices))
    return str(target_dir)


def add_file(target_dir: Path, name: str, part: int, table: pa.Table) -> None:
    (target_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(table, target_dir / f"{name}.parquet" / f"part-{part}.parquet")


def with_column(table: pa.Table, name: str, values) -> pa.Table:
    return table.set_column(table.column_names.index(name), name, values)


def write_edge_case_dataset(data_dir: str, target_dir: Path) -> str:
    """Gaps in every column, NaN and negative zero, and one sale repeated until it is a third of all rows.

    Some more sales come again with a change in nothing but a near-empty column.
    """
    rng = np.random.default_rng(7)

    def replace_random_values(
        table: pa.Table, name: str, value, fraction: float
    ) -> pa.Table:
        replacement = pa.scalar(value, table[name].type)
        return with_column(
            table,
            name,
            pc.if_else(rng.random(len(table)) < fraction, replacement, table[name]),
        )

    def inject_edge_cases(table: pa.Table) -> pa.Table:
        is_candidate = (pc.field("property_sub_type") == "SingleFamilyResidence") & (
            pc.field("main_level_bedrooms") == 1
        )
        duplicates = table.filter(is_candidate).take(
            np.zeros(len(table) // 2, dtype=int)
        )
        for name in sorted(set(table.column_names) - {"export_month"}):
            table = replace_random_values(table, name, None, 0.01)
            if pa.types.is_floating(table[name].type):
                table = replace_random_values(
                    replace_random_values(table, name, float("nan"), 0.005),
                    name,
                    -0.0,
                    0.002,
                )
        near_duplicates = with_column(
            table.slice(0, 60), "builder_name", pa.array(["Made-up Builders"] * 60)
        )
        table = pa.concat_tables([table, duplicates, near_duplicates])
        return table.take(rng.permutation(len(table)))

    return write_copy(
        data_dir,
        target_dir,
        listings=inject_edge_cases,
        holdout_listings=inject_edge_cases,
    )


def write_without_sales(data_dir: str, target_dir: Path) -> str:
    transforms = dict.fromkeys(
        ("listings", "holdout_listings", "export_records"),
        lambda table: table.slice(0, 0),
    )
    return write_copy(data_dir, target_dir, **transforms)
