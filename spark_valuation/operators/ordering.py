"""Numbering and ranking rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from spark_valuation.operators.bounded import cap_partitions, small_table
from spark_valuation.storage import materialize

# `monotonically_increasing_id` puts the row number in the lower 33 bits and the partition id in the upper bits.
_ROW_BITS = 33


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_column: str
) -> DataFrame:
    """Add a consecutive zero-based row index in the given order, without moving all rows to a single partition.

    Rows are range-partitioned and numbered within each partition; only the partition sizes are collected.
    The source partition id acts as a deterministic salt: a skewed sort key is split across partitions even
    if it covers a third of the rows, and a retried task sends every row to the same partition again.
    """
    columns = df.columns
    numbered = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .withColumn("_id", monotonically_increasing_id())
        .drop("_origin")
    ).withColumn("_part", shiftright("_id", _ROW_BITS))

    offsets, n_preceding = [], 0
    for partition_id, size in sorted(numbered.groupBy("_part").count().collect()):
        offsets.append((partition_id, n_preceding - (partition_id << _ROW_BITS)))
        n_preceding += size
    offsets_df = broadcast(
        small_table(df.sparkSession, offsets, "_part bigint, _shift bigint")
    )
    return numbered.join(offsets_df, "_part").select(
        (col("_id") + col("_shift")).alias(index_column), *columns
    )


def take_first_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, index_column: str
) -> DataFrame:
    """Return the first n rows with a zero-based row index. Each task emits at most n rows."""
    return (
        cap_partitions(df)
        .orderBy(*order_by)
        .limit(n)
        .select((report_rank(*order_by) - 1).alias(index_column), "*")
    )


def report_rank(*order_by: Column | str) -> Column:
    """Rank rows from 1 over an unpartitioned window, for fixed-size reports such as one row per column or model."""
    return row_number().over(Window.orderBy(*order_by))
