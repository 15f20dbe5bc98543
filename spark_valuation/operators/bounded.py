"""Size guards for collects, broadcasts and partition counts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_ROWS = 500_000
_MAX_TASKS = 4096


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise ValueError rather than truncate if there are more than `limit`."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected


def broadcast_if_small(
    rows: DataFrame, size: int, limit: int = BROADCAST_ROWS
) -> DataFrame:
    """Hint a broadcast join if `size` is within `limit`; otherwise a sort-merge join, so Spark can handle skew."""
    return broadcast(rows) if size <= limit else rows.hint("merge")


def small_table(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which is embedded in the plan and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    record_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(struct_type)), struct_type
    )


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the current partitions would use at most half the cores."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def cap_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce to limit the task count, for operations that merge every task's partial result in one place."""
    return rows.coalesce(
        max(_MAX_TASKS, rows.sparkSession.sparkContext.defaultParallelism)
    )
