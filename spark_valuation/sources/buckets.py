"""An append-only bucketed table that can be joined on its key without a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from spark_valuation.functions.columns import quoted
from spark_valuation.operators.bounded import broadcast_if_small
from spark_valuation.storage import (
    OutputFolder,
    materialize_with_counts,
    qualify_path,
    version_of,
)


class BucketedTable:
    """The union of all committed versions of `name`, each hash-bucketed by `key` in the same way.

    The first append fixes the bucket count at `spark.sql.shuffle.partitions`. Later batches may add or omit
    columns. The bucket count and schema are stored in `name/layout`, so another session needs only the directory.
    Each append adds one file per bucket; `compact` merges them into a single file per bucket.
    """

    def __init__(self, output: OutputFolder, name: str, key: str):
        self._output = output
        self._name = name
        self._key = key
        self._layout = f"{name}/layout"
        layout = (
            output.read_settings(self._layout) if output.has(self._layout) else None
        )
        self._n_buckets = (
            layout["n_buckets"]
            if layout
            else int(output.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._schema = StructType.fromJson(layout["schema"]) if layout else StructType()

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition to match the table's buckets. Aggregate by key first, as all rows for a key go to one task."""
        return df.repartition(self._n_buckets, self._key)

    def append(self, df: DataFrame) -> None:
        """Append the rows atomically as a new version. An interrupted write adds no rows."""
        if new_fields := [
            field
            for field in df.schema.toNullable()
            if field.name not in self._schema.names
        ]:
            self._schema = StructType([*self._schema, *new_fields])
            layout = {"n_buckets": self._n_buckets, "schema": self._schema.jsonValue()}
            self._output.write_settings(self._layout, layout)
        self._write(self._name, df)

    def compact(
        self, filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact all versions up to the latest, N, into `name/through_N`, which readers then use instead.

        An interrupted write has no effect, and concurrently appended versions remain part of the table. Replaced
        files are retained for in-flight readers. The table's owner may then delete all versions before the latest.
        """
        latest_version = self._last_version()
        self._write(
            f"{self._name}/through_{latest_version}",
            filter_rows(self._read_through(latest_version)),
        )

    def read(self) -> DataFrame:
        """Read all committed rows as a bucketed scan, so Spark knows they are partitioned by the key."""
        return self._read_through(self._last_version())

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return stored rows whose key is in the batch. The keys are broadcast if small, otherwise co-partitioned."""
        keys_df, n_keys = materialize_with_counts(batch_df.select(self._key).distinct())
        return self.read().join(
            broadcast_if_small(self.align(keys_df), n_keys), self._key, "semi"
        )

    def _last_version(self) -> int:
        return version_of(self._output.path(self._name))

    def _write(self, folder: str, df: DataFrame) -> None:
        typed_df = df.select(
            [col(quoted(name)).cast(self._schema[name].dataType) for name in df.columns]
        )
        path = qualify_path(df.sparkSession, self._output.next_path(folder))
        with _temp_table_name(df.sparkSession) as table_name:
            writer = self.align(typed_df).write.bucketBy(self._n_buckets, self._key)
            writer.saveAsTable(table_name, format="parquet", path=path)

    def _read_through(self, max_version: int) -> DataFrame:
        spark = self._output.spark
        folders = ",".join(self._folders_through(max_version))
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({self._schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({quoted(self._key)}) INTO {self._n_buckets} BUCKETS LOCATION :folders",
                {
                    "folders": f"{qualify_path(spark, self._output.location(self._name))}/{{{folders}}}"
                },
            )
            return spark.table(table_name)

    def _folders_through(self, max_version: int) -> list[str]:
        """Return table-relative paths of the latest compaction, if any, and later versions, up to `max_version`."""
        compacted_version, folders = 0, []
        for path in self._output.finished_paths(f"{self._name}/through_*"):
            compaction_dir, version = path.split("/")[-2:]
            if compacted_version <= version_of(compaction_dir) <= max_version:
                compacted_version, folders = version_of(compaction_dir), [
                    f"{compaction_dir}/{version}"
                ]
        versions = (
            path.rpartition("/")[2] for path in self._output.finished_paths(self._name)
        )
        return folders + [
            version
            for version in versions
            if compacted_version < version_of(version) <= max_version
        ]


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name and drop the table on exit.

    Spark tracks bucketing only in its catalog. Dropping an external table leaves its files in place.
    """
    table_name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
