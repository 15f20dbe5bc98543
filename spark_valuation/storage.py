"""Storage for intermediate and output tables.

Intermediate data is written to the shared directory set by `spark.checkpoint.dir`, so it survives
executor loss. All paths go through the Hadoop FileSystem API and may be on HDFS or an object store.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType


def get_app_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only a local session may lack the setting."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="spark-valuation-")
        )
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint. Intended for narrow tables that are read back in full."""
    get_app_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_counts(
    rows: DataFrame, *sum_cols: Column
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Return the materialized DataFrame, its row count and the sum of each integer or boolean column, in one pass."""
    observation = Observation()
    aggs = [count("*"), *[F.sum(col.cast("long")) for col in sum_cols]]
    materialized_df = materialize(
        rows.observe(observation, *[agg.alias(f"n{i}") for i, agg in enumerate(aggs)])
    )
    return materialized_df, *[total or 0 for total in observation.get.values()]


def scratch_table(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as temporary Parquet, so that later reads benefit from column pruning.

    Each call writes to a new directory, which is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = f"{get_app_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(path)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_empty_folder(spark: SparkSession, path: str) -> str:
    """Create a directory for task output and return its URI. Raise FileExistsError if it exists and is not empty."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext():
        raise FileExistsError(f"{path} is not empty")
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Read the first line of a file, or of the first non-empty data file found under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        status = files.next()
        if status.getLen() and not status.getPath().getName().startswith(("_", ".")):
            io = spark._jvm.java.io
            reader = io.BufferedReader(
                io.InputStreamReader(fs.open(status.getPath()), "UTF-8")
            )
            try:
                return reader.readLine()
            finally:
                reader.close()
    return None


def compute_files_digest(spark: SparkSession, *paths: str) -> str:
    """Return a checksum of the path, size and modification time of every file at or under the given paths."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class OutputFolder:
    """The named tables that a job writes. Without a path, a new folder under `spark.checkpoint.dir` is used.

    Each write goes to a new folder `NAME/version_N`, and the table is the newest version that Spark
    marked as finished. A write that stops therefore leaves the table as it was, and a table can be
    rebuilt while it is being read. Older versions stay until their owner removes them.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/")
            if root
            else f"{get_app_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"
        )

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def subfolder(self, name: str) -> OutputFolder:
        return OutputFolder(self.spark, self.location(name))

    def finished_paths(self, name: str) -> list[str]:
        """Return the paths of all committed versions of a table, or of all tables matching a glob, oldest first."""
        markers = glob_paths(self.spark, f"{self.location(name)}/version_*/_SUCCESS")
        return sorted(
            (marker.removesuffix("/_SUCCESS") for marker in markers), key=version_of
        )

    def has(self, name: str) -> bool:
        return bool(self.finished_paths(name))

    def path(self, name: str) -> str:
        """Return the path of the table's latest committed version."""
        if committed_paths := self.finished_paths(name):
            return committed_paths[-1]
        raise FileNotFoundError(f"{self.location(name)} has no finished version")

    def next_path(self, name: str) -> str:
        """Return the path to write the table's next version to."""
        existing_paths = glob_paths(self.spark, f"{self.location(name)}/version_*")
        return f"{self.location(name)}/version_{max(map(version_of, existing_paths), default=0) + 1}"

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new version of the table as Parquet and read it back."""
        path = self.next_path(name)
        rows.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if a committed version exists; otherwise build and write it."""
        return self.read(name) if self.has(name) else self.write(name, build())

    def mark_finished(self, path: str) -> None:
        """Commit a version from `next_path` that was written in several steps, by creating its `_SUCCESS` marker."""
        fs, marker = _get_filesystem_and_path(self.spark, f"{path}/_SUCCESS")
        fs.create(marker).close()

    def bind(self, **origin: Any) -> OutputFolder:
        """Record the inputs and parameters on the first run, and raise ValueError if a later run uses different ones."""
        origin = json.loads(json.dumps(origin))
        if not self.has("origin"):
            self.write_settings("origin", origin)
        elif (saved_origin := self.read_settings("origin")) != origin:
            changed_keys = [
                key
                for key in saved_origin | origin
                if saved_origin.get(key) != origin.get(key)
            ]
            raise ValueError(
                f"{self.root} was begun with other {', '.join(changed_keys)}; use a new output folder"
            )
        return self

    def write_settings(self, name: str, settings: Mapping[str, Any]) -> None:
        """Write a small mapping as a single line of JSON."""
        json_df = self.spark.range(0, 1, numPartitions=1).select(
            lit(json.dumps(settings))
        )
        json_df.write.text(self.next_path(name))

    def read_settings(self, name: str) -> dict[str, Any]:
        return json.loads(read_first_line(self.spark, self.path(name)))


def version_of(path: str) -> int:
    """Parse the version number from the end of a directory name."""
    return int(path.rpartition("_")[2])
