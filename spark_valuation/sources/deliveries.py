"""Idempotent incremental loads. Any batch can be replayed, including after an interrupted run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit

from spark_valuation.operators.duplicates import get_latest_per_key, precedence_key
from spark_valuation.operators.shaping import align_columns, union_by_name
from spark_valuation.schema import CLOSE_DATE, EXPORT_MONTH, EXPORT_TYPES, KEY, LABEL
from spark_valuation.session import run_concurrently
from spark_valuation.sources.buckets import BucketedTable
from spark_valuation.storage import OutputFolder, glob_paths

CURRENT = "current_listings"
WITHOUT_KEY = "listings_without_key"
# For each listing, the row that sorts highest on these columns is the current one.
PRECEDENCE_COLUMNS = (EXPORT_MONTH, LABEL, "living_area", CLOSE_DATE)


def overwrite_months(table: OutputFolder, batch_df: DataFrame) -> None:
    """Overwrite the export month partitions present in the batch, leaving other months unchanged.

    The batch is written as a new version of `months`, so all its partitions commit atomically and no files are deleted.
    An empty file also records the batch's schema, so readers merge those few schemas instead of opening every data file.
    """
    batch_df.limit(0).write.mode("append").parquet(table.location("columns"))
    batch_df.write.partitionBy(EXPORT_MONTH).parquet(table.next_path("months"))


def read_months(table: OutputFolder) -> DataFrame:
    """Read the latest version of each month partition, using the merged schema of all batches."""
    spark = table.spark
    schema_df = spark.read.option("mergeSchema", True).parquet(
        table.location("columns")
    )
    dfs, seen_partitions = [schema_df.limit(0)], set()
    for version_path in reversed(table.finished_paths("months")):
        partitions = {
            path.rpartition("/")[2]
            for path in glob_paths(spark, f"{version_path}/{EXPORT_MONTH}=*")
        }
        if partition_paths := [
            f"{version_path}/{partition}"
            for partition in sorted(partitions - seen_partitions)
        ]:
            dfs.append(
                spark.read.schema(schema_df.schema)
                .option("basePath", version_path)
                .parquet(*partition_paths)
            )
        seen_partitions |= partitions
    return union_by_name(dfs)


def upsert_listings(output: OutputFolder, batch_df: DataFrame) -> DataFrame:
    """Upsert a batch into `current_listings`, routing rows with a null key to `listings_without_key`.

    Each version of `current_listings` holds only the rows that one batch inserted or updated;
    `read_current_listings` merges them on read. The table is bucketed by key, so an upsert shuffles only
    the batch, regardless of its size, and reads only the key and precedence (`_standing`) of existing rows.
    A null-key row is stored as many times as its highest count in any single batch.
    """

    def upsert_keyed_rows() -> None:
        missing_cols = {
            name: lit(None).cast(EXPORT_TYPES[name])
            for name in PRECEDENCE_COLUMNS
            if name not in batch_df.columns
        }
        latest_df = get_latest_per_key(
            batch_df.filter(isnotnull(KEY)).withColumns(missing_cols),
            KEY,
            PRECEDENCE_COLUMNS,
        )
        changes_df = latest_df.withColumn(
            "_standing", precedence_key(latest_df, PRECEDENCE_COLUMNS)
        )
        table = BucketedTable(output, CURRENT, KEY)
        is_update = lit(False)
        if output.has(CURRENT):
            existing_df = (
                table.matching(batch_df)
                .groupBy(KEY)
                .agg(F.max("_standing").alias("_rival"))
            )
            joined_df = table.align(changes_df).join(
                existing_df.hint("merge"), KEY, "left"
            )
            changes_df = joined_df.filter("_rival IS NULL OR _standing > _rival")
            is_update = isnotnull("_rival")
        table.append(changes_df.withColumn("_is_update", is_update).drop("_rival"))

    def write_null_key_rows() -> None:
        null_key_df = batch_df.filter(isnull(KEY))
        if output.has(WITHOUT_KEY):
            stored = union_by_name([output.read(WITHOUT_KEY), null_key_df.limit(0)])
            null_key_df = stored.union(
                align_columns(null_key_df, stored.schema).exceptAll(stored)
            )
        output.write(WITHOUT_KEY, null_key_df)

    run_concurrently(output.spark, [upsert_keyed_rows, write_null_key_rows])
    return read_current_listings(output)


def read_current_listings(output: OutputFolder) -> DataFrame:
    """Return the current row for each listing, excluding rows superseded by a later update."""
    return _drop_superseded_rows(BucketedTable(output, CURRENT, KEY).read()).drop(
        "_standing", "_is_update"
    )


def compact_listings(output: OutputFolder) -> None:
    """Compact `current_listings` to one file per bucket and drop superseded rows, to keep reads and upserts fast."""
    BucketedTable(output, CURRENT, KEY).compact(_drop_superseded_rows)


def _drop_superseded_rows(stored: DataFrame) -> DataFrame:
    max_precedence_df = (
        stored.filter("_is_update").groupBy(KEY).agg(F.max("_standing").alias("_best"))
    )
    current_df = stored.join(max_precedence_df.hint("merge"), KEY, "left").filter(
        "_best IS NULL OR _standing = _best"
    )
    return current_df.withColumn("_is_update", lit(False)).drop("_best")
