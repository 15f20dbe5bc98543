"""Exactly-once sinks that write a streaming DataFrame to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from spark_valuation.functions.columns import row_fingerprint
from spark_valuation.operators.bounded import small_table
from spark_valuation.sources.buckets import BucketedTable
from spark_valuation.storage import OutputFolder


def append_rows(
    stream_df: DataFrame, output: OutputFolder, name: str, *partition_by: str
) -> DataFrame:
    """Append the stream to a Parquet table and return the table.

    The file sink's commit log hides files written by uncommitted batches.
    """
    writer = stream_df.writeStream.format("parquet").option(
        "path", output.location(name)
    )
    _run_to_completion(writer.partitionBy(*partition_by), output, name)
    return output.spark.read.schema(stream_df.schema).parquet(output.location(name))


def overwrite_each_batch(
    summary_df: DataFrame, output: OutputFolder, name: str
) -> DataFrame:
    """Overwrite a summary table from the checkpointed aggregation state after each batch and return the table."""

    def overwrite_batch(batch_df: DataFrame, _batch_id: int) -> None:
        output.write(name, batch_df.hint("rebalance"))

    _run_to_completion(
        summary_df.writeStream.outputMode("complete").foreachBatch(overwrite_batch),
        output,
        name,
    )
    return output.spark.read.schema(summary_df.schema).parquet(
        *[output.path(name)] if output.has(name) else []
    )


def append_deduplicated(
    stream_df: DataFrame, output: OutputFolder, name: str
) -> DataFrame:
    """Append only the rows that are not already in the table and return the table.

    A streaming `dropDuplicates` would keep every row ever seen in the state store and send all
    duplicates of a row to one task. Here duplicates are combined map-side before the shuffle, and
    the target table serves as the deduplication state. It is bucketed by row fingerprint, so each
    batch reads only that column of the existing data and shuffles only its own rows. Writes are
    idempotent: replaying a batch that was already written appends nothing.
    """
    table = BucketedTable(output, name, "fingerprint")
    # Match the nullable stored fields. Any other join key type would need a cast and an extra shuffle.
    fingerprint = row_fingerprint(stream_df.columns).cast(
        "struct<high: long, low: long>"
    )

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        incoming_df = batch_df.withColumn("fingerprint", fingerprint)
        new_df = table.align(incoming_df.dropDuplicates(["fingerprint"]))
        if output.has(name):
            existing_df = table.matching(incoming_df).selectExpr(
                "fingerprint", "true AS _seen"
            )
            # Use a left join and filter, because Spark would push an anti join below the deduplication.
            new_df = (
                new_df.join(existing_df.hint("merge"), "fingerprint", "left")
                .filter("_seen IS NULL")
                .drop("_seen")
            )
        table.append(new_df)

    _run_to_completion(stream_df.writeStream.foreachBatch(append_batch), output, name)
    return (
        table.read().drop("fingerprint")
        if output.has(name)
        else small_table(output.spark, [], stream_df.schema.toDDL())
    )


def _run_to_completion(
    writer: DataStreamWriter, output: OutputFolder, name: str
) -> None:
    writer = writer.option("checkpointLocation", output.location(f"progress/{name}"))
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
