"""CSV writers and a matching reader for lossless round trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from spark_valuation.storage import OutputFolder

# Embedded quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "lineSep": "\n"}


def write_csv(output: OutputFolder, name: str, df: DataFrame) -> str:
    """Write CSV part files in parallel, each with a header, and return the output directory."""
    path = output.next_path(name)
    df.write.options(**_WRITE_OPTIONS).csv(path)
    return path


def write_report(
    output: OutputFolder,
    name: str,
    df: DataFrame,
    order_by: Sequence[Column | str] = (),
) -> str:
    """Write a small table as a single human-readable CSV file, and return the output directory."""
    single_partition_df = df.repartition(1)
    return write_csv(
        output,
        name,
        (
            single_partition_df.sortWithinPartitions(*order_by)
            if order_by
            else single_partition_df
        ),
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv`. Empty strings are read as null, and a type mismatch raises an error."""
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, lineSep="\n", mode="FAILFAST"
    )
    return reader.csv(path)
