"""Cleaning jobs: deduplicate, validate and remove outliers to build the history used for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit, when

from spark_valuation import schema
from spark_valuation.functions.rules import ACCEPTED, is_in_market, validation_status
from spark_valuation.operators import duplicates, history, outliers
from spark_valuation.operators.audits import price_floor_report
from spark_valuation.operators.splits import TEST, TRAIN
from spark_valuation.schema import CLOSE_DATE, EXPORT_MONTH, KEY, LABEL
from spark_valuation.session import run_concurrently
from spark_valuation.sources.csv_files import write_csv, write_report
from spark_valuation.sources.tables import (
    read_holdout,
    read_listings,
    read_raw,
    read_train_and_test,
)
from spark_valuation.storage import OutputFolder


def distinct_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop the leakage columns and deduplicate, counting the copies of each row. Writes `distinct_listings`."""
    deduplicated_df = duplicates.count_duplicates(
        history.drop_leakage_columns(read_listings(spark, data_dir))
    )
    written_df = OutputFolder(spark, output_dir).write(
        "distinct_listings", deduplicated_df
    )
    return written_df.select(KEY, CLOSE_DATE, LABEL, "living_area", "city", "n_copies")


def find_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales recorded under multiple listing keys, which are duplicates once identifiers are dropped."""
    sales_df = history.drop_leakage_columns(read_listings(spark, data_dir)).drop(
        "listing_key_numeric", "listing_id"
    )
    return duplicates.find_cross_key_duplicates(
        sales_df, KEY, [CLOSE_DATE, LABEL, "city"]
    )


def screen_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each sale against the modelling rules and record the first rule it fails.

    Writes `screened` in a single pass, partitioned into `status=accepted` and `status=quarantined`.
    The `verdict_counts` report contains the row count per verdict.
    """
    output = OutputFolder(spark, output_dir)
    validated_df = read_listings(spark, data_dir).withColumn(
        "verdict", validation_status()
    )
    status = when(col("verdict") == ACCEPTED, ACCEPTED).otherwise("quarantined")
    written_df = output.write(
        "screened", validated_df.withColumn("status", status), partition_by=["status"]
    )
    write_report(
        output,
        "verdict_counts",
        written_df.groupBy("verdict").agg(count("*").alias("n_rows")),
        ["verdict"],
    )
    return written_df.select(KEY, EXPORT_MONTH, LABEL, "verdict")


def mask_quantile_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set prices, sizes and room counts outside their 1st to 99th percentile to null, without dropping rows."""
    numeric_df = read_listings(spark, data_dir).select(KEY, *schema.HISTOGRAM_COLUMNS)
    return outliers.mask_outliers(numeric_df, schema.HISTOGRAM_COLUMNS)


def sequential_trim_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the eight upper outlier bounds and the rows each removes, fitting each after the previous filter."""
    measures_df = read_raw(spark, data_dir, "listings").select(*schema.TRIM_ORDER)
    return outliers.UpperOutlierFilter.learn(measures_df, schema.TRIM_ORDER).report(
        measures_df
    )


def price_floor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count implausibly cheap sales in each split and report the minimum price after applying the price floor."""
    return price_floor_report(
        read_train_and_test(spark, data_dir).filter(is_in_market()), [TRAIN, TEST]
    )


def build_clean_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return single-family sales with leakage columns, duplicates, sparse columns and upper outliers removed.

    Writes all remaining columns to the CSV folder `clean_history`, along with the `null_shares`
    and `trim` reports.
    """
    output = OutputFolder(spark, output_dir)
    cleaned = history.clean_history(read_listings(spark, data_dir))
    run_concurrently(
        spark,
        [
            lambda: write_csv(output, "clean_history", cleaned.rows),
            lambda: write_report(
                output,
                "null_shares",
                cleaned.null_shares,
                [desc("prop_null"), "column_name"],
            ),
            lambda: write_report(
                output, "trim", cleaned.trim.report(cleaned.untrimmed), ["round_no"]
            ),
        ],
    )
    n_columns = lit(len(cleaned.rows.columns)).alias("n_columns")
    return cleaned.rows.select(
        KEY, CLOSE_DATE, LABEL, *schema.MEASURES, "city", "state_or_province", n_columns
    )


def conform_holdout_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform the raw holdout month to the history's schema and market, as an untrimmed test set. Writes `holdout`."""
    template_columns = history.get_template_columns(read_listings(spark, data_dir))
    conformed_df = history.conform_month(
        read_holdout(spark, data_dir), template_columns
    )
    written_df = OutputFolder(spark, output_dir).write("holdout", conformed_df)
    return written_df.select(
        *(KEY, CLOSE_DATE, LABEL, "living_area", "lot_size_square_feet", "city"),
        lit(len(written_df.columns)).alias("n_columns"),
        lit("|".join(sorted(set(template_columns) - set(written_df.columns)))).alias(
            "absent_columns"
        ),
    )
