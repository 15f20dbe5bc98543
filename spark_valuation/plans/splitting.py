"""Jobs that sort sales by date and split them into training, validation and test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, when

from spark_valuation.operators import splits
from spark_valuation.operators.audits import audit_alignment
from spark_valuation.operators.ordering import add_row_index
from spark_valuation.schema import CLOSE_DATE, EXPORT_MONTH, KEY, LABEL
from spark_valuation.sources.csv_files import write_report
from spark_valuation.sources.tables import read_listings, read_train_and_test
from spark_valuation.storage import OutputFolder

SUMMARY_WINDOWS = (3, 6, 12)


def sort_by_close_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a global row index to the sales history, ordered by close date with nulls last."""
    sales = read_listings(spark, data_dir).select(CLOSE_DATE, KEY, LABEL)
    return add_row_index(sales, [asc_nulls_last(CLOSE_DATE)], "row_position")


def time_split(
    spark: SparkSession, data_dir: str, *, training_months: int = splits.TRAINING_MONTHS
) -> DataFrame:
    """Split sales by close date: the latest month is the test set and the preceding months are the training set."""
    sales = read_listings(spark, data_dir)
    window = splits.TimeWindow.ending(splits.get_latest_date(sales), training_months)
    bound_columns = [
        lit(start_date).cast("date").alias(name)
        for name, start_date in window._asdict().items()
    ]
    return window.apply(sales).select("split", KEY, CLOSE_DATE, LABEL, *bound_columns)


def split_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and row count of the training and test sets for windows of 3, 6 and 12 months."""
    return splits.summarize_split_windows(
        read_listings(spark, data_dir), SUMMARY_WINDOWS
    )


def random_validation_split(
    spark: SparkSession, data_dir: str, *, seed: int = splits.SEED
) -> DataFrame:
    """Hold out exactly 20% of the sales for validation, using a reproducible random split stratified by city."""
    sales = read_listings(spark, data_dir).select(KEY, EXPORT_MONTH, "city", LABEL)
    return splits.stratified_random_split(sales, seed=seed, strata=["city"])


def split_alignment_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which one-hot columns would differ between splits if each were encoded separately. Writes `set_shapes`.

    Uses the latest export for validation, earlier exports for training and the holdout month for testing.
    """
    (latest_export_month,) = (
        read_listings(spark, data_dir).agg(F.max(EXPORT_MONTH)).first()
    )
    is_validation = splits.in_split(splits.TRAIN) & (
        col(EXPORT_MONTH) == latest_export_month
    )
    split = when(is_validation, splits.VALIDATION).otherwise(col("split"))
    sales = read_train_and_test(spark, data_dir).withColumn("split", split)
    alignment = audit_alignment(
        sales, ["city", "county_or_parish", "property_sub_type"]
    )
    write_report(
        OutputFolder(spark, output_dir), "set_shapes", alignment.shapes, ["split"]
    )
    return alignment.features
