"""Exploratory profiling of the listings: completeness, data types, distributions and categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count_if, lit, stddev_samp

from spark_valuation import schema
from spark_valuation.functions.rules import is_single_family
from spark_valuation.operators import frequencies, profiling
from spark_valuation.operators.encoding import MAX_CATEGORIES
from spark_valuation.operators.imputation import fill_unknown
from spark_valuation.operators.outliers import UPPER_QUANTILE, mask_outliers
from spark_valuation.operators.quantiles import Quantile
from spark_valuation.operators.shaping import union_by_name
from spark_valuation.sources.csv_files import write_report
from spark_valuation.sources.tables import read_holdout, read_listings
from spark_valuation.storage import OutputFolder, materialize

QUANTILE_COLUMNS = (*schema.TRIM_ORDER, *schema.COORDINATES)
QUANTILE_LEVELS = (0.01, 0.25, 0.5, 0.75, 0.99)
COUNTED_COLUMNS = (
    *schema.ONE_HOT_COLUMNS,
    "association_fee_frequency",
    "postal_code",
    "mls_area_major",
    "subdivision_name",
    "high_school_district",
)


def explore_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile single-family sales: data type, non-null count and statistics per column. Writes `histograms`."""
    histograms_df = trimmed_histograms(spark, data_dir)
    write_report(
        OutputFolder(spark, output_dir),
        "histograms",
        histograms_df,
        ["column_name", "bin_no"],
    )
    return profiling.describe(read_listings(spark, data_dir).filter(is_single_family()))


def trimmed_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 20-bin histograms of single-family price, size and room counts, excluding the top and bottom 1%."""
    single_family_df = read_listings(spark, data_dir).filter(is_single_family())
    return profiling.histograms(
        mask_outliers(single_family_df, schema.HISTOGRAM_COLUMNS),
        schema.HISTOGRAM_COLUMNS,
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns by null rate, highest first, and flag those too sparse to keep."""
    return profiling.ranked_null_counts(read_listings(spark, data_dir))


def null_profile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's null rate per export month, to detect fields that start or stop being populated."""
    combined_df = union_by_name(
        [read_listings(spark, data_dir), read_holdout(spark, data_dir)]
    )
    column_window = Window.partitionBy("column_name")
    overall_null_rate = F.sum("num_null").over(column_window) / F.sum("n_rows").over(
        column_window
    )
    return profiling.null_counts(combined_df, [schema.EXPORT_MONTH]).select(
        schema.EXPORT_MONTH,
        "column_name",
        "n_rows",
        "num_null",
        "prop_null",
        overall_null_rate.alias("overall_prop_null"),
    )


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of every column, to decide which can be one-hot encoded."""
    return profiling.cardinality(read_listings(spark, data_dir))


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact interpolated quantiles of the measures, the price and the coordinates."""
    return profiling.quantile_table(
        read_listings(spark, data_dir), QUANTILE_COLUMNS, QUANTILE_LEVELS
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each categorical value, to expose skew and spelling variants."""
    return frequencies.value_shares(read_listings(spark, data_dir), COUNTED_COLUMNS)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most frequent values of each one-hot encoded column, with their cumulative coverage."""
    categories_df = fill_unknown(
        read_listings(spark, data_dir).select(*schema.ONE_HOT_COLUMNS)
    )
    return frequencies.top_values(categories_df, schema.ONE_HOT_COLUMNS, MAX_CATEGORIES)


def compare_holdout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare single-family numeric statistics of the untrimmed holdout month and the history, to measure drift."""

    def compute_profile(
        dataset: str, df: DataFrame, **extra_statistics: Column | Quantile
    ) -> DataFrame:
        statistics = {
            f"{dataset}_null_share": avg(col("is_null").cast("int")),
            f"{dataset}_mean": avg("value"),
            f"{dataset}_std": stddev_samp("value"),
        }
        return profiling.aggregate_per_column(
            df.filter(is_single_family()),
            schema.TRIM_ORDER,
            {**statistics, **extra_statistics},
        )

    p99 = Quantile("value", UPPER_QUANTILE)
    history_df = materialize(
        compute_profile("history", read_listings(spark, data_dir), history_p99=p99)
    )
    p99_by_column = dict(history_df.select("column_name", "history_p99").collect())
    upper_bound = lit([p99_by_column[name] for name in schema.TRIM_ORDER])[
        col("position")
    ]
    holdout_df = compute_profile(
        "holdout",
        read_holdout(spark, data_dir),
        holdout_above_p99=count_if(col("value") > upper_bound),
    )
    statistic_columns = [
        f"{dataset}_{statistic}"
        for statistic in ("null_share", "mean", "std")
        for dataset in ("history", "holdout")
    ]
    joined_df = holdout_df.join(broadcast(history_df), "column_name")
    return joined_df.select(
        "column_name", *statistic_columns, "history_p99", "holdout_above_p99"
    )
