"""Cheaper, approximate versions of the exact profiling jobs, each with a stated error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from spark_valuation import schema
from spark_valuation.functions.columns import all_positive, coalesce_unknown
from spark_valuation.operators import sketches
from spark_valuation.operators.bounded import cap_partitions
from spark_valuation.operators.encoding import MAX_CATEGORIES
from spark_valuation.operators.imputation import fill_unknown
from spark_valuation.operators.metrics import percentage_error
from spark_valuation.operators.outliers import UpperOutlierFilter
from spark_valuation.plans.exploration import QUANTILE_COLUMNS, QUANTILE_LEVELS
from spark_valuation.sources.tables import read_listings
from spark_valuation.storage import OutputFolder

RANK_ERROR = 0.001
MEDIAN_RANK_ERROR = 0.005
COUNT_ERROR = 0.0002
WIDE_CATEGORIES = ("city", "postal_code", "mls_area_major", "subdivision_name")


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the main numeric columns in one pass, with a rank error of at most 0.1%."""
    return sketches.approx_quantile_table(
        read_listings(spark, data_dir), QUANTILE_COLUMNS, QUANTILE_LEVELS, RANK_ERROR
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of identifiers and categories, per export month and overall, to within 5%."""
    columns = (schema.KEY, "unparsed_address", *WIDE_CATEGORIES)
    return sketches.approx_distinct_counts(
        read_listings(spark, data_dir), columns, schema.EXPORT_MONTH
    )


def approx_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 200 values of each high-cardinality column, with a count error within 0.02% of all rows."""
    categories_df = fill_unknown(
        read_listings(spark, data_dir).select(*WIDE_CATEGORIES)
    )
    return sketches.approx_top_values(
        categories_df, WIDE_CATEGORIES, MAX_CATEGORIES, COUNT_ERROR
    )


def approx_outlier_trim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the eight sequential outlier filters with approximate bounds and exact row counts. Writes `survivors`."""
    listings_df = read_listings(spark, data_dir)
    outlier_filter = UpperOutlierFilter.learn(
        listings_df, schema.TRIM_ORDER, rank_error=RANK_ERROR
    )
    OutputFolder(spark, output_dir).write(
        "survivors", outlier_filter.apply(listings_df)
    )
    return outlier_filter.report(listings_df).drop("rows_null", "rows_above")


def approx_median_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list price's exact MAPE and approximate MdAPE per city, with a rank error of at most 0.5%."""
    pct_error = percentage_error(prediction="list_price")
    priced_df = read_listings(spark, data_dir).filter(
        all_positive([schema.LABEL, "list_price"])
    )
    return (
        cap_partitions(priced_df)
        .groupBy(coalesce_unknown("city").alias("city"))
        .agg(
            count("*").alias("n_rows"),
            avg(pct_error).alias("mape"),
            sketches.approx_quantile(pct_error, 0.5, MEDIAN_RANK_ERROR).alias(
                "mdape_estimate"
            ),
        )
    )
