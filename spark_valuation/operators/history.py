"""Build the cleaned sales history from the combined exports, and the model table from that history."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from spark_valuation import schema
from spark_valuation.functions.features import derived_features
from spark_valuation.functions.rules import is_in_market, is_single_family
from spark_valuation.operators.bounded import small_table
from spark_valuation.operators.districts import with_unified_district
from spark_valuation.operators.outliers import UpperOutlierFilter
from spark_valuation.operators.profiling import SPARSE_THRESHOLD, null_counts
from spark_valuation.operators.shaping import require_columns, select_existing_columns
from spark_valuation.operators.spatial import PolygonIndex
from spark_valuation.session import run_concurrently
from spark_valuation.storage import scratch_table

_PROTECTED_COLUMNS = {
    schema.KEY,
    schema.CLOSE_DATE,
    "city",
    "state_or_province",
    *schema.SEGMENT_COLUMNS,
    *schema.TRIM_ORDER,
}


class CleanHistory(NamedTuple):
    """The cleaned rows, with details of the dropped columns and removed outliers."""

    rows: DataFrame
    null_shares: DataFrame
    untrimmed: DataFrame
    trim: UpperOutlierFilter


def drop_leakage_columns(listings: DataFrame) -> DataFrame:
    """Drop the export month and leakage columns, leaving only those that describe the sale itself."""
    return listings.drop(schema.EXPORT_MONTH, *schema.LEAKAGE_COLUMNS)


def clean_history(listings: DataFrame) -> CleanHistory:
    """Filter to single-family sales and remove leakage columns, duplicates, mostly null columns and upper outliers.

    Deduplication is the only full-row shuffle, so its output is materialized. Null profiling and the
    sequential outlier passes read that table, and the result is a filter over it.
    """
    require_columns(listings, [*schema.SEGMENT_COLUMNS, *schema.TRIM_ORDER])
    sales = scratch_table(
        drop_leakage_columns(listings.filter(is_single_family())).distinct()
    )

    spark = listings.sparkSession
    outlier_filter, null_shares = run_concurrently(
        spark,
        [
            lambda: UpperOutlierFilter.learn(sales, schema.TRIM_ORDER),
            lambda: null_counts(sales).select("column_name", "prop_null").collect(),
        ],
    )
    sparse_columns = {
        name for name, share in null_shares if (share or 0) >= SPARSE_THRESHOLD
    } - _PROTECTED_COLUMNS
    records = [(name, share, name in sparse_columns) for name, share in null_shares]
    report = small_table(
        spark, records, "column_name string, prop_null double, dropped boolean"
    )
    return CleanHistory(
        outlier_filter.apply(sales).drop(*sparse_columns), report, sales, outlier_filter
    )


def get_template_columns(listings: DataFrame) -> list[str]:
    """Return the columns that later monthly exports are expected to share with the history."""
    return drop_leakage_columns(listings).drop(*schema.SPARSE_COLUMNS).columns


def conform_month(month_df: DataFrame, template_columns: Sequence[str]) -> DataFrame:
    """Filter a raw monthly export to the modelled market and the available template columns. Outliers are kept."""
    return select_existing_columns(month_df.filter(is_in_market()), template_columns)


def select_by_role(sales: DataFrame) -> DataFrame:
    """Select the modelling columns, ordered by role: label, categorical, boolean, required, numeric."""
    require_columns(sales, [schema.LABEL, *schema.REQUIRED_COLUMNS])
    return select_existing_columns(
        sales,
        [
            schema.LABEL,
            *schema.CATEGORICAL_COLUMNS,
            *schema.HOME_FLAGS,
            *schema.REQUIRED_COLUMNS,
            *schema.MEASURES,
            *schema.DERIVED_COLUMNS,
        ],
    )


def enrich_sales(sales: DataFrame, district_index: PolygonIndex) -> DataFrame:
    """Add the unified district and the derived features."""
    require_columns(sales, schema.REQUIRED_COLUMNS)
    return with_unified_district(sales, district_index).withColumns(
        derived_features(sales.columns)
    )


def model_table(sales: DataFrame, district_index: PolygonIndex) -> DataFrame:
    """Filter sales to the modelled market, enrich them and select the modelling columns."""
    return select_by_role(enrich_sales(sales.filter(is_in_market()), district_index))
