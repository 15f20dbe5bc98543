"""Single-family price aggregates by location and month. Sales are deduplicated across exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, isnotnull, stddev_samp

from spark_valuation.functions.columns import all_positive, coalesce_unknown
from spark_valuation.functions.features import close_month
from spark_valuation.functions.rules import is_in_state, is_single_family
from spark_valuation.operators.districts import (
    index_districts,
    with_containing_districts,
)
from spark_valuation.operators.duplicates import project_distinct
from spark_valuation.operators.quantiles import (
    Quantile,
    median,
    aggregate_with_quantiles,
)
from spark_valuation.schema import CLOSE_DATE, COORDINATES, EXPORT_MONTH, LABEL
from spark_valuation.sources.tables import read_districts, read_listings
from spark_valuation.storage import materialize


def _read_priced_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_listings(spark, data_dir)
        .filter(is_single_family() & all_positive([LABEL]))
        .drop(EXPORT_MONTH)
    )


def _price_per_sqft() -> Column:
    return (col(LABEL) / col("living_area")).alias("price_per_sqft")


def city_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the price distribution of each city. Quantiles are exact regardless of group size."""
    sales = materialize(
        project_distinct(
            _read_priced_homes(spark, data_dir),
            coalesce_unknown("city").alias("city"),
            LABEL,
        )
    )
    aggregations = {
        "n_sales": count("*"),
        "mean_price": avg(LABEL),
        "std_price": stddev_samp(LABEL),
        "min_price": F.min(LABEL),
        **{
            f"q{percentile}": Quantile(LABEL, percentile / 100)
            for percentile in (25, 50, 75, 99)
        },
        "max_price": F.max(LABEL),
    }
    return aggregate_with_quantiles(sales, ["city"], aggregations)


def monthly_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in-state sale counts and medians by county and close month, including late-arriving records."""
    homes = _read_priced_homes(spark, data_dir).filter(
        is_in_state() & isnotnull(CLOSE_DATE) & (col("living_area") > 0)
    )
    sales = project_distinct(
        homes,
        coalesce_unknown("county_or_parish").alias("county_or_parish"),
        close_month().alias("close_month"),
        LABEL,
        _price_per_sqft(),
        "days_on_market",
    )
    aggregations = {
        "n_sales": count("*"),
        "median_price": median(LABEL),
        "median_price_per_sqft": median("price_per_sqft"),
        "median_days": median("days_on_market"),
    }
    return aggregate_with_quantiles(
        materialize(sales), ["county_or_parish", "close_month"], aggregations
    )


def district_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prices by school district to assess it as a model feature. A sale may match several districts."""
    districts = read_districts(spark, data_dir)
    homes = _read_priced_homes(spark, data_dir).filter(col("living_area") > 0)
    sales = project_distinct(homes, *COORDINATES, LABEL, _price_per_sqft())
    district_sales = with_containing_districts(
        sales, index_districts(districts)
    ).select(
        explode("districts.district_id").alias("district_id"), LABEL, "price_per_sqft"
    )
    aggregations = {
        "n_sales": count("*"),
        "mean_price": avg(LABEL),
        "median_price": median(LABEL),
        "median_price_per_sqft": median("price_per_sqft"),
    }
    price_stats = aggregate_with_quantiles(
        materialize(district_sales), ["district_id"], aggregations
    )
    district_lookup = districts.select("district_id", "district_name", "district_type")
    return district_lookup.join(price_stats, "district_id", "left").fillna(
        {"n_sales": 0}
    )
