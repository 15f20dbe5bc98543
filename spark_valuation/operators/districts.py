"""Spatial joins between sales and school districts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, get, inline_outer

from spark_valuation.operators.spatial import PolygonIndex
from spark_valuation.schema import COORDINATES, DISTRICT_COLUMNS


def index_districts(districts: DataFrame) -> PolygonIndex:
    """Build a spatial index. `district_id` may be any orderable type; the lowest takes precedence on overlap."""
    return PolygonIndex.build(
        districts.select("district_id", "district_name", "district_type", "polygons")
    )


def index_unified_districts(districts: DataFrame) -> PolygonIndex:
    """Build a smaller index of unified districts, for when only `unified_district` is needed."""
    return index_districts(districts.filter(col("district_type") == "Unified"))


def with_containing_districts(sales: DataFrame, index: PolygonIndex) -> DataFrame:
    """Add `districts`, an array of all districts that contain the sale, sorted by ascending id."""
    return index.locate(sales, *COORDINATES, "districts")


def district_names(
    district_types: Iterable[str] = DISTRICT_COLUMNS,
) -> dict[str, Column]:
    """Return one column per district type, holding the first non-null name of that exact type in `districts`."""

    def first_district_name(district_type: str) -> Column:
        matches = F.filter(
            "districts",
            lambda d: (d["district_type"] == district_type)
            & d["district_name"].isNotNull(),
        )
        return get(matches, 0)["district_name"]

    return {
        DISTRICT_COLUMNS[district_type]: first_district_name(district_type)
        for district_type in district_types
    }


def with_unified_district(sales: DataFrame, index: PolygonIndex) -> DataFrame:
    """Add `unified_district`, which is null for sales outside every unified district."""
    return (
        with_containing_districts(sales, index)
        .withColumns(district_names(["Unified"]))
        .drop("districts")
    )


def join_districts(sales: DataFrame, index: PolygonIndex) -> DataFrame:
    """Left join sales to their containing districts: one row per match, with nulls for unmatched sales."""
    return (
        with_containing_districts(sales, index)
        .select("*", inline_outer("districts"))
        .drop("districts")
    )


def summarize_unmatched(sales: DataFrame) -> DataFrame:
    """Return the count and rate of sales with no unified district."""
    is_unmatched = col("unified_district").isNull()
    return sales.agg(
        count("*").alias("n_rows"),
        count_if(is_unmatched).alias("n_unmatched"),
        avg(is_unmatched.cast("int")).alias("unmatched_rate"),
    )
