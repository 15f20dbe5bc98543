"""Stateless row-level features and encodings that require no fitting."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array_size, coalesce, col, lit, split, trunc, when

from spark_valuation import schema
from spark_valuation.functions.columns import count_true, coalesce_unknown


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return when(col(denominator) > 0, col(numerator) / col(denominator))


def split_list(column: Column | str) -> Column:
    """Split a comma-separated string, preserving whitespace, empty items and duplicates."""
    return split(column, ",", -1)


def list_length(column: Column | str) -> Column:
    return array_size(split_list(column))


def bool_to_int(name: str) -> Column:
    """Return 1 for true and 0 for false or null."""
    return coalesce(col(name).cast("int"), lit(0))


def amenity_count(
    names: Iterable[str] = schema.AMENITIES, *, propagate_nulls: bool = False
) -> Column:
    """Count a home's amenities. Null counts as absent unless `propagate_nulls` is set."""
    if propagate_nulls:
        return sum((col(name).cast("int") for name in names), lit(0))
    return count_true(col(name) for name in names)


def ordinal_code(column: Column, codes: Mapping[str, int]) -> Column:
    """Map each category to its ordinal code, or to null if there is no exact match."""
    return coalesce(
        *[when(column == category, code) for category, code in codes.items()]
    )


def fee_frequency_code() -> Column:
    return ordinal_code(
        coalesce_unknown("association_fee_frequency"), schema.FEE_FREQUENCY_CODES
    )


def close_month() -> Column:
    """Truncate the close date to the first day of its month."""
    return trunc(schema.CLOSE_DATE, "month")


def derived_features(available_columns: Collection[str]) -> dict[str, Column]:
    """Build the four engineered features, skipping any whose input columns are unavailable.

    `lot_living_ratio` keeps its established name, but is living area divided by lot size.
    """
    ratios = {
        "lot_living_ratio": ("living_area", "lot_size_square_feet"),
        "bathroom_bedroom_ratio": ("bathrooms_total_integer", "bedrooms_total"),
    }
    features = {
        name: safe_divide(*inputs)
        for name, inputs in ratios.items()
        if set(inputs) <= set(available_columns)
    }
    features["total_amenity_count"] = amenity_count(
        name for name in schema.AMENITIES if name in available_columns
    )
    if "flooring" in available_columns:
        features["flooring_count"] = list_length("flooring")
    return features
