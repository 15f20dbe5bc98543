"""Row-level validation rules that select sales for modelling. Null fails every rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from spark_valuation import schema
from spark_valuation.functions.columns import all_positive, all_not_null

ACCEPTED = "accepted"
KEPT = "kept"
REJECTED = "rejected"
OTHER_SEGMENT = "other_segment"


def is_single_family() -> Column:
    return (col("property_type") == schema.PROPERTY_TYPE) & (
        col("property_sub_type") == schema.PROPERTY_SUB_TYPE
    )


def is_in_state() -> Column:
    return col("state_or_province") == schema.STATE


def is_in_market() -> Column:
    return is_single_family() & is_in_state()


def is_plausible() -> Column:
    """Check that required columns are non-null and that price, area, bathrooms and days on market are positive."""
    return all_not_null(schema.REQUIRED_COLUMNS) & all_positive(schema.POSITIVE_COLUMNS)


def meets_price_floor() -> Column:
    return col(schema.LABEL) >= schema.PRICE_FLOOR


def validation_status() -> Column:
    """Return the name of the first rule that a sale fails, or 'accepted'."""
    rules = {
        OTHER_SEGMENT: is_single_family(),
        "other_state": is_in_state(),
        "missing_required": all_not_null(schema.REQUIRED_COLUMNS),
        "not_positive": all_positive(schema.POSITIVE_COLUMNS),
        "below_floor": meets_price_floor(),
    }
    return coalesce(
        *[when(~rule.eqNullSafe(True), name) for name, rule in rules.items()],
        lit(ACCEPTED),
    )


def ingestion_outcome() -> Column:
    """Return the ingestion outcome of a parsed export record. Malformed records have a non-null `reason`."""
    return (
        when(isnotnull("reason"), REJECTED)
        .when(is_single_family(), KEPT)
        .otherwise(OTHER_SEGMENT)
    )
