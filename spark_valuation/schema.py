"""Listing export schema: column names, data types and the column groups used in modelling."""

from __future__ import annotations

KEY = "listing_key"
EXPORT_MONTH = "export_month"
CLOSE_DATE = "close_date"
LABEL = "close_price"

UNKNOWN = "Unknown"
OTHER = "Other"

# The modelled market segment, and the minimum price for a sale to count as arm's-length.
PROPERTY_TYPE = "Residential"
PROPERTY_SUB_TYPE = "SingleFamilyResidence"
STATE = "CA"
PRICE_FLOOR = 100_000

MEASURES = (
    "living_area",
    "lot_size_square_feet",
    "bathrooms_total_integer",
    "stories",
    "main_level_bedrooms",
    "bedrooms_total",
    "days_on_market",
)
AMENITIES = ("view_yn", "pool_private_yn", "attached_garage_yn", "fireplace_yn")
HOME_FLAGS = (*AMENITIES, "new_construction_yn")
SEGMENT_COLUMNS = ("property_type", "property_sub_type")
COORDINATES = ("longitude", "latitude")
LIST_COLUMNS = ("flooring", "levels")
NOMINAL_COLUMNS = ("county_or_parish", "state_or_province", "city", *SEGMENT_COLUMNS)
ONE_HOT_COLUMNS = (*NOMINAL_COLUMNS, "mls_status")
DERIVED_COLUMNS = (
    "lot_living_ratio",
    "bathroom_bedroom_ratio",
    "total_amenity_count",
    "flooring_count",
)
DATE_COLUMNS = (
    CLOSE_DATE,
    "purchase_contract_date",
    "listing_contract_date",
    "contract_status_change_date",
)
IDENTIFIERS = (KEY, "listing_key_numeric", "listing_id")

# A sale is modelled only if REQUIRED_COLUMNS are non-null and POSITIVE_COLUMNS are greater than zero.
REQUIRED_COLUMNS = ("parking_total", *COORDINATES)
POSITIVE_COLUMNS = (LABEL, "living_area", "bathrooms_total_integer", "days_on_market")

# Upper outliers are trimmed from these columns sequentially; the order affects the bounds.
TRIM_ORDER = (*MEASURES, LABEL)
# Columns to compute histograms for.
HISTOGRAM_COLUMNS = (
    LABEL,
    "living_area",
    "bedrooms_total",
    "bathrooms_total_integer",
    "lot_size_square_feet",
)
# Continuous columns that feature scaling applies to.
SCALED_COLUMNS = (
    "living_area",
    "lot_size_square_feet",
    "association_fee",
    "days_on_market",
)

# Fill values for columns where null means "none": no street number, association fee or parking spaces.
FILL_DEFAULTS = {
    "street_number_numeric": -1.0,
    "association_fee": 0.0,
    "garage_spaces": 0.0,
    "parking_total": 0.0,
}
# Ordinal encoding of the association fee billing period, shortest first.
FEE_FREQUENCY_CODES = {
    "Unknown": 0,
    "Monthly": 1,
    "Quarterly": 2,
    "SemiAnnually": 3,
    "Annually": 4,
}
# Output column for each school district type.
DISTRICT_COLUMNS = {
    "Elementary": "elementary_district",
    "High": "high_district",
    "Unified": "unified_district",
}

# Identifier, date and text columns included in the model table.
CATEGORICAL_COLUMNS = (
    *IDENTIFIERS,
    *DATE_COLUMNS,
    *NOMINAL_COLUMNS,
    *LIST_COLUMNS,
    "association_fee_frequency",
    "mls_area_major",
    "subdivision_name",
    "elementary_school",
    "middle_or_junior_school",
    "high_school",
    "high_school_district",
    "unified_district",
)

# Excluded from modelling: asking prices leak the label, the sizes duplicate other columns,
# and agent and office fields do not describe the property.
ASKING_PRICES = ("list_price", "original_list_price")
REDUNDANT_SIZES = ("lot_size_acres", "lot_size_area", "building_area_total")
LEAKAGE_TEXT_COLUMNS = (
    "lot_size_dimensions",
    "list_agent_first_name",
    "list_agent_last_name",
    "list_agent_full_name",
    "list_agent_email",
    "list_agent_aor",
    "list_office_name",
    "co_list_agent_first_name",
    "co_list_agent_last_name",
    "co_list_office_name",
    "buyer_agent_mls_id",
    "buyer_agent_first_name",
    "buyer_agent_last_name",
    "buyer_agent_aor",
    "buyer_office_name",
    "buyer_office_aor",
    "co_buyer_agent_first_name",
)
LEAKAGE_COLUMNS = (*ASKING_PRICES, *REDUNDANT_SIZES, *LEAKAGE_TEXT_COLUMNS)

# Columns that the listing service almost never populates.
SPARSE_NUMERIC_COLUMNS = (
    "tax_annual_amount",
    "tax_year",
    "covered_spaces",
    "fireplaces_total",
    "above_grade_finished_area",
    "below_grade_finished_area",
)
SPARSE_FLAG_COLUMNS = ("waterfront_yn", "basement_yn")
SPARSE_TEXT_COLUMNS = (
    "middle_or_junior_school_district",
    "elementary_school_district",
    "business_type",
    "builder_name",
)
SPARSE_COLUMNS = (*SPARSE_NUMERIC_COLUMNS, *SPARSE_FLAG_COLUMNS, *SPARSE_TEXT_COLUMNS)

# Spark SQL type of each column in the sales history.
HISTORY_TYPES: dict[str, str] = {
    **dict.fromkeys((KEY, "listing_key_numeric"), "bigint"),
    **dict.fromkeys(DATE_COLUMNS, "date"),
    **dict.fromkeys(
        (LABEL, *MEASURES, *REQUIRED_COLUMNS, *FILL_DEFAULTS, "year_built"), "double"
    ),
    **dict.fromkeys(
        (*ASKING_PRICES, *REDUNDANT_SIZES, *SPARSE_NUMERIC_COLUMNS), "double"
    ),
    **dict.fromkeys((*HOME_FLAGS, *SPARSE_FLAG_COLUMNS), "boolean"),
    **dict.fromkeys(
        (EXPORT_MONTH, "listing_id", "mls_status", *NOMINAL_COLUMNS, *LIST_COLUMNS),
        "string",
    ),
    **dict.fromkeys(
        ("association_fee_frequency", "unparsed_address", "postal_code"), "string"
    ),
    **dict.fromkeys(
        ("mls_area_major", "subdivision_name", "high_school_district"), "string"
    ),
    **dict.fromkeys(
        ("elementary_school", "middle_or_junior_school", "high_school"), "string"
    ),
    **dict.fromkeys((*LEAKAGE_TEXT_COLUMNS, *SPARSE_TEXT_COLUMNS), "string"),
}
# Later exports add two typed columns. Undeclared columns are read as strings.
EXPORT_TYPES = {
    **HISTORY_TYPES,
    "concessions_amount": "double",
    "virtual_tour_yn": "boolean",
}


def build_schema_ddl(*columns: str) -> str:
    """Return a DDL schema string for the given columns, using their declared types."""
    return ", ".join(f"{name} {EXPORT_TYPES[name]}" for name in columns)
