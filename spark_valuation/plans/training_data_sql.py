"""DuckDB reference queries for the model table and the training sets."""

from spark_valuation import schema
from spark_valuation.plans.common_sql import (
    DERIVED_FEATURES,
    HISTORY_CTES,
    NOT_SPARSE,
    point_in_polygon_cte,
    format_each,
    first_district_sql,
    concat_indicator_names,
)
from spark_valuation.plans.features_sql import preprocessing_ctes

_NULLIFY_SPARSE_COLUMNS = format_each(
    f"if({NOT_SPARSE}, {{0}}, NULL) AS {{0}}", schema.SPARSE_COLUMNS
)
_MODEL_TABLE_CTES = f"""
{HISTORY_CTES}, {point_in_polygon_cte("contained")},
model_table AS MATERIALIZED (
    SELECT *, {DERIVED_FEATURES} FROM (SELECT DISTINCT * REPLACE ({_NULLIFY_SPARSE_COLUMNS}) FROM history)
    LEFT JOIN {first_district_sql("contained", "Unified", "unified_district")} USING (longitude, latitude)
    WHERE state_or_province = 'CA')"""

BUILD_MODEL_TABLE = f"""
WITH {_MODEL_TABLE_CTES}
SELECT listing_key, close_date, close_price, longitude, latitude, unified_district, {", ".join(schema.DERIVED_COLUMNS)}
FROM model_table"""

_NUMERIC_COLUMNS = (*schema.MEASURES, *schema.DERIVED_COLUMNS)
BUILD_TRAINING_SETS = f"""
WITH {_MODEL_TABLE_CTES},
in_window AS (
    SELECT *, if(close_date >= test_start, 'test', 'train') AS split
    FROM (SELECT *, max(close_date) OVER () - INTERVAL 1 MONTH AS test_start FROM model_table)
    WHERE close_date >= test_start - INTERVAL 13 MONTH),
{preprocessing_ctes("in_window", _NUMERIC_COLUMNS, ("county_or_parish", "city", "unified_district"))}
SELECT split, min(listing_key) AS listing_key, close_price, living_area_z, lot_size_square_feet_z,
       lot_living_ratio, bathroom_bedroom_ratio, flooring_count, coalesce(names, '') AS indicators,
       ({len(schema.REQUIRED_COLUMNS) + len(_NUMERIC_COLUMNS) - 1 + len(schema.HOME_FLAGS)} + (SELECT count(*) FROM flagged)
        + (SELECT count(*) FROM tokens) + (SELECT count(*) FROM category_columns))::INT AS n_features
FROM scaled LEFT JOIN {concat_indicator_names("ones")} USING (row_id)
GROUP BY split, close_price, living_area_z, lot_size_square_feet_z, names, {", ".join(schema.REQUIRED_COLUMNS + _NUMERIC_COLUMNS)}"""
