"""DuckDB reference query for the wide table encoding job."""

from spark_valuation import schema
from spark_valuation.plans.common_sql import (
    HAS_REQUIRED,
    HISTORY_CTES,
    IS_POSITIVE,
    NOT_SPARSE,
    format_each,
    concat_indicator_names,
    multi_hot_ctes,
    one_hot_ctes,
    union_all,
)
from spark_valuation.plans.features_sql import STANDARD_SCORE

_BOOLEAN_COLUMNS = [
    name for name, data_type in schema.HISTORY_TYPES.items() if data_type == "boolean"
]
_DOUBLE_COLUMNS = [
    name
    for name, data_type in schema.HISTORY_TYPES.items()
    if data_type == "double" and name not in schema.LEAKAGE_COLUMNS
]
_TRUE_INDICATOR_SQL = f"SELECT row_id, '{{0}}' FROM kept WHERE {{0}} AND {NOT_SPARSE}"
_MISSING_INDICATOR_SQL = (
    f"SELECT row_id, '{{0}}_was_missing' FROM kept WHERE {{0}} IS NULL AND {NOT_SPARSE}"
)

ENCODE_WHOLE_TABLE = f"""
WITH {HISTORY_CTES},
located AS MATERIALIZED (FROM history WHERE postal_code IS NOT NULL AND {HAS_REQUIRED}),
kept AS MATERIALIZED (SELECT row_number() OVER () AS row_id, 'train' AS split, * FROM located WHERE {IS_POSITIVE}),
{one_hot_ctes("kept", schema.ONE_HOT_COLUMNS)}, {multi_hot_ctes("kept")},
ones AS (
    FROM category_ones UNION ALL FROM token_ones
    UNION ALL {union_all(_TRUE_INDICATOR_SQL, _BOOLEAN_COLUMNS)} UNION ALL {union_all(_MISSING_INDICATOR_SQL, _DOUBLE_COLUMNS + _BOOLEAN_COLUMNS)})
SELECT listing_key, close_date, close_price,
       coalesce(year_built, (SELECT median(year_built) FROM located)) AS year_built,
       coalesce(street_number_numeric, -1) AS street_number_numeric, coalesce(garage_spaces, 0) AS garage_spaces,
       list_position(['Unknown', 'Monthly', 'Quarterly', 'SemiAnnually', 'Annually'],
                     coalesce(association_fee_frequency, 'Unknown')) - 1 AS fee_frequency_code,
       {format_each(STANDARD_SCORE, schema.SCALED_COLUMNS)}, coalesce(names, '') AS indicators
FROM (SELECT * REPLACE (coalesce(association_fee, 0) AS association_fee) FROM kept)
LEFT JOIN {concat_indicator_names("ones")} USING (row_id)"""
