"""DuckDB reference queries for the feature engineering jobs."""

from collections.abc import Sequence

from spark_valuation import schema
from spark_valuation.plans.common_sql import (
    TRAIN_AND_TEST,
    DERIVED_FEATURES,
    HAS_REQUIRED,
    IS_POSITIVE,
    SALES,
    format_each,
    concat_indicator_names,
    multi_hot_ctes,
    one_hot_ctes,
    union_all,
)

_NUMBERED_CTE = f"numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM {TRAIN_AND_TEST})"
_OVER_TRAIN_ROWS = "FILTER (split = 'train') OVER ()"
_IMPUTE_MEDIAN = f"coalesce({{0}}, median({{0}}) {_OVER_TRAIN_ROWS})::DOUBLE AS {{0}}"
_Z_SCORE_COLUMNS = ("living_area", "lot_size_square_feet", "days_on_market")
STANDARD_SCORE = f"({{0}} - avg({{0}}) {_OVER_TRAIN_ROWS}) / coalesce(nullif(stddev_pop({{0}}) {_OVER_TRAIN_ROWS}, 0), 1) AS {{0}}_z"


def preprocessing_ctes(
    source: str, numeric_columns: Sequence[str], categorical_columns: Sequence[str]
) -> str:
    """Build CTEs for the valid rows (`scaled`), active indicators (`ones`) and fitted state. Requires `split`."""
    null_cells_query = union_all(
        "SELECT row_id, split, '{0}' AS column_name FROM kept WHERE {0} IS NULL",
        (*numeric_columns, *schema.HOME_FLAGS),
    )
    return f"""
    kept AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM {source} WHERE {HAS_REQUIRED} AND {IS_POSITIVE}),
    filled AS MATERIALIZED (SELECT * REPLACE ({format_each(_IMPUTE_MEDIAN, numeric_columns)}) FROM kept),
    scaled AS MATERIALIZED (SELECT *, {format_each(STANDARD_SCORE, _Z_SCORE_COLUMNS)} FROM filled),
    gaps AS MATERIALIZED ({null_cells_query}),
    flagged AS (SELECT column_name, count(*) AS n FROM gaps WHERE split = 'train' GROUP BY ALL),
    {one_hot_ctes("kept", categorical_columns)}, {multi_hot_ctes("kept")},
    ones AS (
        FROM category_ones UNION ALL FROM token_ones
        UNION ALL SELECT row_id, column_name || '_was_missing' FROM gaps JOIN flagged USING (column_name)
        UNION ALL {union_all("SELECT row_id, '{0}' FROM kept WHERE {0}", schema.HOME_FLAGS)})"""


DERIVE_FEATURES = f"SELECT listing_key, {DERIVED_FEATURES} FROM {SALES}"

FILL_AND_CODE_DEFAULTS = f"""
SELECT listing_key, coalesce(city, 'Unknown') AS city, coalesce(subdivision_name, 'Unknown') AS subdivision_name,
       coalesce(street_number_numeric, -1) AS street_number_numeric,
       {format_each("coalesce({0}, 0) AS {0}", ("association_fee", "garage_spaces", "parking_total"))},
       {format_each("({0} IS TRUE)::INT AS {0}", schema.HOME_FLAGS)},
       list_position(['Unknown', 'Monthly', 'Quarterly', 'SemiAnnually', 'Annually'],
                     coalesce(association_fee_frequency, 'Unknown')) - 1 AS fee_frequency_code
FROM {SALES}"""

_MISSING_FLAG_CANDIDATES = (*schema.MEASURES, *schema.HOME_FLAGS)
FLAG_MISSING_VALUES = f"""
WITH {_NUMBERED_CTE},
gaps AS ({union_all("SELECT row_id, split, '{0}_was_missing' AS name FROM numbered WHERE {0} IS NULL", _MISSING_FLAG_CANDIDATES)}),
train_gaps AS (FROM gaps WHERE name IN (SELECT name FROM gaps WHERE split = 'train'))
SELECT split, listing_key, coalesce(by_train.names, '') AS train_flags, coalesce(by_any.names, '') AS any_split_flags,
       (SELECT count(DISTINCT name) FROM train_gaps)::INT AS n_train_flags,
       (SELECT count(DISTINCT name) FROM gaps)::INT AS n_any_split_flags
FROM numbered LEFT JOIN {concat_indicator_names("train_gaps")} AS by_train USING (row_id)
LEFT JOIN {concat_indicator_names("gaps")} AS by_any USING (row_id)"""

IMPUTE_TRAIN_MEDIANS = f"SELECT split, listing_key, {format_each(_IMPUTE_MEDIAN, (*schema.MEASURES, 'year_built'))} FROM {TRAIN_AND_TEST}"

STANDARDIZE_NUMERIC = f"SELECT split, listing_key, {format_each(STANDARD_SCORE, schema.SCALED_COLUMNS)} FROM {TRAIN_AND_TEST}"

_BUCKETED_COLUMNS = ("city", "county_or_parish", "subdivision_name")
BUCKET_RARE_CATEGORIES = f"""
WITH {_NUMBERED_CTE}, {one_hot_ctes("numbered", _BUCKETED_COLUMNS)}
SELECT split, listing_key, {format_each("max(item) FILTER (column_name = '{0}') AS {0}", _BUCKETED_COLUMNS)}
FROM numbered JOIN bucketed USING (row_id, split) GROUP BY row_id, split, listing_key"""

MULTI_HOT_LISTS = f"""
WITH {_NUMBERED_CTE}, {multi_hot_ctes("numbered")}
SELECT split, listing_key, coalesce(names, '') AS indicators, (SELECT count(*) FROM tokens)::INT AS n_columns
FROM numbered LEFT JOIN {concat_indicator_names("token_ones")} USING (row_id)"""

ONE_HOT_CATEGORIES = f"""
WITH {_NUMBERED_CTE}, {one_hot_ctes("numbered", schema.ONE_HOT_COLUMNS)}
SELECT split, listing_key, coalesce(names, '') AS indicators, (SELECT count(*) FROM category_columns)::INT AS n_columns
FROM numbered LEFT JOIN {concat_indicator_names("category_ones")} USING (row_id)"""

FIT_PREPROCESSING_STATE = f"""
WITH {preprocessing_ctes(f"(SELECT 'train' AS split, * FROM {SALES})", schema.MEASURES, schema.NOMINAL_COLUMNS)}
SELECT 'token' AS kind, column_name, item, n::DOUBLE AS amount FROM tokens
UNION ALL SELECT 'category', column_name, item, n FROM categories
UNION ALL SELECT 'flag', column_name, '', n FROM flagged
UNION ALL {union_all("SELECT 'median', '{0}', '', median({0}) FROM kept", schema.MEASURES)}
UNION ALL {union_all("SELECT 'mean', '{0}', '', avg({0}) FROM filled", _Z_SCORE_COLUMNS)}
UNION ALL {union_all("SELECT 'std', '{0}', '', if(stddev_pop({0}) = 0, 1, stddev_pop({0})) FROM filled", _Z_SCORE_COLUMNS)}"""

_UNSCALED_COLUMNS = (
    *schema.REQUIRED_COLUMNS,
    *(name for name in schema.MEASURES if name not in _Z_SCORE_COLUMNS),
)
ENCODE_NEW_MONTH = f"""
WITH {preprocessing_ctes(TRAIN_AND_TEST, schema.MEASURES, schema.NOMINAL_COLUMNS)},
listed AS (
    SELECT row_id, name AS feature, 1::DOUBLE AS feature_value FROM ones
    UNION ALL {union_all("SELECT row_id, '{0}', {0} FROM scaled", _UNSCALED_COLUMNS)}
    UNION ALL {union_all("SELECT row_id, '{0}', {0}_z FROM scaled", ("living_area", "lot_size_square_feet"))})
SELECT listing_key, feature, feature_value FROM kept JOIN listed USING (row_id) WHERE split = 'test'"""
