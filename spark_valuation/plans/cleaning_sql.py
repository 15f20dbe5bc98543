"""DuckDB reference queries for the cleaning jobs."""

from spark_valuation import schema
from spark_valuation.plans.common_sql import (
    TRAIN_AND_TEST,
    HAS_REQUIRED,
    HISTORY_CTES,
    IN_MARKET,
    IS_POSITIVE,
    HOLDOUT_SALES,
    SALES,
    SINGLE_FAMILY,
    NON_LEAKAGE_COLUMNS,
    format_each,
    quantile_sql,
    outlier_trim_ctes,
)

DISTINCT_LISTINGS = f"""
SELECT listing_key, close_date, close_price, living_area, city, n_copies
FROM (SELECT {NON_LEAKAGE_COLUMNS}, count(*) AS n_copies FROM {SALES} GROUP BY ALL)"""

FIND_DOUBLE_ENTRIES = f"""
SELECT first_key, last_key, n_keys, n_rows, close_date, close_price, city
FROM (SELECT * EXCLUDE (listing_key, listing_key_numeric, listing_id), min(listing_key) AS first_key,
             max(listing_key) AS last_key, count(DISTINCT listing_key) AS n_keys, count(*) AS n_rows
      FROM (SELECT {NON_LEAKAGE_COLUMNS} FROM {SALES}) GROUP BY ALL)
WHERE n_keys > 1"""

SCREEN_LISTINGS = f"""
SELECT listing_key, export_month, close_price,
       CASE WHEN ({SINGLE_FAMILY}) IS NOT TRUE THEN 'other_segment'
            WHEN state_or_province IS DISTINCT FROM 'CA' THEN 'other_state'
            WHEN NOT ({HAS_REQUIRED}) THEN 'missing_required'
            WHEN ({IS_POSITIVE}) IS NOT TRUE THEN 'not_positive'
            WHEN close_price < 100000 THEN 'below_floor'
            ELSE 'accepted' END AS verdict
FROM {SALES}"""

_IN_BAND_FLAGS = ", ".join(
    f"""{name} BETWEEN (SELECT {quantile_sql(name, 0.01)} FROM sales)
                   AND (SELECT {quantile_sql(name, 0.99)} FROM sales) AS {name}_ok"""
    for name in schema.HISTOGRAM_COLUMNS
)
MASK_QUANTILE_BAND = f"""
WITH sales AS MATERIALIZED {SALES}
SELECT listing_key, {format_each("if({0}_ok, {0}, NULL) AS {0}", schema.HISTOGRAM_COLUMNS)},
       {format_each("({0}_ok IS FALSE)::INT", schema.HISTOGRAM_COLUMNS, " + ")} AS n_masked
FROM (SELECT *, {_IN_BAND_FLAGS} FROM sales)"""

SEQUENTIAL_TRIM_BOUNDS = f"WITH {outlier_trim_ctes(f'FROM {SALES}')}\n" + "\nUNION ALL ".join(
    f"""SELECT {i + 1} AS round_no, '{name}' AS column_name, (FROM bound_{i + 1}) AS upper_bound, count(*) AS rows_in,
               count(*) - count({name}) AS rows_null, count(*) FILTER ({name} > (FROM bound_{i + 1})) AS rows_above,
               (SELECT count(*) FROM trim_{i + 1}) AS rows_out
        FROM trim_{i}"""
    for i, name in enumerate(schema.TRIM_ORDER)
)

PRICE_FLOOR_AUDIT = f"""
SELECT split, count(close_price) AS n_rows, min(close_price) AS min_price,
       count(*) FILTER (close_price < 100000) AS below_100000, count(*) FILTER (close_price < 10000) AS below_10000,
       min(close_price) FILTER (close_price >= 100000) AS min_kept_price
FROM (VALUES ('train'), ('test')) AS splits (split) LEFT JOIN (FROM {TRAIN_AND_TEST} WHERE {IN_MARKET}) USING (split)
GROUP BY split"""

_OUTPUT_COLUMNS = (
    "listing_key",
    "close_date",
    "close_price",
    *schema.MEASURES,
    "city",
    "state_or_province",
)
BUILD_CLEAN_HISTORY = f"""
WITH {HISTORY_CTES},
fill AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM trim_0) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
SELECT {", ".join(_OUTPUT_COLUMNS)},
       (SELECT count(*) FROM fill
        WHERE 20 * non_null > (SELECT count(*) FROM trim_0) OR column_name IN {_OUTPUT_COLUMNS})::INT AS n_columns
FROM history"""

CONFORM_HOLDOUT_MONTH = f"""
WITH template AS (
    SELECT column_name, column_name IN (SELECT column_name FROM (DESCRIBE holdout_listings)) AS is_there
    FROM (DESCRIBE listings) WHERE column_name NOT IN {("export_month", *schema.LEAKAGE_COLUMNS, *schema.SPARSE_COLUMNS)})
SELECT listing_key, close_date, close_price, living_area, lot_size_square_feet, city,
       (SELECT count(*) FROM template WHERE is_there)::INT AS n_columns,
       (SELECT coalesce(string_agg(column_name, '|' ORDER BY column_name), '') FROM template WHERE NOT is_there)
           AS absent_columns
FROM {HOLDOUT_SALES} WHERE {IN_MARKET}"""
