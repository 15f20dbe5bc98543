"""DuckDB reference queries for the splitting jobs."""

from spark_valuation.plans.common_sql import TRAIN_AND_TEST, SALES, unpivot_as_text

_TEST_START = "(SELECT max(close_date) - INTERVAL 1 MONTH FROM listings)::DATE"

TIME_SPLIT = f"""
SELECT if(close_date >= test_start, 'test', 'train') AS split, *
FROM (SELECT listing_key, close_date, close_price, ({_TEST_START} - INTERVAL 13 MONTH)::DATE AS train_start,
             {_TEST_START} AS test_start
      FROM {SALES})
WHERE close_date >= train_start"""

SPLIT_WINDOW_SUMMARY = f"""
WITH spans AS (
    SELECT window_months, unnest(['train', 'test']) AS split,
           unnest([({_TEST_START} - to_months(window_months))::DATE, {_TEST_START}]) AS opens,
           unnest([{_TEST_START}, DATE '9999-12-31']) AS closes
    FROM (VALUES (3), (6), (12)) AS windows (window_months))
SELECT window_months, split, strftime(min(close_date), '%Y-%m-%d') AS first_date,
       strftime(max(close_date), '%Y-%m-%d') AS last_date, count(close_date) AS n_rows
FROM spans LEFT JOIN listings ON close_date >= opens AND close_date < closes GROUP BY ALL"""

SPLIT_ALIGNMENT_AUDIT = f"""
WITH sets AS MATERIALIZED (
    SELECT if(split = 'train' AND export_month = (SELECT max(export_month) FROM listings), 'validation', split) AS part,
           city, county_or_parish, property_sub_type
    FROM {TRAIN_AND_TEST}),
features AS (
    SELECT column_name || '_' || item AS feature, bool_or(part = 'train') AS in_train,
           bool_or(part = 'validation') AS in_validation, bool_or(part = 'test') AS in_test,
           if(min(part) = max(part), min(part), NULL) AS only_in,
           if(in_train AND NOT in_test, count(*) FILTER (part = 'train'), NULL) AS ones,
           (SELECT count(*) FROM sets WHERE part = 'train') AS n
    FROM {unpivot_as_text("sets", ("city", "county_or_parish", "property_sub_type"), "part,")} GROUP BY 1)
SELECT * EXCLUDE (ones, n), ones / n AS train_mean,
       sqrt((ones * (1 - ones / n) ^ 2 + (n - ones) * (ones / n) ^ 2) / nullif(n - 1, 0)) AS train_std,
       bool_and(in_train AND in_validation AND in_test) OVER () AS all_aligned
FROM features"""
