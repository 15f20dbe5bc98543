"""DuckDB reference query for the single-feature baseline model."""

from spark_valuation.plans.common_sql import (
    HAS_REQUIRED,
    IN_MARKET,
    IS_POSITIVE,
    SALES,
    metrics_sql,
)

LIVING_AREA_BASELINE = f"""
WITH kept AS MATERIALIZED (
    SELECT close_price, living_area, close_date >= test_start AS is_test
    FROM (SELECT *, max(close_date) OVER () - INTERVAL 1 MONTH AS test_start
          FROM (SELECT DISTINCT * EXCLUDE (export_month) FROM {SALES} WHERE {IN_MARKET}))
    WHERE close_date >= test_start - INTERVAL 13 MONTH AND {HAS_REQUIRED} AND {IS_POSITIVE}),
line AS MATERIALIZED (
    SELECT regr_slope(close_price, living_area) AS slope, regr_intercept(close_price, living_area) AS intercept
    FROM kept WHERE NOT is_test HAVING count(DISTINCT living_area) > 1)
SELECT (SELECT count(*) FROM kept WHERE NOT is_test) AS train_rows, count(*) AS test_rows,
       (SELECT slope FROM line) AS slope, (SELECT intercept FROM line) AS intercept, {metrics_sql("fitted")}
FROM (SELECT *, (SELECT intercept FROM line) + (SELECT slope FROM line) * living_area AS fitted
      FROM kept WHERE is_test)"""
