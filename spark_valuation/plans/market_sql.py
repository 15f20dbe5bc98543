"""DuckDB reference queries for the market summary jobs."""

from spark_valuation.plans.common_sql import SALES, SINGLE_FAMILY, point_in_polygon_cte

_PRICED_HOMES = f"(SELECT DISTINCT * EXCLUDE (export_month) FROM {SALES} WHERE {SINGLE_FAMILY} AND close_price > 0)"

CITY_PRICE_QUANTILES = f"""
SELECT coalesce(city, 'Unknown') AS city, count(*) AS n_sales, avg(close_price) AS mean_price,
       stddev_samp(close_price) AS std_price, min(close_price) AS min_price,
       quantile_cont(close_price, 0.25) AS q25, quantile_cont(close_price, 0.5) AS q50,
       quantile_cont(close_price, 0.75) AS q75, quantile_cont(close_price, 0.99) AS q99, max(close_price) AS max_price
FROM {_PRICED_HOMES} GROUP BY 1"""

MONTHLY_MARKET_SUMMARY = f"""
SELECT coalesce(county_or_parish, 'Unknown') AS county_or_parish, date_trunc('month', close_date)::DATE AS close_month,
       count(*) AS n_sales, median(close_price) AS median_price,
       median(close_price / living_area) AS median_price_per_sqft, median(days_on_market) AS median_days
FROM {_PRICED_HOMES} WHERE state_or_province = 'CA' AND close_date IS NOT NULL AND living_area > 0 GROUP BY 1, 2"""

DISTRICT_PRICE_SUMMARY = f"""
WITH {point_in_polygon_cte("contained")}
SELECT district_id, district_name, district_type, count(close_price) AS n_sales, avg(close_price) AS mean_price,
       median(close_price) AS median_price, median(close_price / living_area) AS median_price_per_sqft
FROM districts
LEFT JOIN (SELECT district_id, close_price, living_area FROM {_PRICED_HOMES} JOIN contained USING (longitude, latitude)
           WHERE living_area > 0) USING (district_id)
GROUP BY ALL"""
