"""DuckDB reference queries for the expected output of the incremental jobs once all files are processed."""

from spark_valuation.plans.common_sql import (
    SALES,
    SINGLE_FAMILY,
    NON_LEAKAGE_COLUMNS,
    point_in_polygon_cte,
    first_district_sql,
    metrics_sql,
)
from spark_valuation.plans.ingestion_sql import PARSED_EXPORT_CTES

_DATED_SALES = f"""(
    SELECT *, date_trunc('month', close_date)::DATE AS close_month FROM {SALES}
    WHERE {SINGLE_FAMILY} AND close_date IS NOT NULL AND close_price > 0)"""

STREAM_EXPORT_INGEST = f"""
WITH {PARSED_EXPORT_CTES}
SELECT file_name, count(*) AS n_records, count(*) FILTER (surplus > 0) AS n_rejected, count(property_type) AS n_kept,
       count(close_price) AS n_priced, sum(close_price) AS total_price,
       min(close_date) AS first_close, max(close_date) AS last_close
FROM records LEFT JOIN (FROM parsed WHERE {SINGLE_FAMILY}) USING (record_id, file_name) GROUP BY file_name"""

STREAM_DISTINCT_LISTINGS = f"""
SELECT listing_key, close_date, close_price, living_area, city FROM (SELECT DISTINCT {NON_LEAKAGE_COLUMNS} FROM {SALES})"""

STREAM_DISTRICT_ACTIVITY = f"""
WITH {point_in_polygon_cte("contained")}
SELECT coalesce(name, 'Unknown') AS unified_district, close_month, count(*) AS n_sales,
       avg(close_price) AS mean_price, max(close_price) AS max_price
FROM {_DATED_SALES} LEFT JOIN {first_district_sql("contained", "Unified", "name")} USING (longitude, latitude)
GROUP BY ALL"""

STREAM_ERROR_MONITOR = f"""
SELECT * EXCLUDE (mdape)
FROM (SELECT close_month, count(*) AS n_rows, {metrics_sql("list_price")}
      FROM {_DATED_SALES} WHERE list_price > 0 GROUP BY 1)"""
