"""DuckDB reference queries for the ingestion jobs."""

from spark_valuation import schema
from spark_valuation.plans.common_sql import (
    TRAIN_AND_TEST,
    SALES,
    SINGLE_FAMILY,
    format_each,
)

_DECLARED_TYPE_VALUES = ", ".join(
    f"('{name}', '{data_type}')" for name, data_type in schema.EXPORT_TYPES.items()
)

# Defines the CTEs `records`, `cells` (excluding records with more fields than the header) and `parsed`.
PARSED_EXPORT_CTES = rf"""
declared (column_name, data_type) AS (VALUES {_DECLARED_TYPE_VALUES}),
records AS MATERIALIZED (
    SELECT record_id, file_name, string_split(header_text, ',') AS names,
           regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS raw,
           len(raw) - len(names) AS surplus
    FROM export_records JOIN export_files USING (file_id)),
cells AS MATERIALIZED (
    SELECT record_id, file_name, column_name, coalesce(data_type, 'string') AS data_type,
           if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell) AS content,
           if(content IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, content) AS text,
           if(text SIMILAR TO '-?\d+', try_cast(text AS BIGINT), NULL) AS whole,
           if(text SIMILAR TO '-?\d+(\.\d+)?([eE][+-]?\d+)?', try_cast(text AS DOUBLE), NULL) AS number,
           CASE lower(text) WHEN 'true' THEN true WHEN 'false' THEN false END AS flag,
           if(text SIMILAR TO '\d\d\d\d-\d\d-\d\d', try_cast(text AS DATE), NULL) AS day
    FROM (SELECT record_id, file_name, unnest(names) AS column_name, unnest(raw) AS cell
          FROM records WHERE surplus <= 0)
    LEFT JOIN declared USING (column_name)),
parsed AS (
    SELECT record_id, file_name,
           max(whole) FILTER (column_name = 'listing_key') AS listing_key,
           max(day) FILTER (column_name = 'close_date') AS close_date,
           {format_each("max(number) FILTER (column_name = '{0}') AS {0}", ("close_price", "living_area", "bedrooms_total"))},
           {format_each("max(number) FILTER (column_name = '{0}') AS {0}", schema.COORDINATES)},
           {format_each("max(flag) FILTER (column_name = '{0}') AS {0}", ("view_yn", "new_construction_yn"))},
           {format_each("max(text) FILTER (column_name = '{0}') AS {0}", ("flooring", "city", "unparsed_address"))},
           {format_each("max(text) FILTER (column_name = '{0}') AS {0}", schema.SEGMENT_COLUMNS)}
    FROM cells GROUP BY ALL)"""

INGEST_MONTHLY_EXPORTS = f"""
WITH {PARSED_EXPORT_CTES}
SELECT file_name[8:13] AS export_month, * EXCLUDE (record_id, file_name, property_type, property_sub_type)
FROM parsed WHERE {SINGLE_FAMILY}"""

INFER_EXPORT_SCHEMA = f"""
WITH {PARSED_EXPORT_CTES},
all_names AS (
    SELECT list(DISTINCT name) FROM (SELECT unnest(string_split(header_text, ',')) AS name FROM export_files)),
grid AS (SELECT file_name, header_text, unnest((FROM all_names)) AS column_name FROM export_files)
SELECT file_name, column_name, list_position(string_split(header_text, ','), column_name) - 1 AS header_position,
       CASE WHEN header_position IS NULL THEN 'absent'
            WHEN count(text) > 0 AND count(whole) = count(record_id) THEN 'bigint'
            WHEN count(number) = count(text) THEN 'double'
            WHEN count(flag) = count(text) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(text) AS n_values, count(record_id) - count(text) AS n_missing
FROM grid LEFT JOIN cells USING (file_name, column_name) GROUP BY file_name, column_name, header_text"""

VALIDATE_EXPORT_CELLS = f"""
WITH {PARSED_EXPORT_CTES}
SELECT record_id, '*' AS column_name, file_name, if(surplus > 0, 'too_many_cells', 'too_few_cells') AS problem,
       NULL AS cell_text
FROM records WHERE surplus <> 0
UNION ALL
SELECT record_id, column_name, file_name,
       CASE WHEN data_type = 'bigint' AND whole IS NULL OR data_type = 'double' AND number IS NULL THEN 'bad_number'
            WHEN data_type = 'boolean' AND flag IS NULL THEN 'bad_boolean'
            WHEN data_type = 'date' AND day IS NULL THEN 'bad_date' END AS problem, text
FROM cells WHERE text IS NOT NULL AND problem IS NOT NULL"""

_TEXT_COLUMNS = (
    "flooring",
    "city",
    "unparsed_address",
    "subdivision_name",
    "list_office_name",
)
WRITE_LISTINGS_CSV = f"""
SELECT listing_key, close_date, close_price, longitude, view_yn,
       {format_each("nullif({0}, '') AS {0}", _TEXT_COLUMNS)}
FROM {SALES}"""

WRITE_SAMPLE_EXTRACT = f"""
SELECT (row_number() OVER (ORDER BY export_month, listing_key, close_date, close_price, city) - 1)::INT AS row_position,
       export_month, listing_key, close_date, close_price, city
FROM {SALES} QUALIFY row_position < 100"""

APPEND_NEW_MONTH = f"""
SELECT export_month, count(*) AS n_rows, count(DISTINCT listing_key) AS n_keys,
       avg(close_price) AS mean_close_price, avg(latitude) AS mean_latitude,
       count(middle_or_junior_school) AS n_middle_school, count(concessions_amount) AS n_concessions,
       (SELECT count(*) FROM (DESCRIBE FROM listings UNION ALL BY NAME FROM holdout_listings))::INT AS n_columns
FROM {TRAIN_AND_TEST} GROUP BY export_month"""

UPSERT_LATEST_LISTINGS = f"""
SELECT DISTINCT ON (listing_key) listing_key, export_month, close_price, living_area, close_date
FROM {TRAIN_AND_TEST} WHERE listing_key IS NOT NULL
ORDER BY export_month DESC, close_price DESC NULLS LAST, living_area DESC NULLS LAST, close_date DESC NULLS LAST"""
