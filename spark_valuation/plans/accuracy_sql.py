"""DuckDB reference queries for the accuracy reports."""

from spark_valuation.plans.common_sql import (
    SALES,
    SINGLE_FAMILY,
    metrics_sql,
    union_all,
)

REGRESSION_METRICS = union_all(
    f"""SELECT '{{0}}' AS predictor, count(*) AS n_rows, {metrics_sql("{0}")}
        FROM {SALES} WHERE close_price + {{0}} IS NOT NULL""",
    ("list_price", "original_list_price"),
)

ERRORS_BY_SEGMENT = f"""
SELECT *, (row_number() OVER (PARTITION BY dimension ORDER BY mae, segment))::INT AS mae_rank
FROM (SELECT dimension, coalesce(segment, 'Unknown') AS segment, count(*) AS n_rows, {metrics_sql("list_price")}
      FROM (SELECT close_price, list_price, unnest(['county', 'city', 'month']) AS dimension,
                   unnest([county_or_parish, city, strftime(close_date, '%Y-%m')]) AS segment
            FROM {SALES} WHERE {SINGLE_FAMILY} AND close_price > 0 AND list_price > 0)
      GROUP BY 1, 2)"""
