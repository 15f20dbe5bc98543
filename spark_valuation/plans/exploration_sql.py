"""DuckDB reference queries for the exploration jobs."""

from spark_valuation import schema
from spark_valuation.plans.common_sql import (
    TRAIN_AND_TEST,
    DOUBLE_COLUMNS,
    HOLDOUT_SALES,
    SALES,
    SINGLE_FAMILY,
    quantile_sql,
    union_all,
    unpivot_as_text,
)
from spark_valuation.plans.exploration import COUNTED_COLUMNS, QUANTILE_COLUMNS

_HOMES_CTE = f"homes AS MATERIALIZED (FROM {SALES} WHERE {SINGLE_FAMILY})"
_COLUMN_TYPES = "(SELECT column_name, replace(lower(column_type), 'varchar', 'string') AS data_type FROM (DESCRIBE listings))"


def _unpivot_numeric(source: str, columns: tuple[str, ...] | list[str]) -> str:
    return (
        "("
        + union_all(f"SELECT '{{0}}' AS column_name, {{0}} AS x FROM {source}", columns)
        + ")"
    )


def _non_null_counts_sql(source: str, group_keys: str = "") -> str:
    counts_query = f"SELECT {group_keys} count(*) AS _n_rows, count(COLUMNS(*)) FROM {source} GROUP BY ALL"
    return f"(UNPIVOT ({counts_query}) ON COLUMNS('^[a-z]') INTO NAME column_name VALUE non_null)"


EXPLORE_LISTINGS = f"""
WITH {_HOMES_CTE}
SELECT column_name, data_type, _n_rows AS n_rows, non_null, mean_value, std_value, min_value, q25, q50, q75, max_value
FROM {_COLUMN_TYPES} JOIN {_non_null_counts_sql("homes")} USING (column_name)
LEFT JOIN (SELECT column_name, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
                  quantile_cont(x, 0.25) AS q25, median(x) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
           FROM {_unpivot_numeric("homes", DOUBLE_COLUMNS)} GROUP BY ALL) USING (column_name)"""

TRIMMED_HISTOGRAMS = f"""
WITH {_HOMES_CTE},
numbers AS MATERIALIZED {_unpivot_numeric("homes", schema.HISTOGRAM_COLUMNS)},
bands AS (SELECT column_name, {quantile_sql("x", 0.01)} AS p1, {quantile_sql("x", 0.99)} AS p99 FROM numbers GROUP BY ALL),
kept AS (FROM numbers JOIN bands USING (column_name) WHERE x BETWEEN p1 AND p99),
ranges AS (
    SELECT column_name, min(x) - (min(x) = max(x))::INT / 2 AS lo, max(x) + (min(x) = max(x))::INT / 2 AS hi
    FROM kept GROUP BY ALL),
counts AS (
    SELECT column_name, least(floor(20 * (x - lo) / (hi - lo)), 19) AS bin_no, count(*) AS n
    FROM kept JOIN ranges USING (column_name) GROUP BY ALL)
SELECT column_name, bin_no, lo + bin_no * (hi - lo) / 20 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 20 AS bin_high,
       coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(20))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (column_name, bin_no)"""

NULL_PROFILE = f"""
SELECT column_name, data_type, _n_rows - non_null AS num_null, num_null / nullif(_n_rows, 0) AS prop_null,
       (prop_null >= 0.95) IS TRUE AS is_sparse,
       (row_number() OVER (ORDER BY num_null DESC, column_name))::INT AS null_rank,
       (sum(num_null) OVER ())::BIGINT AS total_nulls
FROM {_COLUMN_TYPES} JOIN {_non_null_counts_sql(SALES)} USING (column_name)"""

NULL_PROFILE_BY_MONTH = f"""
SELECT _month AS export_month, column_name, _n_rows AS n_rows, _n_rows - non_null AS num_null,
       num_null / _n_rows AS prop_null, sum(num_null) OVER months / sum(_n_rows) OVER months AS overall_prop_null
FROM {_non_null_counts_sql(TRAIN_AND_TEST, "export_month AS _month,")}
WHERE column_name NOT IN ('export_month', 'split') WINDOW months AS (PARTITION BY column_name)"""

COLUMN_CARDINALITY = f"WITH sales AS MATERIALIZED {SALES}\n" + union_all(
    """SELECT '{0}' AS column_name, count(*) AS n_distinct, count(*) > count({0}) AS has_null
       FROM (SELECT DISTINCT {0} FROM sales)""",
    schema.HISTORY_TYPES,
)

EXACT_QUANTILES = f"WITH sales AS MATERIALIZED {SALES}\n" + union_all(
    """SELECT '{0}' AS column_name, unnest([0.01, 0.25, 0.5, 0.75, 0.99])::DOUBLE AS q, count({0}) AS n_values,
              unnest(quantile_cont({0}, [0.01, 0.25, 0.5, 0.75, 0.99])) AS quantile_value FROM sales""",
    QUANTILE_COLUMNS,
)

CATEGORY_VALUE_COUNTS = union_all(
    """SELECT '{0}' AS column_name, {0} AS category, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share
       FROM listings WHERE {0} IS NOT NULL GROUP BY {0}""",
    COUNTED_COLUMNS,
)

TOP_CATEGORIES = f"""
SELECT column_name, (row_number() OVER ranked)::INT AS category_rank, item AS category, count(*) AS n_rows,
       sum(count(*)) OVER ranked / (SELECT count(*) FROM listings) AS covered_share
FROM {unpivot_as_text("listings", schema.ONE_HOT_COLUMNS)} GROUP BY column_name, item
WINDOW ranked AS (PARTITION BY column_name ORDER BY count(*) DESC, item) QUALIFY category_rank <= 200"""

COMPARE_HOLDOUT_PROFILE = f"""
WITH sides AS MATERIALIZED (
    SELECT true AS is_old, * FROM {SALES} WHERE {SINGLE_FAMILY}
    UNION ALL BY NAME SELECT false AS is_old, * FROM {HOLDOUT_SALES} WHERE {SINGLE_FAMILY})
""" + "\nUNION ALL ".join(
    f"""SELECT '{name}' AS column_name,
           avg(({name} IS NULL)::INT) FILTER (is_old) AS history_null_share,
           avg(({name} IS NULL)::INT) FILTER (NOT is_old) AS holdout_null_share,
           avg({name}) FILTER (is_old) AS history_mean, avg({name}) FILTER (NOT is_old) AS holdout_mean,
           stddev_samp({name}) FILTER (is_old) AS history_std, stddev_samp({name}) FILTER (NOT is_old) AS holdout_std,
           max(p99) AS history_p99, count(*) FILTER (NOT is_old AND {name} > p99) AS holdout_above_p99
        FROM (SELECT is_old, {name}, (SELECT {quantile_sql(name, 0.99)} FROM sides WHERE is_old) AS p99 FROM sides)"""
    for name in schema.TRIM_ORDER
)
