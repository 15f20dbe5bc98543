"""DuckDB SQL fragments shared by the reference queries. Input tables are exposed as views of the same name."""

from collections.abc import Iterable

from spark_valuation import schema


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format the template for each name, substituting it for `{0}`, and join the results."""
    return separator.join(template.format(name) for name in names)


def union_all(template: str, names: Iterable[str]) -> str:
    return format_each(template, names, "\nUNION ALL ")


def _nan_to_null(table: str, columns: Iterable[str]) -> str:
    return f"(SELECT * REPLACE ({format_each('if(isnan({0}), NULL, {0}) AS {0}', columns)}) FROM {table})"


DOUBLE_COLUMNS = [
    name for name, data_type in schema.HISTORY_TYPES.items() if data_type == "double"
]
SALES = _nan_to_null("listings", DOUBLE_COLUMNS)
HOLDOUT_SALES = _nan_to_null(
    "holdout_listings",
    ["concessions_amount", *(c for c in DOUBLE_COLUMNS if c != "covered_spaces")],
)
TRAIN_AND_TEST = f"(SELECT 'train' AS split, * FROM {SALES} UNION ALL BY NAME SELECT 'test' AS split, * FROM {HOLDOUT_SALES})"

SINGLE_FAMILY = (
    "property_type = 'Residential' AND property_sub_type = 'SingleFamilyResidence'"
)
IN_MARKET = f"{SINGLE_FAMILY} AND state_or_province = 'CA'"
HAS_REQUIRED = (
    "parking_total IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL"
)
IS_POSITIVE = "close_price > 0 AND living_area > 0 AND bathrooms_total_integer > 0 AND days_on_market > 0"
NON_LEAKAGE_COLUMNS = f"* EXCLUDE (export_month, {', '.join(schema.LEAKAGE_COLUMNS)})"
DERIVED_FEATURES = f"""
    if(lot_size_square_feet > 0, living_area / lot_size_square_feet, NULL) AS lot_living_ratio,
    if(bedrooms_total > 0, bathrooms_total_integer / bedrooms_total, NULL) AS bathroom_bedroom_ratio,
    {format_each("({0} IS TRUE)::INT", schema.AMENITIES, " + ")} AS total_amenity_count,
    (length(flooring) - length(replace(flooring, ',', '')) + 1)::INT AS flooring_count"""


def metrics_sql(prediction: str) -> str:
    """Build R2, MAE, RMSE, MAPE and MdAPE aggregates over rows that have both a prediction and `close_price`."""
    error = f"(close_price - {prediction})"
    abs_pct_error = f"100 * abs({error} / nullif(close_price, 0))"
    return f"""
    if(count(DISTINCT close_price) > 1,
       1 - sum({error} ^ 2) / (var_pop(close_price) * count(close_price)),
       (sum({error} ^ 2) = 0)::DOUBLE) AS r2,
    avg(abs({error})) AS mae, sqrt(avg({error} ^ 2)) AS rmse, avg({abs_pct_error}) AS mape, median({abs_pct_error}) AS mdape"""


def quantile_sql(column: str, q: float | str) -> str:
    """Build a linearly interpolated quantile that has no rounding error when both adjacent values are equal."""
    sorted_values = f"list({column} ORDER BY {column}) FILTER ({column} IS NOT NULL)"
    position = f"({q}::DOUBLE * (count({column}) - 1))"
    low, high = (
        f"{sorted_values}[{round_fn}({position})::BIGINT + 1]"
        for round_fn in ("floor", "ceil")
    )
    return f"({low} + ({position} - floor({position})) * ({high} - {low}))"


def outlier_trim_ctes(source: str) -> str:
    """Build CTEs `bound_1` to `bound_8` and `trim_0` to `trim_8`, where `trim_N` has the rows left after N filters."""
    steps = [
        f"""bound_{i + 1} AS MATERIALIZED (SELECT {quantile_sql(name, 0.99)} AS upper_bound FROM trim_{i}),
        trim_{i + 1} AS MATERIALIZED (SELECT * FROM trim_{i} WHERE {name} <= (FROM bound_{i + 1}))"""
        for i, name in enumerate(schema.TRIM_ORDER)
    ]
    return ",\n".join([f"trim_0 AS MATERIALIZED ({source})", *steps])


# Defines the `history` CTE. It retains the sparse columns; their null rates are computed on `trim_0`.
HISTORY_CTES = (
    outlier_trim_ctes(
        f"SELECT DISTINCT {NON_LEAKAGE_COLUMNS} FROM {SALES} WHERE {SINGLE_FAMILY}"
    )
    + ", history AS (FROM trim_8)"
)
NOT_SPARSE = "(SELECT 20 * count({0}) > count(*) FROM trim_0)"


def point_in_polygon_cte(name: str, layer: str = "districts") -> str:
    """Build a CTE joining each listing location to every district that contains it, by ray casting on whole rings."""
    return f"""
    {name}_rings AS (
        SELECT district_id, polygon_no, unnest(polygon) AS ring, generate_subscripts(polygon, 1) AS ring_no
        FROM (SELECT district_id, unnest(polygons) AS polygon, generate_subscripts(polygons, 1) AS polygon_no
              FROM {layer})),
    {name}_edges AS MATERIALIZED (
        SELECT district_id, polygon_no, ring_no, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
        FROM (SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM {name}_rings)),
    {name}_candidates AS MATERIALIZED (
        SELECT x, y, district_id, polygon_no, ring_no
        FROM (SELECT DISTINCT longitude AS x, latitude AS y FROM listings)
        JOIN (SELECT district_id, polygon_no, ring_no, min(x1) west, max(x1) east, min(y1) south, max(y1) north
              FROM {name}_edges GROUP BY ALL) ON x BETWEEN west AND east AND y BETWEEN south AND north),
    {name}_tests AS (
        SELECT x, y, district_id, polygon_no, ring_no,
               count(*) FILTER ((y1 > y) <> (y2 > y)
                                AND sign((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) = sign(y2 - y1))
                   % 2 = 1 AS inside,
               bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
                       AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
                       AND y BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_line
        FROM {name}_candidates JOIN {name}_edges USING (district_id, polygon_no, ring_no)
        GROUP BY ALL),
    {name} AS MATERIALIZED (
        SELECT DISTINCT x AS longitude, y AS latitude, district_id, district_name, district_type
        FROM (SELECT x, y, district_id, polygon_no FROM {name}_tests GROUP BY ALL
              HAVING bool_or(ring_no = 1 AND inside AND NOT on_line)
                 AND NOT bool_or(ring_no > 1 AND (inside OR on_line)))
        JOIN {layer} USING (district_id))"""


def first_district_sql(matches_table: str, district_type: str, alias: str) -> str:
    """Select, for each point in a point-in-polygon result, the named district of the given type with the lowest ID."""
    return f"""(SELECT longitude, latitude, arg_min(district_name, district_id) AS {alias} FROM {matches_table}
                WHERE district_type = '{district_type}' AND district_name IS NOT NULL GROUP BY ALL)"""


def unpivot_as_text(source: str, columns: Iterable[str], id_columns: str = "") -> str:
    """Unpivot the columns to `column_name` and `item`, with nulls as 'Unknown'. `id_columns` needs a trailing comma."""
    select_template = f"SELECT {id_columns} '{{0}}' AS column_name, coalesce({{0}}, 'Unknown') AS item FROM {source}"
    return f"({union_all(select_template, columns)})"


def one_hot_ctes(source: str, columns: Iterable[str]) -> str:
    """Build CTEs `bucketed`, `categories`, `category_columns` and `category_ones`. Requires `row_id` and `split`."""
    return f"""
    nominal AS MATERIALIZED {unpivot_as_text(source, columns, "row_id, split,")},
    frequent AS (
        SELECT column_name, item, true AS is_kept FROM nominal WHERE split = 'train' GROUP BY column_name, item
        QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, item) <= 200),
    bucketed AS MATERIALIZED (
        SELECT row_id, split, column_name, if(is_kept, item, 'Other') AS item
        FROM nominal LEFT JOIN frequent USING (column_name, item)),
    categories AS (SELECT column_name, item, count(*) AS n FROM bucketed WHERE split = 'train' GROUP BY ALL),
    category_columns AS (FROM categories QUALIFY item > min(item) OVER (PARTITION BY column_name)),
    category_ones AS (
        SELECT row_id, column_name || '_' || item AS name
        FROM bucketed JOIN category_columns USING (column_name, item))"""


def multi_hot_ctes(source: str) -> str:
    """Build CTEs `tokens` and `token_ones`. Requires `row_id` and `split`."""
    return f"""
    held AS MATERIALIZED (
        SELECT DISTINCT row_id, split, column_name, unnest(string_split(item, ',')) AS item
        FROM {unpivot_as_text(source, schema.LIST_COLUMNS, "row_id, split,")}),
    tokens AS (SELECT column_name, item, count(*) AS n FROM held WHERE split = 'train' GROUP BY ALL),
    token_ones AS (SELECT row_id, column_name || '_' || item AS name FROM held JOIN tokens USING (column_name, item))"""


def concat_indicator_names(indicators_table: str) -> str:
    """Aggregate the active indicator names of each `row_id` into the sorted, pipe-delimited column `names`."""
    return f"(SELECT row_id, string_agg(name, '|' ORDER BY name) AS names FROM {indicators_table} GROUP BY row_id)"
