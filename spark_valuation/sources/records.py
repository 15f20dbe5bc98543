"""Parse raw export records from a table or stream, using headers from a separate file metadata table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    coalesce,
    col,
    expr,
    inline,
    lit,
    map_from_arrays,
    nullifzero,
    posexplode,
    split,
    struct,
    transform,
)

from spark_valuation.functions import cells
from spark_valuation.functions.columns import string_array_literal
from spark_valuation.operators.bounded import broadcast_if_small
from spark_valuation.schema import EXPORT_TYPES
from spark_valuation.sources.exports import TOO_MANY_CELLS, export_month, typed_columns
from spark_valuation.storage import materialize

# Each header is a few kilobytes.
_MAX_BROADCAST_HEADERS = 20_000
_PARSE_ERROR_CODES = {
    "bigint": "bad_number",
    "double": "bad_number",
    "boolean": "bad_boolean",
    "date": "bad_date",
}


class ExportHeaders:
    """Header metadata for all export files. All methods ignore records with an unknown `file_id`.

    Attributes:
        column_names: the union of column names across all headers.
        table: one row per file, with its column `names`, their `types`, and in `places` the header
            position of each of `column_names`.
    """

    def __init__(self, files_df: DataFrame):
        headers_df = materialize(
            files_df.select(
                "file_id", "file_name", split("header_text", ",").alias("names")
            )
        )
        columns_df = headers_df.select(
            "file_id", posexplode("names").alias("place", "name")
        )
        first_seen = (
            columns_df.groupBy("name").agg(F.min(struct("file_id", "place"))).collect()
        )
        self.column_names = [
            name for name, _ in sorted(first_seen, key=lambda row: row[1])
        ]
        self._n_files = headers_df.count()
        declared_types = map_from_arrays(
            string_array_literal(EXPORT_TYPES),
            string_array_literal(EXPORT_TYPES.values()),
        )
        types = transform(
            "names", lambda name: coalesce(declared_types[name], lit("string"))
        )
        positions = transform(
            string_array_literal(self.column_names),
            lambda name: nullifzero(array_position("names", name)).cast("int") - 1,
        )
        self.table = headers_df.withColumns({"types": types, "places": positions})

    def _with_cells(self, records_df: DataFrame) -> DataFrame:
        joined_df = records_df.join(
            broadcast_if_small(self.table, self._n_files, _MAX_BROADCAST_HEADERS),
            "file_id",
        )
        # Wrap the split in a generator so it is evaluated once, not again for each filter on the cells.
        return joined_df.selectExpr(
            "*", f"explode(array({cells.raw_cells('record_text')})) AS cells"
        )

    def parse(self, records_df: DataFrame) -> DataFrame:
        """Parse records into typed rows with the same schema as `read_exports`, plus `record_id`."""
        has_extra_cells = "size(cells) > size(names)"
        aligned_df = self._with_cells(records_df).selectExpr(
            "file_name",
            "record_id",
            f"if({has_extra_cells}, '{TOO_MANY_CELLS}', NULL) AS reason",
            f"if({has_extra_cells}, record_text, NULL) AS record_text",
            f"transform(transform(places, place -> get(cells, place)), cell -> {cells.unquoted('cell')}) AS texts",
        )
        text_exprs = {name: f"texts[{i}]" for i, name in enumerate(self.column_names)}
        typed_df = aligned_df.selectExpr(
            "file_name",
            "record_id",
            "reason",
            "record_text",
            *typed_columns(text_exprs),
        )
        return typed_df.select(export_month("file_name"), "*")

    def problems(self, records_df: DataFrame) -> DataFrame:
        """Return one row per parse error: a record with the wrong cell count, or a cell invalid for its column type."""
        type_error_cases = " ".join(
            f"WHEN data_type = '{data_type}' THEN if({cells.fits('text', data_type)}, NULL, '{error_code}')"
            for data_type, error_code in _PARSE_ERROR_CODES.items()
        )
        # Position 0 is the record-level check. If a record has too many cells, they cannot be mapped to columns.
        checks_df = self._with_cells(records_df).selectExpr(
            "record_id",
            "file_name",
            "names",
            "types",
            "size(cells) - size(names) AS surplus",
            "posexplode(concat(array(NULL), if(size(cells) > size(names), array(), cells))) AS (place, cell)",
        )
        return (
            checks_df.selectExpr(
                "*",
                "get(types, place - 1) AS data_type",
                f"{cells.unquoted('cell')} AS text",
            )
            .selectExpr(
                "record_id",
                "coalesce(get(names, place - 1), '*') AS column_name",
                "file_name",
                f"""CASE WHEN place = 0 AND surplus > 0 THEN '{TOO_MANY_CELLS}'
                         WHEN place = 0 AND surplus < 0 THEN 'too_few_cells'
                         WHEN data_type = 'string' OR {cells.is_missing("text")} THEN NULL
                         {type_error_cases} END AS problem""",
                "text AS cell_text",
            )
            .filter("problem IS NOT NULL")
        )

    def infer_types(self, records_df: DataFrame) -> DataFrame:
        """Infer a type for each of `column_names` in each file, from all of that file's values.

        Integer columns with missing values are inferred as double, as in data frames without nullable integers.
        """
        type_cases = " ".join(
            f"WHEN {cells.fits('text', dtype)} THEN '{dtype}'"
            for dtype in ("bigint", "double", "boolean")
        )
        column_stats_df = (
            self._with_cells(records_df)
            .filter("size(cells) <= size(names)")
            .selectExpr("file_id", "posexplode(cells) AS (header_position, cell)")
            .selectExpr("*", f"{cells.unquoted('cell')} AS text")
            .selectExpr(
                "*",
                f"CASE WHEN {cells.is_missing('text')} THEN NULL {type_cases} ELSE 'string' END AS kind",
            )
            .groupBy("file_id", "header_position", "kind")
            .count()
            .groupBy("file_id", "header_position")
            .agg(
                expr("sum(count) AS n_cells"),
                expr("sum(count) FILTER (WHERE kind IS NOT NULL) AS n_values"),
                expr("collect_list(kind) AS kinds"),
            )
        )
        column_positions = arrays_zip(
            lit(self.column_names).alias("column_name"),
            col("places").alias("header_position"),
        )
        # Every record has at least one cell, so a file's maximum cell count per column equals its record count.
        n_records = F.max("n_cells").over(Window.partitionBy("file_id"))
        return (
            self.table.select("file_id", "file_name", inline(column_positions))
            .join(column_stats_df, ["file_id", "header_position"], "left")
            .fillna(0, ["n_cells", "n_values"])
            .withColumn("n_records", n_records)
            .selectExpr(
                "file_name",
                "column_name",
                "header_position",
                """CASE WHEN header_position IS NULL THEN 'absent'
                        WHEN kinds = array('bigint') AND n_values = n_records THEN 'bigint'
                        WHEN n_values = 0 OR forall(kinds, kind -> kind IN ('bigint', 'double')) THEN 'double'
                        WHEN kinds = array('boolean') THEN 'boolean'
                        ELSE 'string' END AS inferred_type""",
                "n_values",
                "if(header_position IS NULL, 0, n_records - n_values) AS n_missing",
            )
        )
