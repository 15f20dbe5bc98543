"""Point-in-polygon spatial join, implemented as an equi-join on grid cells.

The polygon layer is indexed as one row per grid cell. For each ring overlapping the cell, the row
stores only the data needed for even-odd ray casting in that cell (Hormann and Agathos 2001). Grid
lines are quantiles of the vertex coordinates, so cells are small where boundaries are dense. Each
point joins to a single cell and is tested against a few edges. Points are never duplicated, and are
not shuffled as long as the cell table is small enough to broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from spark_valuation.operators.bounded import broadcast_if_small
from spark_valuation.storage import materialize

MAX_BROADCAST_BYTES = 256 << 20
_VERTICES_PER_CELL = 4
_RING_BYTES_SQL = (
    "128 + octet_length(to_json(feature)) + 64 * size(edges) + 8 * size(steps)"
)

# Ray-casting test of the point (_x, _y) against a ring `r` with edges `e`. The ray points east, and a
# vertex on the ray is treated as below it. A point on an edge makes the crossing count null: boundary
# points count as inside a hole, but outside an exterior ring.
_CROSS_PRODUCT_SQL = "(e.x2 - e.x1) * (_y - e.y1) - (e.y2 - e.y1) * (_x - e.x1)"
_CROSSINGS_SQL = f"""
    aggregate(r.edges, size(filter(r.steps, height -> height > _y)), (n, e) ->
        CASE WHEN _y < e.y1 OR _y > e.y2 THEN n
             WHEN {_CROSS_PRODUCT_SQL} = 0 AND _x >= least(e.x1, e.x2) AND _x <= greatest(e.x1, e.x2) THEN NULL
             WHEN {_CROSS_PRODUCT_SQL} > 0 AND _y < e.y2 THEN n + 1
             ELSE n END)"""
_MATCHED_RINGS_SQL = f"if(isnan(_x + _y), NULL, filter(_rings, r -> coalesce({_CROSSINGS_SQL} % 2 = 1, r.is_hole)))"
_CONTAINING_POLYGONS_SQL = """
    coalesce(sort_array(array_distinct(
        filter(_hits, r -> NOT exists(_hits, h -> h.is_hole AND h.feature = r.feature AND h.polygon_no = r.polygon_no))
            .feature)), array())"""


class Grid(NamedTuple):
    """The cell boundaries along the x and y axes, from negative to positive infinity."""

    x_lines: list[float]
    y_lines: list[float]

    @classmethod
    def fitted_to(cls, rings_df: DataFrame) -> Grid:
        """Fit a grid whose cell count is proportional to the vertex count, regardless of spatial extent."""
        vertices_df = rings_df.selectExpr("explode(ring) AS vertex")
        n_lines = math.isqrt(vertices_df.count() // _VERTICES_PER_CELL) + 1
        probabilities_sql = "array({})".format(
            ", ".join(f"{i / n_lines!r}D" for i in range(n_lines + 1))
        )
        quantiles_df = vertices_df.selectExpr(
            *[
                f"percentile_approx(vertex[{axis}], {probabilities_sql}, {4 * n_lines})"
                for axis in (0, 1)
            ]
        )
        return cls(
            *[
                sorted({-math.inf, *(lines or [0.0]), math.inf})
                for lines in quantiles_df.first()
            ]
        )

    def with_cells(
        self, df: DataFrame, x_cols: dict[str, str], y_cols: dict[str, str]
    ) -> DataFrame:
        """Add grid column indices for `x_cols` and grid row indices for `y_cols`. Both map input to output names."""
        output_cols = [*x_cols.values(), *y_cols.values()]
        splits = [self.x_lines] * len(x_cols) + [self.y_lines] * len(y_cols)
        bucketizer = Bucketizer(
            splitsArray=splits,
            inputCols=[*x_cols, *y_cols],
            outputCols=output_cols,
            handleInvalid="keep",
        )
        return bucketizer.transform(df).withColumns(
            {name: expr(f"int({name})") for name in output_cols}
        )


@dataclass(frozen=True)
class PolygonIndex:
    """A spatial index over a polygon layer. Build it once and reuse it for batch or streaming lookups."""

    cells: DataFrame
    grid: Grid
    n_bytes: int

    @classmethod
    def build(cls, layer_df: DataFrame, grid: Grid | None = None) -> PolygonIndex:
        """Index the `polygons` column. The other columns identify a feature and are returned with its matches."""
        feature = struct(*layer_df.drop("polygons").columns).alias("feature")
        rings_df = layer_df.select(
            feature, expr("posexplode(polygons) AS (polygon_no, polygon)")
        ).selectExpr("feature", "polygon_no", "posexplode(polygon) AS (ring_no, ring)")
        grid = grid or Grid.fitted_to(rings_df)
        non_empty_filter = "FILTER (WHERE size(edges) + size(steps) > 0)"
        cells_df = (
            _index_rings_by_cell(rings_df, grid)
            .groupBy("_column", "_row")
            .agg(
                expr(
                    f"collect_list(struct(feature, polygon_no, is_hole, edges, steps)) {non_empty_filter} AS _rings"
                ),
                expr(f"sum({_RING_BYTES_SQL}) AS n_bytes"),
            )
        )
        materialized_df = materialize(cells_df)
        return cls(
            materialized_df.drop("n_bytes"),
            grid,
            materialized_df.agg(F.sum("n_bytes")).first()[0] or 0,
        )

    def locate(
        self, points_df: DataFrame, x_col: str, y_col: str, output_col: str
    ) -> DataFrame:
        """Add a sorted array of the features that contain each point, preserving the row count.

        A feature contains a point that lies strictly inside the exterior ring of one of its polygons
        and strictly outside that polygon's holes. Missing coordinates match nothing.
        """
        with_coords_df = points_df.withColumns({"_x": col(x_col), "_y": col(y_col)})
        return (
            self.grid.with_cells(with_coords_df, {"_x": "_column"}, {"_y": "_row"})
            .join(
                broadcast_if_small(self.cells, self.n_bytes, MAX_BROADCAST_BYTES),
                ["_column", "_row"],
                "left",
            )
            .withColumn("_hits", expr(_MATCHED_RINGS_SQL))
            .withColumn(output_col, expr(_CONTAINING_POLYGONS_SQL))
            .drop("_x", "_y", "_column", "_row", "_rings", "_hits")
        )


def _index_rings_by_cell(rings_df: DataFrame, grid: Grid) -> DataFrame:
    """For each ring and cell, return the nearby `edges` and the `steps` that summarize all edges east of the cell.

    The ray crosses an edge entirely east of the cell if exactly one endpoint lies above the ray. Along a
    chain of such edges the shared vertices cancel out, so only the chain's two endpoints determine the
    crossing parity. An endpoint either belongs to a nearby edge or lies outside the cell's row, where it is
    below every ray or above every ray. `steps` lists the y coordinates of endpoints that can lie above a ray.
    """
    ring_keys = ["feature", "polygon_no", "ring_no"]
    next_vertices_sql = "concat(slice(ring, 2, size(ring)), slice(ring, 1, 1))"
    band_entry_sql = "struct(struct(x1, y1, x2, y2) AS edge, column1, column2, row1, row2, west, east)"
    # Orient every edge northward, so that polygons sharing an edge agree on which side a point lies.
    edges_df = (
        rings_df.selectExpr(
            *ring_keys, f"inline(arrays_zip(ring, {next_vertices_sql})) AS (a, b)"
        )
        .selectExpr(
            *ring_keys,
            "if(a[1] <= b[1], a, b) AS low",
            "if(a[1] <= b[1], b, a) AS high",
        )
        .selectExpr(
            *ring_keys, "low[0] AS x1", "low[1] AS y1", "high[0] AS x2", "high[1] AS y2"
        )
    )
    bands_df = (
        grid.with_cells(
            edges_df, {"x1": "column1", "x2": "column2"}, {"y1": "row1", "y2": "row2"}
        )
        .selectExpr(
            "*", "least(column1, column2) AS west", "greatest(column1, column2) AS east"
        )
        .selectExpr("*", "explode(sequence(row1, row2)) AS _row")
        .groupBy(*ring_keys, "_row")
        .agg(expr(f"collect_list({band_entry_sql}) AS band"))
    )
    return (
        bands_df.selectExpr(
            "*",
            "explode(sequence(array_min(band.west), array_max(band.east))) AS _column",
        )
        .selectExpr(
            "*", "filter(band, e -> e.west <= _column AND _column <= e.east) AS near"
        )
        .selectExpr(
            *(
                "_column",
                "_row",
                "feature",
                "polygon_no",
                "ring_no > 0 AS is_hole",
                "near.edge AS edges",
            ),
            """concat(filter(near, e -> e.column1 > _column AND e.row1 = _row).edge.y1,
                      filter(near, e -> e.column2 > _column AND e.row2 = _row).edge.y2,
                      array_repeat(double('infinity'), size(filter(band, e -> e.west > _column AND e.row2 > _row)) % 2))
               AS steps""",
        )
    )
