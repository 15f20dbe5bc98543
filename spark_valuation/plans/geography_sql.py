"""DuckDB reference queries for the boundary and district jobs."""

from spark_valuation.plans.common_sql import (
    SALES,
    point_in_polygon_cte,
    first_district_sql,
)

_BOUNDARY_CTES = """
accepted AS MATERIALIZED (
    SELECT file_name, document, coalesce(document ->> '$.crs.properties.name', 'CRS84') AS crs
    FROM (SELECT file_name, try_cast(geojson AS JSON) AS document FROM boundary_files)
    WHERE document IS NOT NULL AND (crs LIKE '%CRS84' OR crs LIKE '%:4326' OR crs LIKE '%:3857')),
shapes AS MATERIALIZED (
    SELECT file_name, crs, feature_no, feature ->> '$.properties.DistrictName' AS district_name,
           feature ->> '$.properties.DistrictType' AS district_type, feature ->> '$.geometry.type' AS kind,
           feature -> '$.geometry.coordinates' AS coordinates
    FROM (SELECT file_name, crs, unnest(features) AS feature, (generate_subscripts(features, 1) - 1)::INT AS feature_no
          FROM (SELECT file_name, crs, document -> '$.features[*]' AS features FROM accepted))
    WHERE kind IN ('Polygon', 'MultiPolygon')),
delivered AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY file_name, feature_no) AS district_id, * EXCLUDE (crs, kind, coordinates),
           [[[if(crs LIKE '%:3857', [degrees(v[1] / 6378137), degrees(atan(sinh(v[2] / 6378137)))], v[:2])
              FOR v IN ring] FOR ring IN polygon]
            FOR polygon IN if(kind = 'Polygon', json_array(coordinates), coordinates)::DOUBLE[][][][]] AS polygons
    FROM shapes)"""

LOAD_DISTRICT_BOUNDARIES = f"""
WITH {_BOUNDARY_CTES}
SELECT file_name, feature_no, district_name, district_type, n_polygons, n_rings, count(*)::INT AS n_vertices,
       min(v[1]) AS min_longitude, min(v[2]) AS min_latitude, max(v[1]) AS max_longitude, max(v[2]) AS max_latitude
FROM (SELECT * EXCLUDE (polygons), len(polygons)::INT AS n_polygons, len(flatten(polygons))::INT AS n_rings,
             unnest(flatten(flatten(polygons))) AS v
      FROM delivered)
GROUP BY ALL"""

REPROJECT_BOUNDARY_VERTICES = f"""
WITH {_BOUNDARY_CTES},
by_polygon AS (
    SELECT file_name, feature_no, (generate_subscripts(polygons, 1) - 1)::INT AS polygon_no, unnest(polygons) AS part
    FROM delivered),
by_ring AS (
    SELECT * EXCLUDE (part), (generate_subscripts(part, 1) - 1)::INT AS ring_no, unnest(part) AS ring FROM by_polygon),
by_vertex AS (
    SELECT * EXCLUDE (ring), (generate_subscripts(ring, 1) - 1)::INT AS vertex_no, unnest(ring) AS v FROM by_ring)
SELECT * EXCLUDE (v), v[1] AS longitude, v[2] AS latitude FROM by_vertex"""

JOIN_POINTS_TO_DISTRICTS = f"""
WITH {point_in_polygon_cte("contained")}
SELECT listing_key, longitude, latitude, district_id, district_name, district_type
FROM {SALES} LEFT JOIN contained USING (longitude, latitude)"""

_LOCATED_CTES = f"""
{point_in_polygon_cte("contained")},
located AS (
    SELECT *, coalesce(n, 0)::INT AS n_districts FROM {SALES}
    LEFT JOIN {first_district_sql("contained", "Elementary", "elementary_district")} USING (longitude, latitude)
    LEFT JOIN {first_district_sql("contained", "High", "high_district")} USING (longitude, latitude)
    LEFT JOIN {first_district_sql("contained", "Unified", "unified_district")} USING (longitude, latitude)
    LEFT JOIN (SELECT longitude, latitude, count(*) AS n FROM contained GROUP BY ALL) USING (longitude, latitude))"""

ATTACH_DISTRICTS_BY_TYPE = f"""
WITH {_LOCATED_CTES}
SELECT listing_key, longitude, latitude, elementary_district, high_district, unified_district, n_districts
FROM located"""

DISTRICT_COVERAGE = f"""
WITH {_LOCATED_CTES}
SELECT *, n_unmatched / n_rows AS unmatched_rate, sum(n_unmatched) OVER () / sum(n_rows) OVER () AS overall_rate
FROM (SELECT coalesce(county_or_parish, 'Unknown') AS county_or_parish, count(*) AS n_rows,
             count(*) - count(unified_district) AS n_unmatched,
             count(*) - count(longitude + latitude) AS n_no_coordinates,
             count(longitude + latitude) FILTER (n_districts = 0) AS n_outside
      FROM located WHERE state_or_province = 'CA' GROUP BY 1)"""

DISTRICT_REASSIGNMENT = f"""
WITH {_BOUNDARY_CTES}, {point_in_polygon_cte("earlier")}, {point_in_polygon_cte("later", "delivered")}
SELECT coalesce(old_name, 'Unknown') AS old_district, coalesce(new_name, 'Unknown') AS new_district, count(*) AS n_rows
FROM {SALES}
LEFT JOIN {first_district_sql("earlier", "Unified", "old_name")} USING (longitude, latitude)
LEFT JOIN {first_district_sql("later", "Unified", "new_name")} USING (longitude, latitude)
WHERE old_district <> new_district GROUP BY ALL"""
