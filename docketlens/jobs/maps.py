"""District map data and boundary simplification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketlens.operators import geography
from docketlens.selection import Selection
from docketlens.session import run_folder
from docketlens.sources.geojson import read_district_geojson as read_features, read_map_files, write_district_geojson
from docketlens.sources.tables import read_table
from docketlens.sources.versions import publish, stored_tables


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _mapped(spark: SparkSession, tables_dir: str, sel: Selection) -> DataFrame:
    return geography.district_filings(_t(spark, tables_dir, "cases"), _t(spark, tables_dir, "court_lookup"),
                                      _t(spark, tables_dir, "district_shapes"), sel)


def district_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per mapped court with district name and shape."""
    return _mapped(spark, tables_dir, Selection())


_MAPPED_CTE = """
WITH n AS (SELECT court_slug, COUNT(*) AS filings FROM cases WHERE filing_date IS NOT NULL GROUP BY 1),
m AS (SELECT n.court_slug, l.district, n.filings, s.polygons
      FROM n JOIN court_lookup l ON lower(l.court_slug) = n.court_slug
      JOIN district_shapes s ON s.district = l.district)
"""

DISTRICT_FILINGS_SQL = _MAPPED_CTE + "SELECT court_slug, district, filings, polygons FROM m"


def district_heat_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled counts and heat colours of every mapped court."""
    return geography.district_heat_scale(_mapped(spark, tables_dir, Selection()))


def _channel(i: int) -> str:
    stops = ((255, 255, 255), (255, 138, 37), (122, 29, 0))
    a, b, c = stops[0][i], stops[1][i], stops[2][i]
    return (f"CAST(floor(CASE WHEN scale <= 0.5 THEN {a} + ({b - a}) * scale / 0.5 "
            f"ELSE {b} + ({c - b}) * (scale - 0.5) / 0.5 END + 0.5) AS INTEGER)")


HEAT_SCALE_SQL = _MAPPED_CTE + f"""
, s AS (SELECT court_slug, district, filings,
              CASE WHEN MAX(filings) OVER () = MIN(filings) OVER () THEN 0.0
                   ELSE (filings - MIN(filings) OVER ())::DOUBLE / (MAX(filings) OVER () - MIN(filings) OVER ())
              END AS scale FROM m)
SELECT court_slug, district, filings, scale,
       printf('#%02x%02x%02x', {_channel(0)}, {_channel(1)}, {_channel(2)}) AS color
FROM s
"""


def reproject_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District shapes in web-mercator metres."""
    return geography.reproject_boundaries(_t(spark, tables_dir, "district_shapes"))


REPROJECT_SQL = """
SELECT district, geometry_type,
       list_transform(polygons, lambda poly: list_transform(poly, lambda ring: list_transform(ring, lambda p: {
         'x': 6378137.0 * radians(p.x),
         'y': 6378137.0 * ln(tan(pi() / 4 + radians(least(greatest(p.y, -85.05112878), 85.05112878)) / 2))
       }))) AS polygons
FROM district_shapes
"""


def simplify_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected shapes simplified to a 2,500 m maximum deviation."""
    return geography.simplify_boundaries(reproject_boundaries(spark, tables_dir))


def simplify_district_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The light district map in degrees, written as GeoJSON feature lines."""
    light = geography.unproject_boundaries(simplify_boundaries(spark, tables_dir))
    path = run_folder(spark, "district_map")
    write_district_geojson(light, path)
    return read_features(spark, path)


def read_district_geojson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and shapes of all districts in the map files. Files that can't be read
    are kept with the reason as the stored table ``unreadable_maps``."""
    found = publish(read_map_files(_t(spark, tables_dir, "boundary_files")), run_folder(spark, "map_files"), "features")
    publish(found.where("reason is not null").select("file_id", "reason"), stored_tables(spark, tables_dir), "unreadable_maps")
    return found.where("reason is null").drop("reason")
