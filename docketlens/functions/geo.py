"""Web-mercator projection of nested polygon arrays, as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6378137.0
MAX_LATITUDE = 85.05112878


def _map_points(polygons: Column, fn) -> Column:
    return F.transform(polygons, lambda poly: F.transform(poly, lambda ring: F.transform(ring, fn)))


def to_mercator(polygons: Column) -> Column:
    """Degrees (x = longitude, y = latitude) to EPSG:3857 metres."""
    def point(p):
        lat = F.least(F.greatest(p["y"], F.lit(-MAX_LATITUDE)), F.lit(MAX_LATITUDE))
        x = F.lit(EARTH_RADIUS_M) * F.radians(p["x"])
        y = F.lit(EARTH_RADIUS_M) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))
        return F.struct(x.alias("x"), y.alias("y"))
    return _map_points(polygons, point)


def to_degrees(polygons: Column) -> Column:
    """EPSG:3857 metres back to longitude and latitude degrees."""
    def point(p):
        lon = F.degrees(p["x"] / EARTH_RADIUS_M)
        lat = F.degrees(2 * F.atan(F.exp(p["y"] / EARTH_RADIUS_M)) - F.lit(math.pi / 2))
        return F.struct(lon.alias("x"), lat.alias("y"))
    return _map_points(polygons, point)


def geojson_coordinates(polygons: Column, geometry_type: Column) -> Column:
    """GeoJSON coordinates text for a Polygon (first polygon) or MultiPolygon."""
    as_pairs = _map_points(polygons, lambda p: F.array(p["x"], p["y"]))
    return F.when(geometry_type == "Polygon", F.to_json(as_pairs[0])).otherwise(F.to_json(as_pairs))
