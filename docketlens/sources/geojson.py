"""District boundaries as GeoJSON: our own files with a feature per line, and whole
map files in the layouts that other tools export."""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens import schemas
from docketlens.functions.geo import geojson_coordinates

_FEATURE = ("struct<properties:struct<NAME:string>, "
            "geometry:struct<type:string, coordinates:string>>")


def write_district_geojson(shapes: DataFrame, path: str) -> None:
    """Write ``(district, geometry_type, polygons)`` as GeoJSON Feature lines
    with the district as the ``NAME`` property."""
    geometry = F.concat(F.lit('{"type": "'), F.col("geometry_type"), F.lit('", "coordinates": '),
                        geojson_coordinates(F.col("polygons"), F.col("geometry_type")), F.lit("}"))
    line = F.concat(F.lit('{"type": "Feature", "properties": '),
                    F.to_json(F.struct(F.col("district").alias("NAME"))),
                    F.lit(', "geometry": '), geometry, F.lit("}"))
    shapes.select(line.alias("value")).write.mode("overwrite").text(path)


def read_district_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Read Feature lines back to ``(district, geometry_type, polygons)``;
    a Polygon's rings become a one-polygon list."""
    feat = spark.read.text(path).select(F.from_json("value", _FEATURE).alias("f"))
    coords = F.col("f.geometry.coordinates")
    as_multi = F.from_json(coords, "array<array<array<array<double>>>>")
    as_poly = F.from_json(coords, "array<array<array<double>>>")
    nested = F.when(F.col("f.geometry.type") == "Polygon", F.array(as_poly)).otherwise(as_multi)
    points = F.transform(nested, lambda poly: F.transform(poly, lambda ring: F.transform(
        ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))))
    return feat.select(F.col("f.properties.NAME").alias("district"),
                       F.col("f.geometry.type").alias("geometry_type"),
                       points.cast(schemas.POLYGONS).alias("polygons"))


_POINTS = pa.list_(pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))))


def _no_number(text: str):
    raise ValueError(f"{text} is no JSON number")


def _object(text: str, kind: str) -> dict[str, Any]:
    """A JSON object of the given ``type``; anything else is a ValueError."""
    found = json.loads(text, parse_constant=_no_number)
    if not isinstance(found, dict) or found.get("type") != kind:
        raise ValueError(f"no {kind}")
    return found


def features_of(body: str) -> list[Any]:
    """The features of a map file: a collection, or a feature per line. Raises a
    ValueError that says why a file is neither."""
    try:
        features = _object(body, "FeatureCollection").get("features")
    except ValueError:
        lines = [line for line in body.split("\n") if line.strip()]
        if not lines:
            raise ValueError("empty file") from None
        features = [_object(line, "Feature") for line in lines]
    if not isinstance(features, list):
        raise ValueError("collection without a list of features")
    return features


def _field(value: Any, name: str) -> Any:
    return value.get(name) if isinstance(value, dict) else None


def _shape(feature: Any) -> tuple[str | None, list | None]:
    """Geometry type and polygons, whatever else the feature holds."""
    geometry = _field(feature, "geometry")
    kind, parts = _field(geometry, "type"), _field(geometry, "coordinates")
    if kind not in ("Polygon", "MultiPolygon") or parts is None:
        return kind, None
    polygons = [parts] if kind == "Polygon" else parts
    return kind, [[[{"x": float(point[0]), "y": float(point[1])} for point in ring] for ring in polygon] for polygon in polygons]


def _file_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per feature, or one with the ``reason`` for a file that can't be read."""
    for batch in batches:
        for number, body in zip(batch.column(0), batch.column(1)):
            try:
                features = features_of(body.as_py() or "")
                rows = [(i, _field(_field(f, "properties"), "NAME"), *_shape(f), None) for i, f in enumerate(features, 1)]
            except (ValueError, TypeError, LookupError, RecursionError) as error:
                rows = [(None, None, None, None, str(error)[:200])]
            position, district, kind, polygons, reason = zip(*rows) if rows else [[]] * 5
            names = [None if name is None else name if isinstance(name, str) else json.dumps(name) for name in district]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number.as_py()] * len(rows), pa.int64()), pa.array(position, pa.int32()), pa.array(names, pa.string()),
                 pa.array(kind, pa.string()), pa.array(polygons, _POINTS), pa.array(reason, pa.string())],
                ["file_id", "position", "district", "geometry_type", "polygons", "reason"])


def read_map_files(files: DataFrame) -> DataFrame:
    """The features of whole map files, given as (file_id, body).

    Returns (file_id, position, district, geometry_type, polygons, reason), one row per
    feature with its place in the file, and one row with only a ``reason`` per unreadable
    file. Polygons and multipolygons have the same nesting; points keep their first two
    numbers. Other geometries keep their type only. A file is read by one task, since its
    layout shows only at its end, and its features are written feature by feature.
    """
    polygons = schemas.POLYGONS.simpleString()
    return files.select("file_id", "body").mapInArrow(
        _file_features, f"file_id long, position int, district string, geometry_type string, polygons {polygons}, reason string")
