"""Stored docket entries and parties, and map files in the layouts of other tools."""

import json

from pyspark.sql import functions as F

from docketlens.jobs import maps
from docketlens.operators.integrity import constraint_violations
from docketlens.session import run_folder
from docketlens.sources.child_tables import append_children
from docketlens.sources.geojson import read_map_files
from docketlens.sources.tables import read_table
from docketlens.sources.versions import stored_tables


def test_later_loads_add_new_keys_and_set_orphans_aside_once(spark):
    folder = run_folder(spark, "children-test")
    cases = spark.createDataFrame([(1,)], "case_id long")
    made = lambda rows: spark.createDataFrame(rows, "filing_id long, case_id long, note string")
    first = made([(1, 1, "b"), (1, 1, None), (2, 9, "lost"), (3, None, "lost too"), (2, 1, "kept")])
    assert sorted(tuple(r) for r in append_children(first, cases, folder, "filing_id").collect()) == [(1, 1, None), (2, 1, "kept")]
    append_children(first, cases, folder, "filing_id")
    later = append_children(made([(1, 1, "a"), (4, 1, "new")]), cases, folder, "filing_id")
    assert sorted(r.filing_id for r in later.collect()) == [1, 2, 4]
    assert sorted(r.note for r in spark.read.parquet(f"{folder}/quarantine").collect()) == ["lost", "lost too"]


def _plain(body):
    """What a map file holds, by its description."""
    try:
        whole = json.loads(body)
        features = whole["features"] if whole["type"] == "FeatureCollection" else [whole]
    except ValueError:
        try:
            features = [json.loads(line) for line in body.splitlines() if line.strip()]
        except ValueError:
            return
    for i, feature in enumerate(features, 1):
        shape = feature.get("geometry") or {}
        polygons = {"Polygon": lambda c: [c], "MultiPolygon": lambda c: c}.get(shape.get("type"), lambda c: None)(shape.get("coordinates"))
        yield i, (feature.get("properties") or {}).get("NAME"), shape.get("type"), polygons and [[[(float(p[0]), float(p[1])) for p in ring] for ring in poly] for poly in polygons]


def test_all_map_files_are_read_or_listed(spark, sf001, odd):
    for tables in (sf001, odd):
        got = {(r.file_id, r.position): (r.district, r.geometry_type, r.polygons and [[[tuple(p) for p in ring] for ring in poly] for poly in r.polygons])
               for r in maps.read_district_geojson(spark, tables).collect()}
        files = read_table(spark, tables, "boundary_files").collect()
        assert got == {(f.file_id, i): rest for f in files for i, *rest in map(tuple, _plain(f.body)) for rest in [tuple(rest)]}
        unreadable = {r.file_id for r in read_table(spark, stored_tables(spark, tables), "unreadable_maps").collect()}
        assert unreadable == {f.file_id for f in files if '"features": []' not in f.body} - {file for file, _ in got}


def test_layouts_and_damage(spark):
    square = [[[0, 0, 7], [1, 0], [1, 1], [0, 0]]]
    feature = lambda name, shape: {"type": "Feature", "properties": {"NAME": name}, "geometry": shape}
    areas = [feature("A é", {"type": "Polygon", "coordinates": square}), feature("B", {"type": "MultiPolygon", "coordinates": [square]}),
             feature(None, {"type": "Point", "coordinates": [1, 2]}), feature("D", None), {"type": "Feature", "properties": None, "geometry": None}]
    lines = "\r\n".join(json.dumps(a, ensure_ascii=False) for a in areas) + "\r\n \r\n"
    whole = json.dumps({"features": areas, "type": "FeatureCollection"}, indent=1)
    bodies = [lines, whole, whole[:-9], lines + "{", "<html>", None, whole + "x", '{"type": "FeatureCollection"}', "[" * 200_000, '{"type": "Feature", "geometry": {"type": "Polygon", "coordinates": [[["x"]]]}}']
    rows = read_map_files(spark.createDataFrame(list(enumerate(bodies)), "file_id long, body string")).collect()
    of = lambda n: [(r.position, r.district, r.geometry_type, r.polygons) for r in rows if r.file_id == n and r.reason is None]
    assert of(0) == of(1) and [r[:3] for r in of(0)] == [(1, "A é", "Polygon"), (2, "B", "MultiPolygon"), (3, None, "Point"), (4, "D", None), (5, None, None)]
    assert of(0)[0][3] == of(0)[1][3] and of(0)[2][3] is None
    assert {r.file_id for r in rows if r.reason} == set(range(2, 10))


def test_primary_keys_are_checked_in_all_shuffle_partitions(spark):
    cases = spark.range(10).selectExpr("id AS case_id", "'u' AS url", "'c' AS court_slug")
    twice = spark.range(2000).selectExpr("id div 2 AS filing_id", "id div 2 AS party_id", "id div 2 AS case_id")
    found = constraint_violations(cases, twice, twice, cases.select("case_id")).withColumn("task", F.spark_partition_id())
    rows = {r.rule: (r.n, r.least, r.tasks) for r in found.groupBy("rule").agg(
        F.count("*").alias("n"), F.min("rows").alias("least"), F.count_distinct("task").alias("tasks")).collect()}
    assert {rule: row[:2] for rule, row in rows.items()} == {"primary_key": (2000, 2), "foreign_key": (2 * 990, 2)}
    assert rows["primary_key"][2] == 8
