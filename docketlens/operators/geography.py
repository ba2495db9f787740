"""District map: counts joined to districts and shapes, heat scale, and
boundary projection and simplification."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlens import schemas
from docketlens.functions.colors import heat_color
from docketlens.functions.geo import to_degrees, to_mercator
from docketlens.operators.counts import court_counts
from docketlens.functions.simplify import simplify_ring
from docketlens.selection import Selection

SIMPLIFY_TOLERANCE_M = 2500.0


def district_filings(cases: DataFrame, court_lookup: DataFrame, shapes: DataFrame,
                     sel: Selection) -> DataFrame:
    """Court counts with district name and shape; both joins are inner, so
    courts without a district and districts without a shape drop out."""
    counts = court_counts(cases, sel)
    lookup = court_lookup.select(F.lower("court_slug").alias("court_slug"), "district")
    return (counts.join(lookup, "court_slug")
            .join(shapes.select("district", "polygons"), "district")
            .select("court_slug", "district", "filings", "polygons"))


def district_heat_scale(mapped: DataFrame) -> DataFrame:
    """Min-max scaled counts (0 when all are equal) and their ramp colour.

    The min and max are a window over the mapped courts: one row per court.
    """
    everything = Window.partitionBy()
    lo, hi = F.min("filings").over(everything), F.max("filings").over(everything)
    scaled = mapped.withColumn("lo", lo).withColumn("hi", hi)
    scale = F.when(F.col("hi") == F.col("lo"), F.lit(0.0)).otherwise(
        (F.col("filings") - F.col("lo")).cast("double") / (F.col("hi") - F.col("lo")))
    return (scaled.withColumn("scale", scale)
            .select("court_slug", "district", "filings", "scale", heat_color(F.col("scale")).alias("color")))


def reproject_boundaries(shapes: DataFrame) -> DataFrame:
    """Shapes in web-mercator metres; nesting and point order are kept."""
    return shapes.select("district", "geometry_type", to_mercator(F.col("polygons")).alias("polygons"))


def unproject_boundaries(shapes: DataFrame) -> DataFrame:
    return shapes.select("district", "geometry_type", to_degrees(F.col("polygons")).alias("polygons"))


def simplify_boundaries(projected: DataFrame, tolerance: float = SIMPLIFY_TOLERANCE_M) -> DataFrame:
    """Douglas-Peucker simplification of every ring, keeping rings valid.

    Rings are exploded with their positions and spread over tasks by a hash
    of (district, polygon, ring), so one large multipolygon does not sit in
    one task; each ring is simplified in a vectorized pandas batch and the
    shapes are reassembled in their original order.
    """
    rings = (projected
             .select("district", "geometry_type", F.posexplode("polygons").alias("pi", "poly"))
             .select("district", "geometry_type", "pi", F.posexplode("poly").alias("ri", "ring"))
             .select("district", "geometry_type", "pi", "ri", F.col("ring.x").alias("xs"), F.col("ring.y").alias("ys")))
    n = projected.sparkSession.sparkContext.defaultParallelism
    spread = rings.repartition(max(1, n), "district", "pi", "ri")
    simplified = spread.mapInPandas(
        lambda batches: _simplify_batches(batches, tolerance),
        "district string, geometry_type string, pi int, ri int, xs array<double>, ys array<double>")
    simplified = simplified.withColumn("ring", F.arrays_zip(F.col("xs").alias("x"), F.col("ys").alias("y")))
    polys = (simplified.groupBy("district", "geometry_type", "pi")
             .agg(F.array_sort(F.collect_list(F.struct("ri", "ring"))).alias("rs"))
             .select("district", "geometry_type", "pi", F.transform("rs", lambda r: r["ring"]).alias("poly")))
    return (polys.groupBy("district", "geometry_type")
            .agg(F.array_sort(F.collect_list(F.struct("pi", "poly"))).alias("ps"))
            .select("district", "geometry_type",
                    F.transform("ps", lambda p: p["poly"]).cast(schemas.POLYGONS).alias("polygons")))


def _simplify_batches(batches, tolerance: float):
    for pdf in batches:
        kept = [simplify_ring(xs, ys, tolerance) for xs, ys in zip(pdf["xs"], pdf["ys"])]
        yield pdf.assign(xs=[xs for xs, _ in kept], ys=[ys for _, ys in kept])
