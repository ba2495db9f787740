"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (long a, long b) that isn't the
    smallest of its component; root is that smallest node.

    Large-star and small-star steps alternate: each hangs a node's neighbours
    on its smallest neighbour, until only stars are left. The number of steps
    grows with the logarithm of a component's width, no step makes more links
    than it reads, and nothing but a checksum reaches the driver.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links")
    before = None
    while True:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = (both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("least").alias("root")),
                                           F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("edge"))
                 .select("edge.*").where("node <> root").distinct())
        edges = stored(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.expr("xxhash64(node, root) % 1000000007"))).first()
        if now == before:
            return edges
        before = now
