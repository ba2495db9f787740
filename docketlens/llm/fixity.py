"""Fixity audit of web archives by Merkle trees.

A record's leaf is the hash of its bytes. Leaves are ordered by offset, and every
range of offsets has the hash of what lies in it, up to one root per archive. Two
replicas with equal roots are equal; where roots differ, only the ranges that
differ are opened, level by level, until the damaged records are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlens.llm.tables import stored

LEAF_BITS, STEP_BITS = 18, 4
RECORDS_PER_ARCHIVE = 5000


def warc_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 per_archive: int = RECORDS_PER_ARCHIVE) -> DataFrame:
    """Pages as WARC response records: (archive, record_id, record).

    Archives hold ``per_archive`` consecutive ids each. A null address or page is
    empty; rows without an id are left out.
    """
    body = F.encode(F.coalesce(F.col(html_col), F.lit("")), "utf-8")
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.col(id_col).cast("string"),
                    F.lit(">\r\nWARC-Target-URI: "), F.coalesce(F.col(url_col), F.lit("")),
                    F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return pages.where(F.col(id_col).isNotNull()).select(
        F.floor(F.col(id_col) / per_archive).alias("archive"), F.col(id_col).cast("long").alias("record_id"),
        F.concat(F.encode(head, "utf-8"), body, F.encode(F.lit("\r\n\r\n"), "utf-8")).alias("record"))


def record_hashes(records: DataFrame) -> DataFrame:
    """The leaves: (archive, record_id, copy, offset, length, digest).

    Records lie one after the other by id; equal ids are told apart by ``copy``. Records
    are hashed where they are read, and only hashes and lengths are put in order.
    """
    record = F.coalesce("record", F.lit(b""))
    leaves = records.select("archive", "record_id", F.octet_length(record).cast("long").alias("length"), F.sha2(record, 256).alias("digest"))
    in_archive = Window.partitionBy("archive").orderBy("record_id", "digest")
    before = F.sum("length").over(in_archive.rowsBetween(Window.unboundedPreceding, -1))
    copy = F.row_number().over(in_archive) - F.rank().over(Window.partitionBy("archive").orderBy("record_id"))
    return leaves.select("archive", "record_id", copy.alias("copy"), F.coalesce(before, F.lit(0)).alias("offset"), "length", "digest")


def _ranges(children: DataFrame, place, level: int) -> DataFrame:
    """Hash of each range over its children in the order of their offsets."""
    return (children.groupBy("archive", place.alias("place"))
            .agg(F.sort_array(F.collect_list(F.struct(F.col("place" if level else "offset").alias("at"), "digest"))).alias("parts"))
            .select("archive", F.lit(level).alias("level"), "place", F.sha2(F.to_json("parts"), 256).alias("digest")))


def merkle_tree(leaves: DataFrame) -> DataFrame:
    """Inner nodes (archive, level, place, digest): level 0 spans 2**18 bytes of
    offsets, each further one 16 times as many, up to one root per archive."""
    longest = leaves.agg(F.max("offset")).first()[0] or 0
    nodes = stored(_ranges(leaves, F.shiftright("offset", LEAF_BITS), 0), "merkle")
    tree, level = nodes, 0
    while longest >> (LEAF_BITS + STEP_BITS * level):
        level += 1
        nodes = stored(_ranges(nodes, F.shiftright("place", STEP_BITS), level), "merkle")
        tree = tree.union(nodes)
    return tree


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which a replica differs from the original.

    Both have (archive, record_id, record). Returns (archive, record_id, state, offset,
    length, replica_offset, replica_length) with state ``changed``, ``missing`` or
    ``extra``, one row per damaged record. A record of another length moves all that
    follow it in its archive: their ranges are opened, but records that only moved are
    whole and give no row. A null record is empty; an archive that only one side has is
    wholly missing or extra.
    """
    leaves = [stored(record_hashes(side), "leaves") for side in (original, replica)]
    ours, theirs = (merkle_tree(side) for side in leaves)
    top = max(side.agg(F.max("level")).first()[0] or 0 for side in (ours, theirs))
    open_ranges = None
    for level in range(top, -1, -1):
        a, b = (side.where(F.col("level") == level).select("archive", "place", F.col("digest").alias(name))
                for side, name in ((ours, "ours"), (theirs, "theirs")))
        if open_ranges is not None:
            a, b = (side.withColumn("above", F.shiftright("place", STEP_BITS)).join(open_ranges, ["archive", "above"], "left_semi").drop("above") for side in (a, b))
        differ = a.join(b, ["archive", "place"], "full").where(~F.col("ours").eqNullSafe(F.col("theirs")))
        open_ranges = stored(differ.select("archive", F.col("place").alias("above")), "differing-ranges")
    a, b = (side.withColumn("above", F.shiftright("offset", LEAF_BITS)).join(open_ranges, ["archive", "above"], "left_semi").drop("above") for side in leaves)
    b = b.select("archive", "record_id", "copy", *(F.col(name).alias(f"replica_{name}") for name in ("offset", "length", "digest")))
    state = F.when(F.col("digest").isNull(), "extra").when(F.col("replica_digest").isNull(), "missing").otherwise("changed")
    return (a.join(b, ["archive", "record_id", "copy"], "full").where(~F.col("digest").eqNullSafe(F.col("replica_digest")))
            .select("archive", "record_id", state.alias("state"), "offset", "length", "replica_offset", "replica_length"))
