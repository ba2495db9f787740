"""Near-duplicate vectors by sorted projection passes.

Each pass orders all vectors by a code, the signs of their projections on random
directions, and compares each with the neighbours in its window and the next one. A run
of equal codes that is longer than a window is compared whole, in blocks, so two vectors
of one code always meet. They share a code with a probability that depends on their angle
alone, which bounds the share of links missed however the vectors are spread. Links found
in all passes are united to groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlens.llm.components import connected_components
from docketlens.llm.tables import stored

COSINE = 0.95
CELL = 1024
MISSED = 0.005
WINDOW = 1024
_COARSE_BITS = 10
_MOST_BITS = 31
_CHUNK = 512


def code_bits(n_vectors: int, cell: int = CELL) -> int:
    """Bits that leave evenly spread vectors in cells of at most ``cell``."""
    return min(_MOST_BITS, math.ceil(math.log2(max(1, n_vectors / cell))))


def passes_needed(bits: int, cosine: float = COSINE, missed: float = MISSED) -> int:
    """Passes after which a pair at exactly ``cosine`` had different codes in every
    one with a probability of at most ``missed``."""
    together = (1 - math.acos(min(1.0, cosine)) / math.pi) ** bits
    return 1 if together == 1 else math.ceil(math.log(missed) / math.log(1 - together))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _by_size(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch's rows by the length of their vectors."""
    sizes = batch.column(column).value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        yield batch if (sizes == size).all() else batch.filter(pa.array(sizes == size))


def _codes(passes: int, bits: int):
    """(vec_id, size, codes, vector, copies), with one code per pass."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _by_size(whole, 1):
                vectors = _matrix(batch.column(1))
                n, size = vectors.shape
                directions = np.random.default_rng([size, passes]).standard_normal((size, passes * bits))
                signs = (vectors @ directions > 0).reshape(n, passes, bits)
                code = (signs @ (1 << np.arange(bits, dtype=np.int64))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.full(n, size, np.int32)),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, code.size + 1, passes, dtype=np.int32)), pa.array(code.ravel())), batch.column(1), batch.column(2)],
                    ["vec_id", "size", "codes", "vector", "copies"])

    return codes


def _met(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether vectors at these places of a pass were compared in it: in one window or
    long run, or in neighbouring windows, which have even numbers."""
    return (a == b) | (np.abs(a - b) == 2) & (a % 2 == 0) & (b % 2 == 0)


def _roots(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The first member of each one's group, given links (i, j)."""
    root = np.arange(size)
    while True:
        before = root.copy()
        np.minimum.at(root, i, root[j])
        np.minimum.at(root, j, root[i])
        root = root[root]
        if (root == before).all():
            return root


def _links(cosine: float):
    """What a window adds: for each vector the number of others it is linked to that no
    earlier pass has compared it with, and the first vector such links lead to. This is a
    row per vector at most, however many links there are."""

    def links(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        turn, place, x, y = (key[i].as_py() for i in (0, 2, 3, 4))
        rows = rows.sort_by("vec_id").combine_chunks()
        ids, side, copies = (rows[name].to_numpy() for name in ("vec_id", "side", "copies"))
        places = rows["places"].chunk(0).flatten().to_numpy().reshape(len(ids), -1)[:, :turn]
        unit = _matrix(rows["vector"].chunk(0))
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        if place % 2 == 0 or x == y:
            right = np.arange(len(ids))
        first, second = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at in range(0, len(left), _CHUNK):
            i, j = np.nonzero(unit[left[at:at + _CHUNK]] @ unit[right].T >= cosine)
            i, j = left[at + i], right[j]
            new = ((side[j] == 1) | (i < j)) & ~_met(places[i], places[j]).any(axis=1)
            first.append(i[new])
            second.append(j[new])
        i, j = np.concatenate(first), np.concatenate(second)
        others = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        linked = others > 0
        return pa.table({"node": ids[linked], "others": others[linked].astype(np.int64), "root": ids[_roots(len(ids), i, j)][linked]})

    return links


def _places(coded: DataFrame, bits: int, window: int) -> DataFrame:
    """(vec_id, places, runs): in each pass the window of each vector, or the run of
    equal codes it is in if that is longer than a window, and the run's number of blocks.

    Only codes with their counts are put in order, in two steps: first ranges of codes,
    then the codes of each range.
    """
    each = coded.select("vec_id", "size", F.posexplode("codes").alias("pass", "code"))
    cells = stored(each.groupBy("pass", "size", "code").agg(F.count("*").alias("n"))
                   .withColumn("range", F.shiftright("code", max(0, bits - _COARSE_BITS))), "vector-cells")
    before = lambda *keys: Window.partitionBy("pass", "size", *keys).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (cells.groupBy("pass", "size", "range").agg(F.sum("n").alias("n"))
              .select("pass", "size", "range", F.coalesce(F.sum("n").over(before().orderBy("range")), F.lit(0)).alias("start")))
    start = F.col("start") + F.coalesce(F.sum("n").over(before("range").orderBy("code")), F.lit(0))
    long = F.col("n") > window
    ordered = cells.join(ranges, ["pass", "size", "range"]).withColumn("start", start).select(
        "pass", "size", "code", F.when(long, 2 * F.col("start") + 1).otherwise(2 * F.floor(F.col("start") / window)).alias("place"),
        F.when(long, F.ceil(F.col("n") / window)).otherwise(1).alias("run"))
    found = each.join(ordered, ["pass", "size", "code"]).groupBy("vec_id").agg(F.sort_array(F.collect_list(F.struct("pass", "place", "run"))).alias("all"))
    return found.select("vec_id", F.col("all.place").alias("places"), F.col("all.run").alias("runs"))


def _compared(coded: DataFrame, bits: int, cosine: float, window: int) -> DataFrame:
    """(node, others, root) from all windows of all passes. A window's vectors are on its
    left side and those of the next on its right; of a long run, each pair of blocks is
    one group."""
    placed = stored(coded.drop("codes").join(_places(coded, bits, window), "vec_id"), "placed-vectors")
    each = placed.select("*", F.posexplode("places").alias("pass", "place")).withColumn("run", F.col("runs")[F.col("pass")])
    block = F.pmod(F.xxhash64("vec_id"), F.col("run"))
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    group = lambda place, x, y, side: F.struct(place.alias("at"), x.alias("x"), y.alias("y"), side.cast("int").alias("side"))
    own = F.array(group(F.col("place"), zero, one, zero), group(F.col("place") - 2, zero, one, one))
    blocks = F.transform(F.sequence(zero, F.col("run") - 1), lambda other: group(F.col("place"), F.least(block, other), F.greatest(block, other), (block > other).cast("long")))
    groups = each.withColumn("group", F.explode(F.when(F.col("place") % 2 == 0, own).otherwise(blocks))).where("group.at >= 0")
    return (groups.select("pass", "size", "group.*", "vec_id", "copies", "places", "vector")
            .groupBy("pass", "size", "at", "x", "y").applyInArrow(_links(cosine), "node long, others long, root long"))


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 cosine: float = COSINE, missed: float = MISSED, cell: int = CELL, window: int = WINDOW) -> DataFrame:
    """Links between vectors at a cosine of at least ``cosine`` and the groups they form.

    Returns (vec_id, n_links, component_id, kept), one row per input row with an
    id. ``n_links`` counts the other vectors linked directly; ``component_id`` is
    the smallest id that links lead to. Equal vectors are compared once and
    counted in full. A link at exactly ``cosine`` is missed with a probability of at most
    ``missed``, and closer ones less; 0 compares all vectors with each other. Null, empty and zero vectors, and those with a null or
    non-finite component, link with nothing, as do vectors of different lengths.
    """
    given = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")).where("vec_id is not null")
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall("vector", number) & F.exists("vector", lambda x: x != 0)
    keyed = given.withColumn("usable", F.coalesce(usable, F.lit(False)))
    sound = keyed.where("usable").drop("usable")
    hashes = [F.xxhash64("vector").alias("hash"), F.xxhash64(F.lit(1), "vector").alias("check")]
    copies = stored(sound.select("vec_id", *hashes).groupBy("hash", "check").agg(F.min("vec_id").alias("first"), F.count("*").alias("n")), "vector-copies")
    distinct = (sound.join(copies.select(F.col("first").alias("vec_id"), F.col("n").alias("copies")), "vec_id")
                .dropDuplicates(["vec_id"]).select("vec_id", "vector", "copies"))
    bits = code_bits(copies.count(), cell) if missed else 0
    kind = dict(vectors.dtypes)[vector_col]
    coded = stored(distinct.mapInArrow(_codes(passes_needed(bits, cosine, missed), bits), f"vec_id long, size int, codes array<int>, vector {kind}, copies long"), "coded-vectors")
    links = stored(_compared(coded, bits, cosine, window), "vector-links")
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    others = links.groupBy(F.col("node").alias("a")).agg(F.sum("others").alias("others"))
    groups = (copies.join(others, copies["first"] == others["a"], "left").join(roots, copies["first"] == roots["node"], "left")
              .select("hash", "check", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("root", "first").alias("component_id")))
    found = sound.select("vec_id", *hashes).join(groups, ["hash", "check"]).select("vec_id", "n_links", "component_id")
    alone = keyed.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
