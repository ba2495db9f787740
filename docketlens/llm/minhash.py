"""Near-duplicate documents by BagMinHash over five-word shingles.

A document is the multiset of its shingles. Each shingle runs independent
Poisson processes, one for each doubling of its weight; a point has a time, a
register and a height, and counts where the height is below the shingle's
weight. A register keeps its earliest time, so two documents agree in a register
with a probability equal to their weighted Jaccard similarity. A process stops
once it is later than all registers of its document, which is soon for a long
one. Bands of registers give candidates, and each candidate is then verified on
the two multisets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.llm.components import connected_components
from docketlens.llm.tables import stored
from docketlens.llm.words import Hasher, Texts, find_words, mix, signed, sorted_within, text_blocks

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5
#: Documents and shingles that a block has of each side, on average; the work table
#: of a block takes their product on the outside, 32 MB.
OUTSIDE_BLOCK, MEMBER_BLOCK = 128, 1024
OUTSIDE_SHINGLES, MEMBER_SHINGLES = 1 << 18, 1 << 22
#: Short texts take many steps to fill their registers; in larger blocks more of them share each step.
SKETCH_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: Texts, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle hash) of every five-word window; a text of one to four
    words is one shingle."""
    words = find_words(texts)
    size = np.diff(words.ptr)
    text_of = words.text_of()
    at = np.arange(len(text_of))
    length = np.minimum(size, SHINGLE)[text_of]
    start = at - words.ptr[text_of] <= size[text_of] - length
    at, length = at[start], length[start]
    return text_of[start], hasher.windows(hasher.words(texts.data, words), at, length)


def weighted(text: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, shingle) and how often each occurs; both are ordered by text."""
    shingle = sorted_within(text, shingle)
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    head = np.flatnonzero(new)
    return text[head], shingle[head], np.diff(np.append(head, len(text)))


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """Earliest time per text and register; infinite for a text without shingles."""
    levels = np.ceil(np.log2(weight)).astype(np.int64)
    owner = np.repeat(np.arange(len(text)), levels + 1)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(levels + 1) - levels - 1, levels + 1)
    low = np.where(level == 0, 0, 2.0 ** (level - 1))
    width = np.where(level == 0, 1, low)
    seed = mix(shingle[owner] + (level.astype(np.uint64) + np.uint64(1)) * _STEP)
    text, weight = text[owner], weight[owner]
    time = np.zeros(len(owner))
    earliest = np.full((n_texts, registers), np.inf)
    while len(seed):
        seed = mix(seed + _STEP)
        time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / width
        other = mix(seed ^ _STEP)
        counts = low + width * ((other >> np.uint64(32)).astype(np.float64) / 2.0**32) < weight
        np.minimum.at(earliest, (text[counts], (other[counts] & np.uint64(0xFFFFFFFF)).astype(np.int64) % registers), time[counts])
        alive = time < earliest.max(axis=1)[text]
        seed, time, text, weight, low, width = (x[alive] for x in (seed, time, text, weight, low, width))
    return earliest


def _sketches(bands: int, rows: int):
    """(doc_id, bag, check, bands): two hashes of a document's multiset and one
    hash per band of its signature; none of a document without words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        band_hasher = Hasher(seed=2)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in text_blocks(batch.column(1), SKETCH_BYTES):
                n = len(texts.offsets) - 1
                text, shingle, weight = weighted(*shingles(texts, hasher))
                earliest = signatures(text, shingle, weight, n, bands * rows).view(np.uint64).ravel()
                starts = np.arange(0, len(earliest), rows)
                keys = band_hasher.windows(mix(earliest), starts, rows).reshape(n, bands)
                bag = np.zeros((2, n), dtype=np.uint64)
                np.add.at(bag[0], text, mix(shingle) * weight.astype(np.uint64))
                np.add.at(bag[1], text, mix(shingle ^ _STEP) * weight.astype(np.uint64))
                filled = np.zeros(n, dtype=bool)
                filled[text] = True
                keys = signed(keys[filled])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[texts.first:texts.first + n][filled]), pa.array(signed(bag[0])[filled]), pa.array(signed(bag[1])[filled]),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, bands, dtype=np.int32)), pa.array(keys.ravel()))],
                    ["doc_id", "bag", "check", "bands"])

    return sketch


def _multisets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, members): a number for each occurrence of each shingle, sorted."""
    hasher = Hasher()
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for texts in text_blocks(batch.column(1)):
            n = len(texts.offsets) - 1
            text, shingle, weight = weighted(*shingles(texts, hasher))
            nth = np.arange(int(weight.sum())) - np.repeat(np.cumsum(weight) - weight, weight)
            members = (mix(np.repeat(shingle, weight) + nth.astype(np.uint64) * _STEP) >> np.uint64(32)).astype(np.uint32)
            text = np.repeat(text, weight)
            members = sorted_within(text, members)
            edge = np.searchsorted(text, np.arange(n + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[texts.first:texts.first + n]),
                 pa.array([members[a:b].tobytes() for a, b in zip(edge[:-1], edge[1:])], pa.binary())],
                ["doc_id", "members"])


def _similar(least: float):
    """Pairs (a, b) whose multisets overlap by at least ``least``."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(side.as_buffer(), np.uint32) for side in (left, right))
                most = min(len(x), len(y)) / max(len(x), len(y), 1)
                if most < least:
                    chosen.append(False)
                    continue
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                chosen.append(common >= least * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(chosen, pa.bool_()))

    return similar


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, members in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = np.frombuffer(members.as_buffer(), np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), doc_id, np.int64)), pa.array(values)], ["doc_id", "member"])


def _support(multisets: DataFrame, similarity: float) -> DataFrame:
    """(doc_id, support, size) of the documents that can have a link at all: at least
    ``similarity`` of their shingles also occur in another candidate. Support is
    the mean number of candidates that share a shingle, and size counts shingles."""
    occurrences = multisets.mapInArrow(_occurrences, "doc_id long, member int")
    shared = occurrences.groupBy("member").agg(F.count("*").alias("n")).where("n > 1")
    return (occurrences.join(shared, "member", "left").select("doc_id", F.coalesce("n", F.lit(1)).alias("n"))
            .groupBy("doc_id").agg(F.avg("n").alias("support"), F.count("*").alias("size"), F.avg((F.col("n") > 1).cast("int")).alias("shared"))
            .where(F.col("shared") >= similarity).drop("shared"))


def _crossing(similarity: float):
    """Links between the two sides of a block: for each outside document, one
    with every component of the other side that it reaches."""

    def crossing(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        outside = rows["outside"].to_numpy()
        doc_id, root = rows["doc_id"].to_numpy(), rows["root"].to_numpy()
        bags = [np.frombuffer(m.as_buffer(), np.uint32) for m in rows["members"]]
        few, many = np.flatnonzero(outside), np.flatnonzero(~outside)
        known = np.unique(np.concatenate([bags[i] for i in few])) if len(few) else np.zeros(0, np.uint32)
        holds = np.zeros((len(known) + 1, len(few)), dtype=bool)
        for column, i in enumerate(few):
            holds[np.searchsorted(known, bags[i]), column] = True
        padded = np.append(known, np.uint32(0))
        sizes = np.array([len(bags[i]) for i in few])
        found = set()
        for i in many:
            at = np.searchsorted(known, bags[i])
            common = holds[at[padded[at] == bags[i]]].sum(axis=0)
            for j in few[common >= similarity * (sizes + len(bags[i]) - common)]:
                if root[i] != root[j]:
                    found.add((root[i], doc_id[j]))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return crossing


def _outside_links(groups: DataFrame, roots: DataFrame, multisets: DataFrame, similarity: float) -> DataFrame:
    """Links of the documents that are outside their band group's main component
    with all of the group, found in blocks of bounded size. Long documents make
    more blocks of fewer documents each."""
    own = roots.select(F.col("node").alias("doc_id"), "root")
    lead = roots.select(F.col("node").alias("leader"), F.col("root").alias("main"))
    members = (groups.join(own, "doc_id", "left").join(lead, "leader", "left")
               .select("band", "key", "doc_id", "size", F.coalesce("root", "doc_id").alias("root"), F.coalesce("main", "leader").alias("main"))
               .withColumn("outside", F.col("root") != F.col("main")))
    blocks = lambda docs, shingles, most, most_shingles: F.ceil(F.greatest(docs / most, shingles / most_shingles))
    outside = F.col("outside").cast("int")
    sizes = (members.groupBy("band", "key")
             .agg(blocks(F.sum(outside), F.sum(outside * F.col("size")), OUTSIDE_BLOCK, OUTSIDE_SHINGLES).alias("few"),
                  blocks(F.count("*"), F.sum("size"), MEMBER_BLOCK, MEMBER_SHINGLES).alias("many"))
             .where("few > 0"))
    members = members.join(sizes, ["band", "key"]).drop("main", "size")
    place = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    few = members.where("outside").select("band", "key", "doc_id", "root", "outside", place("few").alias("x"), every("many").alias("y"))
    many = members.select("band", "key", "doc_id", "root", F.lit(False).alias("outside"), every("few").alias("x"), place("many").alias("y"))
    return few.union(many).join(multisets, "doc_id").groupBy("band", "key", "x", "y").applyInArrow(_crossing(similarity), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Returns (doc_id, group_id, kept), one row per input row with an id:
    ``group_id`` is the smallest id that links of at least ``similarity`` lead to,
    and ``kept`` marks that document. Documents with equal multisets count as one
    from the start, however many there are. Documents without words are alone.

    A document can only have a link if enough of its shingles occur elsewhere;
    that alone settles most strongly altered copies. In each band's group the
    others are compared with the document most like all of them, and those still
    outside its component with the whole group, block by block. So no group is
    expanded into all its pairs, and no link that shares a band is lost.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    sketches = stored(texts.mapInArrow(_sketches(bands, rows), "doc_id long, bag long, check long, bands array<long>"), "sketches")
    bags = stored(sketches.groupBy("bag", "check").agg(F.min("doc_id").alias("first")), "bags")
    distinct = sketches.join(bags.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    members = distinct.select(F.posexplode("bands").alias("band", "key"), "doc_id")
    crowded = members.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = stored(members.join(crowded, ["band", "key"]), "band-groups")
    multisets = stored(
        texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
        .mapInArrow(_multisets, "doc_id long, members binary").dropDuplicates(["doc_id"]), "multisets")
    support = stored(_support(multisets, similarity), "support")
    linkable = candidates.join(support, "doc_id")
    leaders = (linkable.groupBy("band", "key").agg(F.count("*").alias("n"), F.max(F.struct("support", "doc_id")).alias("top"))
               .where("n > 1").select("band", "key", F.col("top.doc_id").alias("leader")))
    groups = stored(linkable.join(leaders, ["band", "key"]).select("band", "key", "doc_id", "size", "leader"), "band-groups")
    pairs = groups.where("doc_id <> leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stored(
        pairs.join(multisets.select(F.col("doc_id").alias("a"), F.col("members").alias("left")), "a")
        .join(multisets.select(F.col("doc_id").alias("b"), F.col("members").alias("right")), "b")
        .select("a", "b", "left", "right").mapInArrow(_similar(similarity), "a long, b long"), "similar")
    roots = connected_components(links)
    roots = connected_components(links.union(_outside_links(groups, roots, multisets, similarity)))
    groups = (bags.join(roots, bags["first"] == roots["node"], "left")
              .select("bag", "check", F.coalesce("root", "first").alias("group_id")))
    by_id = sketches.select("doc_id", "bag", "check").join(groups, ["bag", "check"]).groupBy("doc_id").agg(F.min("group_id").alias("group_id"))
    return (texts.select("doc_id").join(by_id, "doc_id", "left")
            .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))
            .withColumn("kept", F.col("doc_id") == F.col("group_id")))
