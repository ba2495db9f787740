"""Line deduplication that returns keep bitmaps instead of text.

Lines are hashed, range-partitioned by hash and document, and sorted within
partitions. One pass over a sorted partition keeps each hash's first document
and notes the lines of all later ones. The range may cut through a very common
line, so only the first row of each partition is uncertain; it is settled from
the last rows of the others, of which there are as few as partitions.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.llm.tables import stored
from docketlens.llm.words import Hasher, expand, find_words, signed, text_blocks

MIN_LENGTH = 10
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_REPEATED, _HEAD, _TAIL = 0, 1, 2


def _line_hashes(min_length: int):
    """(hash, check, doc_id, line) of each line long enough to be compared: one
    hash over its bytes and one over its words. A row without hashes gives a
    document's number of lines."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in text_blocks(batch.column(1)):
                own = ids[texts.first:texts.first + len(texts.offsets) - 1]
                data, breaks = _LOWER[texts.data], np.flatnonzero(texts.data == 10) + 1
                above = np.searchsorted(breaks, texts.offsets, side="right")
                n_lines = np.diff(above) + 1
                words = find_words(texts)
                begin = np.sort(np.concatenate([breaks, texts.offsets[:-1]]))
                text, line = np.repeat(np.arange(len(own)), n_lines), expand(np.zeros_like(n_lines), n_lines)
                first = np.searchsorted(words.starts, begin)
                last = np.append(first[1:], len(words.starts))
                text, line, first, last = (x[first < last] for x in (text, line, first, last))
                starts, ends = words.starts[first], words.ends[last - 1]
                points = ends - starts
                short = np.flatnonzero(points < 4 * min_length)
                if len(short):
                    whole = (data[expand(starts[short], points[short])] & 0xC0) != 0x80
                    points[short] = np.add.reduceat(whole.astype(np.int64), np.cumsum(points[short]) - points[short])
                text, line, first, last, starts, ends = (x[points >= min_length] for x in (text, line, first, last, starts, ends))
                sums = hasher.by_byte.sums(hasher.bytes[data])
                by_word = hasher.by_byte.ranges(sums, words.starts, words.ends)
                none = pa.nulls(len(own), pa.int64())
                for columns in (
                    [signed(hasher.by_byte.ranges(sums, starts, ends)), signed(hasher.windows(by_word, first, last - first)), own[text], line],
                    [none, none, own, n_lines],
                ):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["hash", "check", "doc_id", "line"])

    return hashes


def _later_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of each hash's second and later documents, from rows sorted by
    (hash, check, doc_id); the partition's head and tail are marked."""
    last = None
    first_doc = None
    head = None
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, doc = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        new = np.ones(len(high), dtype=bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        new[0] = last != (high[0], low[0])
        begin = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
        owner = np.where(begin < 0, first_doc if first_doc is not None else 0, doc[begin])
        kind = np.where(doc == owner, -1, _REPEATED)
        if head is None:
            head = (high[0], low[0], doc[0])
        kind[(high == head[0]) & (low == head[1]) & (doc == head[2])] = _HEAD
        last, first_doc = (high[-1], low[-1]), owner[-1]
        chosen = np.flatnonzero(kind >= 0)
        if len(chosen):
            yield pa.RecordBatch.from_arrays(
                [pa.array(kind[chosen].astype(np.int32)), *(batch.column(i).take(pa.array(chosen)) for i in range(4))],
                ["kind", "hash", "check", "doc_id", "line"])
    if last is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([_TAIL], pa.int32()), pa.array([last[0]], pa.int64()), pa.array([last[1]], pa.int64()),
             pa.array([first_doc], pa.int64()), pa.array([0], pa.int64())],
            ["kind", "hash", "check", "doc_id", "line"])


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keeps, dropped = [], []
        for n, lines in zip(batch.column(1).to_pylist(), batch.column(2)):
            keep = np.ones(n, dtype=bool)
            lines = lines.values.to_numpy(zero_copy_only=False)
            keep[lines[lines < n]] = False
            dropped.append(n - int(keep.sum()))
            keeps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(dropped, pa.int64()), pa.array(keeps, pa.binary())],
            ["doc_id", "n_lines", "n_dropped", "keep"])


def line_keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_length: int = MIN_LENGTH) -> DataFrame:
    """Which lines of each document to keep when a line stays only in the
    document with the smallest id that has it.

    Lines are compared without white space at their ends and without ASCII
    case; those under ``min_length`` characters always stay. Returns (doc_id,
    n_lines, n_dropped, keep) per id, where ``keep`` is a zlib-compressed bitmap
    with a bit per line, first line highest. A null or empty text is one empty
    line. Rows without an id are left out; rows that share an id count as one
    document, whose bitmap covers the longest of them.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("doc_id is not null")
    hashed = stored(texts.mapInArrow(_line_hashes(min_length), "hash long, check long, doc_id long, line long"), "line-hashes")
    marked = stored(
        hashed.where("hash is not null").repartitionByRange("hash", "check", "doc_id").sortWithinPartitions("hash", "check", "doc_id")
        .mapInArrow(_later_documents, "kind int, hash long, check long, doc_id long, line long"),
        "repeated-lines")
    tails = marked.where(F.col("kind") == _TAIL).groupBy("hash", "check").agg(F.min("doc_id").alias("first_doc"))
    heads = marked.where(F.col("kind") == _HEAD).join(tails, ["hash", "check"]).where("first_doc < doc_id")
    repeated = marked.where(F.col("kind") == _REPEATED).select("doc_id", "line").union(heads.select("doc_id", "line"))
    sizes = hashed.where("hash is null").select("doc_id", F.col("line").alias("n_lines"), F.lit(None).cast("long").alias("line"))
    return (
        sizes.unionByName(repeated.select("doc_id", F.lit(None).cast("long").alias("n_lines"), "line"))
        .groupBy("doc_id").agg(F.max("n_lines").alias("n_lines"), F.collect_set("line").alias("lines"))
        .mapInArrow(_bitmaps, "doc_id long, n_lines long, n_dropped long, keep binary")
    )


def _kept(text: str | None, keep: bytes | None) -> str | None:
    if not keep or not text:
        return text
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
    return text if bits.all() else "\n".join([line for line, bit in zip(lines, bits.tolist()) if bit])


def keep_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the lines their bitmaps keep; rows without a bitmap
    stay as they are."""
    names = docs.columns
    at = names.index(text_col)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_kept(t.as_py(), k.as_py()) for t, k in zip(batch.column(at), batch.column(len(names)))]
            columns = list(batch.columns[:-1])
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    masks = bitmaps.select(F.col("doc_id").alias("__id"), F.col("keep").alias("__keep"))
    joined = docs.join(masks, docs[id_col] == masks["__id"], "left").drop("__id")
    return joined.mapInArrow(apply, docs.schema)

