"""Removal of long word passages that an earlier document already has.

The method is recompression. Rounds give every pair of neighbouring symbols a
name that depends on the pair alone, so equal passages are parsed alike except
near their ends, in every document of the corpus. After three rounds a symbol
spans at most six words and whether a symbol begins at a word depends on the
four words on either side. A repeated window of 13 words therefore holds, in
each of its copies, a symbol boundary with the same eight words around it.
Spark first groups these boundaries (a fraction of all positions) to find the
shared ones, and only windows around shared boundaries are then compared in
full. A document whose whole text an earlier one has needs no comparison. Equal neighbouring boundaries, as in a word repeated on and on, are named
as one run with its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlens.llm.tables import stored
from docketlens.llm.words import Hasher, expand, find_words, mix, signed, text_blocks

WINDOW = 13
REACH = 4
LONGEST_SYMBOL = WINDOW - 2 * REACH + 1
_WHOLE = -1


def symbol_starts(hashes: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Word positions at which a symbol of the third round begins."""
    names, starts = hashes, np.arange(len(hashes))
    lengths = np.ones(len(hashes), dtype=np.int64)
    for turn in range(3):
        right = (names >> np.uint64(7 + turn)) & np.uint64(1) == 1
        texts = text_of[starts]
        pair = ~right[:-1] & right[1:] & (texts[:-1] == texts[1:]) & (lengths[:-1] + lengths[1:] <= LONGEST_SYMBOL)
        first = np.flatnonzero(pair)
        keep = np.ones(len(names), dtype=bool)
        keep[first + 1] = False
        names, lengths = names.copy(), lengths.copy()
        names[first] = mix(names[first] * np.uint64(3) + names[first + 1])
        lengths[first] += lengths[first + 1]
        names, lengths, starts = names[keep], lengths[keep], starts[keep]
    return starts


def _boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(around, doc_id, run): the hash of the words around each boundary; ``run``
    is the boundary's place and, in the low 31 bits, how many alike follow on."""
    hasher = Hasher()
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for texts in text_blocks(batch.column(1)):
            words = find_words(texts)
            text_of = words.text_of()
            if not len(text_of):
                continue
            hashes = hasher.words(texts.data, words)
            at = symbol_starts(hashes, text_of)
            text = text_of[at]
            place, size = at - words.ptr[text], np.diff(words.ptr)[text]
            inside = (place >= REACH) & (place <= size - REACH) & (size >= WINDOW)
            at, text, place = at[inside], text[inside], place[inside]
            if not len(at):
                continue
            around = hasher.windows(hashes, at - REACH, 2 * REACH)
            new = np.ones(len(at), dtype=bool)
            new[1:] = (around[1:] != around[:-1]) | (at[1:] != at[:-1] + 1) | (text[1:] != text[:-1])
            head = np.flatnonzero(new)
            run = np.diff(np.append(head, len(at)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(around[head])), pa.array(ids[texts.first + text[head]]),
                 pa.array((place[head] << 31) + run)],
                ["around", "doc_id", "run"])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(window, check, doc_id, place) of each window that holds a shared boundary."""
    hasher, second = Hasher(), Hasher(seed=1)
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        shared = batch.column(2)
        for texts in text_blocks(batch.column(1)):
            words = find_words(texts)
            n = len(texts.offsets) - 1
            rows = shared.slice(texts.first, n)
            counts = rows.value_lengths().to_numpy(zero_copy_only=False)
            packed = rows.flatten().to_numpy(zero_copy_only=False)
            runs = packed & 0x7FFFFFFF
            text = np.repeat(np.repeat(np.arange(n), counts), runs)
            place = expand(packed >> 31, runs)
            marked = np.zeros(len(words.starts) + 1, dtype=np.int64)
            size = np.diff(words.ptr)[text]
            first = np.maximum(place - (WINDOW - REACH), 0)
            last = np.minimum(place - REACH, size - WINDOW)
            fits = first <= last
            np.add.at(marked, words.ptr[text[fits]] + first[fits], 1)
            np.add.at(marked, words.ptr[text[fits]] + last[fits] + 1, -1)
            at = np.flatnonzero(np.cumsum(marked) > 0)
            if not len(at):
                continue
            hashes = hasher.words(texts.data, words)
            text = words.text_of()[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(hasher.windows(hashes, at, WINDOW))),
                 pa.array((second.windows(hashes, at, WINDOW) >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                 pa.array(ids[texts.first + text]), pa.array((at - words.ptr[text]).astype(np.int32))],
                ["window", "check", "doc_id", "place"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's kept words, given the places of its repeated windows."""
    for batch in batches:
        repeated = batch.column(2)
        n_words, n_removed, digests, kept_texts = [], [], [], []
        for texts in text_blocks(batch.column(1)):
            words = find_words(texts)
            n = len(texts.offsets) - 1
            rows = repeated.slice(texts.first, n)
            places = rows.flatten().to_numpy(zero_copy_only=False)
            text = np.repeat(np.arange(n), rows.value_lengths().to_numpy(zero_copy_only=False))
            whole = np.zeros(n, dtype=bool)
            whole[text[places == _WHOLE]] = True
            text, places = text[places != _WHOLE], places[places != _WHOLE]
            change = np.zeros(len(words.starts) + WINDOW + 1, dtype=np.int64)
            np.add.at(change, words.ptr[text] + places, 1)
            np.add.at(change, words.ptr[text] + places + WINDOW, -1)
            keep = np.cumsum(change)[:len(words.starts)] == 0
            size = np.diff(words.ptr)
            keep &= ~np.repeat(whole & (size >= WINDOW), size)
            starts = words.starts[keep]
            lengths = words.ends[keep] - starts + 1
            kept = np.append(texts.data, np.uint8(32))[expand(starts, lengths)]
            edge = np.concatenate([[0], np.cumsum(lengths)])
            kept[edge[1:] - 1] = 32
            before = np.concatenate([[0], np.cumsum(keep)])[words.ptr]
            n_words.extend(np.diff(words.ptr).tolist())
            n_removed.extend((np.diff(words.ptr) - np.diff(before)).tolist())
            for a, b in zip(edge[before[:-1]].tolist(), edge[before[1:]].tolist()):
                rest = kept[a:max(a, b - 1)].tobytes()
                digests.append(hashlib.sha256(rest).hexdigest())
                kept_texts.append(rest.decode("utf-8"))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(digests, pa.string()), pa.array(kept_texts, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every word covered by a 13-word window that also starts in a
    document with a smaller id.

    Returns (doc_id, n_words, n_removed, kept_sha256, kept_text), one row per
    input row with an id; the kept words are joined by single spaces. A null
    text has no words. Texts under 13 words are kept. Repeats inside one
    document, or in rows with the same id, stay. Ids are expected to name one
    text each. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    same_text = Window.partitionBy("hash", "check")
    copies = stored(
        texts.select("doc_id", F.xxhash64("text").alias("hash"), F.xxhash64(F.lit(1), "text").alias("check"))
        .withColumn("lo", F.min("doc_id").over(same_text)).where("lo < doc_id").select("doc_id").distinct(), "copied-texts")
    boundaries = texts.join(copies, "doc_id", "left_anti").mapInArrow(_boundaries, "around long, doc_id long, run long")
    same = Window.partitionBy("around")
    shared = (
        boundaries.select("*", F.min("doc_id").over(same).alias("lo"), F.max("doc_id").over(same).alias("hi"))
        .where("lo < hi")
        .groupBy("doc_id").agg(F.collect_list("run").alias("shared"))
    )
    candidates = texts.join(shared, "doc_id").mapInArrow(_candidates, "window long, check int, doc_id long, place int")
    repeated = (
        candidates.select("doc_id", "place", F.min("doc_id").over(Window.partitionBy("window", "check")).alias("lo"))
        .where("lo < doc_id").select("doc_id", "place")
        .union(copies.select("doc_id", F.lit(_WHOLE).alias("place")))
        .groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    )
    return (
        texts.join(repeated, "doc_id", "left")
        .select("doc_id", "text", F.coalesce("places", F.array().cast("array<int>")).alias("places"))
        .mapInArrow(_without, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
    )
