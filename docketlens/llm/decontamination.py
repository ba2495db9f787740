"""Benchmark questions in documents, also with other numbers, names and units.

Both sides are reduced to templates: words without case and punctuation, with
numbers, names and units as typed placeholders. Windows of eight template words
are joined by hash. The placeholders of all matching windows on one alignment are
then compared: a question asked again with new values replaces each value by one
other value throughout, and chance matches don't. Windows of the actual words are
joined too, so exact copies are found however few plain words an item has. A name of
several words can stand in place of one, so template windows are taken once over
single words and once with each run of names as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.llm.words import Hasher, Texts, find_words, signed, text_blocks

WINDOW = 8
LITERALS = 5
PASSAGE = 13
#: One or two words stand in many texts without the item being meant.
LEAST = 3
_UNITS = "km m cm mm kg g mg lb lbs oz l ml mi ft in s sec min h hr hrs mph kmh usd eur gbp dollars euros pounds cents percent degrees hours minutes seconds days weeks months years miles metres meters grams litres liters"
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_SLOTS = 1 << 24

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_DROPPED = np.zeros(256, dtype=bool)
_DROPPED[np.frombuffer(_PUNCTUATION.encode(), np.uint8)] = True
_SCHEMA = "id long, size int, window long, place int, open int, folded boolean, slots array<long>"


class Templates:
    def __init__(self):
        self.hasher = Hasher()
        units = Texts(0, np.frombuffer(_UNITS.encode(), np.uint8), np.array([0, len(_UNITS)]))
        self.units = np.sort(self.hasher.words(units.data, find_words(units)))

    def words(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's hash, its type (0 literal, 1 number, 2 unit, 3 name), and
        where each text's words begin."""
        source = np.flatnonzero(~_DROPPED[texts.data])
        data = _LOWER[texts.data[source]]
        words = find_words(Texts(texts.first, data, np.searchsorted(source, texts.offsets)))
        hashes = self.hasher.words(data, words)
        if not len(hashes):
            return hashes, np.zeros(0, np.int64), words.ptr
        digits = np.concatenate([[0], np.cumsum((data >= 48) & (data < 58))])
        stops = np.concatenate([[0], np.cumsum(np.isin(texts.data, np.frombuffer(b".!?:\n", np.uint8)))])
        first, last = source[words.starts], source[words.ends - 1]
        opening = np.ones(len(first), dtype=bool)
        opening[1:] = stops[first[1:]] > stops[last[:-1]]
        opening[words.ptr[:-1][words.ptr[:-1] < len(first)]] = True
        initial = texts.data[first]
        kind = np.where((initial >= 65) & (initial < 91) & ~opening, 3, 0)
        at = np.minimum(np.searchsorted(self.units, hashes), len(self.units) - 1)
        kind[self.units[at] == hashes] = 2
        kind[digits[words.ends] > digits[words.starts]] = 1
        return hashes, kind, words.ptr

    def fold_names(self, hashes: np.ndarray, kind: np.ndarray, ptr: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same words with each run of names as one."""
        new = np.ones(len(kind), dtype=bool)
        new[1:] = (kind[1:] != 3) | (kind[:-1] != 3)
        new[ptr[:-1][ptr[:-1] < len(kind)]] = True
        head = np.flatnonzero(new)
        length = np.diff(np.append(head, len(kind)))
        return np.where(length > 1, self.hasher.windows(hashes, head, length), hashes[head]), kind[head], np.searchsorted(head, ptr)


def _covered(at: np.ndarray, text_of: np.ndarray, n_texts: int) -> np.ndarray:
    """How many words of each text the windows at ``at`` cover."""
    words = np.zeros(len(text_of), dtype=bool)
    for nth in range(WINDOW):
        words[at + nth] = True
    return np.bincount(text_of[words], minlength=n_texts)


def _windows(known: np.ndarray | None, short: tuple[int, ...] = ()):
    """(id, size, window, place, open, folded, slots) of windows of template words and
    of actual words. Without ``known``, a text of three to seven words is one window; with
    it, there are windows of the ``short`` lengths too, and only those whose place
    in that bit table is set. Slots are the hashes of the words under the
    placeholders, and 0 for literals and actual words. ``open`` is how many words of
    the text template windows cover, and 0 for windows of actual words. Where names are
    ``folded``, a run of them counts as one word in sizes and places."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates, actual = Templates(), Hasher(seed=3)
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                single = templates.words(texts)
                for folded, (hashes, kind, ptr) in ((False, single), (True, templates.fold_names(*single))):
                    size = np.diff(ptr)
                    text_of = np.repeat(np.arange(len(size)), size)
                    left = size[text_of] - (np.arange(len(hashes)) - ptr[text_of])
                    literal = np.concatenate([[0], np.cumsum(kind == 0)])
                    full = np.flatnonzero(left >= WINDOW)
                    at = full[literal[full + WINDOW] - literal[full] >= LITERALS]
                    typed = np.where(kind == 0, hashes, kind.astype(np.uint64))
                    under = signed(np.where(kind == 0, np.uint64(0), hashes))
                    cover = _covered(at, text_of, len(size))
                    found = [(at, WINDOW, templates.hasher.windows(typed, at, WINDOW), True)]
                    if not folded:
                        found.append((full, WINDOW, actual.windows(hashes, full, WINDOW), False))
                        for length in short if known is not None else range(LEAST, WINDOW):
                            at = np.flatnonzero(left >= length if known is not None else (left == length) & (size[text_of] == length))
                            found.append((at, length, actual.windows(hashes, at, length), False))
                    for at, length, keys, template in found:
                        if known is not None:
                            chosen = known[(keys >> np.uint64(40)).astype(np.int64)]
                            at, keys = at[chosen], keys[chosen]
                        if not len(at):
                            continue
                        slots = under[at[:, None] + np.arange(length)] if template else np.zeros((len(at), length), np.int64)
                        text = text_of[at]
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(texts.first + text)), pa.array(size[text].astype(np.int32)), pa.array(signed(keys)),
                             pa.array((at - ptr[text]).astype(np.int32)), pa.array((cover[text] * template).astype(np.int32)), pa.array(np.full(len(at), folded)),
                             pa.ListArray.from_arrays(pa.array(np.arange(0, slots.size + 1, length, dtype=np.int32)), pa.array(slots.ravel()))],
                            ["id", "size", "window", "place", "open", "folded", "slots"])

    return windows


def _bit_table(windows: DataFrame) -> np.ndarray:
    """Which of 2**24 places the windows' hashes take: 2 MB at most, whatever the
    size of the benchmark."""
    slot = F.shiftrightunsigned("window", 40)
    parts = (windows.select(F.floor(slot / 32768).alias("part"), (slot % 32768).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    table = np.zeros(_SLOTS, dtype=bool)
    for part, bits in parts:
        table[part * 32768:(part + 1) * 32768] = np.unpackbits(np.frombuffer(bytes(bits), np.uint8), bitorder="little")
    return table


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item or a long passage of one.

    Returns (doc_id, item_id, n_words, share, verbatim), one row per document and
    item: how many of the item's words the document has in place, which share of the
    item that is, and whether all values are the item's own. A match needs 13 words
    in one alignment, or the whole item if that is shorter; with other values, the
    words of a shorter item that template windows cover are enough. Items under eight
    words match only as they are, and those under three and null texts not at all.
    A name of several words counts as one where only that makes the match. Repeated
    rows count once.
    """
    items = (benchmark.select(F.col(item_col).cast("long"), F.col(item_text_col)).mapInArrow(_windows(None), _SCHEMA)
             .select(F.col("id").alias("item_id"), F.col("size").alias("item_size"), "window", F.col("place").alias("item_place"), "open", "folded", F.col("slots").alias("item_slots"))
             .where("item_id is not null").distinct())
    short = tuple(size for size, in items.where(F.col("item_size") < WINDOW).select("item_size").distinct().collect())
    found = (docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(_windows(_bit_table(items), short), _SCHEMA)
             .drop("open", "size").withColumnRenamed("id", "doc_id").where("doc_id is not null"))
    words = (found.join(items, ["window", "folded"])
             .select("doc_id", "item_id", "item_size", "open", "folded", (F.col("place") - F.col("item_place")).alias("shift"),
                     F.posexplode(F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("doc"))).alias("nth", "slot"), "item_place")
             .select("doc_id", "item_id", "item_size", "open", "folded", "shift", (F.col("item_place") + F.col("nth")).alias("word"), "slot.item", "slot.doc").distinct())
    value = F.when(F.col("item") != 0, F.col("item"))
    aligned = words.groupBy("doc_id", "item_id", "item_size", "folded", "shift").agg(
        F.countDistinct("word").alias("n_words"), F.countDistinct(F.when(F.col("open") > 0, F.col("word"))).alias("n_open"), F.max("open").alias("open"), F.countDistinct(value).alias("values"),
        F.countDistinct(value, F.col("doc")).alias("mappings"), F.min(F.col("item") == F.col("doc")).alias("verbatim"))
    whole = F.col("n_words") >= F.least(F.lit(PASSAGE), "item_size")
    all_open = (F.col("item_size") < PASSAGE) & (F.col("open") > 0) & (F.col("n_open") == F.col("open"))
    return (aligned.where((F.col("mappings") == F.col("values")) & (whole | all_open))
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("n_words", (F.col("n_words") / F.col("item_size")).alias("share"), "verbatim")).alias("best"))
            .select("doc_id", "item_id", "best.*"))
