"""Packing of documents into training sequences by linear grouping.

Only the number of pieces of each length matters for a plan, and there are at
most as many lengths as a sequence has tokens. So the plan is made once from that
histogram, whatever the size of the corpus, and says for each length which ranks
go where; Spark ranks the pieces and looks their places up.

Long pieces are sorted, cut into groups of equal cardinality and rounded up to
the longest of their group. For these few sizes, the best mix of configurations
follows from a linear program whose columns are generated as needed. Real pieces
then take the rounded places, and short ones fill the gaps best-fit.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlens.llm.tables import stored
from docketlens.llm.tokens import WordEncoder, tokenizer_bytes
from docketlens.llm.words import text_blocks

CAPACITY = 2048
GROUPS = 96
SHORT = 3
END_ID = 0
_PER_RANKING = 100_000


def _best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """The multiset of sizes within ``capacity`` that is worth most."""
    value = np.zeros(capacity + 1)
    picks = []
    for _ in range(capacity // int(sizes.min())):
        trial = np.full((len(sizes) + 1, capacity + 1), -1.0)
        trial[-1] = value
        for k, size in enumerate(sizes):
            trial[k, size:] = value[:capacity + 1 - size] + worth[k]
        picks.append(trial.argmax(axis=0))
        value = trial.max(axis=0)
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    for pick in reversed(picks):
        if (k := pick[room]) < len(sizes):
            pattern[k] += 1
            room -= int(sizes[k])
    return pattern


def _configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how many sequences to fill by each, rounded down."""
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(40 * len(sizes)):
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        pattern = _best_pattern(sizes, worth, capacity)
        if pattern @ worth <= 1 + 1e-7:
            break
        used, change = np.linalg.solve(basis, demand.astype(float)), np.linalg.solve(basis, pattern.astype(float))
        ratio = np.where(change > 1e-9, np.maximum(used, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratio.argmin())] = pattern
    used = np.linalg.solve(basis, demand.astype(float))
    return [(basis[:, i].round().astype(np.int64), int(n + 1e-6)) for i, n in enumerate(used) if n >= 1 - 1e-6]


class _Plan:
    """Kinds of sequences: ``bins`` alike ones with ``room`` left, whose parts are
    (length, first rank, pieces per sequence)."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left = capacity, dict(counts)
        self.next = dict.fromkeys(counts, 0)
        self.open: list[tuple[int, int]] = []
        self.kinds: list[tuple[int, list[tuple[int, int, int]]]] = []

    def take(self, length: int, n: int) -> int:
        rank = self.next[length]
        self.next[length] += n
        self.left[length] -= n
        return rank

    def add(self, room: int, bins: int, parts: list[tuple[int, int, int]]) -> None:
        if bins:
            self.kinds.append((bins, parts))
            bisect.insort(self.open, (room, len(self.kinds) - 1))

    def place(self, length: int) -> None:
        """Best-fit of all pieces of one length."""
        while n := self.left[length]:
            at = bisect.bisect_left(self.open, (length, -1))
            if at < len(self.open):
                room, kind = self.open.pop(at)
                bins, parts = self.kinds[kind]
                self.kinds[kind] = (0, [])
            else:
                room, bins, parts = self.capacity, -(-n // (self.capacity // length)), []
            each = min(room // length, n)
            full = min(bins, n // each)
            self.add(room - each * length, full, [*parts, (length, self.take(length, full * each), each)])
            self.add(room, bins - full, [(size, rank + full * per, per) for size, rank, per in parts])


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Rows (length, first rank, pieces per sequence, first sequence, offset): where
    the pieces of each length go, by their rank among those of that length."""
    plan = _Plan(counts, capacity)
    long = np.array(sorted((x for x in counts if capacity // SHORT < x < capacity), reverse=True), dtype=np.int64)
    if len(long):
        ends = np.cumsum([counts[int(x)] for x in long])
        group = np.minimum((ends - 1) * GROUPS // ends[-1], GROUPS - 1)
        names = np.unique(group)
        sizes = np.array([long[group == g].max() for g in names])
        demand = np.array([sum(counts[int(x)] for x in long[group == g]) for g in names])
        queues = [[int(x) for x in long[group == g]] for g in names]
        for pattern, bins in _configurations(sizes, demand, capacity):
            slots = [k for k in np.flatnonzero(pattern) for _ in range(pattern[k])]
            while bins:
                # Alike sequences as long as each slot's next pieces have one length.
                chosen: dict[int, int] = {}
                for k in slots:
                    while queues[k] and not plan.left[queues[k][0]]:
                        queues[k].pop(0)
                    if queues[k]:
                        chosen[queues[k][0]] = chosen.get(queues[k][0], 0) + 1
                alike = min([bins, *(plan.left[x] // n for x, n in chosen.items())])
                if not alike:
                    chosen = {x: min(n, plan.left[x]) for x, n in chosen.items()}
                    alike = 1
                parts = [(x, plan.take(x, n * alike), n) for x, n in chosen.items()]
                plan.add(capacity - sum(x * n for x, n in chosen.items()), alike, parts)
                bins -= alike
    for length in sorted(counts, reverse=True):
        plan.place(length)
    rows, sequence = [], 0
    for bins, parts in plan.kinds:
        offset = 0
        for length, rank, per in parts:
            rows.append((length, rank, per, sequence, offset))
            offset += length * per
        sequence += bins
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _pieces(tokenizer: str, capacity: int, keep_ids: bool):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for batch in batches:
            for texts in text_blocks(batch.column(1), 1 << 20):
                ids, ptr = encoder.encode(texts)
                rows = []
                for i, (a, b) in enumerate(zip(ptr[:-1].tolist(), ptr[1:].tolist())):
                    own = np.append(ids[a:b], np.uint32(END_ID))
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        part = own[start:start + capacity].astype("<u4")
                        rows.append((texts.first + i, piece, start, len(part), zlib.crc32(part.tobytes()), part.astype(np.int32) if keep_ids else None))
                row, piece, start, length, crc, parts = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64()), pa.array(parts, pa.list_(pa.int32()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return pieces


def _places(plan: np.ndarray):
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (plan[:, 0] << 48) + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
            row = plan[np.searchsorted(keys, (length << 48) + rank, side="right") - 1]
            nth = rank - row[:, 1]
            columns = dict(zip(batch.schema.names, batch.columns)) | {
                "sequence_id": pa.array(row[:, 3] + nth // row[:, 2]), "offset": pa.array(row[:, 4] + nth % row[:, 2] * length)}
            columns.pop("rank")
            yield pa.RecordBatch.from_pydict(columns)

    return places


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_path: str | None = None,
                   capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` ids.

    Each document is its ids and an end id; only longer ones are cut, into pieces
    of ``capacity`` ids. Returns (doc_id, piece, start, length, ids_crc32, ids,
    sequence_id, offset), one row per piece; ``ids`` is null unless ``keep_ids``.
    A null text is empty and becomes a lone end id; repeated rows, and rows without
    an id, are packed each on their own. ``tokenizer_path`` defaults to the word
    tokenizer in the folder that TOKENIZER_DIR names.
    """
    pieces = stored(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .mapInArrow(_pieces(tokenizer_bytes(tokenizer_path), capacity, keep_ids),
                    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    shares = sum(counts.values()) // _PER_RANKING + 1
    salted = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = (salted.groupBy("length", "share").count()
              .select("length", "share", (F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")).alias("before")))
    ranked = (salted.withColumn("nth", F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece")))
              .join(before, ["length", "share"])
              .select(*pieces.columns, (F.col("before") + F.col("nth") - 1).alias("rank")))
    return ranked.mapInArrow(_places(plan_sequences(counts, capacity)),
                             "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>, sequence_id long, offset long")
