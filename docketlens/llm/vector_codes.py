"""Short codes for vectors by product quantisation, learned with ball k-means.

A vector is cut into parts and each part is replaced by the number of the nearest
entry in its position's codebook. The parts that share an entry form a ball around
it. Only entries within twice a ball's radius can take parts away from it, and a
part at distance d from its entry has to look only at those within 2d: parts in the
stable core look at none, and each ring outside it at one neighbour more. All
arithmetic is on integers, so codes are exact and the same on every run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.llm.tables import stored
from docketlens.llm.vectors import integer_points, matrix

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
Batches = Iterator[pa.RecordBatch]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def nearest(parts: np.ndarray, book: np.ndarray) -> np.ndarray:
    """The nearest entry of each part among all, the lower one of equals."""
    return ((book ** 2).sum(axis=1) - 2 * parts @ book.T).argmin(axis=1)


def neighbour_entries(book: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry all others by distance, and these squared distances; those
    beyond twice the ball's radius count as infinitely far."""
    far = np.iinfo(np.int64).max
    apart = _distances(book[:, None], book[None])
    apart[apart > 4 * radii[:, None]] = far
    np.fill_diagonal(apart, far)
    order = np.argsort(apart, axis=1, kind="stable")
    return order, np.take_along_axis(apart, order, axis=1)


def reassigned(parts: np.ndarray, code: np.ndarray, book: np.ndarray, order: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """The nearest entry of each part, given the ball it is in. Rings are worked
    through from the inside, so each step has fewer parts left."""
    best, least = code.copy(), _distances(parts, book[code])
    reach, left = 4 * least, np.arange(len(parts))
    for rank in range(len(book) - 1):
        left = left[apart[code[left], rank] <= reach[left]]
        if not len(left):
            break
        other = order[code[left], rank]
        distance = _distances(parts[left], book[other])
        nearer = (distance < least[left]) | (distance == least[left]) & (other < best[left])
        best[left[nearer]], least[left[nearer]] = other[nearer], distance[nearer]
    return best


def _assign(books: np.ndarray, radii: np.ndarray | None) -> Callable[[Batches], Batches]:
    """Rows with a new ``code`` and the squared ``error`` of all parts."""

    def assign(batches: Batches) -> Batches:
        parts, _, width = books.shape
        around = None if radii is None else [neighbour_entries(*ball) for ball in zip(books, radii)]
        for batch in batches:
            points = matrix(batch.column("x"), parts * width).reshape(-1, parts, width)
            code, error = np.empty(points.shape[:2], np.int64), np.zeros(len(points), np.int64)
            before = None if around is None else _codes(batch, parts)
            for p, book in enumerate(books):
                code[:, p] = nearest(points[:, p], book) if around is None else reassigned(points[:, p], before[:, p], book, *around[p])
                error += _distances(points[:, p], book[code[:, p]])
            kept = {name: batch.column(name) for name in ("x", "vec_id", "label")}
            packed = pa.array([row.tobytes() for row in code.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_pydict(kept | {"code": packed, "error": pa.array(error)})

    return assign


def _codes(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)


def _entry_sums(parts: int, entries: int, width: int) -> Callable[[Batches], Batches]:
    """One row per entry and task: how many parts it has and their sums."""

    def sums(batches: Batches) -> Batches:
        total = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            points = matrix(batch.column("x"), parts * width).reshape(-1, parts, width)
            place = _codes(batch, parts) + np.arange(parts) * entries
            np.add.at(total, place.ravel(), np.concatenate([points, np.ones_like(points[..., :1])], axis=2).reshape(-1, width + 1))
        used = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used, -1]), pa.array(list(total[used, :-1]), pa.list_(pa.int64()))], ["entry", "n", "sums"])

    return sums


def _ball_radii(books: np.ndarray) -> Callable[[Batches], Batches]:
    """One row per entry and task: the squared distance of its farthest part."""

    def radii(batches: Batches) -> Batches:
        parts, entries, width = books.shape
        farthest = np.full(parts * entries, -1, np.int64)
        for batch in batches:
            points = matrix(batch.column("x"), parts * width).reshape(-1, parts, width)
            code = _codes(batch, parts)
            np.maximum.at(farthest, code + np.arange(parts) * entries, _distances(points, books[np.arange(parts), code]))
        used = np.flatnonzero(farthest >= 0)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(farthest[used])], ["entry", "radius"])

    return radii


def _moved(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry at the rounded-down mean of its parts; unused ones stay."""
    parts, entries, width = books.shape
    total = (coded.mapInArrow(_entry_sums(parts, entries, width), "entry long, n long, sums array<long>")
             .groupBy("entry").agg(F.sum("n"), *(F.sum(F.col("sums")[i]) for i in range(width))))
    moved = books.reshape(-1, width).copy()
    for entry, n, *sums in total.collect():  # one row per codebook entry
        moved[entry] = [value // n for value in sums]
    return moved.reshape(books.shape)


def _radii(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    radii = np.zeros(books.shape[:2], np.int64)
    for entry, radius in coded.mapInArrow(_ball_radii(books), "entry long, radius long").groupBy("entry").agg(F.max("radius")).collect():
        radii.ravel()[entry] = radius
    return radii


def encode_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> DataFrame:
    """A code of one byte per part for every vector, and how much it loses.

    Returns (vec_id, code, error, label_error, codebooks_sha256): ``code`` in hex
    digits, the squared ``error`` in units of 1/``scale``, its sum over all vectors of
    the same label (nulls together) and a digest of the codebooks. Codebooks start
    from the vectors of the ``entries`` smallest ids (at most 256) and take ``rounds``
    rounds. A null vector, or one with a null or non-finite component, is left out.
    Shorter vectors count as ending in zeros, and so does a last part that is not
    full. Repeated rows each count. Components are held within 2**19.
    """
    points = integer_points(vectors, id_col, vector_col, scale, label_col=label_col)
    width = -(-(points.agg(F.max(F.size("x"))).first()[0] or 1) // parts)
    first = [row.x for row in points.orderBy(F.asc_nulls_last("vec_id"), "x").limit(entries).select("x").collect()]
    books = np.zeros((max(1, len(first)), parts * width), np.int64)
    for i, x in enumerate(first):
        books[i, :len(x)] = x
    books = books.reshape(-1, parts, width).transpose(1, 0, 2)

    kinds = ", ".join(f"{name} {kind}" for name, kind in points.dtypes) + ", code binary, error long"
    coded = stored(points.mapInArrow(_assign(books, None), kinds), "vector-codes")
    for _ in range(rounds):
        books = _moved(coded, books)
        coded = stored(coded.mapInArrow(_assign(books, _radii(coded, books)), kinds), "vector-codes")

    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
