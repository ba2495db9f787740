"""Whitening of embeddings: their leading directions, scaled to unit variance.

The directions are eigenvectors of the covariance, found by a block Jacobi-Davidson
method. The covariance itself is never built: Spark multiplies it with a few vectors
at a time, as one centred pass over the data. Each outer step takes the best
directions within a small basis (Rayleigh-Ritz), locks those that are exact to double
precision, and extends the basis by corrections for the others, which a few steps of
MINRES find in the space at right angles to what is known already.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketlens.llm.vectors import integer_points, matrix

COMPONENTS, SCALE, SHIFT = 8, 1024, 100_000
INNER_STEPS, LARGEST_BASIS, MOST_STEPS = 2, 96, 200
_PRECISION = 64 * np.finfo(np.float64).eps
Product = Callable[[np.ndarray], np.ndarray]


class Centred:
    """Integer points around their mean, with products of their covariance.

    Points are taken relative to the rounded mean, which is exact; only the fraction
    left is subtracted in floating point.
    """

    def __init__(self, points: DataFrame):
        self.points = points
        self.n, size = points.agg(F.count("*"), F.max(F.size("x"))).first()
        self.size = size or 0
        self.sums = self._total(lambda x: x.sum(axis=0)[:, None], 1, exact=True)[:, 0] if self.n else np.zeros(self.size, object)
        self.middle = np.array([s // self.n for s in self.sums], np.int64)
        self.rest = np.array([(s % self.n) / self.n for s in self.sums], np.float64)

    def _total(self, part: Callable[[np.ndarray], np.ndarray], columns: int, exact: bool = False) -> np.ndarray:
        """Sum of a small matrix over all batches, added up in tasks first."""
        size, kind = self.size, "long" if exact else "double"

        def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(part(matrix(batch.column(0), size)) for batch in batches)
            if isinstance(total, np.ndarray):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *(pa.array(column.tolist()) for column in total.T)],
                                                 ["row", *(f"c{i}" for i in range(columns))])

        names = [f"c{i}" for i in range(columns)]
        rows = (self.points.select("x").mapInArrow(parts, "row long, " + ", ".join(f"{name} {kind}" for name in names))
                .groupBy("row").agg(*(F.sum(name).alias(name) for name in names)).orderBy("row").collect())
        return np.array([row[1:] for row in rows], object if exact else np.float64).reshape(-1, columns)

    def product(self, block: np.ndarray) -> np.ndarray:
        """The covariance times each column of ``block``."""
        middle, rest = self.middle, self.rest

        def part(x: np.ndarray) -> np.ndarray:
            centred = (x - middle) - rest
            return centred.T @ (centred @ block)

        return self._total(part, block.shape[1]) / self.n

    def variance(self) -> float:
        """The sum of the variances of all dimensions."""
        middle, rest = self.middle, self.rest
        return float(self._total(lambda x: (((x - middle) - rest) ** 2).sum(axis=0)[:, None], 1).sum() / self.n)

    def covariance_of(self, directions: np.ndarray) -> np.ndarray:
        """The covariance of the points' coordinates along ``directions``."""
        middle, rest, k = self.middle, self.rest, directions.shape[1]

        def part(x: np.ndarray) -> np.ndarray:
            along = ((x - middle) - rest) @ directions
            return np.concatenate([along.T @ along, along.sum(axis=0)[None]])

        total = self._total(part, k) / self.n
        return total[:k] - np.outer(total[k], total[k])


def _unit(block: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Orthonormal columns that span what ``block`` adds to ``known``."""
    for _ in range(2):
        sizes = np.linalg.norm(block, axis=0)
        block = block[:, sizes > 0] / sizes[sizes > 0]
        block, triangle = np.linalg.qr(block - known @ (known.T @ block))
        block = block[:, np.abs(np.diag(triangle)) > 1e-12]
    return block


def corrections(times: Product, values: np.ndarray, known: np.ndarray, residuals: np.ndarray, steps: int) -> np.ndarray:
    """Solve (A - value) t = -residual at right angles to ``known`` by MINRES, for
    all columns together, so that each step is one product."""
    across = lambda block: block - known @ (known.T @ block)
    safe = lambda sizes: np.where(sizes > 0, sizes, 1.0)
    right = across(-residuals)
    error = np.linalg.norm(right, axis=0)
    new, old, size = right / safe(error), np.zeros_like(right), np.zeros_like(error)
    found, step, step_before = (np.zeros_like(right) for _ in range(3))
    cos = cos_before = np.ones_like(error)
    sin = sin_before = np.zeros_like(error)
    for _ in range(steps):
        image = across(times(new) - new * values)
        middle = (new * image).sum(axis=0)
        image -= middle * new + size * old
        size_after = np.linalg.norm(image, axis=0)
        turned = cos * middle - sin * cos_before * size
        top = safe(np.hypot(turned, size_after))
        step, step_before = (new - (sin * middle + cos * cos_before * size) * step - sin_before * size * step_before) / top, step
        cos_before, sin_before, cos, sin = cos, sin, turned / top, size_after / top
        found += cos * error * step
        error = -sin * error
        old, new, size = new, image / safe(size_after), size_after
    return found


def leading_directions(times: Product, size: int, count: int = COMPONENTS, inner_steps: int = INNER_STEPS,
                       largest_basis: int = LARGEST_BASIS) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a symmetric operator and their unit
    eigenvectors as columns, until every residual is down to rounding."""
    count = min(count, size)
    basis = _unit(np.random.default_rng(size).standard_normal((size, min(size, 2 * count))), np.zeros((size, 0)))
    images = times(basis)
    for _ in range(MOST_STEPS):
        inner = basis.T @ images
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors = basis @ turn[:, :count]
        residuals = images @ turn[:, :count] - vectors * values[:count]
        open_ones = np.linalg.norm(residuals, axis=0) > _PRECISION * max(values[0], 0.0)
        if not open_ones.any() or basis.shape[1] == size:
            return values[:count], vectors
        if basis.shape[1] + count > largest_basis:
            keep = turn[:, :3 * count]
            basis, images = basis @ keep, images @ keep
        added = _unit(corrections(times, values[:count][open_ones], vectors, residuals[:, open_ones], inner_steps), basis)
        if not added.shape[1]:
            added = _unit(np.random.default_rng(basis.shape[1]).standard_normal((size, count)), basis)
        basis, images = np.concatenate([basis, added], axis=1), np.concatenate([images, times(added)], axis=1)
    raise ArithmeticError("the leading directions did not converge")


def _whitened(data: Centred, directions: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    n, size, middle, rest = data.n, data.size, data.middle, data.rest
    left = np.array([s % n for s in data.sums], np.int64) if n else np.zeros(0, np.int64)
    number = np.arange(1, directions.shape[1] + 1, dtype=np.int32)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(0), size) - middle
            scores = (x - rest) @ directions
            rough = ((n * (x - rest)) ** 2).sum(axis=1)
            exact = ((n * x - left) ** 2).sum(axis=1)
            deviation = pa.array(exact, mask=rough > 2.0 ** 62)
            each = np.repeat(np.arange(len(x)), len(number))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(pa.array(each)), pa.array(np.tile(number, len(x))), deviation.take(pa.array(each)), pa.array(scores.ravel())],
                ["vec_id", "component", "deviation", "whitened"])

    return rows


def whiten_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   components: int = COMPONENTS, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """Coordinates of every vector along the leading directions of all, with unit variance.

    Returns (vec_id, component, n, deviation, whitened, explained, identity_error), one
    row per vector and component. Components become x = floor(scale * c) + shift first.
    ``n`` counts the vectors, ``deviation`` is the squared distance from their mean times
    n squared (null where it exceeds 64 bits), ``explained`` the component's share of the
    variance, and ``identity_error`` how far the covariance of ``whitened`` is from the
    identity. A null vector, or one with a null or non-finite component, is left out.
    Shorter vectors count as ending in zeros; repeated rows each count. Directions in which
    the vectors don't vary have no unit variance and give no rows. Components are held
    within 2**19.
    """
    data = Centred(integer_points(vectors, id_col, vector_col, scale, shift))
    total = data.variance() if data.n and data.size else 0.0
    values, directions = leading_directions(data.product, data.size, components) if total > 0 else (np.zeros(0), np.zeros((data.size, 0)))
    varied = values > 1e-12 * total
    values, directions = values[varied], directions[:, varied] / np.sqrt(values[varied])
    error = float(np.abs(data.covariance_of(directions) - np.eye(len(values))).max()) if len(values) else 0.0
    rows = data.points.mapInArrow(_whitened(data, directions), T.StructType([
        T.StructField("vec_id", T.LongType()), T.StructField("component", T.IntegerType()),
        T.StructField("deviation", T.LongType()), T.StructField("whitened", T.DoubleType())]))
    shares = F.array(*(F.lit(float(value / total)) for value in values)) if len(values) else F.lit(None).cast("array<double>")
    return rows.select("vec_id", "component", F.lit(data.n).cast("long").alias("n"), "deviation", "whitened",
                       F.element_at(shares, F.col("component")).alias("explained"), F.lit(error).alias("identity_error"))
