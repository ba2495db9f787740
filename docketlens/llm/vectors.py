"""Embedding vectors as integer points, and the numpy side of passes over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.llm.tables import stored

#: Components are held within this bound, so that squares and their sums stay exact in 64 bits.
LARGEST = 2.0 ** 19


def _scaled(scale: int, shift: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(0).is_valid())
            column = batch.column(0)
            sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            ends = np.cumsum(sizes)
            odd = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            sound = odd[ends] == odd[ends - sizes]
            values = np.floor(scale * np.clip(values[np.repeat(sound, sizes)], -LARGEST, LARGEST)) + shift
            offsets = np.concatenate([[0], np.cumsum(sizes[sound])]).astype(np.int32)
            x = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))
            rest = batch.filter(pa.array(sound)).columns[1:]
            yield pa.RecordBatch.from_arrays([x, *rest], ["x", *batch.schema.names[1:]])

    return points


def integer_points(vectors: DataFrame, id_col: str, vector_col: str, scale: int, shift: int = 0,
                   label_col: str | None = None) -> DataFrame:
    """(x, vec_id[, label]) with x = floor(scale * component) + shift, stored.

    Rows whose vector is null or has a null or non-finite component are left out.
    """
    others = {"vec_id": F.col(id_col).cast("long")} | ({"label": F.col(label_col)} if label_col else {})
    given = vectors.select(F.col(vector_col).alias("x"), *(column.alias(name) for name, column in others.items()))
    kinds = "".join(f", {name} {kind}" for name, kind in given.dtypes[1:])
    return stored(given.mapInArrow(_scaled(scale, shift), f"x array<int>{kinds}"), "vector-points")


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    rows = np.zeros((len(sizes), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows
