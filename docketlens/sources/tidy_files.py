"""Reading tidy docket files written by different writers.

Older writers named the code column ``nos_code``, kept dates as ISO text, added or
dropped columns, wrote files with no columns at all, and typed all-NULL columns as
integers. One schema can't read such files together. Each file is small, being one
court's fetch, so it is handed to a task whole; there its own footer tells how to read
it, and every column the tidy schema knows comes out as text. Spark then types all rows
alike. Files are read once, through whatever file system their path belongs to.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens import schemas
from docketlens.functions.dates import iso_date
from docketlens.session import run_folder
from docketlens.sources.versions import publish

RENAMES = {"nos_code": "nature_of_suit_numeric"}
_FIELDS = [field.name for field in schemas.TIDY_WITH_SOURCE.fields]


def _as_text(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (column.cast(pa.date32()) if pa.types.is_timestamp(column.type) else column).cast(pa.string())


def _rows(content: bytes) -> tuple[pa.Table | None, str | None]:
    """A file's known columns as text, or why it is skipped."""
    try:
        table = pq.ParquetFile(pa.BufferReader(content)).read()
    except (pa.ArrowInvalid, OSError):
        return None, "no Parquet file"
    if not table.column_names:
        return None, "no columns"
    table = table.rename_columns([RENAMES.get(name, name) if RENAMES.get(name) not in table.column_names else name for name in table.column_names])
    if "case_id" not in table.column_names:
        return None, "no case_id column"
    if table["case_id"].null_count == len(table):
        return None, "case_id NULL in every row"
    missing = pa.nulls(len(table), pa.string())
    return pa.table({name: _as_text(table[name]) if name in table.column_names else missing for name in _FIELDS}), None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            table, reason = _rows(content.as_py())
            if table is None:
                table = pa.table({name: pa.nulls(1, pa.string()) for name in _FIELDS})
            for name, value in (("path", path.as_py()), ("reason", reason)):
                table = table.append_column(name, pa.array([value] * len(table), pa.string()))
            yield from table.to_batches()


def read_tidy_files(spark: SparkSession, root: str, stored: str) -> tuple[DataFrame, DataFrame]:
    """Rows of all usable Parquet files under ``root`` in the tidy schema, and
    ``(path, reason)`` of each skipped file, which is also kept as the table
    ``skipped_files`` in the folder ``stored``.

    Date text that is no date gives NULL and sets ``bad_date``. Rows of a file without a
    ``src_file`` column are named after its path.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
             .load(root).select("path", "content"))
    found = publish(files.mapInArrow(_read, ", ".join(f"{name} string" for name in (*_FIELDS, "path", "reason"))), run_folder(spark, "tidy_files"), "rows")
    kinds = {field.name: field.dataType for field in schemas.TIDY_WITH_SOURCE.fields}
    dates = [name for name, kind in kinds.items() if kind.typeName() == "date"]
    typed = {name: iso_date(F.col(name)) if name in dates else F.col(name).try_cast(kind) for name, kind in kinds.items()}
    typed["src_file"] = F.coalesce("src_file", "path")
    bad = F.coalesce(typed["bad_date"], F.lit(False))
    for name in dates:
        bad = bad | (F.col(name).isNotNull() & typed[name].isNull())
    typed["bad_date"] = bad
    rows = found.where("reason is null").select(*(column.alias(name) for name, column in typed.items()))
    return rows, publish(found.where("reason is not null").select("path", "reason"), stored, "skipped_files")
