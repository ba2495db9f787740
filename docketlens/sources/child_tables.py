"""Stored tables that belong to cases, such as docket entries and parties.

They keep the docket schema's keys: each key once, and only rows of known cases. Loads
append what is new; rows whose case is unknown are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.session import path_exists, run_folder


def split_by_case(rows: DataFrame, cases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose case is known, and the others.

    Only distinct case ids are held against the case table. The few unknown ones then
    pick out their rows, so long texts and busy cases are not shuffled by case.
    """
    ids = rows.select("case_id").distinct()
    path = run_folder(rows.sparkSession, "unknown-cases")
    ids.join(cases.select("case_id"), "case_id", "left_anti").select(F.col("case_id").alias("unknown")).write.parquet(path)
    unknown = rows.sparkSession.read.schema(ids.withColumnRenamed("case_id", "unknown").schema).parquet(path)
    same = F.col("case_id").eqNullSafe(F.col("unknown"))
    return rows.join(unknown, same, "left_anti"), rows.join(unknown, same, "left_semi")


def whole_row_per_key(rows: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL ``key`` with all its columns from the same source row: the
    least of its versions, so every run keeps the same one."""
    others = [name for name in rows.columns if name != key]
    least = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*others)).alias("row"))
    return least.select(*(F.col(name) if name == key else F.col(f"row.{name}").alias(name) for name in rows.columns))


def append_children(rows: DataFrame, cases: DataFrame, folder: str, key: str) -> DataFrame:
    """Add to the table stored in ``folder`` what it lacks of ``rows`` and return it.

    Rows of unknown cases go to ``quarantine`` beside it, each once. A rerun, or a restart
    after a stop, finds the keys that are there and adds nothing to them.
    """
    spark = rows.sparkSession
    known, orphans = split_by_case(rows, cases)
    table, aside = f"{folder}/rows", f"{folder}/quarantine"
    read = lambda path: spark.read.schema(rows.schema).parquet(path)
    new, unseen = whole_row_per_key(known, key), orphans.distinct()
    if path_exists(spark, table):
        new = new.join(read(table).select(key), key, "left_anti").select(rows.columns)
    if path_exists(spark, aside):
        unseen = unseen.exceptAll(read(aside))
    unseen.write.mode("append").parquet(aside)
    new.write.mode("append").parquet(table)
    return read(table)
