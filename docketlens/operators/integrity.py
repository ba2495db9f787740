"""Schema rules of the docket tables: breaches and cascading deletes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_NULL = {"cases": ("case_id", "url", "court_slug"), "filings": ("filing_id",),
            "parties": ("party_id",), "outcomes": ("case_id",)}
PRIMARY_KEY = {"cases": "case_id", "filings": "filing_id", "parties": "party_id", "outcomes": "case_id"}
FOREIGN_KEY = ("filings", "parties", "outcomes")

OUT = "table_name string, rule string, key bigint, rows bigint"


def _not_null(name: str, df: DataFrame) -> DataFrame:
    cols = NOT_NULL[name]
    counted = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = counted.select(F.explode(F.array(*[
        F.struct(F.lit(f"not_null:{c}").alias("rule"), F.col(c).alias("rows")) for c in cols])).alias("s"))
    return stacked.where(F.col("s.rows") > 0).select(
        F.lit(name).alias("table_name"), F.col("s.rule").alias("rule"),
        F.lit(None).cast("long").alias("key"), F.col("s.rows").cast("long").alias("rows"))


def _spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by its keys over all shuffle partitions. Rows of a few bytes would
    otherwise be brought together in a few tasks, whose hash tables grow with the input."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    keys = reduce(DataFrame.union, [df.select(F.lit(n).alias("table_name"), F.col(PRIMARY_KEY[n]).cast("long").alias("key"))
                                    for n, df in tables.items()])
    return (_spread(keys.where("key is not null"), "table_name", "key").groupBy("table_name", "key")
            .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
            .select("table_name", F.lit("primary_key").alias("rule"), "key", "rows"))


def _foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    # Count child rows per key first (map-side), so a hot case costs one row.
    children = reduce(DataFrame.union, [tables[n].select("case_id", F.lit(n).alias("child")) for n in FOREIGN_KEY])
    per_key = (children.where(F.col("case_id").isNotNull()).groupBy("case_id")
               .agg(*[F.count_if(F.col("child") == n).alias(n) for n in FOREIGN_KEY]))
    known = _spread(tables["cases"].select("case_id").where(F.col("case_id").isNotNull()), "case_id")
    counts = F.array(*[F.struct(F.lit(n).alias("table_name"), F.col(n).alias("rows")) for n in FOREIGN_KEY])
    return (per_key.join(known, "case_id", "left_anti").select("case_id", F.explode(counts).alias("s")).where(F.col("s.rows") > 0)
            .select("s.table_name", F.lit("foreign_key").alias("rule"), F.col("case_id").cast("long").alias("key"), "s.rows"))


def constraint_violations(cases: DataFrame, filings: DataFrame, parties: DataFrame,
                          outcomes: DataFrame) -> DataFrame:
    """Every not-null, primary-key and foreign-key breach as
    ``(table_name, rule, key, rows)``."""
    tables = {"cases": cases, "filings": filings, "parties": parties, "outcomes": outcomes}
    parts = [_not_null(n, df) for n, df in tables.items()]
    parts += [_primary_keys(tables), _foreign_keys(tables)]
    return reduce(DataFrame.unionByName, parts)


def deletion_plan(ids: DataFrame, cases: DataFrame, filings: DataFrame, parties: DataFrame,
                  outcomes: DataFrame) -> DataFrame:
    """``(case_id, status, filings_removed, parties_removed)`` per distinct id.

    Cases with an outcome row are blocked; unknown ids are absent. Child rows
    are counted per case id before joining, so repeated rows all count.
    """
    wanted = ids.select("case_id").where(F.col("case_id").isNotNull()).distinct()
    known = cases.select("case_id", F.lit(True).alias("known")).join(wanted, "case_id", "left_semi")
    blocked = outcomes.select("case_id", F.lit(True).alias("has_outcome")).join(wanted, "case_id", "left_semi").distinct()
    fcount = (filings.join(wanted, "case_id", "left_semi").groupBy("case_id")
              .agg(F.count(F.lit(1)).alias("nf")))
    pcount = (parties.join(wanted, "case_id", "left_semi").groupBy("case_id")
              .agg(F.count(F.lit(1)).alias("np")))
    status = (F.when(F.col("known").isNull(), F.lit("absent"))
              .when(F.col("has_outcome"), F.lit("blocked")).otherwise(F.lit("removed")))
    removed = status == "removed"
    return (wanted.join(known, "case_id", "left").join(blocked, "case_id", "left")
            .join(fcount, "case_id", "left").join(pcount, "case_id", "left")
            .select("case_id", status.alias("status"),
                    F.when(removed, F.coalesce(F.col("nf"), F.lit(0))).otherwise(0).cast("long").alias("filings_removed"),
                    F.when(removed, F.coalesce(F.col("np"), F.lit(0))).otherwise(0).cast("long").alias("parties_removed")))


def without_cases(df: DataFrame, removed_ids: DataFrame) -> DataFrame:
    """``df`` minus the rows of the removed case ids (an anti-join)."""
    return df.join(removed_ids.select("case_id"), "case_id", "left_anti")
