"""Calendars and zero-filled time series.

A dense series is a grid of (bucket, key) built from a short key list and a
calendar array, left-joined to counts that were aggregated first. The grid
never multiplies case rows: it is keys x buckets, both bounded by the
selection, and the counts side is already one row per (bucket, key).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.functions.dates import bucket, check_period, spine
from docketlens.operators.counts import filing_date_bounds
from docketlens.operators.filters import filed_cases
from docketlens.operators.ranking import top_courts, top_nos
from docketlens.selection import Selection, as_date, distinct_list


def calendar_spine(spark: SparkSession, lo, hi, period: str) -> DataFrame:
    """One row per bucket from the bucket of ``lo`` to that of ``hi``."""
    check_period(period)
    lo, hi = as_date(lo), as_date(hi)
    one = spark.range(1).select(F.lit(lo).cast("date").alias("lo"), F.lit(hi).cast("date").alias("hi"))
    return one.select(F.explode(spine(F.col("lo"), F.col("hi"), period)).alias("bucket"))


def data_bounds(cases: DataFrame, start=None, end=None) -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest filing date within the bounds, as driver scalars."""
    row = filing_date_bounds(cases, start, end).first()
    return row["min_filing_date"], row["max_filing_date"]


def _dense(keys: DataFrame, key: str, counts: DataFrame, lo, hi, period: str) -> DataFrame:
    grid = keys.select(key, F.explode(spine(F.lit(lo).cast("date"), F.lit(hi).cast("date"), period)).alias("bucket"))
    return (grid.join(counts, ["bucket", key], "left")
            .select("bucket", key, F.coalesce(F.col("filings"), F.lit(0)).cast("long").alias("filings")))


def filings_by_nos(cases: DataFrame, codes, period: str, courts=None, start=None, end=None) -> DataFrame:
    """Zero-filled ``(bucket, nos, filings)`` for every requested code.

    The calendar spans the data's filing dates within ``[start, end]``,
    ignoring courts and codes, as the dashboard's code chart does.
    """
    check_period(period)
    spark = cases.sparkSession
    if isinstance(codes, DataFrame):
        # A code table (such as the case-type lookup): counts are restricted
        # to its codes by the grid's left join, not by a literal list.
        keys, listed = codes.select(F.col("nos").cast("int").alias("nos")).distinct(), ()
    else:
        listed = tuple(int(c) for c in distinct_list(codes))
        if not listed:
            raise ValueError("filings_by_nos needs at least one code")
        keys = spark.createDataFrame([(c,) for c in listed], "nos int")
    lo, hi = data_bounds(cases, start, end)
    sel = Selection.of(start, end, courts, listed)
    counts = (filed_cases(cases, sel)
              .groupBy(bucket("filing_date", period).alias("bucket"),
                       F.col("nature_of_suit_numeric").alias("nos"))
              .agg(F.count(F.lit(1)).alias("filings")))
    return _dense(keys, "nos", counts, lo, hi, period)


def court_keys(cases: DataFrame, start, end, courts=None, top_n: int | None = None,
               codes=None) -> DataFrame:
    """The courts a court series covers: listed, the top N, or all filed in range."""
    courts = distinct_list(courts)
    spark = cases.sparkSession
    if courts:
        return spark.createDataFrame([(c,) for c in courts], "court_slug string")
    if top_n is not None:
        return top_courts(cases, start, end, codes, top_n).select("court_slug")
    return filed_cases(cases, Selection.of(start, end)).select("court_slug").distinct()


def filings_by_court(cases: DataFrame, period: str, start, end, courts=None,
                     top_n: int | None = None, codes=None) -> DataFrame:
    """Zero-filled ``(bucket, court_slug, filings)``; the calendar spans the
    parameters ``start`` to ``end``."""
    check_period(period)
    start, end = as_date(start), as_date(end)
    if start is None or end is None:
        raise ValueError("filings_by_court needs start and end")
    keys = court_keys(cases, start, end, courts, top_n, codes)
    sel = Selection.of(start, end, codes=codes)
    counted = filed_cases(cases, sel)
    if distinct_list(courts):
        counted = counted.where(F.col("court_slug").isin(list(distinct_list(courts))))
    counts = (counted.groupBy(bucket("filing_date", period).alias("bucket"), "court_slug")
              .agg(F.count(F.lit(1)).alias("filings")))
    return _dense(keys, "court_slug", counts, start, end, period)


def top_nos_series(cases: DataFrame, start=None, end=None, courts=None, period: str = "Monthly",
                   n: int = 5) -> DataFrame:
    """Zero-filled series for the top ``n`` codes, with each code's rank.

    The ranked codes are at most ``n`` rows, so they are fetched to build
    the key list; everything else stays distributed.
    """
    check_period(period)
    ranked = top_nos(cases, start, end, courts, n).select("nos", "rank")
    rows = ranked.collect()
    if not rows:
        spark = cases.sparkSession
        return spark.createDataFrame([], "bucket date, nos int, rank int, filings bigint")
    series = filings_by_nos(cases, [r["nos"] for r in rows], period, courts, start, end)
    ranks = cases.sparkSession.createDataFrame([(r["nos"], r["rank"]) for r in rows], "nos int, rank int")
    return series.join(F.broadcast(ranks), "nos").select("bucket", "nos", "rank", "filings")
