"""Top-k rankings with deterministic tie breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlens.operators.counts import court_counts, nos_counts
from docketlens.selection import Selection


def top_courts(cases: DataFrame, start, end, codes=None, n: int = 5) -> DataFrame:
    """The ``n`` courts with most filings in ``[start, end]``, ties by slug.

    ``orderBy(...).limit(n)`` plans as a TakeOrderedAndProject: each task
    keeps its own top n and only those reach the final merge.
    """
    sel = Selection.of(start, end, codes=codes)
    ranked = (court_counts(cases, sel)
              .orderBy(F.desc("filings"), F.asc("court_slug")).limit(n))
    return ranked.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("filings"), F.asc("court_slug"))).cast("int"))


def top_nos(cases: DataFrame, start=None, end=None, courts=None, n: int = 5) -> DataFrame:
    """The ``n`` most common codes for the courts and dates, ties by code."""
    sel = Selection.of(start, end, courts=courts)
    ranked = nos_counts(cases, sel).orderBy(F.desc("cnt"), F.asc("nos")).limit(n)
    return ranked.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("cnt"), F.asc("nos"))).cast("int"))
