"""Counts, bounds, options and headline figures over a selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlens.functions.dates import abs_days, bucket, lenient_period
from docketlens.operators.filters import filed_cases, slice_cases
from docketlens.selection import Selection


def filings_over_time(cases: DataFrame, sel: Selection, period: str = "Daily") -> DataFrame:
    """``(bucket, filings)`` for buckets holding at least one selected case.

    Unknown periods fall back to daily buckets. Only two narrow columns are
    read and the count is partially aggregated before the shuffle.
    """
    period = lenient_period(period)
    return (filed_cases(cases, sel)
            .groupBy(bucket("filing_date", period).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("filings")))


def nos_counts(cases: DataFrame, sel: Selection) -> DataFrame:
    """``(nos, cnt)`` per non-NULL code; the selection's codes are ignored."""
    return (slice_cases(cases, sel, use_codes=False)
            .where(F.col("nature_of_suit_numeric").isNotNull())
            .groupBy(F.col("nature_of_suit_numeric").alias("nos"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def court_counts(cases: DataFrame, sel: Selection, top_n: int | None = None) -> DataFrame:
    """``(court_slug, filings)`` for the selection; ``top_n`` is accepted and
    has no effect, as in the dashboard's map query."""
    del top_n
    return (filed_cases(cases, sel)
            .groupBy("court_slug")
            .agg(F.count(F.lit(1)).alias("filings")))


def court_volume_share(cases: DataFrame, sel: Selection) -> DataFrame:
    """``(year, court_slug, filings, share)``: each court's part of a year's
    filings. The window runs over one row per court and year."""
    per_court = (filed_cases(cases, sel).groupBy(F.year("filing_date").alias("year"), "court_slug")
                 .agg(F.count(F.lit(1)).alias("filings")))
    return per_court.withColumn("share", F.col("filings") / F.sum("filings").over(Window.partitionBy("year")))


def filing_date_bounds(cases: DataFrame, start=None, end=None) -> DataFrame:
    """One row: earliest and latest non-NULL filing date within the bounds."""
    sel = Selection.of(start, end)
    return (filed_cases(cases, sel)
            .agg(F.min("filing_date").alias("min_filing_date"),
                 F.max("filing_date").alias("max_filing_date")))


def filter_options(cases: DataFrame, sel: Selection) -> DataFrame:
    """Court and code options as ``(kind, value, position)``.

    Courts follow the date bounds only; codes follow dates and courts. Each
    option list is one row per distinct value, so the ordering window runs
    over a bounded set (courts, codes) after the distinct.
    """
    courts = (slice_cases(cases, sel, use_courts=False, use_codes=False)
              .select(F.col("court_slug").alias("value")).distinct()
              .select(F.lit("court").alias("kind"), "value",
                      F.row_number().over(Window.orderBy("value")).alias("position")))
    codes = (slice_cases(cases, sel, use_codes=False)
             .where(F.col("nature_of_suit_numeric").isNotNull())
             .select(F.col("nature_of_suit_numeric").alias("code")).distinct()
             .select(F.lit("nos").alias("kind"), F.col("code").cast("string").alias("value"),
                     F.row_number().over(Window.orderBy("code")).alias("position")))
    return courts.unionByName(codes).select("kind", "value", F.col("position").cast("int"))


def docket_kpis(cases: DataFrame, sel: Selection) -> DataFrame:
    """One row: total, closed, open_rate and mean_days_to_close, in one pass."""
    return slice_cases(cases, sel).agg(*kpi_aggregates()).select(*kpi_columns())


def kpi_aggregates():
    closed_days = F.when(F.col("closing_date").isNotNull(), abs_days("closing_date", "filing_date"))
    return [F.count(F.lit(1)).alias("total"),
            F.count("closing_date").alias("closed"),
            F.avg(closed_days.cast("double")).alias("mean_days_to_close"),
            F.count_if(F.col("nature_of_suit_numeric").isNull()).alias("missing")]


def kpi_columns():
    total, closed = F.col("total"), F.col("closed")
    open_rate = F.when(total == 0, F.lit(0.0)).otherwise(1.0 - closed.cast("double") / total)
    return [total, closed, open_rate.alias("open_rate"), F.col("mean_days_to_close")]


def nos_completeness(cases: DataFrame, sel: Selection) -> DataFrame:
    """One row: cases without a code, all cases, and their share."""
    return (slice_cases(cases, sel)
            .agg(F.count_if(F.col("nature_of_suit_numeric").isNull()).alias("missing"),
                 F.count(F.lit(1)).alias("total"))
            .select("missing", "total",
                    F.try_divide(F.col("missing").cast("double"), F.col("total")).alias("missing_share")))
