"""Time buckets and calendars as column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = ("Daily", "Weekly", "Monthly", "Yearly")

_STEP = {"Daily": "interval 1 day", "Weekly": "interval 1 week",
         "Monthly": "interval 1 month", "Yearly": "interval 1 year"}


def check_period(period: str) -> str:
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, got {period!r}")
    return period


def lenient_period(period: str) -> str:
    """Unknown periods mean daily buckets (the sparse series' rule)."""
    return period if period in PERIODS else "Daily"


def bucket(col: Column | str, period: str) -> Column:
    """Start date of the day, Monday-based week, month or year holding ``col``."""
    c = F.col(col) if isinstance(col, str) else col
    check_period(period)
    if period == "Daily":
        return c
    unit = {"Weekly": "week", "Monthly": "month", "Yearly": "year"}[period]
    return F.trunc(c, unit)


def bucket_of_date(value: dt.date | None, period: str) -> dt.date | None:
    """The same bucket rule applied to a driver-side date."""
    check_period(period)
    if value is None:
        return None
    if period == "Daily":
        return value
    if period == "Weekly":
        return value - dt.timedelta(days=value.weekday())
    if period == "Monthly":
        return value.replace(day=1)
    return value.replace(month=1, day=1)


def spine(lo: Column, hi: Column, period: str) -> Column:
    """Array of every bucket from the bucket of ``lo`` to that of ``hi``.

    NULL bounds give NULL (no rows once exploded); an inverted range gives
    an empty array instead of the error ``sequence`` would raise.
    """
    lo_b, hi_b = bucket(lo, period), bucket(hi, period)
    seq = F.sequence(lo_b, hi_b, F.expr(_STEP[period]))
    return F.when(lo_b <= hi_b, seq).otherwise(F.array().cast("array<date>"))


def abs_days(later: Column | str, earlier: Column | str) -> Column:
    """Absolute whole days between two dates; NULL if either is NULL."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.abs(F.datediff(a, b))


def iso_date(text: Column) -> Column:
    """Parse strict ``YYYY-MM-DD`` text; anything else (including impossible
    dates such as 2015-04-31) is NULL."""
    strict = text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(strict, F.try_to_date(text, "yyyy-MM-dd"))
