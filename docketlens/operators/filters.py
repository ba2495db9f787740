"""The shared selection filter and closed-case durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlens.functions.dates import abs_days
from docketlens.selection import Selection


def selection_predicate(sel: Selection, *, use_dates: bool = True, use_courts: bool = True,
                        use_codes: bool = True) -> Column:
    """Predicate of a selection. Parts that are not given add no condition,
    so Catalyst sees only real filters and can push them into the scan."""
    cond = F.lit(True)
    if use_dates and sel.start is not None:
        cond = cond & (F.col("filing_date") >= F.lit(sel.start))
    if use_dates and sel.end is not None:
        cond = cond & (F.col("filing_date") <= F.lit(sel.end))
    if use_courts and sel.courts:
        cond = cond & F.col("court_slug").isin(list(sel.courts))
    if use_codes and sel.codes:
        cond = cond & F.col("nature_of_suit_numeric").isin(list(sel.codes))
    return cond


def slice_cases(cases: DataFrame, sel: Selection, *, use_dates: bool = True,
                use_courts: bool = True, use_codes: bool = True) -> DataFrame:
    """Cases inside the selection. A NULL filing date fails any date bound
    and a NULL code fails any code filter."""
    return cases.where(selection_predicate(sel, use_dates=use_dates,
                                           use_courts=use_courts, use_codes=use_codes))


def filed_cases(cases: DataFrame, sel: Selection) -> DataFrame:
    """Selected cases that have a filing date (every time series needs one)."""
    return slice_cases(cases, sel).where(F.col("filing_date").isNotNull())


GROUP_BY = ("court", "nos")


def group_column(group_by: str) -> Column:
    if group_by == "court":
        return F.col("court_slug")
    if group_by == "nos":
        return F.col("nature_of_suit_numeric").cast("string")
    raise ValueError(f"group_by must be 'court' or 'nos', got {group_by!r}")


def case_durations(cases: DataFrame, sel: Selection, group_by: str = "court") -> DataFrame:
    """``(case_id, group, days_to_close)`` for each closed case in the selection.

    Days are absolute, so a case closed before it was filed counts positively;
    they are NULL when the filing date is missing.
    """
    group = group_column(group_by)
    return (slice_cases(cases, sel)
            .where(F.col("closing_date").isNotNull())
            .select("case_id", group.alias("group"),
                    abs_days("closing_date", "filing_date").cast("int").alias("days_to_close")))
