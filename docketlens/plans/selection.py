"""Turning the dashboard's court and code choices into concrete filters.

A choice is a list that may hold ``'All'``, ``'Top 5'`` and explicit values.
'All' or an empty list means no filter; else 'Top 5' means the top five;
else the distinct values. Codes are resolved first, then courts (whose top
five depend on the codes). Top lists are at most five ids, so they are the
only thing fetched to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from docketlens.operators.ranking import top_courts, top_nos
from docketlens.selection import Selection, as_date, distinct_list

ALL = "All"
TOP = "Top 5"
TOP_N = 5


@dataclass(frozen=True)
class Resolved:
    mode: str                 # 'all', 'top' or 'list'
    values: tuple = ()        # in rank order for 'top', ascending for 'list'

    @property
    def filter_values(self) -> tuple:
        return () if self.mode == "all" else self.values


@dataclass(frozen=True)
class ResolvedSelection:
    courts: Resolved
    codes: Resolved
    start: object = None
    end: object = None

    def selection(self, *, top_courts_filter: bool = True) -> Selection:
        courts = self.courts.filter_values
        if self.courts.mode == "top" and not top_courts_filter:
            courts = ()
        return Selection.of(self.start, self.end, courts, self.codes.filter_values)


def _mode(choice) -> str:
    choice = list(distinct_list(choice))
    if not choice or ALL in choice:
        return "all"
    if TOP in choice:
        return "top"
    return "list"


def resolve_codes(cases: DataFrame, code_choice, court_choice, start=None, end=None) -> Resolved:
    mode = _mode(code_choice)
    if mode == "all":
        return Resolved("all")
    if mode == "list":
        return Resolved("list", tuple(sorted({int(v) for v in distinct_list(code_choice)})))
    courts = tuple(distinct_list(court_choice)) if _mode(court_choice) == "list" else ()
    rows = top_nos(cases, start, end, courts, TOP_N).orderBy("rank").collect()
    codes = tuple(r["nos"] for r in rows)
    return Resolved("top", codes) if codes else Resolved("all")


def resolve_courts(cases: DataFrame, court_choice, codes: Resolved, start=None, end=None) -> Resolved:
    mode = _mode(court_choice)
    if mode == "all":
        return Resolved("all")
    if mode == "list":
        return Resolved("list", tuple(sorted(str(v) for v in distinct_list(court_choice))))
    rows = top_courts(cases, start, end, codes.filter_values, TOP_N).orderBy("rank").collect()
    courts = tuple(r["court_slug"] for r in rows)
    return Resolved("top", courts) if courts else Resolved("all")


def resolve(cases: DataFrame, court_choice, code_choice, start=None, end=None) -> ResolvedSelection:
    start, end = as_date(start), as_date(end)
    codes = resolve_codes(cases, code_choice, court_choice, start, end)
    courts = resolve_courts(cases, court_choice, codes, start, end)
    return ResolvedSelection(courts, codes, start, end)


def resolution_rows(spark: SparkSession, resolved: ResolvedSelection) -> DataFrame:
    """``(dimension, mode, value, rank)`` rows describing a resolution."""
    rows = []
    for dim, res in (("courts", resolved.courts), ("codes", resolved.codes)):
        if res.mode == "all":
            rows.append((dim, "all", None, None))
        else:
            rows += [(dim, res.mode, str(v), i + 1) for i, v in enumerate(res.values)]
    return spark.createDataFrame(rows, "dimension string, mode string, value string, rank int")
