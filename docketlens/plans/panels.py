"""Data behind each dashboard panel for one user selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlens.operators import counts, durations, geography, series
from docketlens.operators.filters import slice_cases
from docketlens.operators.ranking import top_courts
from docketlens.plans.selection import Resolved, ResolvedSelection, resolve
from docketlens.selection import Selection
from docketlens.session import shared_dir


def kpi_panel(cases: DataFrame, resolved: ResolvedSelection, top_courts_filter: bool = False) -> DataFrame:
    """Headline figures and code completeness in one aggregate. An explicit
    court list restricts them; top-five courts only with ``top_courts_filter``."""
    sel = resolved.selection(top_courts_filter=top_courts_filter)
    agg = slice_cases(cases, sel).agg(*counts.kpi_aggregates())
    share = F.try_divide(F.col("missing").cast("double"), F.col("total"))
    return agg.select(*counts.kpi_columns(), "missing", share.alias("missing_share"))


def volume_panel(cases: DataFrame, resolved: ResolvedSelection, period: str = "Monthly") -> DataFrame:
    """One sparse series for all courts, or zero-filled series per court."""
    codes = resolved.codes.filter_values
    if resolved.courts.mode == "all":
        sparse = counts.filings_over_time(cases, Selection.of(resolved.start, resolved.end, codes=codes), period)
        return sparse.select("bucket", F.lit(None).cast("string").alias("court_slug"), "filings")
    if resolved.courts.mode == "top":
        return series.filings_by_court(cases, period, resolved.start, resolved.end, top_n=5, codes=codes)
    return series.filings_by_court(cases, period, resolved.start, resolved.end,
                                   courts=resolved.courts.values, codes=codes)


def duration_panel(cases: DataFrame, resolved: ResolvedSelection, group_by: str = "court",
                   stat: str = "mean", ascending: bool = False, max_groups: int = 20) -> DataFrame:
    """Ranked box statistics per group, or no rows when the guard fails.

    The guard is one small aggregate; when it fails the box statistics are
    never computed.
    """
    courts = resolved.courts
    if courts.mode == "top":
        rows = top_courts(cases, resolved.start, resolved.end, resolved.codes.filter_values, 5).collect()
        courts = Resolved("top", tuple(r["court_slug"] for r in rows))
    sel = Selection.of(resolved.start, resolved.end, courts.filter_values, resolved.codes.filter_values)
    guard = durations.duration_group_guard(cases, sel, group_by, max_groups).first()
    schema = ("group string, rank int, q1 double, median double, q3 double, mean double, "
              "lower_whisker double, upper_whisker double")
    if not guard["show"]:
        return cases.sparkSession.createDataFrame([], schema)
    return (durations.with_rank(durations.box_and_whiskers(cases, sel, group_by), stat, ascending)
            .select("group", "rank", "q1", "median", "q3", "mean", "lower_whisker", "upper_whisker"))


def court_map_panel(cases: DataFrame, court_lookup: DataFrame, shapes: DataFrame,
                    resolved: ResolvedSelection) -> DataFrame:
    """Mapped court counts with heat colours; top-five courts do restrict it."""
    sel = resolved.selection(top_courts_filter=True)
    return geography.district_heat_scale(geography.district_filings(cases, court_lookup, shapes, sel))


def panel_rows(name: str, df: DataFrame) -> DataFrame:
    """A panel's rows as ``(panel, row_no, row)`` with each row as JSON."""
    cols = df.columns
    ordered = Window.orderBy(*[F.col(c).asc_nulls_first() for c in cols if c != "polygons"])
    return df.select(F.lit(name).alias("panel"), F.row_number().over(ordered).alias("row_no"),
                     F.to_json(F.struct(*cols)).alias("row"))


def dashboard_snapshot(cases: DataFrame, nos_lookup: DataFrame, court_lookup: DataFrame,
                       shapes: DataFrame, court_choice, code_choice, start=None, end=None,
                       period: str = "Monthly", sync_filters: bool = False) -> DataFrame:
    """All panels for one selection as one long table.

    The cases are narrowed once to the columns the panels read and persisted,
    so the panels share one scan. ``sync_filters`` applies the courts and
    dates to every panel, including those the dashboard leaves unfiltered.
    """
    from docketlens.operators.taxonomy import nos_chapter_rollup, nos_treemap

    narrow = cases.select("case_id", "court_slug", "filing_date", "closing_date",
                          "nature_of_suit_numeric").persist()
    try:
        resolved = resolve(narrow, court_choice, code_choice, start, end)
        sel = resolved.selection(top_courts_filter=sync_filters)
        tree_dates = (resolved.start, resolved.end) if sync_filters else (None, None)
        tree = nos_treemap(narrow, nos_lookup, resolved.courts.filter_values, resolved.codes.filter_values,
                           *tree_dates)
        panels = [
            ("options", counts.filter_options(narrow, sel.replace(codes=()))),
            ("kpis", kpi_panel(narrow, resolved, sync_filters)),
            ("map", court_map_panel(narrow, court_lookup, shapes, resolved)),
            ("volume", volume_panel(narrow, resolved, period)),
            ("treemap", nos_chapter_rollup(tree)),
            ("durations", duration_panel(narrow, resolved)),
        ]
        if resolved.codes.mode != "all":
            panels.append(("nos_series", series.filings_by_nos(
                narrow, resolved.codes.values, period, sel.courts, resolved.start, resolved.end)))
        out = None
        for name, df in panels:
            rows = panel_rows(name, df)
            out = rows if out is None else out.unionByName(rows)
        shared_dir(cases.sparkSession)
        # Materialize into the shared checkpoint folder before the cached
        # input is released; this also cuts the long union lineage.
        return out.checkpoint(eager=True)
    finally:
        narrow.unpersist()
