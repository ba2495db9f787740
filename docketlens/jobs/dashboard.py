"""Dashboard panels for the default choices over the whole case table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketlens.operators.series import data_bounds
from docketlens.plans import panels
from docketlens.plans.selection import ALL, TOP, resolve, resolution_rows
from docketlens.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def resolve_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve 'Top 5' for both courts and codes over all dates."""
    cases = _t(spark, tables_dir, "cases")
    return resolution_rows(spark, resolve(cases, [TOP], [TOP]))


RESOLVE_TOP_SQL = """
WITH codes AS (
  SELECT nature_of_suit_numeric AS nos, row_number() OVER (ORDER BY COUNT(*) DESC, nature_of_suit_numeric) AS rk
  FROM cases WHERE nature_of_suit_numeric IS NOT NULL GROUP BY 1 QUALIFY rk <= 5),
courts AS (
  SELECT court_slug, row_number() OVER (ORDER BY COUNT(*) DESC, court_slug) AS rk
  FROM cases WHERE filing_date IS NOT NULL AND nature_of_suit_numeric IN (SELECT nos FROM codes)
  GROUP BY 1 QUALIFY rk <= 5)
SELECT 'courts' AS dimension, 'top' AS mode, court_slug AS value, CAST(rk AS INTEGER) AS rank FROM courts
UNION ALL
SELECT 'codes', 'top', CAST(nos AS VARCHAR), CAST(rk AS INTEGER) FROM codes
"""


def kpi_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures for all courts and codes."""
    cases = _t(spark, tables_dir, "cases")
    return panels.kpi_panel(cases, resolve(cases, [ALL], [ALL]))


KPI_PANEL_SQL = """
SELECT COUNT(*) AS total, COUNT(closing_date) AS closed,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE 1.0 - COUNT(closing_date) / COUNT(*) END AS open_rate,
       AVG(CASE WHEN closing_date IS NOT NULL THEN abs(closing_date - filing_date) END)::DOUBLE
         AS mean_days_to_close,
       COUNT(*) FILTER (WHERE nature_of_suit_numeric IS NULL) AS missing,
       CASE WHEN COUNT(*) > 0
            THEN (COUNT(*) FILTER (WHERE nature_of_suit_numeric IS NULL))::DOUBLE / COUNT(*) END
         AS missing_share
FROM cases
"""


def volume_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly filings of all courts over the whole span (one sparse series)."""
    cases = _t(spark, tables_dir, "cases")
    lo, hi = data_bounds(cases)
    return panels.volume_panel(cases, resolve(cases, [ALL], [ALL], lo, hi), "Monthly")


VOLUME_PANEL_SQL = """
SELECT CAST(date_trunc('month', filing_date) AS DATE) AS bucket, NULL::VARCHAR AS court_slug,
       COUNT(*) AS filings
FROM cases WHERE filing_date IS NOT NULL GROUP BY 1
"""


def duration_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics of the five busiest courts, ranked by mean days."""
    cases = _t(spark, tables_dir, "cases")
    return panels.duration_panel(cases, resolve(cases, [TOP], [ALL]), "court", "mean", False)


DURATION_PANEL_SQL = """
WITH top AS (SELECT court_slug FROM cases WHERE filing_date IS NOT NULL GROUP BY 1
             ORDER BY COUNT(*) DESC, court_slug LIMIT 5),
v AS (SELECT court_slug AS g, CAST(abs(closing_date - filing_date) AS INTEGER) AS x FROM cases
      WHERE closing_date IS NOT NULL AND court_slug IN (SELECT court_slug FROM top)),
s AS (SELECT g, quantile_cont(x, 0.25)::DOUBLE AS q1, quantile_cont(x, 0.5)::DOUBLE AS median,
             quantile_cont(x, 0.75)::DOUBLE AS q3, AVG(x)::DOUBLE AS mean FROM v WHERE x IS NOT NULL GROUP BY g),
w AS (SELECT v.g, MIN(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1))::DOUBLE AS lower_whisker,
             MAX(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1))::DOUBLE AS upper_whisker
      FROM v JOIN s USING (g) GROUP BY v.g),
r AS (SELECT g, CAST(row_number() OVER (ORDER BY mean DESC NULLS LAST, g) AS INTEGER) AS rank
      FROM (SELECT g, AVG(x)::DOUBLE AS mean FROM v GROUP BY g))
SELECT s.g AS "group", r.rank, s.q1, s.median, s.q3, s.mean, w.lower_whisker, w.upper_whisker
FROM s JOIN w USING (g) JOIN r USING (g)
"""


def court_map_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat-scaled map rows for all courts and codes."""
    cases = _t(spark, tables_dir, "cases")
    return panels.court_map_panel(cases, _t(spark, tables_dir, "court_lookup"),
                                  _t(spark, tables_dir, "district_shapes"), resolve(cases, [ALL], [ALL]))


def dashboard_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every panel for the top five courts and top five codes over the whole
    span, as ``(panel, row_no, row)`` with rows as JSON."""
    cases = _t(spark, tables_dir, "cases")
    lo, hi = data_bounds(cases)
    return panels.dashboard_snapshot(cases, _t(spark, tables_dir, "nos_lookup"),
                                     _t(spark, tables_dir, "court_lookup"),
                                     _t(spark, tables_dir, "district_shapes"), [TOP], [TOP], lo, hi)
