"""Backlogs, times to close and what follows from them for open cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketlens.operators import caseload, survival
from docketlens.selection import Selection
from docketlens.sources.tables import read_table


def _cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cases")


def time_to_close_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each court's share of cases still open after a number of days."""
    return survival.time_to_close_curve(_cases(spark, tables_dir), Selection())


_CURVE_CTE = """
WITH last AS (SELECT greatest(max(filing_date), max(closing_date)) AS day FROM cases),
t AS (SELECT court_slug AS g, abs(coalesce(closing_date, (SELECT day FROM last)) - filing_date) AS days, closing_date IS NOT NULL AS done
      FROM cases WHERE filing_date IS NOT NULL AND court_slug IS NOT NULL),
n AS (SELECT g, days, COUNT(*) AS cases, COUNT(*) FILTER (WHERE done) AS closed FROM t GROUP BY 1, 2),
r AS (SELECT g, days, closed, SUM(cases) OVER (PARTITION BY g ORDER BY days DESC) AS at_risk FROM n),
curve AS (SELECT g, days, at_risk, closed, product(1 - closed / at_risk) OVER (PARTITION BY g ORDER BY days) AS open_share FROM r WHERE closed > 0)
"""

CLOSE_CURVE_SQL = _CURVE_CTE + 'SELECT g AS "group", CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, closed, open_share FROM curve'


def expected_closings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each open case is to be closed within a year."""
    return survival.expected_closings(_cases(spark, tables_dir))


EXPECTED_CLOSINGS_SQL = _CURVE_CTE + """
, o AS (SELECT case_id, court_slug AS g, (SELECT day FROM last) - filing_date AS age FROM cases WHERE closing_date IS NULL AND filing_date IS NOT NULL),
s AS (SELECT *, age + 365 AS later FROM o),
a AS (SELECT s.*, coalesce(c.open_share, 1) AS now FROM s ASOF LEFT JOIN curve c ON s.g = c.g AND s.age >= c.days)
SELECT case_id, CAST(age AS INTEGER) AS age, 1 - coalesce(c.open_share, 1) / now AS chance FROM a ASOF LEFT JOIN curve c ON a.g = c.g AND a.later >= c.days
"""


def pending_caseload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases filed, closed and pending per court at the end of every month."""
    return caseload.pending_caseload(_cases(spark, tables_dir))


PENDING_SQL = """
WITH c AS (SELECT court_slug, filing_date AS filed, greatest(filing_date, closing_date) AS latest,
                  CASE WHEN closing_date IS NOT NULL THEN greatest(filing_date, closing_date) END AS closed FROM cases WHERE filing_date IS NOT NULL),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', (SELECT min(filed) FROM c)), date_trunc('month', (SELECT max(latest) FROM c)), INTERVAL 1 MONTH)) AS DATE) AS month),
f AS (SELECT court_slug, CAST(date_trunc('month', filed) AS DATE) AS month, COUNT(*) AS n FROM c GROUP BY 1, 2),
d AS (SELECT court_slug, CAST(date_trunc('month', closed) AS DATE) AS month, COUNT(*) AS n FROM c WHERE closed IS NOT NULL GROUP BY 1, 2)
SELECT k.court_slug, m.month, coalesce(f.n, 0) AS filed, coalesce(d.n, 0) AS closed,
       CAST(SUM(coalesce(f.n, 0) - coalesce(d.n, 0)) OVER (PARTITION BY k.court_slug ORDER BY m.month) AS BIGINT) AS pending
FROM (SELECT DISTINCT court_slug FROM c) k CROSS JOIN m
LEFT JOIN f ON f.court_slug = k.court_slug AND f.month = m.month LEFT JOIN d ON d.court_slug = k.court_slug AND d.month = m.month
"""


def forecast_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases that each court can expect, for the last twelve months on record."""
    return caseload.forecast_filings(_cases(spark, tables_dir))
