"""Judges and litigants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketlens.operators import judges, litigants
from docketlens.sources.tables import read_table


def judge_ruling_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each judge takes to answer motions with an order."""
    return judges.judge_ruling_times(read_table(spark, tables_dir, "cases"), read_table(spark, tables_dir, "filings"))


RULING_TIMES_SQL = """
WITH e AS (SELECT DISTINCT filing_id, case_id, entry_date, category FROM filings
           WHERE entry_date IS NOT NULL AND case_id IN (SELECT case_id FROM cases)),
o AS (SELECT DISTINCT case_id, entry_date FROM e WHERE lower(trim(category)) = 'order'),
a AS (SELECT m.case_id, o.entry_date - m.entry_date AS days
      FROM (SELECT * FROM e WHERE lower(trim(category)) = 'motion') m
      ASOF LEFT JOIN o ON o.case_id = m.case_id AND o.entry_date >= m.entry_date)
SELECT c.judge_id, COUNT(*) AS motions, COUNT(days) AS answered, AVG(days)::DOUBLE AS mean_days, quantile_cont(days, 0.5)::DOUBLE AS median_days
FROM a JOIN cases c ON c.case_id = a.case_id GROUP BY c.judge_id
"""


def expected_judge_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each judge's wins beside those that the types of cases would lead one to expect."""
    return judges.expected_judge_wins(read_table(spark, tables_dir, "cases"), read_table(spark, tables_dir, "outcomes"))


EXPECTED_WINS_SQL = """
WITH p AS (SELECT c.judge_id, coalesce(o.win_bool, false)::INTEGER AS won, AVG(coalesce(o.win_bool, false)::INTEGER) OVER (PARTITION BY c.nature_of_suit_numeric) AS rate
           FROM cases c JOIN outcomes o ON o.case_id = c.case_id WHERE o.outcome IS NOT NULL)
SELECT judge_id, COUNT(*) AS decided, CAST(SUM(won) AS BIGINT) AS wins, SUM(rate) AS expected_wins, sqrt(SUM(rate * (1 - rate))) AS spread FROM p GROUP BY judge_id
"""


def litigant_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases, roles and courts of every litigant, whatever the spelling of the name."""
    return litigants.litigant_profiles(read_table(spark, tables_dir, "parties"), read_table(spark, tables_dir, "cases"))


_LITIGANTS_CTE = r"""
WITH p AS (SELECT trim(regexp_replace(lower(nfc_normalize(name)), '\s+', ' ', 'g')) AS name, case_id, lower(trim(role)) AS role
           FROM parties WHERE case_id IN (SELECT case_id FROM cases)),
a AS (SELECT name, case_id, coalesce(bool_or(role = 'plaintiff'), false) AS p, coalesce(bool_or(role = 'defendant'), false) AS d
      FROM p WHERE name <> '' GROUP BY 1, 2)
"""

LITIGANTS_SQL = _LITIGANTS_CTE + """
SELECT a.name, COUNT(*) AS cases, COUNT(*) FILTER (WHERE a.p) AS as_plaintiff, COUNT(*) FILTER (WHERE a.d) AS as_defendant,
       COUNT(*) FILTER (WHERE c.closing_date IS NULL) AS open_cases, COUNT(DISTINCT c.court_slug) AS courts,
       MIN(c.filing_date) AS first_filed, MAX(c.filing_date) AS last_filed
FROM a JOIN cases c ON c.case_id = a.case_id GROUP BY a.name
"""


def repeat_opponents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plaintiffs and defendants that meet in several cases."""
    return litigants.repeat_opponents(*(read_table(spark, tables_dir, name) for name in ("parties", "cases", "outcomes")))


OPPONENTS_SQL = _LITIGANTS_CTE + """
SELECT x.name AS plaintiff, y.name AS defendant, COUNT(*) AS cases, COUNT(DISTINCT c.court_slug) AS courts, COUNT(o.win_bool) AS decided,
       COUNT(*) FILTER (WHERE o.win_bool) AS wins, MIN(c.filing_date) AS first_filed, MAX(c.filing_date) AS last_filed
FROM a x JOIN a y ON x.case_id = y.case_id AND x.p AND y.d AND x.name <> y.name
JOIN cases c ON c.case_id = x.case_id LEFT JOIN outcomes o ON o.case_id = x.case_id GROUP BY 1, 2 HAVING COUNT(*) > 1
"""
