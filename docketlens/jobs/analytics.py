"""Counts, rankings, series and durations over the whole case table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketlens.functions.dates import bucket
from docketlens.operators import counts, durations, ranking, series
from docketlens.operators.filters import case_durations as durations_of, slice_cases as slice_of
from docketlens.selection import Selection
from docketlens.sources.tables import read_table

ALL = Selection()
PERIOD = "Monthly"


def _cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cases")


def slice_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every case (an empty selection filters nothing)."""
    return slice_of(_cases(spark, tables_dir), ALL)


ALL_CASES_SQL = "SELECT * FROM cases"


def filings_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases filed per month over the whole table."""
    return counts.filings_over_time(_cases(spark, tables_dir), ALL, PERIOD)


FILINGS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', filing_date) AS DATE) AS bucket, COUNT(*) AS filings
FROM cases WHERE filing_date IS NOT NULL GROUP BY 1
"""


def nos_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per case-type code, all courts and dates."""
    return counts.nos_counts(_cases(spark, tables_dir), ALL)


CASES_PER_CODE_SQL = """
SELECT nature_of_suit_numeric AS nos, COUNT(*) AS cnt
FROM cases WHERE nature_of_suit_numeric IS NOT NULL GROUP BY 1
"""


def court_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases with a filing date per court."""
    return counts.court_counts(_cases(spark, tables_dir), ALL)


CASES_PER_COURT_SQL = """
SELECT court_slug, COUNT(*) AS filings FROM cases WHERE filing_date IS NOT NULL GROUP BY 1
"""


def filing_date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest filing date overall."""
    return counts.filing_date_bounds(_cases(spark, tables_dir))


FILING_DATE_BOUNDS_SQL = """
SELECT MIN(filing_date) AS min_filing_date, MAX(filing_date) AS max_filing_date FROM cases
"""


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All court and code options."""
    return counts.filter_options(_cases(spark, tables_dir), ALL)


FILTER_OPTIONS_SQL = """
SELECT 'court' AS kind, court_slug AS value,
       CAST(row_number() OVER (ORDER BY court_slug) AS INTEGER) AS position
FROM (SELECT DISTINCT court_slug FROM cases)
UNION ALL
SELECT 'nos', CAST(code AS VARCHAR), CAST(row_number() OVER (ORDER BY code) AS INTEGER)
FROM (SELECT DISTINCT nature_of_suit_numeric AS code FROM cases WHERE nature_of_suit_numeric IS NOT NULL)
"""


def docket_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures over all cases."""
    return counts.docket_kpis(_cases(spark, tables_dir), ALL)


KPIS_SQL = """
SELECT COUNT(*) AS total, COUNT(closing_date) AS closed,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE 1.0 - COUNT(closing_date) / COUNT(*) END AS open_rate,
       AVG(CASE WHEN closing_date IS NOT NULL THEN abs(closing_date - filing_date) END)::DOUBLE
         AS mean_days_to_close
FROM cases
"""


def nos_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all cases without a case-type code."""
    return counts.nos_completeness(_cases(spark, tables_dir), ALL)


COMPLETENESS_SQL = """
SELECT COUNT(*) FILTER (WHERE nature_of_suit_numeric IS NULL) AS missing, COUNT(*) AS total,
       CASE WHEN COUNT(*) > 0
            THEN (COUNT(*) FILTER (WHERE nature_of_suit_numeric IS NULL))::DOUBLE / COUNT(*) END
         AS missing_share
FROM cases
"""


def _span(cases: DataFrame):
    return series.data_bounds(cases)


def top_courts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five busiest courts over the whole filing-date span."""
    cases = _cases(spark, tables_dir)
    lo, hi = _span(cases)
    return ranking.top_courts(cases, lo, hi, None, 5)


TOP_COURTS_SQL = """
SELECT court_slug, filings, CAST(rk AS INTEGER) AS rank FROM (
  SELECT court_slug, COUNT(*) AS filings,
         row_number() OVER (ORDER BY COUNT(*) DESC, court_slug) AS rk
  FROM cases WHERE filing_date IS NOT NULL GROUP BY 1)
WHERE rk <= 5
"""


def top_nos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most common case-type codes overall."""
    return ranking.top_nos(_cases(spark, tables_dir), n=5)


TOP_CODES_SQL = """
SELECT nos, cnt, CAST(rk AS INTEGER) AS rank FROM (
  SELECT nature_of_suit_numeric AS nos, COUNT(*) AS cnt,
         row_number() OVER (ORDER BY COUNT(*) DESC, nature_of_suit_numeric) AS rk
  FROM cases WHERE nature_of_suit_numeric IS NOT NULL GROUP BY 1)
WHERE rk <= 5
"""


def time_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filing month of every case."""
    return _cases(spark, tables_dir).select("case_id", bucket("filing_date", PERIOD).alias("bucket"))


FILING_MONTH_SQL = """
SELECT case_id, CAST(date_trunc('month', filing_date) AS DATE) AS bucket FROM cases
"""


def calendar_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month from the first to the last filing month."""
    lo, hi = _span(_cases(spark, tables_dir))
    return series.calendar_spine(spark, lo, hi, PERIOD)


MONTH_SPINE_SQL = """
SELECT CAST(b AS DATE) AS bucket FROM (
  SELECT unnest(generate_series(date_trunc('month', MIN(filing_date)),
                                date_trunc('month', MAX(filing_date)), INTERVAL 1 MONTH)) AS b
  FROM cases)
"""


def filings_by_nos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled monthly series for every code of the case-type lookup."""
    cases = _cases(spark, tables_dir)
    return series.filings_by_nos(cases, read_table(spark, tables_dir, "nos_lookup"), PERIOD)


CODE_SERIES_SQL = """
WITH span AS (SELECT date_trunc('month', MIN(filing_date)) AS lo,
                     date_trunc('month', MAX(filing_date)) AS hi FROM cases),
buckets AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS bucket FROM span),
codes AS (SELECT DISTINCT nos FROM nos_lookup),
n AS (SELECT CAST(date_trunc('month', filing_date) AS DATE) AS bucket,
             nature_of_suit_numeric AS nos, COUNT(*) AS filings
      FROM cases WHERE filing_date IS NOT NULL GROUP BY 1, 2)
SELECT b.bucket, c.nos, COALESCE(n.filings, 0) AS filings
FROM buckets b JOIN codes c ON TRUE LEFT JOIN n ON n.bucket = b.bucket AND n.nos = c.nos
"""


def filings_by_court(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled monthly series for every court over the whole span."""
    cases = _cases(spark, tables_dir)
    lo, hi = _span(cases)
    return series.filings_by_court(cases, PERIOD, lo, hi)


COURT_SERIES_SQL = """
WITH span AS (SELECT MIN(filing_date) AS lo, MAX(filing_date) AS hi FROM cases),
buckets AS (SELECT CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi),
                                               INTERVAL 1 MONTH)) AS DATE) AS bucket FROM span),
courts AS (SELECT DISTINCT court_slug FROM cases WHERE filing_date IS NOT NULL),
n AS (SELECT CAST(date_trunc('month', filing_date) AS DATE) AS bucket, court_slug, COUNT(*) AS filings
      FROM cases WHERE filing_date IS NOT NULL GROUP BY 1, 2)
SELECT b.bucket, c.court_slug, COALESCE(n.filings, 0) AS filings
FROM buckets b JOIN courts c ON TRUE
LEFT JOIN n ON n.bucket = b.bucket AND n.court_slug = c.court_slug
"""


def top_nos_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled monthly series of the five most common codes."""
    return series.top_nos_series(_cases(spark, tables_dir), period=PERIOD, n=5)


TOP_CODE_SERIES_SQL = """
WITH top AS (
  SELECT nos, CAST(rk AS INTEGER) AS rank FROM (
    SELECT nature_of_suit_numeric AS nos,
           row_number() OVER (ORDER BY COUNT(*) DESC, nature_of_suit_numeric) AS rk
    FROM cases WHERE nature_of_suit_numeric IS NOT NULL GROUP BY 1) WHERE rk <= 5),
span AS (SELECT date_trunc('month', MIN(filing_date)) AS lo,
                date_trunc('month', MAX(filing_date)) AS hi FROM cases),
buckets AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS bucket FROM span),
n AS (SELECT CAST(date_trunc('month', filing_date) AS DATE) AS bucket,
             nature_of_suit_numeric AS nos, COUNT(*) AS filings
      FROM cases WHERE filing_date IS NOT NULL GROUP BY 1, 2)
SELECT b.bucket, t.nos, t.rank, COALESCE(n.filings, 0) AS filings
FROM buckets b JOIN top t ON TRUE LEFT JOIN n ON n.bucket = b.bucket AND n.nos = t.nos
"""


def case_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days to close of every closed case, labelled by court."""
    return durations_of(_cases(spark, tables_dir), ALL, "court")


DURATIONS_SQL = """
SELECT case_id, court_slug AS "group", CAST(abs(closing_date - filing_date) AS INTEGER) AS days_to_close
FROM cases WHERE closing_date IS NOT NULL
"""

_DAYS = f"""(SELECT court_slug AS g, CAST(abs(closing_date - filing_date) AS INTEGER) AS x
   FROM cases WHERE closing_date IS NOT NULL AND court_slug IS NOT NULL)"""


def duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days-to-close statistics per court."""
    return durations.duration_stats(_cases(spark, tables_dir), ALL, "court")


DURATION_STATS_SQL = f"""
SELECT g AS "group", AVG(x)::DOUBLE AS mean, quantile_cont(x, 0.5)::DOUBLE AS median,
       quantile_cont(x, 0.25)::DOUBLE AS q1, quantile_cont(x, 0.75)::DOUBLE AS q3,
       MIN(x)::DOUBLE AS min, MAX(x)::DOUBLE AS max
FROM {_DAYS} GROUP BY 1
"""


def rank_groups_by_stat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courts ranked by median days to close, longest first."""
    return durations.rank_groups_by_stat(_cases(spark, tables_dir), ALL, "court", "median", False)


RANK_BY_MEDIAN_SQL = f"""
SELECT "group", value, CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, "group") AS INTEGER) AS rank
FROM (SELECT g AS "group", quantile_cont(x, 0.5)::DOUBLE AS value FROM {_DAYS} GROUP BY 1)
"""


def duration_group_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether per-court violins can be drawn for all closed cases."""
    return durations.duration_group_guard(_cases(spark, tables_dir), ALL, "court")


GROUP_GUARD_SQL = """
SELECT COUNT(DISTINCT court_slug) AS groups, COUNT(*) AS rows,
       COUNT(*) > 0 AND COUNT(DISTINCT court_slug) <= 20 AS show
FROM cases WHERE closing_date IS NOT NULL
"""


def duration_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violin numbers per court over all closed cases."""
    return durations.duration_distribution(_cases(spark, tables_dir), ALL, "court")


DISTRIBUTION_SQL = f"""
WITH v AS (SELECT g, x FROM {_DAYS} WHERE x IS NOT NULL),
s AS (SELECT g, COUNT(*) AS n, quantile_cont(x, 0.25)::DOUBLE AS q1, quantile_cont(x, 0.5)::DOUBLE AS median,
             quantile_cont(x, 0.75)::DOUBLE AS q3, AVG(x)::DOUBLE AS mean,
             COALESCE(stddev_samp(x), 0.0) AS sd, MIN(x) AS lo, MAX(x) AS hi
      FROM v GROUP BY g),
b AS (SELECT *, greatest(1.0, 0.9 * least(CASE WHEN n > 1 THEN sd ELSE 0.0 END, (q3 - q1) / 1.34)
                                 * pow(n, -0.2)) AS bandwidth FROM s),
w AS (SELECT v.g, MIN(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1))::DOUBLE AS lower_whisker,
             MAX(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1))::DOUBLE AS upper_whisker
      FROM v JOIN b USING (g) GROUP BY v.g),
days AS (SELECT g, unnest(generate_series(lo, hi)) AS d FROM b),
dens AS (SELECT days.g, days.d,
                SUM(exp(-0.5 * ((days.d - v.x) / b.bandwidth) ^ 2)) / sqrt(2 * pi()) / (b.n * b.bandwidth) AS k
         FROM days JOIN b USING (g) JOIN v ON v.g = days.g GROUP BY days.g, days.d, b.n, b.bandwidth)
SELECT b.g AS "group", b.n, b.q1, b.median, b.q3, b.mean, w.lower_whisker, w.upper_whisker, b.bandwidth,
       (SELECT list(k ORDER BY d) FROM dens WHERE dens.g = b.g) AS density
FROM b JOIN w USING (g)
"""


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of days to close per court, rank error 1e-4."""
    return durations.approx_duration_quantiles(_cases(spark, tables_dir))


def court_volume_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the courts' shares of all filings shift from year to year."""
    return counts.court_volume_share(_cases(spark, tables_dir), ALL)


COURT_SHARES_SQL = """
SELECT CAST(year(filing_date) AS INTEGER) AS year, court_slug, COUNT(*) AS filings,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY year(filing_date))::DOUBLE AS share
FROM cases WHERE filing_date IS NOT NULL GROUP BY year(filing_date), court_slug
"""
