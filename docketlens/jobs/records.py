"""Case-type labels, the treemap, win labels, schema checks and lookups."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.functions.text import nos_prefix_chapter as prefix_chapter
from docketlens.operators import integrity, outcomes, taxonomy
from docketlens.operators.acquisition import refresh_court_list as active_courts
from docketlens.session import table_root
from docketlens.sources.tables import read_table
from docketlens.sources.versions import publish, stored_tables


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def enrich_nos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chapter, title and label of every case whose code is in the lookup."""
    return taxonomy.enrich_nos(_t(spark, tables_dir, "cases"), _t(spark, tables_dir, "nos_lookup"))


def _label(code: str, title: str) -> str:
    return f"CAST({code} AS VARCHAR) || ' · ' || {title}"


ENRICHED_CASES_SQL = f"""
SELECT c.case_id, l.nos, l.chapter, l.title AS short, {_label('l.nos', 'l.title')} AS child_lb
FROM cases c JOIN nos_lookup l ON c.nature_of_suit_numeric = l.nos
"""


def clean_nos_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A clean, title-cased case-type title from each case's raw text."""
    return taxonomy.clean_titles(_t(spark, tables_dir, "cases"))


def nos_prefix_chapter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-digit chapter prefix and short chapter label of each case's text."""
    cases = _t(spark, tables_dir, "cases")
    code, title = prefix_chapter(F.col("nature_of_suit"))
    return cases.select("case_id", "nature_of_suit", code.alias("chapter_code"), title.alias("chapter_title"))


PREFIX_CHAPTER_SQL = """
SELECT case_id, nature_of_suit,
       CASE WHEN regexp_matches(nature_of_suit, '^[0-9]{2}') THEN substr(nature_of_suit, 1, 2) END AS chapter_code,
       CASE WHEN regexp_matches(nature_of_suit, '^[0-9]{2}') AND strpos(nature_of_suit, ' ') > 0
            THEN substr(nature_of_suit, 1, 2) || 'x ' || string_split(nature_of_suit, ' ')[2] END AS chapter_title
FROM cases
"""


def nos_treemap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pruned code counts per chapter over all courts and dates."""
    return taxonomy.nos_treemap(_t(spark, tables_dir, "cases"), _t(spark, tables_dir, "nos_lookup"))


_TREEMAP_CTE = f"""
WITH n AS (SELECT nature_of_suit_numeric AS nos, COUNT(*) AS cnt FROM cases
           WHERE nature_of_suit_numeric IS NOT NULL GROUP BY 1),
j AS (SELECT l.chapter, n.nos, n.cnt, l.title AS short, {_label('n.nos', 'l.title')} AS child_lb
      FROM n JOIN nos_lookup l ON n.nos = l.nos),
t AS (SELECT * FROM j WHERE cnt >= greatest(1, 0.0001 * (SELECT SUM(cnt) FROM j)))
"""

TREEMAP_SQL = _TREEMAP_CTE + "SELECT chapter, nos, cnt, short, child_lb FROM t"


def nos_chapter_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treemap leaves and their chapter subtotals."""
    return taxonomy.nos_chapter_rollup(
        taxonomy.nos_treemap(_t(spark, tables_dir, "cases"), _t(spark, tables_dir, "nos_lookup")))


ROLLUP_SQL = _TREEMAP_CTE + """
SELECT 'leaf' AS level, chapter, child_lb, cnt FROM t
UNION ALL
SELECT 'chapter', chapter, NULL, SUM(cnt)::BIGINT FROM t GROUP BY chapter
"""


def sync_outcome_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy outcome labels onto cases; publishes the updated case table and
    returns which labels changed."""
    cases, outs = _t(spark, tables_dir, "cases"), _t(spark, tables_dir, "outcomes")
    publish(outcomes.synced_cases(cases, outs), stored_tables(spark, tables_dir, "synced"), "cases")
    return outcomes.label_changes(cases, outs)


LABEL_SYNC_SQL = """
SELECT c.case_id, c.win_bool AS old_win_bool,
       CASE WHEN o.case_id IS NOT NULL THEN o.win_bool ELSE c.win_bool END AS win_bool,
       (CASE WHEN o.case_id IS NOT NULL THEN o.win_bool ELSE c.win_bool END) IS DISTINCT FROM c.win_bool AS changed
FROM cases c LEFT JOIN outcomes o ON o.case_id = c.case_id
"""


def refresh_judge_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the stored judge win-rate table."""
    rates = outcomes.judge_win_rates(_t(spark, tables_dir, "cases"), _t(spark, tables_dir, "outcomes"))
    return publish(rates, stored_tables(spark, tables_dir, "win_rates"), "judge_win_rates")


JUDGE_WIN_RATES_SQL = """
SELECT c.judge_id, CAST(year(o.outcome_date) AS INTEGER) AS filing_year,
       (SUM(CASE WHEN o.win_bool THEN 1 ELSE 0 END) / COUNT(*))::DOUBLE AS win_rate
FROM cases c JOIN outcomes o ON o.case_id = c.case_id
WHERE o.outcome IS NOT NULL GROUP BY 1, 2
"""


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null, key and foreign-key breaches across the docket tables."""
    t = {n: _t(spark, tables_dir, n) for n in ("cases", "filings", "parties", "outcomes")}
    return integrity.constraint_violations(t["cases"], t["filings"], t["parties"], t["outcomes"])


def _nn(table: str, col: str) -> str:
    return (f"SELECT '{table}' AS table_name, 'not_null:{col}' AS rule, NULL::BIGINT AS key, "
            f"COUNT(*) AS rows FROM {table} WHERE {col} IS NULL HAVING COUNT(*) > 0")


def _pk(table: str, col: str) -> str:
    return (f"SELECT '{table}', 'primary_key', {col}, COUNT(*) FROM {table} WHERE {col} IS NOT NULL "
            f"GROUP BY {col} HAVING COUNT(*) > 1")


def _fk(table: str) -> str:
    return (f"SELECT '{table}', 'foreign_key', case_id, COUNT(*) FROM {table} t WHERE case_id IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM cases c WHERE c.case_id = t.case_id) GROUP BY case_id")


CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [_nn("cases", c) for c in ("case_id", "url", "court_slug")]
    + [_nn("filings", "filing_id"), _nn("parties", "party_id"), _nn("outcomes", "case_id")]
    + [_pk("cases", "case_id"), _pk("filings", "filing_id"), _pk("parties", "party_id"), _pk("outcomes", "case_id")]
    + [_fk(t) for t in ("filings", "parties", "outcomes")])


def purge_candidates(cases: DataFrame, filings: DataFrame) -> DataFrame:
    """Case ids a clean-up would remove: cases without a filing date, and
    case ids that docket entries point at but the case table lacks."""
    undated = cases.where(F.col("filing_date").isNull()).select("case_id")
    orphans = (filings.where(F.col("case_id").isNotNull()).select("case_id").distinct()
               .join(cases.select("case_id"), "case_id", "left_anti"))
    return undated.unionByName(orphans).distinct()


def delete_cases_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove undated cases and orphaned ids with their entries and parties.

    Writes new snapshots of cases, filings and parties without the removed
    cases; outcomes are untouched. Returns one status row per id.
    """
    t = {n: _t(spark, tables_dir, n) for n in ("cases", "filings", "parties", "outcomes")}
    ids = purge_candidates(t["cases"], t["filings"])
    root = table_root(spark, tables_dir, "purge")
    plan_path = f"{root}/run-{uuid.uuid4().hex[:12]}"
    integrity.deletion_plan(ids, t["cases"], t["filings"], t["parties"], t["outcomes"]) \
        .write.mode("overwrite").parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    removed = plan.where(F.col("status") == "removed").select("case_id")
    for name in ("cases", "filings", "parties"):
        integrity.without_cases(t[name], removed).write.mode("overwrite").parquet(f"{plan_path}/{name}")
    return plan


DELETE_CASCADE_SQL = """
WITH ids AS (SELECT case_id FROM cases WHERE filing_date IS NULL
             UNION SELECT DISTINCT f.case_id FROM filings f WHERE f.case_id IS NOT NULL
               AND NOT EXISTS (SELECT 1 FROM cases c WHERE c.case_id = f.case_id)),
s AS (SELECT ids.case_id,
             CASE WHEN NOT EXISTS (SELECT 1 FROM cases c WHERE c.case_id = ids.case_id) THEN 'absent'
                  WHEN EXISTS (SELECT 1 FROM outcomes o WHERE o.case_id = ids.case_id) THEN 'blocked'
                  ELSE 'removed' END AS status FROM ids)
SELECT s.case_id, s.status,
       CASE WHEN status = 'removed' THEN (SELECT COUNT(*) FROM filings f WHERE f.case_id = s.case_id) ELSE 0 END
         AS filings_removed,
       CASE WHEN status = 'removed' THEN (SELECT COUNT(*) FROM parties p WHERE p.case_id = s.case_id) ELSE 0 END
         AS parties_removed
FROM s
"""


def load_courts_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the courts table from the hand-kept lookup, slugs lower-cased."""
    courts = _t(spark, tables_dir, "court_lookup").select(
        F.lower("court_slug").alias("court_slug"), "district", "state_usps")
    check = courts.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("court_slug").alias("d")).first()
    if check["n"] != check["d"]:
        raise ValueError("court slugs collide once lower-cased")
    path = table_root(spark, tables_dir, "courts")
    courts.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


COURTS_SQL = "SELECT lower(court_slug) AS court_slug, district, state_usps FROM court_lookup"


def refresh_court_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active district courts, also written as a sorted one-id-per-line list."""
    courts = active_courts(_t(spark, tables_dir, "court_directory"))
    path = table_root(spark, tables_dir, "court_list")
    # The list is one row per court (about a hundred), so one sorted file.
    courts.orderBy("position").select("court_id").coalesce(1).write.mode("overwrite").text(path)
    return courts


COURT_LIST_SQL = """
SELECT court_id, CAST(row_number() OVER (ORDER BY court_id) AS INTEGER) AS position
FROM (SELECT DISTINCT court_id FROM court_directory
      WHERE jurisdiction = 'FD' AND end_date IS NULL AND court_id <> 'usdistct')
"""
