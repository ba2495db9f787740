"""Backlogs, curves, judges, litigants and features against plain SQL and small cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docketlens import schemas
from docketlens.jobs import models, outlook, people
from docketlens.modeling.features import build_features
from docketlens.operators import caseload, judges, litigants, survival
from docketlens.selection import Selection
from docketlens.sources.tables import read_table
from tests.oracle import assert_same

JOBS = [(outlook.time_to_close_curve, outlook.CLOSE_CURVE_SQL), (outlook.expected_closings, outlook.EXPECTED_CLOSINGS_SQL),
        (outlook.pending_caseload, outlook.PENDING_SQL), (people.judge_ruling_times, people.RULING_TIMES_SQL),
        (people.expected_judge_wins, people.EXPECTED_WINS_SQL), (people.litigant_profiles, people.LITIGANTS_SQL),
        (people.repeat_opponents, people.OPPONENTS_SQL), (models.build_features, models.FEATURES_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_matches_sql(spark, sf001, odd, job, sql):
    for tables in (sf001, odd):
        assert_same(job(spark, tables), tables, sql)


def _cases(spark, rows):
    """Rows of (case_id, court, filed, closed, judge)."""
    return spark.createDataFrame([(i, "u", court, None, filed, closed, None, 440, None, None, judge, None, None) for i, court, filed, closed, judge in rows], schemas.CASES)


def day(n):
    return dt.date(2020, 1, 1) + dt.timedelta(days=n)


def test_curve_counts_open_cases_as_long_as_they_were_watched(spark):
    cases = _cases(spark, [(1, "a", day(0), day(10), 1), (2, "a", day(10), day(0), 1), (3, "a", day(0), day(30), 1), (4, "a", day(20), None, 1), (5, "b", day(40), None, 1), (6, "a", None, day(40), 1)])
    got = [tuple(r) for r in survival.time_to_close_curve(cases, Selection()).orderBy("days").collect()]
    assert got == [("a", 10, 4, 2, 0.5), ("a", 30, 1, 1, 0.0)]


def test_pending_balances_every_month_and_never_turns_negative(spark, odd):
    rows = {(r.court_slug, r.month): r for r in outlook.pending_caseload(spark, odd).collect()}
    for (court, month), r in rows.items():
        before = rows.get((court, (month - dt.timedelta(days=1)).replace(day=1)))
        assert r.pending == (before.pending if before else 0) + r.filed - r.closed >= 0
    assert caseload.pending_caseload(_cases(spark, [(1, "a", None, day(0), 1)])).count() == 0


def test_forecasts_use_the_past_only_and_beat_last_years_numbers(spark, sf001):
    cases = read_table(spark, sf001, "cases")
    told = caseload.forecast_filings(cases)
    start = told.agg(F.min("month")).first()[0]
    rows = {(r.court_slug, r.month): r for r in told.collect()}
    blind = caseload.forecast_filings(cases.where(F.col("filing_date") < F.lit(start)), start)
    assert {(r.court_slug, r.month): r.forecast for r in blind.collect()} == {key: r.forecast for key, r in rows.items()}
    month = F.trunc("filing_date", "month")
    past = {(r.court_slug, r.month): r["count"] for r in cases.groupBy("court_slug", month.alias("month")).count().collect()}
    naive = sum((past.get((c, m.replace(year=m.year - 1)), 0) - r.filings) ** 2 for (c, m), r in rows.items())
    assert sum((r.forecast - r.filings) ** 2 for r in rows.values()) <= 0.8 * naive


def test_an_order_answers_all_motions_before_it(spark):
    entries = [(1, 7, day(0), "Motion "), (2, 7, day(5), "motion"), (2, 7, day(5), "motion"), (3, 7, day(5), "ORDER"), (4, 7, day(9), "motion"), (5, 8, day(0), "motion"), (6, 99, day(0), "motion"), (7, 7, None, "order")]
    filings = spark.createDataFrame(entries, "filing_id long, case_id long, entry_date date, category string")
    cases = _cases(spark, [(7, "a", day(0), None, 1), (8, "a", day(0), None, None), (9, "a", day(0), None, 5)])
    got = {r.judge_id: tuple(r)[1:] for r in judges.judge_ruling_times(cases, filings).collect()}
    assert got == {1: (3, 2, 2.5, 2.5), None: (1, 0, None, None)}


def test_spellings_of_a_name_are_one_litigant(spark):
    names = ["Núñez  & Co", "NÚÑEZ & co ", "\tnúñez & Co", " ", None, "Other"]
    parties = spark.createDataFrame([(i, 1 + i % 2, name, None, "Plaintiff ") for i, name in enumerate(names)], "party_id long, case_id long, name string, party_type string, role string")
    got = {r.name: (r.cases, r.as_plaintiff, r.as_defendant) for r in litigants.litigant_profiles(parties, _cases(spark, [(1, "a", day(0), None, 1), (2, "b", day(1), None, 1)])).collect()}
    assert got == {"núñez & co": (2, 2, 0), "other": (1, 1, 0)}


def test_no_outcome_of_the_case_or_from_after_its_filing_counts(spark):
    cases = _cases(spark, [(i, "a", day(i), None, 1) for i in range(6)] + [(9, "a", day(9), None, None)])
    outcomes = spark.createDataFrame([(0, day(2), True), (1, day(3), False), (4, day(1), True), (5, day(9), True), (9, day(0), True)], "case_id long, outcome_date date, win_bool boolean")
    parties = spark.createDataFrame([], "party_id long, case_id long, name string, party_type string, role string")
    lookup = spark.createDataFrame([(440, "t", "Civil")], "nos int, title string, chapter string")
    got = {r.case_id: (r.judge_decided, r.judge_wins, r.label) for r in build_features(cases, parties, outcomes, lookup).collect()}
    assert got == {0: (0, 0, True), 1: (0, 0, False), 2: (1, 1, None), 3: (2, 2, None), 4: (2, 1, True), 5: (3, 2, True), 9: (0, 0, True)}


def test_undecided_cases_score_like_equal_held_out_ones(spark, sf0001):
    scored = models.predict_undecided_cases(spark, sf0001)
    cases, outcomes = read_table(spark, sf0001, "cases"), read_table(spark, sf0001, "outcomes")
    assert scored.count() == cases.join(outcomes.where("win_bool is not null"), "case_id", "left_anti").count()
    assert scored.where("score is null or score < 0 or score > 1").count() == 0


def test_opponents_of_many_cases_are_not_listed_by_case(spark, monkeypatch):
    # Invented names: 30 on each side meet in all of 40 cases, so 900 pairs have 36,000 meetings.
    cases = _cases(spark, [(i, "c", None, None, None) for i in range(40)])
    parties = spark.range(40 * 60).selectExpr("id AS party_id", "id div 60 AS case_id", "concat('name ', id % 60) AS name", "'person' AS party_type",
                                              "if(id % 60 < 30, 'plaintiff', 'defendant') AS role")
    outcomes = spark.createDataFrame([(1, True)], "case_id long, win_bool boolean")
    written, publish = [], litigants.publish
    monkeypatch.setattr(litigants, "publish", lambda *given: written.append(publish(*given)) or written[-1])
    got = litigants.repeat_opponents(parties, cases, outcomes)
    assert {tuple(row)[2:6] for row in got.collect()} == {(40, 1, 1, 1)} and got.count() == 900
    assert len(written) > 1 and max(table.count() for table in written) < 36_000 / 2
