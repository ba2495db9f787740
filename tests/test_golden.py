"""The eleven-case golden fixture: expected counts, series and statistics."""

import datetime as dt
import math

import pytest

from docketlens import schemas
from docketlens.operators import counts, durations, geography, ranking, series, taxonomy
from docketlens.selection import Selection

D = dt.date
ROWS = [  # case_id, court, filed, closed, code, judge
    (1, "dcd", D(2015, 1, 1), D(2015, 1, 11), 440, 10), (2, "dcd", D(2015, 1, 4), None, 440, 10),
    (3, "dcd", D(2015, 1, 5), D(2015, 2, 4), 110, 10), (4, "dcd", D(2015, 3, 31), D(2015, 3, 26), None, 11),
    (5, "nysd", D(2015, 1, 31), D(2015, 1, 31), 440, 11), (6, "nysd", D(2015, 3, 1), D(2015, 6, 9), 365, None),
    (7, "nysd", D(2015, 3, 15), None, 999, None), (8, "cacd", D(2015, 3, 2), D(2015, 3, 22), 365, 12),
    (9, "okd", D(2015, 1, 20), None, None, 12), (10, "cacd", None, D(2015, 2, 1), 110, 12),
    (11, "cacd", D(2016, 2, 29), D(2016, 3, 1), 440, 12),
]
Q1 = Selection.of("2015-01-01", "2015-03-31")


@pytest.fixture(scope="module")
def cases(spark):
    rows = [(i, f"/d/{i}/", c, None, f, cl, None if code is None else f"{code} x", code, None, None, j, None, None)
            for i, c, f, cl, code, j in ROWS]
    return spark.createDataFrame(rows, schemas.CASES)


def test_monthly_and_weekly(cases):
    monthly = sorted(tuple(r) for r in counts.filings_over_time(cases, Q1, "Monthly").collect())
    assert monthly == [(D(2015, 1, 1), 5), (D(2015, 3, 1), 4)]
    weekly = dict(tuple(r) for r in counts.filings_over_time(cases, Q1, "Weekly").collect())
    assert weekly[D(2014, 12, 29)] == 2 and len(weekly) == 8
    assert counts.filings_over_time(cases, Q1, "Hourly").count() == 9  # unknown period -> daily buckets


def test_counts_kpis_completeness(cases):
    assert dict(tuple(r) for r in counts.nos_counts(cases, Q1).collect()) == {440: 3, 365: 2, 110: 1, 999: 1}
    assert dict(tuple(r) for r in counts.court_counts(cases, Q1).collect()) == {"dcd": 4, "nysd": 3, "cacd": 1, "okd": 1}
    k = counts.docket_kpis(cases, Q1).first()
    assert (k.total, k.closed, k.mean_days_to_close) == (9, 6, 27.5) and math.isclose(k.open_rate, 1 / 3)
    assert tuple(counts.nos_completeness(cases, Q1).first())[:2] == (2, 9)
    empty = counts.docket_kpis(cases, Selection.of("2030-01-01")).first()
    assert (empty.total, empty.open_rate, empty.mean_days_to_close) == (0, 0.0, None)
    assert counts.nos_completeness(cases, Selection.of("2030-01-01")).first().missing_share is None


def test_rankings_break_ties_by_key(cases):
    top = [tuple(r) for r in ranking.top_courts(cases, D(2015, 1, 1), D(2015, 3, 31), n=2).orderBy("rank").collect()]
    assert top == [("dcd", 4, 1), ("nysd", 3, 2)]
    ties = [r.court_slug for r in ranking.top_courts(cases, D(2015, 1, 1), D(2015, 3, 31), n=4).orderBy("rank").collect()]
    assert ties == ["dcd", "nysd", "cacd", "okd"]


def test_dense_series(cases):
    by_nos = sorted(tuple(r) for r in series.filings_by_nos(cases, [365, 440, 440], "Monthly",
                                                            start="2015-01-01", end="2015-03-31").collect())
    assert [r[2] for r in by_nos if r[1] == 365] == [0, 0, 2]
    assert [r[2] for r in by_nos if r[1] == 440] == [3, 0, 0]
    wide = series.filings_by_nos(cases, [365], "Monthly", start="2015-01-01", end="2015-05-31")
    assert wide.count() == 3
    by_court = sorted(tuple(r) for r in series.filings_by_court(cases, "Monthly", "2015-01-01", "2015-03-31",
                                                                top_n=2).collect())
    assert [r[2] for r in by_court if r[1] == "dcd"] == [3, 0, 1]
    assert [r[2] for r in by_court if r[1] == "nysd"] == [1, 0, 2]
    assert series.filings_by_court(cases, "Monthly", "2015-01-01", "2015-05-31", top_n=2).count() == 10
    with pytest.raises(ValueError):
        series.filings_by_nos(cases, [], "Monthly")
    with pytest.raises(ValueError):
        series.filings_by_court(cases, "Hourly", "2015-01-01", "2015-03-31")


def test_duration_stats_and_ranks(cases):
    stats = {r.group: tuple(r)[1:] for r in durations.duration_stats(cases, Q1).collect()}
    assert stats["cacd"] == (20.0,) * 6
    assert stats["dcd"] == (15.0, 10.0, 7.5, 20.0, 5.0, 30.0)
    assert stats["nysd"] == (50.0, 50.0, 25.0, 75.0, 0.0, 100.0)
    by_mean = [r.group for r in durations.rank_groups_by_stat(cases, Q1, stat="mean").orderBy("rank").collect()]
    by_min = [r.group for r in durations.rank_groups_by_stat(cases, Q1, stat="min").orderBy("rank").collect()]
    assert by_mean == ["nysd", "cacd", "dcd"] and by_min == ["cacd", "dcd", "nysd"]
    with pytest.raises(ValueError):
        durations.rank_groups_by_stat(cases, Q1, stat="mode")


def test_distribution_density_integrates_to_about_one(cases):
    dist = {r.group: r for r in durations.duration_distribution(cases, Selection()).collect()}
    nysd = dist["nysd"]
    assert nysd.n == 2 and len(nysd.density) == 101 and nysd.bandwidth >= 1.0
    assert 0.5 < sum(nysd.density) <= 1.0 + 1e-9
    guard = durations.duration_group_guard(cases, Q1).first()
    assert (guard.groups, guard.rows, guard.show) == (3, 6, True)


def test_treemap_prunes_and_rolls_up(spark, cases):
    lookup = spark.createDataFrame([(110, "Insurance", "Contract"), (365, "Product Liability", "Torts"),
                                    (440, "Other Civil Rights", "Civil Rights")], "nos int, title string, chapter string")
    tree = {r.nos: r for r in taxonomy.nos_treemap(cases, lookup).collect()}
    assert {k: v.cnt for k, v in tree.items()} == {110: 2, 365: 2, 440: 4}
    assert tree[440].child_lb == "440 · Other Civil Rights"
    roll = {(r.level, r.chapter): r.cnt for r in taxonomy.nos_chapter_rollup(taxonomy.nos_treemap(cases, lookup)).collect()}
    assert roll[("chapter", "Torts")] == 2 and roll[("leaf", "Civil Rights")] == 4


def test_prune_small_shares(spark):
    many = [(i, "/d/", "dcd", None, None, None, None, 110 if i < 19997 else (365 if i < 19999 else 440),
             None, None, None, None, None) for i in range(20000)]
    cases = spark.createDataFrame(many, schemas.CASES)
    lookup = spark.createDataFrame([(110, "A", "X"), (365, "B", "X"), (440, "C", "Y")], "nos int, title string, chapter string")
    assert sorted(r.nos for r in taxonomy.nos_treemap(cases, lookup).collect()) == [110, 365]


def test_heat_scale_and_projection(spark):
    mapped = spark.createDataFrame([("a", "A", 1), ("b", "B", 3), ("c", "C", 5)], "court_slug string, district string, filings long")
    got = {r.court_slug: (r.scale, r.color) for r in geography.district_heat_scale(mapped).collect()}
    assert got == {"a": (0.0, "#ffffff"), "b": (0.5, "#ff8a25"), "c": (1.0, "#7a1d00")}
    same = spark.createDataFrame([("a", "A", 2), ("b", "B", 2)], "court_slug string, district string, filings long")
    assert {r.scale for r in geography.district_heat_scale(same).collect()} == {0.0}
    shape = spark.createDataFrame([("A", "Polygon", [[[(-77.0, 39.0)]]])], "district string, geometry_type string, "
                                  "polygons array<array<array<struct<x:double,y:double>>>>")
    p = geography.reproject_boundaries(shape).first().polygons[0][0][0]
    assert round(p.x, 2) == -8571600.79 and round(p.y, 2) == 4721671.57
    back = geography.unproject_boundaries(geography.reproject_boundaries(shape)).first().polygons[0][0][0]
    assert math.isclose(back.x, -77.0) and math.isclose(back.y, 39.0)


def _square(bump: float):
    s = 100_000.0
    pts = [(0.0, 0.0), (s / 2, -bump), (s, 0.0), (s, s), (0.0, s), (0.0, 0.0)]
    return [[[{"x": x, "y": y} for x, y in pts]]]


def test_simplify_keeps_rings_valid(spark):
    shapes = spark.createDataFrame([("small", "Polygon", _square(1000.0)), ("big", "Polygon", _square(5000.0))],
                                   "district string, geometry_type string, polygons array<array<array<struct<x:double,y:double>>>>")
    got = {r.district: len(r.polygons[0][0]) for r in geography.simplify_boundaries(shapes).collect()}
    assert got == {"small": 5, "big": 6}
