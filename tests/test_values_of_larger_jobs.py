"""Values of jobs that have no SQL of their own, against plainer ways to get them."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from docketlens.jobs import analytics, dashboard, maps
from docketlens.operators.series import data_bounds
from docketlens.plans import panels
from docketlens.plans.selection import resolve
from docketlens.sources.tables import read_table


def test_approximate_quartiles_have_about_their_rank(spark, sf001):
    days = defaultdict(list)
    for r in analytics.case_durations(spark, sf001).where("days_to_close is not null").collect():
        days[r.group].append(r.days_to_close)
    rows = analytics.approx_duration_quantiles(spark, sf001).collect()
    assert {r.court_slug: r.n for r in rows} == {group: len(values) for group, values in days.items()}
    for r in rows:
        for share, value in zip((0.25, 0.5, 0.75), (r.q1, r.median, r.q3)):
            below, upto = (sum(test(d) for d in days[r.court_slug]) / r.n for test in (lambda d: d < value, lambda d: d <= value))
            assert below - 0.01 <= share <= upto + 0.01


def _is_day(text):
    try:
        return text is None or bool(dt.datetime.strptime(text, "%Y-%m-%d")) and len(text) == 10
    except ValueError:
        return False


@pytest.mark.parametrize("courts,codes", [(["Top 5"], ["440", "110"]), (["dcd", "nysd"], ["Top 5"]), (["All"], ["All"]), ([], ["Top 5"])])
def test_choices_resolve_to_what_they_say(spark, sf001, courts, codes):
    cases = read_table(spark, sf001, "cases")
    rows = [r for r in cases.select("court_slug", "nature_of_suit_numeric", "filing_date").collect()]
    top = lambda values: tuple(v for v, _ in sorted(Counter(values).items(), key=lambda item: (-item[1], item[0]))[:5])
    got = resolve(cases, courts, codes)
    chosen = set(courts) if courts and not {"All", "Top 5"} & set(courts) else None
    want = {"Top 5": lambda: top(r.nature_of_suit_numeric for r in rows if r.nature_of_suit_numeric is not None and (chosen is None or r.court_slug in chosen)), "All": tuple}.get(codes[0], lambda: (110, 440))()
    assert got.codes.values == want
    if courts == ["Top 5"]:
        assert got.courts.values == top(r.court_slug for r in rows if r.filing_date and r.nature_of_suit_numeric in want)
    else:
        assert got.courts.values == (tuple(sorted(chosen)) if chosen else ())


def test_snapshot_holds_the_rows_of_each_panel(spark, sf0001):
    found = defaultdict(list)
    for r in dashboard.dashboard_snapshot(spark, sf0001).collect():
        found[r.panel].append(json.loads(r.row))
    cases = read_table(spark, sf0001, "cases")
    resolved = resolve(cases, ["Top 5"], ["Top 5"], *data_bounds(cases))
    expected = {"kpis": panels.kpi_panel(cases, resolved), "durations": panels.duration_panel(cases, resolved),
                "map": panels.court_map_panel(cases, read_table(spark, sf0001, "court_lookup"), read_table(spark, sf0001, "district_shapes"), resolved)}
    assert set(expected) < set(found)
    for name, panel in expected.items():
        key = lambda row: json.dumps(row, sort_keys=True)
        assert sorted(found[name], key=key) == sorted((json.loads(text) for text in panel.toJSON().collect()), key=key)


def test_light_map_keeps_corners_of_the_full_one(spark, sf0001):
    full = {r.district: r.polygons for r in read_table(spark, sf0001, "district_shapes").collect()}
    light = {r.district: r.polygons for r in maps.simplify_district_map(spark, sf0001).collect()}
    assert set(light) == set(full)
    corners = lambda polygons: [(round(p.x, 6), round(p.y, 6)) for polygon in polygons for ring in polygon for p in ring]
    for district, polygons in light.items():
        near = {(x + i, y + j) for x, y in ((round(a * 1e5), round(b * 1e5)) for a, b in corners(full[district])) for i in (-1, 0, 1) for j in (-1, 0, 1)}
        points = corners(polygons)
        assert len(points) < len(corners(full[district])) and all((round(x * 1e5), round(y * 1e5)) in near for x, y in points)
        assert all(ring[0] == ring[-1] and len(ring) >= 4 for polygon in polygons for ring in polygon)
