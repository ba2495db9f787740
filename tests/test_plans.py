"""Physical plans: filters reach the Parquet scan, columns are pruned,
lookups are broadcast, and aggregation is partial before the shuffle."""

from docketlens.jobs import maps
from docketlens.operators import counts
from docketlens.selection import Selection
from docketlens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_selection_is_pushed_into_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    cases = read_table(spark, sf001, "cases")
    plan = _plan(counts.docket_kpis(cases, Selection.of("2015-01-01", "2015-12-31", ["txsd"], [440])))
    assert "PushedFilters: [IsNotNull(filing_date), IsNotNull(court_slug)" in plan
    assert "EqualTo(court_slug,txsd)" in plan and "EqualTo(nature_of_suit_numeric,440)" in plan
    assert "ReadSchema: struct<court_slug:string,filing_date:date,closing_date:date,nature_of_suit_numeric:int>" in plan
    assert "partial_count" in plan


def test_lookup_join_is_broadcast(spark, sf001):
    plan = _plan(maps.district_filings(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
