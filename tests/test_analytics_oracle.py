"""Whole-table analytics jobs against DuckDB SQL of the same result."""

import pytest

from docketlens.jobs import analytics as A
from tests.oracle import assert_same

PAIRS = [
    (A.slice_cases, A.ALL_CASES_SQL),
    (A.filings_over_time, A.FILINGS_PER_MONTH_SQL),
    (A.nos_counts, A.CASES_PER_CODE_SQL),
    (A.court_counts, A.CASES_PER_COURT_SQL),
    (A.filing_date_bounds, A.FILING_DATE_BOUNDS_SQL),
    (A.filter_options, A.FILTER_OPTIONS_SQL),
    (A.docket_kpis, A.KPIS_SQL),
    (A.nos_completeness, A.COMPLETENESS_SQL),
    (A.top_courts, A.TOP_COURTS_SQL),
    (A.top_nos, A.TOP_CODES_SQL),
    (A.time_bucket, A.FILING_MONTH_SQL),
    (A.calendar_spine, A.MONTH_SPINE_SQL),
    (A.filings_by_nos, A.CODE_SERIES_SQL),
    (A.filings_by_court, A.COURT_SERIES_SQL),
    (A.top_nos_series, A.TOP_CODE_SERIES_SQL),
    (A.case_durations, A.DURATIONS_SQL),
    (A.duration_stats, A.DURATION_STATS_SQL),
    (A.rank_groups_by_stat, A.RANK_BY_MEDIAN_SQL),
    (A.duration_group_guard, A.GROUP_GUARD_SQL),
    (A.duration_distribution, A.DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", PAIRS[:10], ids=[j.__name__ for j, _ in PAIRS[:10]])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
