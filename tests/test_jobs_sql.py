"""Jobs beyond the core analytics, each against DuckDB SQL of its result."""

import pytest

from docketlens.jobs import analytics
from docketlens.streaming import jobs as streams
from tests.oracle import assert_same


def test_stream_sql_is_the_batch_count(spark, sf0001):
    assert_same(streams.stream_monthly_filings(spark, sf0001), sf0001, streams.MONTHLY_FILINGS_SQL)
