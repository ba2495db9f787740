"""Loading, streaming and replay over rows made up for the tests."""

import datetime as dt
import json

from docketlens import schemas
from docketlens.session import run_folder
from docketlens.streaming import jobs as streams

TIDY = "src_file string, src_seq int, case_id long, url string, court_slug string, bad_date boolean"
DAY = dt.date(2015, 1, 1)


def _attempts(spark, rows):
    """(request_id, page_no, attempt, status, next) as stored attempts of one run."""
    body = lambda n, next_url: json.dumps({"count": 1, "next": next_url, "previous": None, "results": [{"id": n}]})
    return spark.createDataFrame(
        [(r, 1, "dcd", DAY, DAY, page, attempt, status, None, f"u{page}", body(r, link)) for r, page, attempt, status, link in rows],
        "request_id long, run_id long, court string, slice_start date, slice_end date, page_no int, attempt int, "
        "http_status int, retry_after int, page_url string, body string")


def test_streams_read_a_table_of_part_files(spark, sf0001):
    folder = run_folder(spark, "folder-tables")
    cases = spark.read.parquet(f"{sf0001}/cases.parquet")
    cases.repartition(3).write.parquet(f"{folder}/cases.parquet")
    counts = lambda d: sorted(map(tuple, streams.stream_monthly_filings(spark, d).collect()), key=str)
    assert counts(folder) == counts(sf0001)


def test_a_file_cut_over_batches_stores_nothing_once_it_breaks(spark):
    folder = run_folder(spark, "cut-stream")
    spark.createDataFrame([], schemas.CASES).write.parquet(f"{folder}/cases.parquet")
    docket = lambda n: json.dumps({"id": n, "absolute_url": f"/{n}/", "court": "https://x/courts/dcd/"})
    # Made-up lines; the first file's second part holds one that is cut off.
    parts = [[("a", 1, docket(1)), ("a", 2, docket(2)), ("b", 1, docket(2))], [("c", 1, docket(3))], [("a", 3, '{"id": 4'), ("c", 2, docket(4))], [("a", 4, docket(5))]]
    for part in parts:
        spark.createDataFrame(part, schemas.DOCKET_LINES).coalesce(1).write.mode("append").parquet(f"{folder}/docket_lines.parquet")
    assert sorted(r.case_id for r in streams.stream_ingest_dockets(spark, folder, batch_bytes=1).collect()) == [2, 3, 4]
    assert streams.stream_ingest_dockets(spark, folder, batch_bytes=1).count() == 3
