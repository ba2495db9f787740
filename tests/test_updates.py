"""Stored cases kept up to date: versions of dockets, published tables, load reports."""

import datetime as dt
import json

import pytest
from docketlens.session import run_folder
from docketlens.sources.tables import read_table
from docketlens.sources.versions import publish


def test_a_stopped_write_is_no_version(spark):
    root = run_folder(spark, "stopped-test")
    publish(spark.range(3), root, "cases")
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/cases.versions/version=000002")
    assert read_table(spark, root, "cases").count() == 3
    publish(spark.range(5), root, "cases")
    assert read_table(spark, root, "cases").count() == 5
