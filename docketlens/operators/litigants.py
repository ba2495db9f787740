"""Who litigates: parties brought together under one spelling."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.functions.text import plain
from docketlens.session import run_folder
from docketlens.sources.versions import publish

#: Names of each side are dealt over so many buckets; a task pairs one bucket with another.
BUCKETS = 16


def common_form(name: str) -> str:
    """Composed, lower-case and with single spaces."""
    return " ".join(unicodedata.normalize("NFC", name).lower().split())


def _common_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forms = [common_form(name) for name in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(forms, pa.string())], ["name", "litigant"])


def appearances(parties: DataFrame, cases: DataFrame) -> DataFrame:
    """(litigant, case_id, plaintiff, defendant): who appears in which known case, and
    whether in these roles.

    Spark can't compose Unicode, so each distinct name passes through Python once. Party
    rows are reduced to one per name and case before they meet the names.
    """
    role = plain(F.col("role"))
    named = (parties.where("name is not null").groupBy("name", "case_id")
             .agg(F.coalesce(F.bool_or(role == "plaintiff"), F.lit(False)).alias("plaintiff"),
                  F.coalesce(F.bool_or(role == "defendant"), F.lit(False)).alias("defendant"))
             .join(cases.select("case_id"), "case_id", "left_semi"))
    forms = parties.where("name is not null").select("name").distinct().mapInArrow(_common_forms, "name string, litigant string")
    return (named.join(forms.where("litigant <> ''"), "name").groupBy("litigant", "case_id")
            .agg(F.bool_or("plaintiff").alias("plaintiff"), F.bool_or("defendant").alias("defendant")))


def litigant_profiles(parties: DataFrame, cases: DataFrame) -> DataFrame:
    """(name, cases, as_plaintiff, as_defendant, open_cases, courts, first_filed,
    last_filed), one row per litigant whatever the spelling of the name.

    A litigant's cases are counted per court first, so one in a large share of all cases
    is combined before the shuffle.
    """
    known = cases.select("case_id", "court_slug", "filing_date", F.col("closing_date").isNull().alias("open"))
    per_court = (appearances(parties, cases).join(known, "case_id").groupBy("litigant", "court_slug")
                 .agg(F.count("*").alias("cases"), F.count_if("plaintiff").alias("as_plaintiff"), F.count_if("defendant").alias("as_defendant"),
                      F.count_if("open").alias("open_cases"), F.min("filing_date").alias("first_filed"), F.max("filing_date").alias("last_filed")))
    return per_court.groupBy(F.col("litigant").alias("name")).agg(
        *(F.sum(name).alias(name) for name in ("cases", "as_plaintiff", "as_defendant", "open_cases")), F.count("court_slug").alias("courts"),
        F.min("first_filed").alias("first_filed"), F.max("last_filed").alias("last_filed"))


def _bucket(name: str) -> F.Column:
    return F.pmod(F.xxhash64(name), F.lit(BUCKETS)).alias(f"{name}_bucket")


def _opponents(lists: DataFrame) -> DataFrame:
    """Every plaintiff of a case's list beside every defendant of it. Lists are dealt by
    their buckets, so all rows of a pair are made in one task, which can combine them at once."""
    dealt = lists.repartition(BUCKETS**2, "plaintiff_bucket", "defendant_bucket")
    return (dealt.withColumn("plaintiff", F.explode("plaintiffs")).drop("plaintiffs")
            .withColumn("defendant", F.explode("defendants")).drop("defendants").where("plaintiff <> defendant"))


def _meetings(seen: DataFrame) -> DataFrame:
    """(case_id, plaintiff_bucket, defendant_bucket, plaintiffs, defendants): lists in which
    all that oppose each other more than once stand together once for each of their cases.

    Two names that meet twice do so in a case that is the largest for neither. Listing only
    names that have a larger case ahead leaves little of the largest cases, where all would
    otherwise be paired with all. The pairs found there can meet in two more cases, the
    largest one of either name, and are looked up in these.
    """
    spark = seen.sparkSession
    sides, last, lists = {}, {}, {}
    for side in ("plaintiff", "defendant"):
        sides[side] = seen.where(side).select(F.col("litigant").alias(side), "case_id", F.struct("size", "case_id").alias("place"))
        last[side] = sides[side].groupBy(side).agg(F.max("place").alias("last"), F.count("*").alias("n")).where("n > 1").drop("n")
        lists[side] = (sides[side].join(last[side], side).where("place < last").groupBy("case_id", _bucket(side))
                       .agg(F.collect_list(side).alias(f"{side}s")))
    early = publish(lists["plaintiff"].join(lists["defendant"], "case_id"), run_folder(spark, "opponents"), "lists")
    pairs = publish(_opponents(early).groupBy("plaintiff_bucket", "defendant_bucket", "plaintiff", "defendant").agg(F.lit(1).alias("found")),
                    run_folder(spark, "opponents"), "pairs").select("plaintiff", "defendant")
    late = [pairs.join(last[one].select(one, F.col("last.case_id").alias("case_id")), one)
            .join(sides[other].select(other, "case_id"), [other, "case_id"]).select("case_id", "plaintiff", "defendant")
            for one, other in (("plaintiff", "defendant"), ("defendant", "plaintiff"))]
    late = late[0].union(late[1]).distinct()
    return early.unionByName(late.select("case_id", _bucket("plaintiff"), _bucket("defendant"),
                                         F.array("plaintiff").alias("plaintiffs"), F.array("defendant").alias("defendants")))


def repeat_opponents(parties: DataFrame, cases: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(plaintiff, defendant, cases, courts, decided, wins, first_filed, last_filed) of
    every two names that oppose each other in at least two cases."""
    spark = parties.sparkSession
    named = publish(appearances(parties, cases), run_folder(spark, "appearances"), "appearances")
    # Pairs are many more than names, so names are numbers until the end.
    names = publish(named.select("litigant").distinct().withColumn("number", F.monotonically_increasing_id()), run_folder(spark, "litigants"), "names")
    seen = named.join(names, "litigant").drop("litigant").withColumnRenamed("number", "litigant")
    sized = seen.join(seen.groupBy("case_id").agg(F.count("*").alias("size")), "case_id")
    results = outcomes.where("win_bool is not null").select("case_id", "win_bool")
    facts = cases.select("case_id", "court_slug", "filing_date").join(results, "case_id", "left")
    pair = ["plaintiff_bucket", "defendant_bucket", "plaintiff", "defendant"]
    per_court = (_opponents(_meetings(sized).join(facts, "case_id")).groupBy(*pair, "court_slug")
                 .agg(F.count("*").alias("cases"), F.count("win_bool").alias("decided"), F.count_if("win_bool").alias("wins"),
                      F.min("filing_date").alias("first_filed"), F.max("filing_date").alias("last_filed")))
    found = (per_court.groupBy(*pair)
             .agg(F.sum("cases").alias("cases"), F.count("court_slug").alias("courts"), F.sum("decided").alias("decided"), F.sum("wins").alias("wins"),
                  F.min("first_filed").alias("first_filed"), F.max("last_filed").alias("last_filed"))
             .where("cases > 1").drop("plaintiff_bucket", "defendant_bucket"))
    for side in ("plaintiff", "defendant"):
        found = found.join(names.select(F.col("number").alias(side), F.col("litigant").alias(f"{side}_name")), side).drop(side)
    return found.select(F.col("plaintiff_name").alias("plaintiff"), F.col("defendant_name").alias("defendant"),
                        "cases", "courts", "decided", "wins", "first_filed", "last_filed")
