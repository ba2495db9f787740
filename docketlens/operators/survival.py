"""How long cases stay open, with those still open counted in.

Everything works on counts per group and number of days. A group has at most as many of
these as its span of days, however many cases it has, so a busy court is no large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlens.functions.dates import abs_days
from docketlens.operators.filters import group_column, slice_cases
from docketlens.selection import Selection


def last_date(cases: DataFrame):
    """The latest date at which anything was filed or closed, None without dates."""
    return cases.agg(F.greatest(F.max("filing_date"), F.max("closing_date"))).first()[0]


def time_to_close_curve(cases: DataFrame, sel: Selection, group_by: str = "court") -> DataFrame:
    """Kaplan-Meier estimate of the share of cases still open after each number of days.

    Returns (group, days, at_risk, closed, open_share), one row per group and number of
    days after which one of its cases closed. An open case counts as at risk for as long
    as it was watched, from its filing to the last date in ``cases``.
    """
    until = F.coalesce("closing_date", F.lit(last_date(cases)))
    counts = (slice_cases(cases, sel).where("filing_date is not null").withColumn("group", group_column(group_by))
              .where("group is not null").groupBy("group", abs_days(until, F.col("filing_date")).cast("int").alias("days"))
              .agg(F.count("closing_date").alias("closed"), F.count("*").alias("cases")))
    longer = Window.partitionBy("group").orderBy(F.desc("days"))
    shorter = Window.partitionBy("group").orderBy("days")
    left = 1 - F.col("closed") / F.col("at_risk")
    return (counts.withColumn("at_risk", F.sum("cases").over(longer)).where("closed > 0")
            .select("group", "days", "at_risk", "closed", F.product(left).over(shorter).alias("open_share")))


def expected_closings(cases: DataFrame, days: int = 365) -> DataFrame:
    """(case_id, age, chance) of every open case: how likely it is to close within
    ``days`` more days, given its age and its court's curve.

    Curves are looked up once per court and age, by carrying the last known share
    forward, and the chances then join the cases.
    """
    age = F.datediff(F.lit(last_date(cases)), "filing_date")
    waiting = cases.where("closing_date is null and filing_date is not null").select("case_id", F.col("court_slug").alias("group"), age.alias("age"))
    ages = waiting.select("group", "age").distinct()
    asked = ages.select("group", F.explode(F.array("age", F.col("age") + days)).alias("days"), F.lit(None).cast("double").alias("open_share"))
    curve = time_to_close_curve(cases, Selection()).select("group", "days", "open_share")
    so_far = Window.partitionBy("group").orderBy("days")
    known = (curve.union(asked.distinct()).withColumn("share", F.coalesce(F.last("open_share", ignorenulls=True).over(so_far), F.lit(1.0)))
             .where("open_share is null").select("group", "days", "share"))
    now, later = (known.select("group", F.col("days").alias(name), F.col("share").alias(f"share_{name}")) for name in ("age", "later"))
    chance = F.when(F.col("share_age") > 0, 1 - F.col("share_later") / F.col("share_age")).otherwise(0.0)
    chances = (ages.withColumn("later", F.col("age") + days).join(now, ["group", "age"]).join(later, ["group", "later"])
               .select("group", "age", chance.alias("chance")))
    return waiting.join(chances, ["group", "age"]).select("case_id", "age", "chance")
