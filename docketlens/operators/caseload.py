"""Courts' backlogs month by month, and what they can expect next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _month(column: str):
    return F.trunc(column, "month")


def pending_caseload(cases: DataFrame) -> DataFrame:
    """(court_slug, month, filed, closed, pending) for every court and calendar month.

    A case closes at the earliest when it is filed. Cases are counted per court and month
    of filing and closing first; the balance then runs over these counts on a full calendar.
    """
    dated = cases.where("filing_date is not null").select(
        "court_slug", _month("filing_date").alias("filed"),
        F.when(F.col("closing_date").isNotNull(), _month(F.greatest("closing_date", "filing_date"))).alias("closed"))
    pairs = dated.groupBy("court_slug", "filed", "closed").agg(F.count("*").alias("n"))
    events = F.array(F.struct(F.col("filed").alias("month"), F.col("n").alias("filed"), F.lit(0).cast("long").alias("closed")),
                     F.struct(F.col("closed").alias("month"), F.lit(0).cast("long").alias("filed"), F.col("n").alias("closed")))
    counts = pairs.select("court_slug", F.inline(events)).where("month is not null").groupBy("court_slug", "month").agg(F.sum("filed").alias("filed"), F.sum("closed").alias("closed"))
    first, last = counts.agg(F.min("month"), F.max("month")).first()
    calendar = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    grid = counts.select("court_slug").distinct().withColumn("month", F.explode(calendar))
    so_far = Window.partitionBy("court_slug").orderBy("month")
    filled = grid.join(counts, ["court_slug", "month"], "left").na.fill(0, ["filed", "closed"])
    return filled.withColumn("pending", F.sum(F.col("filed") - F.col("closed")).over(so_far)).select("court_slug", "month", "filed", "closed", "pending")


def _add_months(day: dt.date, months: int) -> dt.date:
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(year, month + 1, 1)


def forecast_filings(cases: DataFrame, start: dt.date | None = None, horizon: int = 12) -> DataFrame:
    """(court_slug, month, forecast, filings) for ``horizon`` months from ``start``, by
    default those up to the last month with a case.

    A court's level is its mean of the last two years, the later one counting twice, and
    is carried on by half of the growth of all courts together. Months differ by the
    season that all courts had over the last five years. Only monthly counts are used, and
    none from ``start`` on.
    """
    monthly = cases.where("filing_date is not null").groupBy("court_slug", _month("filing_date").alias("month")).agg(F.count("*").alias("n"))
    if start is None:
        latest = monthly.agg(F.max("month")).first()[0]
        start = _add_months(latest, 1 - horizon) if latest else dt.date.today().replace(day=1)
    before = monthly.where(F.col("month") < F.lit(start))
    within = lambda older, newer: F.coalesce(F.sum(F.when((F.col("month") >= F.lit(_add_months(start, -12 * older))) & (F.col("month") < F.lit(_add_months(start, -12 * newer))), F.col("n"))), F.lit(0))
    last, former = before.agg(within(1, 0), within(2, 1)).first()
    growth = (1 + (last / former - 1) / 2) if last and former else 1.0
    levels = before.groupBy("court_slug").agg(((2 * within(1, 0) + within(2, 1)) / 36 * F.lit(float(growth))).alias("level"))
    recent = before.where(F.col("month") >= F.lit(_add_months(start, -60))).groupBy(F.month("month").alias("season")).agg(F.sum("n").alias("total"))
    share = {row.season: row.total for row in recent.collect()}  # twelve rows at most
    mean = sum(share.values()) / 12 or 1.0
    ahead = F.array(*(F.struct(F.lit(_add_months(start, i)).alias("month"), F.lit(share.get(_add_months(start, i).month, 0) / mean).alias("season")) for i in range(horizon)))
    planned = levels.select("court_slug", "level", F.inline(ahead))
    return (planned.join(monthly, ["court_slug", "month"], "left")
            .select("court_slug", "month", (F.col("level") * F.col("season")).alias("forecast"), F.coalesce("n", F.lit(0)).cast("long").alias("filings")))
