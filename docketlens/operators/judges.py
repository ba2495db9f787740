"""What judges do: how long they take to rule, and how their cases end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlens.functions.text import plain


def judge_ruling_times(cases: DataFrame, filings: DataFrame) -> DataFrame:
    """(judge_id, motions, answered, mean_days, median_days): how long motions wait for
    the next order in their case.

    Entries are first counted per case and day, so that a case with a tenth of all entries
    becomes no more rows than it has days. A pass over these, backwards in time, carries
    each order to the motions before it; no motion is paired with an order.
    """
    kind = plain(F.col("category"))
    entries = (filings.where(kind.isin("motion", "order") & F.col("entry_date").isNotNull())
               .select("filing_id", "case_id", "entry_date", "category").distinct())
    days = entries.groupBy("case_id", "entry_date").agg(F.count_if(kind == "motion").alias("motions"), F.count_if(kind == "order").alias("orders"))
    later = Window.partitionBy("case_id").orderBy(F.desc("entry_date"))
    answer = F.min(F.when(F.col("orders") > 0, F.col("entry_date"))).over(later)
    waits = (days.withColumn("days", F.datediff(answer, "entry_date")).where("motions > 0")
             .join(cases.select("case_id", "judge_id"), "case_id")
             .groupBy("judge_id", "days").agg(F.sum("motions").alias("n")))
    counted = F.when(F.col("days").isNotNull(), F.col("n"))
    return waits.groupBy("judge_id").agg(
        F.sum("n").alias("motions"), F.coalesce(F.sum(counted), F.lit(0)).alias("answered"),
        (F.sum(F.col("days") * F.col("n")) / F.sum(counted)).cast("double").alias("mean_days"),
        F.percentile("days", 0.5, F.coalesce(counted, F.lit(0))).alias("median_days"))


def expected_judge_wins(cases: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(judge_id, decided, wins, expected_wins, spread): each judge's wins beside those
    to be expected from the types of the cases decided.

    A case is expected to be won as often as others of its type are, with all judges.
    Both sums come from counts per judge and type.
    """
    code = F.col("nature_of_suit_numeric")
    counts = (cases.select("case_id", "judge_id", code.alias("code"))
              .join(outcomes.where("outcome is not null").select("case_id", "win_bool"), "case_id")
              .groupBy("judge_id", "code").agg(F.count("*").alias("n"), F.count_if("win_bool").alias("won")))
    types = counts.groupBy(F.col("code").alias("type")).agg((F.sum("won") / F.sum("n")).alias("rate"))
    expected = F.col("n") * F.col("rate")
    return (counts.join(types, F.col("code").eqNullSafe(F.col("type"))).groupBy("judge_id")
            .agg(F.sum("n").alias("decided"), F.sum("won").alias("wins"), F.sum(expected).alias("expected_wins"),
                 F.sqrt(F.sum(expected * (1 - F.col("rate")))).alias("spread")))
