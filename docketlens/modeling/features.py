"""The design matrix for predicting wins, free of knowledge from after a case's filing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlens.functions.text import plain


def _records(cases: DataFrame, decided: DataFrame) -> DataFrame:
    """(judge_id, filing_date, decided, wins): what was known of a judge before each day
    on which a case was filed.

    Decisions are counted per judge and day and summed up over days, so a judge with a
    third of all cases is as small as any other.
    """
    decisions = (decided.join(cases.select("case_id", "judge_id"), "case_id").where("judge_id is not null and outcome_date is not null")
                 .groupBy("judge_id", F.col("outcome_date").alias("day")).agg(F.count("*").alias("n"), F.count_if("win_bool").alias("won")))
    asked = (cases.where("judge_id is not null and filing_date is not null")
             .select("judge_id", F.col("filing_date").alias("day"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("won")).distinct())
    before = Window.partitionBy("judge_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = decisions.union(asked).groupBy("judge_id", "day").agg(F.sum("n").alias("n"), F.sum("won").alias("won"))
    return days.select("judge_id", F.col("day").alias("filing_date"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("decided"),
                       F.coalesce(F.sum("won").over(before), F.lit(0)).alias("wins"))


def _sides(parties: DataFrame) -> DataFrame:
    """(case_id, plaintiffs, defendants, government), repeated rows counted once."""
    role = plain(F.col("role"))
    return (parties.groupBy("case_id", "party_id")
            .agg(F.max((role == "plaintiff").cast("int")).alias("p"), F.max((role == "defendant").cast("int")).alias("d"), F.max((F.col("party_type") == "government").cast("int")).alias("g"))
            .groupBy("case_id").agg(F.sum("p").alias("plaintiffs"), F.sum("d").alias("defendants"), F.max("g").alias("g"))
            .select("case_id", "plaintiffs", "defendants", (F.col("g") == 1).alias("government")))


def build_features(cases: DataFrame, parties: DataFrame, outcomes: DataFrame, nos_lookup: DataFrame) -> DataFrame:
    """(case_id, court_slug, judge_id, nos, chapter, filing_year, plaintiffs, defendants,
    government, judge_decided, judge_wins, label), one row per case.

    ``judge_decided`` and ``judge_wins`` count the judge's other cases decided before this
    one was filed. A case's own outcome is taken out of them, also where it is dated before
    the filing, and is its ``label`` only.
    """
    results = outcomes.select("case_id", F.col("win_bool").alias("label"), "outcome_date")
    records = _records(cases, outcomes.where("win_bool is not null"))
    chapters = nos_lookup.select(F.col("nos").alias("nature_of_suit_numeric"), "chapter")
    own = F.coalesce(F.col("label").isNotNull() & (F.col("outcome_date") < F.col("filing_date")) & F.col("judge_id").isNotNull(), F.lit(False))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return (cases.select("case_id", "court_slug", "judge_id", "nature_of_suit_numeric", "filing_date")
            .join(results, "case_id", "left").join(_sides(parties), "case_id", "left")
            .join(chapters, "nature_of_suit_numeric", "left").join(records, ["judge_id", "filing_date"], "left")
            .select("case_id", "court_slug", "judge_id", F.col("nature_of_suit_numeric").alias("nos"), "chapter", F.year("filing_date").alias("filing_year"),
                    count("plaintiffs").alias("plaintiffs"), count("defendants").alias("defendants"), F.coalesce("government", F.lit(False)).alias("government"),
                    (count("decided") - own.cast("long")).alias("judge_decided"), (count("wins") - (own & F.col("label")).cast("long")).alias("judge_wins"), "label"))
