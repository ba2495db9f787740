"""Case-type (nature of suit) lookups, labels, treemap leaves and chapters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlens.functions.text import clean_nos_title
from docketlens.operators.counts import nos_counts
from docketlens.selection import Selection, distinct_list

MIDDLE_DOT = "·"


def child_label(nos, short):
    """``'<code> · <title>'``, the treemap's leaf label."""
    return F.concat_ws(" ", nos.cast("string"), F.lit(MIDDLE_DOT), short)


def enrich_nos(cases: DataFrame, nos_lookup: DataFrame) -> DataFrame:
    """Cases whose code is in the lookup, with chapter, title and label.

    The planner broadcasts the lookup if it is below Spark's size threshold.
    """
    lookup = nos_lookup.select("nos", "title", "chapter")
    joined = cases.join(lookup, cases["nature_of_suit_numeric"] == lookup["nos"], "inner")
    short = F.coalesce(F.col("title"), clean_nos_title(F.col("nature_of_suit")))
    return joined.select("case_id", "nos", "chapter", short.alias("short"),
                         child_label(F.col("nos"), short).alias("child_lb"))


def nos_treemap(cases: DataFrame, nos_lookup: DataFrame, courts=None, codes=None,
                start=None, end=None) -> DataFrame:
    """Counts per chapter and code with negligible codes pruned.

    Codes outside the lookup are dropped, then codes below
    ``max(1, 0.0001 * total)`` are pruned. The total is a window over the
    per-code counts, one row per code, so it never touches case rows.
    """
    counts = nos_counts(cases, Selection.of(start, end, courts))
    codes = distinct_list(codes)
    if codes:
        counts = counts.where(F.col("nos").isin([int(c) for c in codes]))
    lookup = nos_lookup.select("nos", "title", "chapter")
    leaves = counts.join(lookup, "nos", "inner")
    total = F.sum("cnt").over(Window.partitionBy())
    return (leaves.withColumn("total", total)
            .where(F.col("cnt") >= F.greatest(F.lit(1.0), 0.0001 * F.col("total")))
            .select("chapter", "nos", "cnt", F.col("title").alias("short"),
                    child_label(F.col("nos"), F.col("title")).alias("child_lb")))


def nos_chapter_rollup(treemap: DataFrame) -> DataFrame:
    """Leaves per code and subtotals per chapter via ``rollup``."""
    rolled = (treemap.rollup("chapter", "child_lb")
              .agg(F.sum("cnt").alias("cnt"), F.grouping_id().alias("gid"))
              .where(F.col("gid") < 3))
    level = F.when(F.col("gid") == 0, F.lit("leaf")).otherwise(F.lit("chapter"))
    return rolled.select(level.alias("level"), "chapter", "child_lb", F.col("cnt").cast("long"))


def clean_titles(cases: DataFrame) -> DataFrame:
    return cases.select("case_id", "nature_of_suit", clean_nos_title(F.col("nature_of_suit")).alias("clean_title"))
