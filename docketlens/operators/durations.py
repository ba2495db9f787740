"""Days-to-close statistics, violin numbers and rankings.

All statistics are exact. ``percentile`` keeps a map of distinct day counts
per group and merges partial maps across tasks, so a court holding a third
of all cases still aggregates map-side; the map is bounded by the number of
distinct day values (tens of thousands at most), not by the number of cases.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlens.operators.filters import case_durations
from docketlens.selection import Selection

STATS = ("mean", "median", "q1", "q3", "min", "max")


def _valid(durations: DataFrame) -> DataFrame:
    return durations.where(F.col("group").isNotNull())


def duration_stats(cases: DataFrame, sel: Selection, group_by: str = "court") -> DataFrame:
    """Mean, median, quartiles (linear interpolation), min and max per group."""
    days = F.col("days_to_close")
    q = F.percentile(days, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (_valid(case_durations(cases, sel, group_by))
            .groupBy("group")
            .agg(F.avg(days.cast("double")).alias("mean"), q.alias("q"),
                 F.min(days).cast("double").alias("min"), F.max(days).cast("double").alias("max"))
            .select("group", "mean", F.col("q")[1].alias("median"), F.col("q")[0].alias("q1"),
                    F.col("q")[2].alias("q3"), "min", "max"))


def with_rank(stats: DataFrame, stat: str, ascending: bool = False) -> DataFrame:
    """Adds ``rank``: groups ordered by one statistic, NULLs last, ties by
    group. The window runs over one row per group."""
    if stat not in STATS:
        raise ValueError(f"stat must be one of {STATS}, got {stat!r}")
    order = F.asc_nulls_last(stat) if ascending else F.desc_nulls_last(stat)
    return stats.withColumn("rank", F.row_number().over(Window.orderBy(order, F.asc("group"))).cast("int"))


def rank_groups_by_stat(cases: DataFrame, sel: Selection, group_by: str = "court",
                        stat: str = "median", ascending: bool = False) -> DataFrame:
    """``(group, value, rank)`` of every group by one statistic."""
    ranked = with_rank(duration_stats(cases, sel, group_by), stat, ascending)
    return ranked.select("group", F.col(stat).alias("value"), "rank")


def duration_group_guard(cases: DataFrame, sel: Selection, group_by: str = "court",
                         max_groups: int = 20) -> DataFrame:
    """One row: distinct non-NULL groups, rows, and whether violins can be shown."""
    return (case_durations(cases, sel, group_by)
            .agg(F.count_distinct("group").alias("groups"), F.count(F.lit(1)).alias("rows"))
            .select("groups", "rows",
                    ((F.col("rows") > 0) & (F.col("groups") <= max_groups)).alias("show")))


def box_and_whiskers(cases: DataFrame, sel: Selection, group_by: str = "court") -> DataFrame:
    """Per-group quartiles, mean, range, Tukey whiskers and kernel bandwidth.

    The cases are scanned once and counted per group and day value; all else
    follows from those counts, which each group keeps in ``values`` as an array
    of (x, c). Its length is bounded by the span of days, not by the cases.
    """
    counted = (_valid(case_durations(cases, sel, group_by)).where(F.col("days_to_close").isNotNull())
               .groupBy("group", F.col("days_to_close").alias("x")).agg(F.count(F.lit(1)).alias("c")))
    n = F.col("n")
    boxes = (counted.groupBy("group")
             .agg(F.sum("c").alias("n"), F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("c")).alias("q"),
                  (F.sum(F.col("x") * F.col("c")) / F.sum("c")).alias("mean"), F.min("x").alias("min"), F.max("x").alias("max"),
                  F.sort_array(F.collect_list(F.struct("x", "c"))).alias("values"))
             .select("group", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
                     "mean", "min", "max", "values"))
    squares = F.aggregate("values", F.lit(0.0), lambda total, v: total + v["c"] * F.pow(v["x"] - F.col("mean"), F.lit(2.0)))
    sd = F.when(n > 1, F.sqrt(squares / (n - 1))).otherwise(F.lit(0.0))
    iqr = F.col("q3") - F.col("q1")
    inside = F.filter("values.x", lambda x: (x >= F.col("q1") - 1.5 * iqr) & (x <= F.col("q3") + 1.5 * iqr))
    return (boxes.withColumn("lower_whisker", F.array_min(inside).cast("double"))
            .withColumn("upper_whisker", F.array_max(inside).cast("double"))
            .withColumn("bandwidth", F.greatest(F.lit(1.0), 0.9 * F.least(sd, iqr / 1.34) * F.pow(n.cast("double"), F.lit(-0.2)))))


def duration_distribution(cases: DataFrame, sel: Selection, group_by: str = "court") -> DataFrame:
    """Box, whiskers, mean and a Gaussian density per group.

    Only the kernel sum, which Spark has no operator for, runs in Python, over
    each group's counts per day value.
    """
    density = F.pandas_udf(_densities, "array<double>")
    return box_and_whiskers(cases, sel, group_by).select(
        "group", "n", "q1", "median", "q3", "mean", "lower_whisker", "upper_whisker", "bandwidth",
        density("values.x", "values.c", "bandwidth").alias("density"))


def _densities(days: pd.Series, counts: pd.Series, bandwidth: pd.Series) -> pd.Series:
    """Gaussian kernel density of each group on every day from its first to its
    last: its counts per day, convolved with the kernel on whole days."""
    curves = []
    for x, c, width in zip(days, counts, bandwidth):
        span = int(x[-1] - x[0])
        cases = np.zeros(span + 1)
        cases[x - x[0]] = c
        kernel = np.exp(-0.5 * (np.arange(-span, span + 1) / width) ** 2)
        curves.append(np.convolve(kernel, cases, "valid") / (math.sqrt(2 * math.pi) * width * cases.sum()))
    return pd.Series(curves)


def approx_duration_quantiles(cases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per court with rank error at most ``1/accuracy``.

    ``percentile_approx`` keeps a fixed-size summary per group, so memory does
    not grow with the number of cases; each quartile is a value of the data.
    """
    days = F.col("days_to_close")
    q = F.percentile_approx(days, [0.25, 0.5, 0.75], accuracy)
    return (case_durations(cases, Selection(), "court")
            .where(days.isNotNull())
            .groupBy(F.col("group").alias("court_slug"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("court_slug", "n", F.col("q")[0].cast("int").alias("q1"),
                    F.col("q")[1].cast("int").alias("median"), F.col("q")[2].cast("int").alias("q3")))
