"""Logistic regression on one-hot court, code, chapter and judge, plus the
filing year, trained and scored with Spark ML (distributed L-BFGS)."""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATEGORICAL = ("court_slug", "nos", "chapter", "judge")
NUMERIC = ("filing_year_scaled", "filing_year_missing")
FEATURES = ("court_slug", "nature_of_suit_numeric", "chapter", "judge_id", "filing_year")
HOLDOUT_MODULUS = 5


def model_features(cases: DataFrame, nos_lookup: DataFrame, *also: str) -> DataFrame:
    """The model's inputs for each case, and the further columns named in ``also``."""
    chapters = nos_lookup.select(F.col("nos").alias("nature_of_suit_numeric"), "chapter")
    year = F.year("filing_date")
    return cases.join(chapters, "nature_of_suit_numeric", "left").select(
        "case_id", *also,
        F.coalesce(F.col("court_slug"), F.lit("?")).alias("court_slug"),
        F.coalesce(F.col("nature_of_suit_numeric").cast("string"), F.lit("?")).alias("nos"),
        F.coalesce(F.col("chapter"), F.lit("?")).alias("chapter"),
        F.coalesce(F.col("judge_id").cast("string"), F.lit("?")).alias("judge"),
        F.coalesce((year - 2000) / 10.0, F.lit(0.0)).cast("double").alias("filing_year_scaled"),
        F.when(year.isNull(), 1.0).otherwise(0.0).alias("filing_year_missing"))


def labelled_cases(cases: DataFrame, outcomes: DataFrame, nos_lookup: DataFrame) -> DataFrame:
    """Cases with a non-NULL outcome label and their model features."""
    labels = outcomes.where(F.col("win_bool").isNotNull()).select("case_id", F.col("win_bool").alias("label"))
    return (model_features(cases.join(labels, "case_id"), nos_lookup, "label")
            .withColumn("y", F.col("label").cast("double"))
            .withColumn("held_out", (F.col("case_id") % HOLDOUT_MODULUS) == 0))


def win_pipeline(reg: float = 0.02) -> Pipeline:
    indexer = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="y", regParam=reg, elasticNetParam=0.0,
                            maxIter=100, standardization=False)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def train(data: DataFrame) -> PipelineModel:
    """Fit on the cases that are not held out."""
    return win_pipeline().fit(data.where(~F.col("held_out")))


def score(model: PipelineModel, data: DataFrame) -> DataFrame:
    """``(case_id, label, score)`` for held-out cases."""
    return predict(model, data.where(F.col("held_out")), "label")


def predict(model: PipelineModel, data: DataFrame, *also: str) -> DataFrame:
    """``(case_id, ..., score)`` for all cases in ``data``; levels that training
    never saw count as one level of their own."""
    return model.transform(data).select("case_id", *also, vector_to_array("probability")[1].alias("score"))


def save(spark, model: PipelineModel, path: str) -> None:
    """Store the fitted model as one JSON document: the features it used,
    the category levels of each one-hot block, coefficients and intercept.

    The document is small (levels are courts, codes, chapters and judges)
    and written through the DataFrame writer.
    """
    indexer, lr = model.stages[0], model.stages[-1]
    doc = {"features": list(FEATURES), "holdout": f"case_id % {HOLDOUT_MODULUS} == 0",
           "categorical": {c: list(levels) for c, levels in zip(CATEGORICAL, indexer.labelsArray)},
           "numeric": list(NUMERIC), "coefficients": [float(v) for v in lr.coefficients],
           "intercept": float(lr.intercept), "reg_param": float(lr.getOrDefault("regParam"))}
    (spark.createDataFrame([(json.dumps(doc),)], "value string").coalesce(1)
     .write.mode("overwrite").text(f"{path}/model"))


def rank_auc(scored: DataFrame, buckets: int = 4096) -> DataFrame:
    """Exact ROC AUC (Mann-Whitney, tied scores share their average rank).

    Scores in [0, 1] are cut into fixed, ordered buckets. Each bucket ranks
    its own distinct scores; only one total per bucket is combined into
    offsets, so no single task holds all scores.
    """
    y = F.col("label").cast("double")
    bucket = F.least(F.floor(F.col("score") * buckets), F.lit(buckets - 1)).cast("int")
    per_score = (scored.groupBy("score").agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("pos"))
                 .withColumn("b", bucket))
    totals = per_score.groupBy("b").agg(F.sum("n").alias("bn"))
    offsets = totals.select("b", F.coalesce(F.sum("bn").over(
        Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"))
    local = Window.partitionBy("b").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (per_score.withColumn("below", F.coalesce(F.sum("n").over(local), F.lit(0)))
              .join(offsets, "b")
              .withColumn("avg_rank", F.col("offset") + F.col("below") + (F.col("n") + 1) / 2.0))
    sums = ranked.agg(F.sum(F.col("pos") * F.col("avg_rank")).alias("rank_sum"),
                      F.sum("pos").alias("p"), F.sum("n").alias("t"))
    return sums.select(((F.col("rank_sum") - F.col("p") * (F.col("p") + 1) / 2)
                        / (F.col("p") * (F.col("t") - F.col("p")))).alias("auc"))


def evaluation(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Ranking and calibration of held-out scores.

    ``section='summary'`` rows hold AUC (rank statistic with tied scores
    averaged), Brier score, log loss, base rate and mean score;
    ``section='calibration'`` rows hold, per score decile, the count, mean
    score and observed win rate.
    """
    y = F.col("label").cast("double")
    s = F.col("score")
    eps = 1e-15
    auc = rank_auc(scored)
    clipped = F.least(F.greatest(s, F.lit(eps)), F.lit(1 - eps))
    summary = scored.agg(
        F.avg((s - y) * (s - y)).alias("brier"),
        F.avg(-(y * F.log(clipped) + (1 - y) * F.log(1 - clipped))).alias("log_loss"),
        F.avg(y).alias("base_rate"), F.avg(s).alias("mean_score"), F.count(F.lit(1)).alias("n"))
    metrics = summary.join(auc, how="left").select(F.explode(F.array(
        *[F.struct(F.lit(m).alias("name"), F.col(m).cast("double").alias("value"))
          for m in ("auc", "brier", "log_loss", "base_rate", "mean_score", "n")])).alias("m"))
    summary_rows = metrics.select(F.lit("summary").alias("section"), F.col("m.name").alias("name"),
                                  F.lit(None).cast("int").alias("bin"), F.lit(None).cast("long").alias("n"),
                                  F.lit(None).cast("double").alias("mean_score"),
                                  F.lit(None).cast("double").alias("win_rate"), F.col("m.value").alias("value"))
    bin_no = F.least(F.floor(s * bins), F.lit(bins - 1)).cast("int")
    calib = (scored.groupBy(bin_no.alias("bin"))
             .agg(F.count(F.lit(1)).alias("n"), F.avg(s).alias("mean_score"), F.avg(y).alias("win_rate"))
             .select(F.lit("calibration").alias("section"), F.lit("decile").alias("name"), "bin", "n",
                     "mean_score", "win_rate", F.lit(None).cast("double").alias("value")))
    return summary_rows.unionByName(calib)
