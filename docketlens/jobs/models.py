"""Training and evaluating the win classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketlens.modeling import entry_categories, win_model
from docketlens.modeling.features import build_features as features_of
from docketlens.session import table_root
from docketlens.sources.tables import read_table
from docketlens.sources.versions import publish, stored_tables


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return win_model.labelled_cases(read_table(spark, tables_dir, "cases"),
                                    read_table(spark, tables_dir, "outcomes"),
                                    read_table(spark, tables_dir, "nos_lookup"))


def train_win_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on cases whose id is not a multiple of five, store the model and
    its feature list, and score the held-out cases."""
    data = _labelled(spark, tables_dir)
    model = win_model.train(data)
    win_model.save(spark, model, table_root(spark, tables_dir, "win_model"))
    return win_model.score(model, data)


def evaluate_win_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC, Brier score, log loss and a calibration table on held-out cases.

    Training is deterministic for the same input, so the model is refitted
    here rather than read back.
    """
    data = _labelled(spark, tables_dir)
    return win_model.evaluation(win_model.score(win_model.train(data), data))


def predict_undecided_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each case without a known result is to be won, by the same model."""
    cases, outcomes, lookup = (read_table(spark, tables_dir, name) for name in ("cases", "outcomes", "nos_lookup"))
    undecided = cases.join(outcomes.where("win_bool is not null"), "case_id", "left_anti")
    return win_model.predict(win_model.train(_labelled(spark, tables_dir)), win_model.model_features(undecided, lookup))


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The design matrix for predicting wins, stored for training to read."""
    tables = (read_table(spark, tables_dir, name) for name in ("cases", "parties", "outcomes", "nos_lookup"))
    return publish(features_of(*tables), stored_tables(spark, tables_dir), "features")


def fill_entry_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category of each docket entry as delivered, and as its description reads."""
    return entry_categories.fill_entry_categories(read_table(spark, tables_dir, "filings"))


FEATURES_SQL = """
WITH s AS (SELECT case_id, COUNT(DISTINCT party_id) FILTER (WHERE lower(trim(role)) = 'plaintiff') AS plaintiffs,
                  COUNT(DISTINCT party_id) FILTER (WHERE lower(trim(role)) = 'defendant') AS defendants,
                  coalesce(bool_or(party_type = 'government'), false) AS government FROM parties GROUP BY case_id),
j AS (SELECT c.case_id, COUNT(*) AS decided, COUNT(*) FILTER (WHERE o.win_bool) AS wins
      FROM cases c JOIN cases d ON d.judge_id = c.judge_id AND d.case_id <> c.case_id
      JOIN outcomes o ON o.case_id = d.case_id AND o.win_bool IS NOT NULL AND o.outcome_date < c.filing_date GROUP BY c.case_id)
SELECT c.case_id, c.court_slug, c.judge_id, c.nature_of_suit_numeric AS nos, l.chapter, CAST(year(c.filing_date) AS INTEGER) AS filing_year,
       coalesce(s.plaintiffs, 0) AS plaintiffs, coalesce(s.defendants, 0) AS defendants, coalesce(s.government, false) AS government,
       coalesce(j.decided, 0) AS judge_decided, coalesce(j.wins, 0) AS judge_wins, o.win_bool AS label
FROM cases c LEFT JOIN s ON s.case_id = c.case_id LEFT JOIN j ON j.case_id = c.case_id
LEFT JOIN nos_lookup l ON l.nos = c.nature_of_suit_numeric LEFT JOIN outcomes o ON o.case_id = c.case_id
"""
