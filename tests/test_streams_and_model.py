"""Streaming jobs survive reruns; the win classifier is accurate and repeatable."""

import os

from docketlens.jobs import models
from docketlens.streaming import jobs as streams
from tests.oracle import assert_same


def test_monthly_stream_equals_batch_and_reruns_cleanly(spark, sf001):
    first = sorted(tuple(r) for r in streams.stream_monthly_filings(spark, sf001).collect())
    assert_same(streams.stream_monthly_filings(spark, sf001), sf001, streams.MONTHLY_FILINGS_SQL)
    again = sorted(tuple(r) for r in streams.stream_monthly_filings(spark, sf001).collect())
    assert first == again


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    ranked = sorted(pairs, key=lambda p: p[0])
    ranks, i = {}, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        ranks[ranked[i][0]] = (i + j + 1) / 2.0
        i = j
    rank_sum = sum(ranks[s] for s in pos)
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_win_model_quality_and_repeatability(spark):
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = models.train_win_model(spark, sf01).collect()
    assert len(scored) >= 2000
    assert all(r.case_id % 5 == 0 and 0.0 <= r.score <= 1.0 for r in scored)
    auc = _auc([(r.score, r.label) for r in scored])
    assert auc >= 0.60
    report = {r.name: r.value for r in models.evaluate_win_model(spark, sf01).collect() if r.section == "summary"}
    assert abs(report["auc"] - auc) < 1e-9
    again = {r.case_id: r.score for r in models.train_win_model(spark, sf01).collect()}
    assert all(abs(again[r.case_id] - r.score) < 1e-9 for r in scored)
