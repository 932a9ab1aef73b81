"""Run metrics on a hand-computed example and against MLlib's evaluators."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from strata.operators import evaluation as ev
from strata.plans.runs import metrics_report_frame

LABELS = [1, 1, 0, 1, 1, 0, 1, 0, 0, 0]
SCORES = [0.9, 0.8, 0.7, 0.6, 0.4, 0.4, 0.3, 0.2, 0.1, 0.1]


def _scores(spark, labels, scores, run_id=7, repeat_first=False):
    rows = [(run_id, i, y, [1 - s, s], [1 - s, s], 1.0 if s > 0.5 else 0.0) for i, (y, s) in enumerate(zip(labels, scores))]
    if repeat_first:
        rows.append(rows[0])
    return spark.createDataFrame(rows, "run_id bigint, record_id bigint, TEP bigint, raw_prediction array<double>, probability array<double>, prediction double").withColumn(
        "scored_at", F.lit("2026-01-01 00:00:00").cast("timestamp")
    )


def test_metrics_example(spark):
    r = metrics_report_frame(_scores(spark, LABELS, SCORES, repeat_first=True)).first()
    assert r.accuracy == pytest.approx(0.7)
    assert r.f1_score == pytest.approx(0.696970, abs=1e-6)
    assert r.recall == pytest.approx(0.8)
    assert r.precision == pytest.approx(0.666667, abs=1e-6)
    assert r.roc_auc == pytest.approx(0.82)
    one = metrics_report_frame(_scores(spark, LABELS, SCORES), metric_label=1.0).first()
    assert (one.recall, one.precision) == (pytest.approx(0.6), pytest.approx(0.75))


def test_metrics_agree_with_mllib(spark):
    rnd = random.Random(11)
    labels = [rnd.randint(0, 1) for _ in range(500)]
    scores = [min(1.0, max(0.0, 0.3 * y + rnd.random() * 0.7)) for y in labels]
    df = _scores(spark, labels, scores)
    ours = metrics_report_frame(df).first()
    pred = df.select(F.col("TEP").cast("double").alias("label"), "prediction")
    for name, metric, kwargs in (("accuracy", "accuracy", {}), ("f1_score", "f1", {}), ("recall", "recallByLabel", {"metricLabel": 0.0}), ("precision", "precisionByLabel", {"metricLabel": 0.0})):
        expected = MulticlassClassificationEvaluator(metricName=metric, **kwargs).evaluate(pred)
        assert getattr(ours, name) == pytest.approx(expected, abs=1e-12)


def test_exact_auc_is_brute_force_and_shift_invariant(spark):
    rnd = random.Random(5)
    labels = [rnd.randint(0, 1) for _ in range(300)]
    scores = [round(rnd.random(), 2) for _ in labels]
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    rows = ev.evaluation_rows(_scores(spark, labels, scores))
    got = ev.exact_roc_auc(ev.score_histogram(rows, F.element_at("raw_prediction", 2))).first().roc_auc
    shifted = ev.exact_roc_auc(ev.score_histogram(rows, F.element_at("raw_prediction", 2) + 3.0)).first().roc_auc
    assert got == pytest.approx(brute, abs=1e-12) and shifted == pytest.approx(brute, abs=1e-12)
    binned = ev.binned_roc_auc(ev.score_histogram(rows, F.element_at("raw_prediction", 2)), num_bins=20).first().roc_auc_binned
    assert abs(binned - brute) <= 0.05


def test_auc_missing_class_is_null(spark):
    rows = ev.evaluation_rows(_scores(spark, [1, 1, 1], [0.2, 0.5, 0.9]))
    assert ev.exact_roc_auc(ev.score_histogram(rows, F.element_at("raw_prediction", 2))).first().roc_auc is None


def test_threshold_sweep_brute_force(spark):
    rows = ev.evaluation_rows(_scores(spark, LABELS, SCORES))
    got = {r.threshold: (r.tp, r.fp, r.tn, r.fn) for r in ev.threshold_sweep(rows, F.element_at("probability", 2), [0.1, 0.4, 0.9]).collect()}
    for t, counts in got.items():
        tp = sum(1 for y, s in zip(LABELS, SCORES) if s >= t and y == 1)
        fp = sum(1 for y, s in zip(LABELS, SCORES) if s >= t and y == 0)
        assert counts[:2] == (tp, fp) and sum(counts) == len(LABELS)
