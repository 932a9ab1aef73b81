"""Metric intervals and calibration against plain versions on made-up scorings."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from strata.plans import reliability, runs

SCHEMA = "run_id long, record_id long, TEP long, raw_prediction array<double>, probability array<double>, prediction double, scored_at timestamp"


def scorings(seed, run, n, digits=3):
    draw = random.Random(seed)
    for i in range(n):
        label = int(draw.random() < 0.4)
        p = round(min(max(draw.gauss(0.35 + 0.25 * label, 0.2), 0.0), 1.0), digits)
        yield run, i, label, [-p, p], [1 - p, p], float(p > 0.5), dt.datetime(2026, 1, 1)


def test_intervals_match_resampling_rows(spark):
    rows = [*scorings(1, 1, 3000, 6), *scorings(2, 2, 700, 1), (3, 1, 1, [0.0, 1.0], [0.0, 1.0], 1.0, None), (4, 1, 0, [float("nan")] * 2, [float("nan")] * 2, 0.0, None)]
    df = spark.createDataFrame(rows + rows[:50], SCHEMA)
    got = {(r.run_id, r.metric): r for r in reliability.metric_intervals(df).collect()}
    again = {(r.run_id, r.metric): r for r in reliability.metric_intervals(df.repartition(3, "record_id")).collect()}
    assert {k: r.low for k, r in got.items()} == pytest.approx({k: r.low for k, r in again.items()}, nan_ok=True)
    values = {r.run_id: r for r in runs.metrics_report_frame(df).collect()}
    assert set(got) == {(run, m) for run in values for m in reliability.METRICS}
    assert all(r.value == values[run][m] and (r.value is None) == (r.low is None) and (r.low is None or r.low <= r.high) for (run, m), r in got.items())

    draw = np.random.default_rng(9)
    for run in (1, 2):
        mine = [r for r in rows if r[0] == run]
        label, guess, score = (np.array(c) for c in ([r[2] for r in mine], [r[5] for r in mine], [r[3][1] for r in mine]))
        tried = {"accuracy": [], "recall": [], "precision": [], "roc_auc": []}
        for _ in range(1500):
            at = draw.integers(0, len(mine), len(mine))
            y, g = label[at], guess[at]
            tried["accuracy"].append((y == g).mean())
            tried["recall"].append((g[y == 0] == 0).mean())
            tried["precision"].append((y[g == 0] == 0).mean())
            pos, neg = score[at][y == 1], np.sort(score[at][y == 0])
            tried["roc_auc"].append((np.searchsorted(neg, pos, "left") + np.searchsorted(neg, pos, "right")).mean() / 2 / len(neg))
        for metric, sample in tried.items():
            low, high = np.percentile(sample, [2.5, 97.5])
            r = got[run, metric]
            assert abs(r.low - low) < (high - low) / 5 and abs(r.high - high) < (high - low) / 5, (run, metric)


def pooled(points):
    """Pool the first falling neighbours until none is left."""
    blocks = [[p, p, 1, y] for p, y in sorted(points)]
    merged = {}
    for lowest, _, n, y in blocks:
        n0, y0 = merged.get(lowest, (0, 0))
        merged[lowest] = n0 + n, y0 + y
    blocks = [[p, p, n, y] for p, (n, y) in merged.items()]
    i = 0
    while i + 1 < len(blocks):
        a, b = blocks[i], blocks[i + 1]
        if a[3] * b[2] >= b[3] * a[2]:
            blocks[i : i + 2] = [[a[0], b[1], a[2] + b[2], a[3] + b[3]]]
            i = max(i - 1, 0)
        else:
            i += 1
    return [(*b[:3], b[3] / b[2]) for b in blocks]


def test_calibration_blocks(spark, tmp_path):
    small = [(9, i, y, [0.0, 0.0], [1 - p, p], 0.0, None) for i, (p, y) in enumerate([(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)])]
    rows = [*scorings(3, 1, 2000, 3), *scorings(4, 2, 300, 6), *small, (9, 99, None, [0.0] * 2, [0.5] * 2, 0.0, None), (9, 98, 1, [0.0] * 2, [float("nan")] * 2, 0.0, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(6).write.parquet(f"{tmp_path}/pe_scores.parquet")
    blocks = reliability.probability_calibration(spark, str(tmp_path))
    for run in (1, 2, 9):
        got = blocks.where(f"run_id = {run}").orderBy("block").collect()
        expected = pooled([(r[4][1], r[2]) for r in rows if r[0] == run and r[2] is not None and r[4][1] == r[4][1]])
        assert [(r.lowest, r.highest, r.rows, r.calibrated) for r in got] == expected and [r.block for r in got] == list(range(1, len(got) + 1))
    asked = spark.createDataFrame([(9, p) for p in (0.0, 0.1, 0.25, 0.39, 0.4, 1.0, float("nan"))], "run_id long, probability_1 double")
    told = [r.calibrated for r in reliability.calibrate(asked, blocks).orderBy("probability_1").collect()]
    assert told == [0.0, 0.0, 0.5, 0.5, 1.0, 1.0, None]
