"""Drift, leaks and assessments of the classifier, on small tables with few optimiser iterations."""

from __future__ import annotations

import datetime as dt
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.layout import CLINICAL_LAYOUT
from strata.plans import assessment, drift, model
from strata.plans.withdrawal import withdraw_source


def test_distance_is_half_the_difference_of_shares(spark):
    first, second, third = (dt.date(2026, m, 1) for m in (1, 2, 3))
    # Made up: shares 0.8/0.2 against 0.5/0.5, then values never seen before; b stays null.
    rows = [(first, v, None) for v in [1.0] * 8 + [2.0] * 2] + [(second, v, None) for v in (1.0, 2.0)] + [(third, 3.0, None)]
    got = {(r.month, r.column_name): (r.records, r.earlier_records, r.distance) for r in drift.monthly_distances(spark.createDataFrame(rows, "month date, a double, b double"), ["a", "b"]).collect()}
    assert got == {(second, "a"): (2, 10, 0.3), (second, "b"): (2, 10, 0.0), (third, "a"): (1, 12, 1.0), (third, "b"): (1, 12, 0.0)}


def test_twins_match_nulls(spark):
    split = lambda i: int(hashlib.md5(f"123:{i}".encode()).hexdigest()[:8], 16) / 2**32 < 0.8
    rows = [(i, None if i % 3 else 1, i % 2) for i in range(60)]
    got = {r.record_id: r.twins for r in drift.train_twins(spark.createDataFrame(rows, "record_id long, a int, b int"), ["a", "b"], "twins").collect()}
    assert got == {i: sum(split(j) and (a, b) == (c, d) for j, c, d in rows) for i, a, b in rows if not split(i)}


def test_withdrawing_an_unknown_source_changes_nothing(spark, sf_small):
    assert all(r.rows_removed == 0 and r.rows_before == r.rows_after for r in withdraw_source(spark, sf_small, "no such file").collect())


def test_every_record_is_scored_by_another_fold(spark, sf_small):
    rows = assessment.cross_validated_scores(spark, sf_small, max_iter=5).collect()
    assert len({r.record_id for r in rows}) == len(rows) and {r.fold for r in rows} == {0, 1, 2}
    assert all(0 <= r.probability_1 <= 1 and r.doubt == abs(r.TEP - r.probability_1) for r in rows)
    assert spark.table("gold.fold_metrics").count() == 3


def test_later_months_are_evaluated_with_what_was_saved(spark, sf_small):
    first = sorted(assessment.forward_evaluation(spark, sf_small, max_iter=5).collect())
    again = sorted(assessment.evaluate_later_months(spark, sf_small).collect())
    assert first == again and [r.month for r in first][0] == dt.date(2026, 4, 1)
    assert all(0 < r.positives < r.records for r in first)


def test_shuffling_a_slot(spark, sf_small):
    train, test = model.prepare_splits(spark, sf_small)
    fitted = model.fit(model.build_pipeline(max_iter=15), train)
    constant = CLINICAL_LAYOUT.flag_slots[0]
    rows = model.training_rows(test).withColumn(constant, F.lit(1).cast(test.schema[constant].dataType))
    areas = {r.slot: r.roc_auc for r in assessment.permuted_areas(fitted, rows).collect()}
    assert sorted(areas) == list(range(46))
    scored = model.predictions(fitted, rows).collect()
    positive, negative = (np.array([r.raw_1 for r in scored if r.TEP == k]) for k in (1, 0))
    wins = (positive[:, None] > negative).mean() + (positive[:, None] == negative).mean() / 2
    assert areas[0] == pytest.approx(wins, abs=1e-12)
    alone = [i + 1 for i, c in enumerate(CLINICAL_LAYOUT.feature_slots) if c == constant]
    assert all(areas[i] == areas[0] for i in alone)
    assert len(set(areas.values())) > 5
