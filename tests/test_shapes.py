"""Network shapes and the triage of patients, against plain counts on small tables with few optimiser iterations."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from strata.layout import CLINICAL_LAYOUT
from strata.plans import inputs, model, shapes, triage
from strata.plans.layers import saved_stats


def test_shapes_that_cannot_work_are_told_apart(spark):
    good = [[45, 2], [45, 30, 2]]
    bad = [None, [], [45], [44, 2], [45, 3], [45, 0, 2], [45, None, 2], [None, 2], [45, -1, 2]]
    runs = spark.createDataFrame([(w,) for w in good * 2 + bad], "layers array<int>")
    got = [(r["layers"], r.usable) for r in shapes.network_shapes(runs).collect()]
    assert len(got) == len(good) + len(bad)
    assert sorted(w for w, usable in got if usable) == good


def _area(rows) -> float:
    positive, negative = ([r.probability_1 for r in rows if r.TEP == k] for k in (1, 0))
    return sum((p > q) + (p == q) / 2 for p in positive for q in negative) / len(positive) / len(negative)


def test_only_the_best_shape_is_tested(spark, sf_small):
    rows = {r["shape"]: r for r in shapes.choose_network_shape(spark, sf_small, max_iter=5).collect()}
    assert set(rows) == {"45-44-43-44-2", "45-30-2"}
    best = max(rows.values(), key=lambda r: r.choosing_auc)
    assert [r["shape"] for r in rows.values() if r.chosen] == [r["shape"] for r in rows.values() if r.test_auc is not None] == [best["shape"]]
    network = model.load_model(spark, shapes.shape_path(spark, sf_small, "chosen"))
    scored = model.predictions(network, model.training_rows(inputs.gold(spark, sf_small))).collect()
    place = {r.record_id: int(hashlib.md5(f"123:{r.record_id}".encode()).hexdigest()[:8], 16) / 2**32 for r in scored}
    assert best.choosing_auc == pytest.approx(_area([r for r in scored if 0.6 <= place[r.record_id] < 0.8]), abs=1e-9)
    assert best.test_auc == pytest.approx(_area([r for r in scored if place[r.record_id] >= 0.8]), abs=1e-9)


def test_nothing_is_chosen_without_records(spark, sf_small):
    assert shapes.compare_shapes(spark, inputs.gold(spark, sf_small), []).count() == 0


def test_patients_are_ranked_within_their_file(spark, sf_small):
    network, stats, rules = model.saved_model(spark, sf_small, 5), saved_stats(spark, sf_small), inputs.band_rules(spark, sf_small)
    bronze = inputs.bronze(spark, sf_small)
    names = [r.source_file for r in bronze.groupBy("source_file").count().orderBy("count", "source_file").limit(2).collect()]
    some = bronze.where(F.col("source_file").isin(names))
    got = triage.ranked_patients(some, network, stats, rules).collect()
    assert len(got) == some.count()
    for r in got:
        assert (r.probability_1 is None) == (r.risk_rank is None) == bool(r.missing)
        if r.risk_rank:
            assert r.risk_rank == 1 + sum(o.source_file == r.source_file and o.probability_1 is not None and o.probability_1 > r.probability_1 for o in got)
    alone = triage.ranked_patients(some.where(F.col("source_file") == names[0]), network, stats, rules).collect()
    assert sorted(map(str, alone)) == sorted(str(r) for r in got if r.source_file == names[0])
    # Made up: a gender that no rule reads stays missing, and the row cannot be scored.
    gender = CLINICAL_LAYOUT.category
    unread = triage.ranked_patients(some.withColumn(gender, F.lit("?")), network, stats, rules).collect()
    assert {(tuple(r.missing), r.probability_1, r.risk_rank) for r in unread} == {((gender,), None, None)}


def test_every_feature_can_be_named_as_missing():
    assert set(CLINICAL_LAYOUT.feature_columns) <= set(CLINICAL_LAYOUT.names)
