"""The classifier pipeline on the smallest tables, with few optimiser iterations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.layout import CLINICAL_LAYOUT
from strata.plans import inputs, layers, model
from strata.sources.tables import TEST_TABLE, TRAIN_TABLE, table_path
from strata.sources.versions import current_place


@pytest.fixture(scope="module")
def fitted(spark, sf_small):
    train, test = model.prepare_splits(spark, sf_small)
    fitted_model = model.train_and_save(spark, train, max_iter=15)
    return train, test, fitted_model


def test_scores_obey_softmax_and_argmax(spark, fitted):
    _, test, fitted_model = fitted
    rows = model.predictions(fitted_model, test).collect()
    assert rows
    for r in rows:
        p1 = math.exp(r.raw_1) / (math.exp(r.raw_0) + math.exp(r.raw_1))
        assert r.probability_1 == pytest.approx(p1, abs=1e-9)
        assert r.prediction == (1.0 if r.raw_1 > r.raw_0 else 0.0)


def test_saved_model_scores_identically(spark, fitted):
    _, test, fitted_model = fitted
    loaded = model.load_model(spark, model.model_path(spark))
    a = model.predictions(fitted_model, test).select("record_id", "raw_0", "raw_1")
    b = model.predictions(loaded, test).select("record_id", "raw_0", "raw_1")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_network_shape(fitted):
    mlp = fitted[2].stages[-1]
    assert mlp.getLayers() == [45, 44, 43, 44, 2]
    assert mlp.weights.size == 5985


def test_rows_with_a_missing_feature_are_not_scored(spark, fitted):
    _, test, fitted_model = fitted
    broken = test.withColumn("Genero", F.lit(None).cast("int"))
    assert model.predictions(fitted_model, broken).count() == 0


def test_scaling_uses_train_rows_only(spark):
    names = CLINICAL_LAYOUT.numeric_slots
    rows = [(i, "train", *([float(v)] + [5.0] * (len(names) - 1))) for i, v in enumerate([1, 2, 3])]
    rows.append((9, "test", *([100.0] + [5.0] * (len(names) - 1))))
    df = spark.createDataFrame(rows, "record_id bigint, split string, " + ", ".join(f"{n} double" for n in names))
    got = {r.record_id: r.scaled for r in model.scaled_slots(df).collect()}
    assert [got[i][0] for i in range(3)] == [-1.0, 0.0, 1.0]
    assert got[9][0] == 98.0 and all(v == 0.0 for v in got[9][1:])


def test_scoring_uses_the_saved_model_and_writes_no_table(spark, sf_small, monkeypatch):
    model.train_job(spark, sf_small, max_iter=3).count()
    monkeypatch.setattr(model, "train_saved_definition", None)  # training again would fail
    before = {t: current_place(spark, table_path(spark, t, sf_small)) for t in (TRAIN_TABLE, TEST_TABLE)}
    scored = model.batch_score(spark, sf_small)
    assert scored.count() == model.scoring_rows(inputs.gold(spark, sf_small)).count()
    assert 0.5 < model.evaluate_job(spark, sf_small).first().roc_auc <= 1
    assert layers.score_new_records(spark, sf_small).count() > 0
    assert before == {t: current_place(spark, table_path(spark, t, sf_small)) for t in before} and all(before.values())


def test_a_changed_definition_is_trained_as_saved(spark, sf_small):
    model.save_model(spark, model.build_pipeline(max_iter=2, layers=[45, 5, 2]), model.definition_path(spark, "changed"))
    fitted = model.train_saved_definition(spark, model.gold_part(spark, sf_small, "train"), "changed")
    assert fitted.stages[-1].getLayers() == [45, 5, 2]
    assert model.load_model(spark, model.model_path(spark, "changed")).stages[-1].weights.size == 242
    with pytest.raises(FileNotFoundError):
        model.train_saved_definition(spark, fitted, "nothing saved here")


def test_fit_report_and_round_trips(spark, sf_small):
    report = model.mlp_train(spark, sf_small, max_iter=10).first()
    assert report.n_weights == 5985 and report.train_log_loss < report.baseline_log_loss
    assert model.load_model(spark, model.model_path(spark, sf_small)) is not None
    for trip in (model.definition_roundtrip, model.model_roundtrip):
        assert {r.same for r in trip(spark, sf_small, max_iter=3).select("same").distinct().collect()} == {True}


def test_slots_of_a_row(spark, sf_small):
    """The 45 slots in order: age, measures and recent surgery scaled, then the flags."""
    names = CLINICAL_LAYOUT.numeric_slots + CLINICAL_LAYOUT.flag_slots
    assert len(names) == 45 and len(set(names)) == 44
    gold = {r.record_id: r.asDict() for r in inputs.gold(spark, sf_small).collect()}
    usable = {i: [float(r[c]) for c in names] for i, r in gold.items() if all(r[c] is not None for c in names)}
    got = {r.record_id: r.features for r in model.assemble_features(spark, sf_small).collect()}
    assert got == usable
    vectors = model.feature_vectors(spark, sf_small).collect()
    train = np.array([usable[r.record_id][:9] for r in vectors if r.split == "train"])
    mean, sd = train.mean(axis=0), train.std(axis=0, ddof=1)
    scaled = lambda values: np.where(sd > 0, (values - mean) / np.where(sd > 0, sd, 1), 0)
    for r in vectors:
        assert r.features[:9] == pytest.approx(list(scaled(np.array(usable[r.record_id][:9]))), abs=1e-9)
        assert r.features[9:] == usable[r.record_id][9:]


def test_gold_is_made_once_for_both_splits(spark, sf_small, monkeypatch):
    made, gold = [], inputs.gold
    monkeypatch.setattr(inputs, "gold", lambda *asked: (made.append(asked), gold(*asked))[1])
    assert model.definition_roundtrip(spark, sf_small, 2).where("same").count() > 0
    assert len(made) == 1
    parts = model.gold_parts(spark, sf_small)
    for name, part in zip(("train", "test"), parts):
        assert part.exceptAll(model.gold_part(spark, sf_small, name)).count() == 0 < part.count()
    assert sum(part.count() for part in parts) == inputs.bronze(spark, sf_small).count()


def test_gold_is_made_once_to_train_and_evaluate(spark, sf_small, monkeypatch):
    made, gold = [], inputs.gold
    monkeypatch.setattr(inputs, "gold", lambda *asked: (made.append(asked), gold(*asked))[1])
    monkeypatch.setattr(model, "model_path", lambda spark, data_dir="": f"{spark.conf.get('spark.sql.warehouse.dir')}/nothing_saved_yet")
    assert 0 <= model.evaluate_job(spark, sf_small, 2).first().roc_auc <= 1
    assert len(made) == 1
