"""Held-out acceptance of the classifier and checks of the remaining intake reports."""

from __future__ import annotations

import math
import unicodedata

from pyspark.sql import functions as F
from strata.operators import evaluation as ev
from strata.plans import loads, model


def test_classifier_beats_the_majority_class_on_held_out_rows(spark, sf_medium):
    train, test = model.prepare_splits(spark, sf_medium)
    fitted = model.train_and_save(spark, train)
    preds = model.predictions(fitted, test).where(F.col("TEP").isNotNull()).cache()
    n = preds.count()
    correct = preds.where(F.col("prediction") == F.col("TEP").cast("double")).count()
    positives = preds.where(F.col("TEP") == 1).count()
    assert correct / n > max(positives, n - positives) / n
    hist = ev.score_histogram(preds.withColumn("run_id", F.lit(0)), F.col("probability_1"))
    assert ev.exact_roc_auc(hist).first().roc_auc >= 0.65
    train_preds = model.predictions(fitted, model.training_rows(train))
    share = train_preds.agg(F.avg(F.col("TEP").cast("double"))).first()[0]
    p = F.least(F.greatest(F.col("probability_1"), F.lit(1e-15)), F.lit(1 - 1e-15))
    y = F.col("TEP").cast("double")
    loss = train_preds.agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p)))).first()[0]
    baseline = -(share * math.log(share) + (1 - share) * math.log(1 - share))
    assert loss < baseline


def _cells(spark, rows):
    return spark.createDataFrame(rows, "file_name string, sheet_name string, sheet_index int, row_num int, col_num int, cell_type string, cell_text string")


def test_seeded_random_split_is_complete_and_disjoint(spark, sf_small):
    rows = loads.seeded_random_split(spark, sf_small).collect()
    ids = [r.record_id for r in rows]
    assert len(ids) == len(set(ids)) == spark.read.parquet(f"{sf_small}/pe_bronze.parquet").count()
    share = sum(1 for r in rows if r.split == "train") / len(rows)
    assert 0.7 < share < 0.9
