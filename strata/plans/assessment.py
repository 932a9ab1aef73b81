"""How good the classifier is: on records it never saw, on later months, and slot by slot."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.layout import CLINICAL_LAYOUT, Layout
from strata.operators.evaluation import exact_roc_auc, score_histogram
from strata.operators.network import fit_definition, raw_scores
from strata.operators.running import running_total
from strata.operators.split import uniform_hash
from strata.operators.stats import collect_stats
from strata.operators.versions import SOURCE_KEY
from strata.plans import inputs
from strata.plans.drift import utc_month
from strata.plans.model import MAX_ITER, SEED, build_pipeline, grouped_metrics, load_model, model_and_test_rows, predictions, prepared_training_rows, save_model, training_rows
from strata.plans.refine import KEY, bronze_to_silver, carried, carrying, fit_silver_stats, gold_from_silver, silver_to_gold
from strata.session import artifact_path, stable
from strata.sources.tables import FOLD_METRICS_TABLE, STATS_TABLE, folder_key, overwrite_table, read_table

log = logging.getLogger(__name__)

CUTOFF = datetime(2026, 4, 1, tzinfo=timezone.utc)
STRETCH = 4096  # rows scored together when slots are shuffled


def cross_validated_scores(spark: SparkSession, data_dir: str, folds: int = 3, seed: int = SEED, max_iter: int = MAX_ITER) -> DataFrame:
    """Score every labelled record with a network fitted without it.

    All loads of a source row share a fold, so none is scored by a network that
    saw another. ``doubt`` is high where label and score disagree. The metrics of
    each fold are written to a table.
    """
    source = F.concat("source_file", F.lit(":"), F.col("source_row").cast("string"))
    bronze = carrying(inputs.bronze(spark, data_dir), fold=F.floor(uniform_hash(source, seed) * folds).cast("int"))
    rows = prepared_training_rows(carried(silver_to_gold(bronze_to_silver(bronze), inputs.band_rules(spark, data_dir))))
    parts = []
    for fold in range(folds):
        network = fit_definition(build_pipeline(max_iter=max_iter), rows.where(F.col("fold") != fold))
        parts.append(predictions(network, rows.where(F.col("fold") == fold), keep=("fold",)))
    scored = stable(reduce(DataFrame.unionByName, parts))
    metrics = overwrite_table(grouped_metrics(scored, "fold"), FOLD_METRICS_TABLE, data_dir).frame
    for row in metrics.orderBy("fold").collect():
        log.info("metrics of a fold: %s", row.asDict())
    return scored.select(KEY, "fold", "TEP", "probability_1", F.abs(F.col("TEP") - F.col("probability_1")).alias("doubt"))


def _saved_before(spark: SparkSession, data_dir: str, cutoff: datetime) -> tuple[str, str]:
    """Statistics table and model path of what was fitted before a time."""
    key = f"{folder_key(data_dir)}_before_{cutoff.astimezone(timezone.utc):%Y%m%d%H%M%S}"
    return f"{STATS_TABLE}_{key}", artifact_path(spark, "models", key, "embolism_model")


def fit_before(spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF, max_iter: int = MAX_ITER) -> None:
    """Fit statistics and network on the records loaded before a time, and save both."""
    table, path = _saved_before(spark, data_dir, cutoff)
    silver = bronze_to_silver(inputs.bronze(spark, data_dir).where(F.col("loaded_at") < F.lit(cutoff)))
    stats = collect_stats(overwrite_table(fit_silver_stats(silver), table).frame)
    gold = gold_from_silver(silver, stats, inputs.band_rules(spark, data_dir))
    save_model(spark, fit_definition(build_pipeline(max_iter=max_iter), prepared_training_rows(gold)), path)


def evaluate_later_months(spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Evaluate what ``fit_before`` saved on each month of later loads, without fitting anything.

    Later loads of a source row that was fitted on are left out.
    """
    table, path = _saved_before(spark, data_dir, cutoff)
    bronze = inputs.bronze(spark, data_dir)
    known = bronze.where(F.col("loaded_at") < F.lit(cutoff)).select(*SOURCE_KEY)
    later = bronze.where(F.col("loaded_at") >= F.lit(cutoff)).join(known, SOURCE_KEY, "left_anti")
    silver = bronze_to_silver(carrying(later, month=utc_month(F.col("loaded_at"))))
    gold = carried(gold_from_silver(silver, collect_stats(read_table(spark, table)), inputs.band_rules(spark, data_dir)))
    scored = stable(predictions(load_model(spark, path), prepared_training_rows(gold), keep=("month",)))
    counts = scored.groupBy("month").agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("TEP") == 1).alias("positives"))
    return counts.join(grouped_metrics(scored, "month"), "month")


def forward_evaluation(spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF, max_iter: int = MAX_ITER) -> DataFrame:
    """Train on records loaded before a time and see how the saved model ages month by month."""
    fit_before(spark, data_dir, cutoff, max_iter)
    return evaluate_later_months(spark, data_dir, cutoff)


def permuted_areas(model: PipelineModel, rows: DataFrame, seed: int = SEED, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """ROC area ``(slot, roc_auc)`` with the values of one slot shuffled among the rows; slot 0 is unshuffled.

    Rows are put into a random order, and each slot's values move along it by a
    random distance of their own. They travel as stretches of the order, each of
    which is then scored for all slots by matrix products.
    """
    *before, network = model.stages
    slots = PipelineModel(before).transform(rows).select(
        layout.label, vector_to_array(network.getFeaturesCol()).alias("own"),
        F.struct(F.xxhash64(F.lit(seed), KEY), KEY).alias("place"), F.lit(1).alias("all"), F.lit(1).cast("bigint").alias("one"),
    )
    ranked = running_total(slots, ["all"], "place", ["one"])
    weights, layers = network.weights.toArray(), network.getLayers()
    furthest = F.greatest(F.col("total_one") - 1, F.lit(1))
    distances = F.array(*[1 + F.pmod(F.xxhash64(F.lit(seed), F.lit(slot)), furthest) for slot in range(layers[0])])
    placed = ranked.select(F.col(layout.label).cast("double").alias("label"), "own", (F.col("cum_one") - 1).alias("at"), F.col("total_one").alias("n"), distances.alias("distances"))
    pieces = placed.mapInArrow(_moved, "stretch bigint, slot int, places binary, values binary")
    scored = pieces.groupBy("stretch").applyInArrow(lambda table: _slot_scores(table, weights, layers), "slot int, score double, label int")
    return exact_roc_auc(score_histogram(scored, F.col("score"), "label", by="slot"), by="slot")


def _moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The values of each slot by the stretch they move to; as slot -1 the label and all slots, which stay."""
    for batch in batches:
        if not batch.num_rows:
            continue
        label, own, at, n, distances = batch.columns
        own, at, n = own.flatten().to_numpy().reshape(len(at), -1), at.to_numpy(), n[0].as_py()
        parts = [(-1, at, np.column_stack([label.to_numpy(), own]))]
        parts += [(slot, (at + distance) % n, own[:, slot]) for slot, distance in enumerate(distances[0].as_py())]
        pieces = []
        for slot, to, values in parts:
            for stretch in np.unique(to // STRETCH).tolist():
                here = to // STRETCH == stretch
                pieces.append((stretch, slot, (to[here] % STRETCH).astype(np.int16).tobytes(), values[here].tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces), (pa.int64(), pa.int32(), pa.binary(), pa.binary()))], ["stretch", "slot", "places", "values"])


def _slot_scores(pieces: pa.Table, weights: np.ndarray, layers: list[int]) -> pa.Table:
    """Scores of class 1 for the rows of a stretch as they are (slot 0) and with one slot's value replaced."""
    rows, moved = np.zeros((STRETCH, 1 + layers[0])), np.zeros((STRETCH, layers[0]))
    n = 0
    for _, slot, places, values in zip(*(column.to_pylist() for column in pieces.columns)):
        places, values = np.frombuffer(places, np.int16), np.frombuffer(values)
        if slot < 0:
            rows[places] = values.reshape(len(places), -1)
            n += len(places)
        else:
            moved[places, slot] = values
    label, own, scores = rows[:n, 0].astype(np.int32), rows[:n, 1:], []
    for slot in range(layers[0] + 1):
        x = own.copy()
        if slot:
            x[:, slot - 1] = moved[:n, slot - 1]
        # Rounded, since equal rows may differ in the last bits of a matrix product.
        scores.append(np.round(raw_scores(weights, layers, x), 10))
    return pa.table({"slot": np.repeat(np.arange(layers[0] + 1, dtype=np.int32), n), "score": np.concatenate(scores), "label": np.tile(label, layers[0] + 1)})


def feature_importance_by_permutation(spark: SparkSession, data_dir: str, seed: int = SEED, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """How far the saved model's ROC area on the test split drops when one feature slot is shuffled."""
    model, test = model_and_test_rows(spark, data_dir)
    areas = stable(permuted_areas(model, training_rows(test, layout), seed, layout))
    baseline = F.lit(next((r.roc_auc for r in areas.where("slot = 0").collect()), None)).cast("double")
    return areas.where("slot > 0").select(
        "slot",
        F.element_at(F.array(*map(F.lit, layout.feature_slots)), F.col("slot")).alias("column_name"),
        baseline.alias("baseline_auc"),
        F.col("roc_auc").alias("shuffled_auc"),
        (baseline - F.col("roc_auc")).alias("importance"),
    )
