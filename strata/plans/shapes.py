"""Choosing the classifier's network shape on records that no candidate was fitted on."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.layout import CLINICAL_LAYOUT, Layout
from strata.operators.evaluation import exact_roc_auc, score_histogram
from strata.operators.network import fit_definition
from strata.operators.split import uniform_hash
from strata.plans import inputs
from strata.plans.model import LAYERS, MAX_ITER, SEED, build_pipeline, load_model, predictions, prepared_training_rows, save_model
from strata.plans.refine import KEY
from strata.session import artifact_path, stable
from strata.sources.tables import folder_key, overwrite_table, read_source

log = logging.getLogger(__name__)

UNUSABLE_TABLE = "gold.unusable_network_shapes"
FITTED, CHOOSING = 0.6, 0.8  # records below the first share are for fitting, below the second for choosing, others for testing


def shape_path(spark: SparkSession, data_dir: str, shape: str) -> str:
    """Where the untrained definition of a shape is saved; ``chosen`` leads to the fitted network that won."""
    return artifact_path(spark, "models", folder_key(data_dir), "shapes", shape)


def network_shapes(runs: DataFrame, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Each distinct list of widths in ``layers``, and whether it fits the features and the two classes."""
    first, last = F.get("layers", F.lit(0)), F.get("layers", F.size("layers") - 1)
    positive = F.forall("layers", lambda width: F.coalesce(width > 0, F.lit(False)))
    usable = (first == len(layout.feature_slots)) & (last == LAYERS[-1]) & positive
    return runs.select("layers").distinct().withColumn("usable", F.coalesce(usable, F.lit(False)))


def compare_shapes(spark: SparkSession, gold: DataFrame, shapes: list[list[int]], data_dir: str = "", max_iter: int = MAX_ITER, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Fit a network of each shape, choose by ROC area on held-back records, and test only the chosen one.

    Every definition is saved and trained as saved; so is the chosen network. Of
    equal areas the smaller shape text wins. Without an area (no records to choose
    by, or of one class only) nothing is chosen.
    """
    schema = "shape string, choosing_auc double, chosen boolean, test_auc double"
    if not shapes:
        return spark.createDataFrame([], schema)
    rows = prepared_training_rows(gold, layout)
    u = uniform_hash(F.col(KEY), SEED)
    fitting, choosing, testing = rows.where(u < FITTED), rows.where((u >= FITTED) & (u < CHOOSING)), rows.where(u >= CHOOSING)
    networks = {}
    for widths in shapes:
        shape = "-".join(map(str, widths))
        path = shape_path(spark, data_dir, shape)
        save_model(spark, build_pipeline(layout, max_iter, widths), path)
        networks[shape] = fit_definition(load_model(spark, path, Pipeline), fitting)

    def areas(names: list[str], part: DataFrame) -> dict[str, float]:
        scored = [predictions(networks[name], part, layout).withColumn("shape", F.lit(name)) for name in names]
        histogram = score_histogram(stable(reduce(DataFrame.unionByName, scored)), F.col("probability_1"), layout.label, by="shape")
        return {r["shape"]: r.roc_auc for r in exact_roc_auc(histogram, by="shape").collect()}

    found = areas(list(networks), choosing)
    chosen = min((name for name in networks if found.get(name) is not None), key=lambda name: (-found[name], name), default=None)
    tested = {}
    if chosen:
        save_model(spark, networks[chosen], shape_path(spark, data_dir, "chosen"))
        tested = areas([chosen], testing)
    return spark.createDataFrame([(name, found.get(name), name == chosen, tested.get(name)) for name in networks], schema)


def choose_network_shape(spark: SparkSession, data_dir: str, max_iter: int = MAX_ITER) -> DataFrame:
    """Compare every network shape that the recorded runs used; those that cannot work are listed in a table."""
    shapes = stable(network_shapes(read_source(spark, data_dir, "model_runs")))
    unusable = overwrite_table(shapes.where(~F.col("usable")).select("layers"), UNUSABLE_TABLE, data_dir)
    log.info("network shapes left out as unusable: %d, listed in %s", unusable.rows, UNUSABLE_TABLE)
    usable = sorted(r["layers"] for r in shapes.where("usable").collect())
    return compare_shapes(spark, inputs.gold(spark, data_dir), usable, data_dir, max_iter)
