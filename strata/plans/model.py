"""Features, training, scoring and evaluation of the embolism classifier.

The model is a stock MLlib pipeline built from the layout: numeric slots are
assembled and standardised with statistics of the training rows, the flag
slots follow as they are in the 45-slot vector, and a multilayer perceptron classifies it. Rows with a missing feature
are skipped in training and scoring. Definitions and fitted models are saved
with MLlib's writers, one of each for a data folder, in place of the last one.
"""

from __future__ import annotations

import logging
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.layout import CLINICAL_LAYOUT, Layout
from strata.operators.network import fit_definition
from strata.operators.split import TEST, TRAIN, assign_split, split_label
from strata.plans import inputs
from strata.plans.loads import write_splits
from strata.plans.refine import KEY
from strata.session import artifact_path, stable
from strata.sources.tables import METRICS_TABLE, folder_key, overwrite_table
from strata.sources.versions import current_place, new_place, point_to

log = logging.getLogger(__name__)

# Network widths: 45 inputs, three hidden layers, two output classes.
LAYERS = [45, 44, 43, 44, 2]
SEED = 123
MAX_ITER = 100
TOLERANCE = 1e-6


def definition_path(spark: SparkSession, data_dir: str = "") -> str:
    """Where the untrained model definition for a data folder is saved."""
    return artifact_path(spark, "models", folder_key(data_dir), "embolism_definition")


def model_path(spark: SparkSession, data_dir: str = "") -> str:
    """Where the fitted model for a data folder is saved."""
    return artifact_path(spark, "models", folder_key(data_dir), "embolism_model")


def save_model(spark: SparkSession, model: Pipeline | PipelineModel, path: str) -> None:
    """Save a definition or a fitted model in place of what a path held; sessions may do so side by side."""
    place = new_place(path)
    model.write().save(place)
    point_to(spark, path, place)


def load_model(spark: SparkSession, path: str, kind: type = PipelineModel) -> Pipeline | PipelineModel | None:
    """What was last saved at a path; None if nothing was."""
    place = current_place(spark, path)
    return place and kind.load(place)


def build_pipeline(layout: Layout = CLINICAL_LAYOUT, max_iter: int = MAX_ITER, layers: list[int] | None = None, seed: int = SEED) -> Pipeline:
    """The untrained network over standardised measures followed by flags.

    Rows with a missing slot are skipped.
    """
    measures = VectorAssembler(inputCols=layout.numeric_slots, outputCol="measures", handleInvalid="skip")
    standardised = StandardScaler(inputCol=measures.getOutputCol(), outputCol="standardised", withMean=True, withStd=True)
    slots = VectorAssembler(inputCols=[standardised.getOutputCol(), *layout.flag_slots], outputCol="slots", handleInvalid="skip")
    network = MultilayerPerceptronClassifier(
        featuresCol=slots.getOutputCol(), labelCol=layout.label, layers=layers or [len(layout.feature_slots), *LAYERS[1:]],
        solver="l-bfgs", seed=seed, maxIter=max_iter, tol=TOLERANCE,
    )
    return Pipeline(stages=[measures, standardised, slots, network])


def training_rows(gold: DataFrame, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Rows usable for training: every feature and the label present."""
    cond = F.col(layout.label).isNotNull()
    for c in layout.feature_columns:
        cond = cond & F.col(c).isNotNull()
    return gold.where(cond)


def scoring_rows(gold: DataFrame, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Rows that can be scored: every feature present (the label may be missing)."""
    cond = F.lit(True)
    for c in layout.feature_columns:
        cond = cond & F.col(c).isNotNull()
    return gold.where(cond)


def fit(pipeline: Pipeline, train: DataFrame, layout: Layout = CLINICAL_LAYOUT) -> PipelineModel:
    """Fit a definition on the usable training rows."""
    return fit_definition(pipeline, prepared_training_rows(train, layout))


def prepared_training_rows(train: DataFrame, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Training rows spread over at least the cluster's parallelism and materialised.

    Every optimiser iteration is one pass over these rows, so they must not
    sit in a handful of partitions; the checkpoint fixes their contents for
    all iterations and for refits.
    """
    rows = training_rows(train, layout)
    target = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < target:
        rows = rows.repartition(target)
    return stable(rows)


def predictions(model: PipelineModel, rows: DataFrame, layout: Layout = CLINICAL_LAYOUT, keep: tuple[str, ...] = ()) -> DataFrame:
    """record_id, raw_0, raw_1, probability_1, prediction, label and the columns to keep, for rows with every feature."""
    scored = model.transform(scoring_rows(rows, layout))
    raw = vector_to_array("rawPrediction")
    prob = vector_to_array("probability")
    return scored.select(
        KEY,
        raw[0].alias("raw_0"),
        raw[1].alias("raw_1"),
        prob[1].alias("probability_1"),
        F.col("prediction").cast("double").alias("prediction"),
        F.col(layout.label),
        *keep,
    )


def prepare_splits(spark: SparkSession, data_dir: str, train_size: float = 0.8, test_size: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Write the train and test tables from gold and return both."""
    written = write_splits(inputs.gold(spark, data_dir), train_size, test_size, data_dir=data_dir)
    return written[TRAIN].frame, written[TEST].frame


def gold_part(spark: SparkSession, data_dir: str, part: str) -> DataFrame:
    """The gold rows of one split, without writing or reading the split tables."""
    # Written out first: cleaning and network in one plan take Spark long to compile.
    return stable(inputs.gold(spark, data_dir).where(split_label(F.col(KEY)) == part))


def gold_parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The gold rows of the train and the test split, with gold made once for both."""
    gold = stable(assign_split(inputs.gold(spark, data_dir), KEY))
    train, test = (gold.where(F.col("split") == part).drop("split") for part in (TRAIN, TEST))
    return train, test


def save_definition(spark: SparkSession, data_dir: str = "", max_iter: int = MAX_ITER, layout: Layout = CLINICAL_LAYOUT) -> None:
    """Save the untrained network; ``train_saved_definition`` fits what is saved, changed or not."""
    save_model(spark, build_pipeline(layout, max_iter), definition_path(spark, data_dir))


def train_saved_definition(spark: SparkSession, train: DataFrame, data_dir: str = "", layout: Layout = CLINICAL_LAYOUT) -> PipelineModel:
    """Fit the saved definition on the train rows and save the fitted model."""
    definition = load_model(spark, definition_path(spark, data_dir), Pipeline)
    if definition is None:
        raise FileNotFoundError(f"no model definition saved for {data_dir!r}")
    rows = prepared_training_rows(train, layout)
    log.info("training rows used: %d", rows.count())
    model = fit_definition(definition, rows)
    save_model(spark, model, model_path(spark, data_dir))
    return model


def train_and_save(spark: SparkSession, train: DataFrame, max_iter: int = MAX_ITER, layout: Layout = CLINICAL_LAYOUT, data_dir: str = "") -> PipelineModel:
    """Save the untrained definition, fit it on the train rows and save the fitted model."""
    save_definition(spark, data_dir, max_iter, layout)
    return train_saved_definition(spark, train, data_dir, layout)


def saved_model(spark: SparkSession, data_dir: str, max_iter: int = MAX_ITER) -> PipelineModel:
    """The model saved for a data folder; trained first only if there is none."""
    model = load_model(spark, model_path(spark, data_dir))
    if model is None:
        log.info("no saved model for %s: training one", data_dir)
        model = train_and_save(spark, gold_part(spark, data_dir, TRAIN), max_iter, data_dir=data_dir)
    return model


def model_and_test_rows(spark: SparkSession, data_dir: str, max_iter: int = MAX_ITER) -> tuple[PipelineModel, DataFrame]:
    """The model saved for a data folder and the gold rows of its test split.

    If a model has to be trained first, gold is made once for both splits.
    """
    model = load_model(spark, model_path(spark, data_dir))
    if model is not None:
        return model, gold_part(spark, data_dir, TEST)
    log.info("no saved model for %s: training one", data_dir)
    train, test = gold_parts(spark, data_dir)
    return train_and_save(spark, train, max_iter, data_dir=data_dir), test


def train_job(spark: SparkSession, data_dir: str, max_iter: int = MAX_ITER) -> DataFrame:
    """Train on the train split, save definition and model, and predict the test split."""
    train, test = prepare_splits(spark, data_dir)
    model = train_and_save(spark, train, max_iter, data_dir=data_dir)
    return predictions(model, test).select(KEY, "prediction", "probability_1")


def batch_score(spark: SparkSession, data_dir: str, max_iter: int = MAX_ITER) -> DataFrame:
    """Score all gold rows with the saved model."""
    model = saved_model(spark, data_dir, max_iter)
    return predictions(model, stable(inputs.gold(spark, data_dir))).select(KEY, "raw_0", "raw_1", "probability_1", "prediction")


def evaluation_metrics(preds: DataFrame, label: str = "TEP", metric_label: float = 0.0) -> DataFrame:
    """The five hold-out metrics of one set of predictions, as one row."""
    return grouped_metrics(preds.withColumn("all", F.lit(0)), "all", label, metric_label).drop("all")


def grouped_metrics(preds: DataFrame, by: str, label: str = "TEP", metric_label: float = 0.0) -> DataFrame:
    """The five hold-out metrics of each group of predictions."""
    from strata.plans.runs import metrics_report_frame

    shaped = preds.where(F.col(label).isNotNull()).select(
        F.col(by).alias("run_id"),
        KEY,
        F.col(label).cast("bigint").alias("TEP"),
        F.array(F.col("raw_0"), F.col("raw_1")).alias("raw_prediction"),
        F.array(1 - F.col("probability_1"), F.col("probability_1")).alias("probability"),
        F.col("prediction"),
    )
    return metrics_report_frame(shaped, metric_label).withColumnRenamed("run_id", by)


def evaluate_job(spark: SparkSession, data_dir: str, max_iter: int = MAX_ITER, table: str = METRICS_TABLE) -> DataFrame:
    """Score the test split with the saved model and replace the one-row metrics table."""
    model, test = model_and_test_rows(spark, data_dir, max_iter)
    return publish_metrics(model, test, table, data_dir)


def publish_metrics(model: PipelineModel, test: DataFrame, table: str = METRICS_TABLE, data_dir: str = "") -> DataFrame:
    """Score test rows once and replace the one-row metrics table."""
    return overwrite_table(evaluation_metrics(stable(predictions(model, test))), table, data_dir).frame


def _compared(one: PipelineModel, other: PipelineModel, test: DataFrame) -> DataFrame:
    """Predictions of one model for the test rows, and whether the other gives the same."""
    theirs = predictions(other, test).select(KEY, F.col("prediction").alias("p0"), F.col("probability_1").alias("q0"))
    same = (F.col("prediction") == F.col("p0")) & (F.col("probability_1") == F.col("q0"))
    return predictions(one, test).join(theirs, KEY).select(KEY, "prediction", "probability_1", same.alias("same"))


def model_roundtrip(spark: SparkSession, data_dir: str, max_iter: int = MAX_ITER) -> DataFrame:
    """Save the fitted model over any old one, load it, and compare its test predictions."""
    train, test = gold_parts(spark, data_dir)
    model = train_and_save(spark, train, max_iter, data_dir=data_dir)
    return _compared(load_model(spark, model_path(spark, data_dir)), model, test)


def definition_roundtrip(spark: SparkSession, data_dir: str, max_iter: int = MAX_ITER) -> DataFrame:
    """Save the untrained definition, load it, train both, and compare test predictions."""
    train, test = gold_parts(spark, data_dir)
    rows = prepared_training_rows(train)
    definition = build_pipeline(max_iter=max_iter)
    save_model(spark, definition, definition_path(spark, data_dir))
    loaded = load_model(spark, definition_path(spark, data_dir), Pipeline)
    return _compared(fit_definition(loaded, rows), fit_definition(definition, rows), test)


def assembled_features(gold: DataFrame, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """record_id and the 45 unscaled feature slots as an array, for usable rows."""
    return scoring_rows(gold, layout).select(KEY, F.array(*[F.col(c).cast("double") for c in layout.feature_slots]).alias("features"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 45 unscaled feature slots of every usable gold row."""
    return assembled_features(inputs.gold(spark, data_dir))


def _split_gold_frame(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    return assign_split(scoring_rows(inputs.gold(spark, data_dir, layout), layout), KEY)


def scaled_slots(rows: DataFrame, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Adds ``scaled``: numeric slots standardised with train-row mean and sample sd (sd 0 gives 0)."""
    train = rows.where(F.col("split") == TRAIN)
    aggs = []
    for i, c in enumerate(layout.numeric_slots):
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}"), F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}")]
    moments = train.agg(*aggs).first()
    scaled = []
    for i, c in enumerate(layout.numeric_slots):
        mean, sd = moments[f"m{i}"], moments[f"s{i}"]
        v = F.col(c).cast("double")
        if mean is None:
            scaled.append(F.lit(None).cast("double"))
        elif sd is None or sd == 0 or math.isnan(sd):
            scaled.append(F.lit(0.0))
        else:
            scaled.append((v - F.lit(mean)) / F.lit(sd))
    return rows.withColumn("scaled", F.array(*scaled))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine numeric slots of usable gold rows, standardised with train-row statistics."""
    rows = scaled_slots(_split_gold_frame(spark, data_dir))
    return rows.select(KEY, "split", "scaled")


def feature_vectors(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """The classifier's full input for train and test rows: scaled numeric slots, raw flag slots and the label."""
    rows = scaled_slots(_split_gold_frame(spark, data_dir, layout), layout)
    flags = F.array(*[F.col(c).cast("double") for c in layout.flag_slots])
    return rows.select(KEY, "split", F.concat("scaled", flags).alias("features"), F.col(layout.label).cast("double").alias("label"))


def mlp_train(spark: SparkSession, data_dir: str, max_iter: int = MAX_ITER) -> DataFrame:
    """Fit the network and report weights, iterations and train log-loss against a constant baseline."""
    train = gold_part(spark, data_dir, TRAIN)
    model = train_and_save(spark, train, max_iter, data_dir=data_dir)
    mlp = model.stages[-1]
    p1 = F.least(F.greatest(F.col("probability_1"), F.lit(1e-15)), F.lit(1 - 1e-15))
    y = F.col("TEP").cast("double")
    nll = -(y * F.log(p1) + (1 - y) * F.log(1 - p1))
    # The mean loss of a constant follows from the share of label 1, so one pass gives both.
    fit = predictions(model, training_rows(train)).agg(F.avg(nll).alias("train_log_loss"), F.avg(y).alias("share"))
    share = F.col("share")
    constant = F.least(F.greatest(share, F.lit(1e-15)), F.lit(1 - 1e-15))
    return fit.select(
        F.lit(int(mlp.weights.size)).cast("bigint").alias("n_weights"),
        F.lit(mlp.getMaxIter()).cast("int").alias("iterations"),
        "train_log_loss",
        (-(share * F.log(constant) + (1 - share) * F.log(1 - constant))).alias("baseline_log_loss"),
    )
