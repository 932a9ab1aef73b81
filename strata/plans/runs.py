"""Model-run reports over the scorings table: metrics, agreement, audit, promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import evaluation as ev
from strata.plans import inputs
from strata.session import stable
from strata.sources.tables import METRICS_TABLE, overwrite_table, read_source

RUN = ev.RUN
LABEL = "TEP"
SWEEP_THRESHOLDS = [i / 10 for i in range(1, 10)]


def class1_score(col: str = "raw_prediction"):
    """Second element (class 1) of a two-class score array."""
    return F.element_at(F.col(col), 2)


def scored_counts(scores: DataFrame) -> DataFrame:
    """(run, TEP, prediction, score, rows) over labelled, de-duplicated scorings.

    Materialised once: every metric below is derived from it, so the scorings
    are read a single time however many metrics are reported.
    """
    rows = ev.evaluation_rows(scores, LABEL)
    counts = rows.groupBy(RUN, F.col(LABEL), F.col("prediction"), class1_score().alias("score")).agg(F.count(F.lit(1)).alias("rows"))
    return stable(counts)


def confusion_of(counts: DataFrame) -> DataFrame:
    """Rows per (run, label, prediction)."""
    return counts.groupBy(RUN, F.col(LABEL).alias("label"), "prediction").agg(F.sum("rows").alias("rows"))


def histogram_of(counts: DataFrame) -> DataFrame:
    """Positives and negatives per (run, score), without unusable scores."""
    valid = counts.where(F.col("score").isNotNull() & ~F.isnan("score"))
    return valid.groupBy(RUN, "score").agg(
        F.sum(F.when(F.col(LABEL) == 1, F.col("rows")).otherwise(F.lit(0))).alias("pos"),
        F.sum(F.when(F.col(LABEL) == 0, F.col("rows")).otherwise(F.lit(0))).alias("neg"),
    )


def metrics_report_frame(scores: DataFrame, metric_label: float = 0.0) -> DataFrame:
    """The five hold-out metrics per run from one read of the scorings."""
    return metrics_of_counts(scored_counts(scores), metric_label)


def metrics_of_counts(counts: DataFrame, metric_label: float = 0.0) -> DataFrame:
    """The five hold-out metrics per run from the counts of its scorings."""
    cm = confusion_of(counts)
    base = ev.metrics_from_confusion(cm, metric_label)
    auc = ev.exact_roc_auc(histogram_of(counts))
    return base.join(auc, RUN, "left").select(RUN, "accuracy", "f1_score", "recall", "precision", "roc_auc")


def metrics_report(spark: SparkSession, data_dir: str, metric_label: float = 0.0) -> DataFrame:
    """Accuracy, weighted F1, recall and precision for one label, and ROC area, per model run."""
    return metrics_report_frame(inputs.scores(spark, data_dir), metric_label)


def confusion_matrix_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (run, true label, predicted class) over de-duplicated labelled scorings."""
    rows = ev.evaluation_rows(inputs.scores(spark, data_dir), LABEL)
    return ev.confusion_matrix(rows, LABEL).select(RUN, F.col("label").cast("bigint").alias("label"), F.col("prediction").cast("double").alias("prediction"), "rows")


def _base_metrics(spark: SparkSession, data_dir: str, metric_label: float = 0.0) -> DataFrame:
    rows = ev.evaluation_rows(inputs.scores(spark, data_dir), LABEL)
    return ev.metrics_from_confusion(ev.confusion_matrix(rows, LABEL), metric_label)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct predictions per run."""
    return _base_metrics(spark, data_dir).select(RUN, "accuracy")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class F1 averaged with the true classes' shares, per run."""
    return _base_metrics(spark, data_dir).select(RUN, "f1_score")


def recall_by_label(spark: SparkSession, data_dir: str, label: float = 0.0) -> DataFrame:
    """Recall for one label (0 by default) per run; NULL when the run never has that label."""
    return _base_metrics(spark, data_dir, label).select(RUN, "recall")


def precision_by_label(spark: SparkSession, data_dir: str, label: float = 0.0) -> DataFrame:
    """Precision for one label (0 by default) per run; 0 when the run never predicts it."""
    return _base_metrics(spark, data_dir, label).select(RUN, "precision")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area per run, ranking by the class-1 raw score."""
    rows = ev.evaluation_rows(inputs.scores(spark, data_dir), LABEL)
    areas = ev.exact_roc_auc(ev.score_histogram(rows, class1_score(), LABEL))
    return rows.select(RUN).distinct().join(areas, RUN, "left")  # runs without a usable score have no area


def binned_auc_by_run(spark: SparkSession, data_dir: str, num_bins: int = 1000) -> DataFrame:
    """ROC area per run from a curve down-sampled to about 1000 score bins."""
    rows = ev.evaluation_rows(inputs.scores(spark, data_dir), LABEL)
    return ev.binned_roc_auc(ev.score_histogram(rows, class1_score(), LABEL), num_bins)


def calibration_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted probability against observed positive rate in ten probability bands per run."""
    rows = ev.evaluation_rows(inputs.scores(spark, data_dir), LABEL)
    return ev.calibration_table(rows, class1_score("probability"), LABEL)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall of class 1 per run at nine probability cut-offs."""
    rows = ev.evaluation_rows(inputs.scores(spark, data_dir), LABEL)
    return ev.threshold_sweep(rows, class1_score("probability"), SWEEP_THRESHOLDS, LABEL)


def run_agreement(spark: SparkSession, data_dir: str, reference_run: int = 1018) -> DataFrame:
    """Share of equal predicted classes between each run and a reference run.

    Pairings (a row of the run and a row of the reference for the same record)
    are counted from per-record class counts, never materialised one by one. The
    reference's counts reach the other runs through windows over a record, which
    hold at most one row per run and class, so the scorings are read once.
    """
    rows = inputs.scores(spark, data_dir).dropDuplicates()
    per_class = rows.groupBy("record_id", RUN, "prediction").agg(F.count(F.lit(1)).alias("c"))
    of_reference = F.sum(F.when(F.col(RUN) == reference_run, F.col("c")))
    paired = per_class.select(
        RUN, "c",
        of_reference.over(Window.partitionBy("record_id")).alias("rn"),
        of_reference.over(Window.partitionBy("record_id", "prediction")).alias("rc"),
    ).where((F.col(RUN) != reference_run) & F.col("rn").isNotNull())
    counts = paired.groupBy(RUN).agg(F.sum(F.col("c") * F.col("rn")).alias("common"), F.sum(F.col("c") * F.coalesce("rc", F.lit(0))).alias("agree"))
    return counts.select(RUN, "common", (F.col("agree") / F.col("common")).cast("double").alias("agreement"))


def model_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised split share and the volume and defects of each run's scores."""
    runs = read_source(spark, data_dir, "model_runs")
    s = inputs.scores(spark, data_dir)
    nan_row = F.exists("raw_prediction", lambda x: F.isnan(x)) | F.exists("probability", lambda x: F.isnan(x))
    # Whole-row groups first (repeats collapse map-side), then records, then runs.
    distinct_rows = s.groupBy(*s.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_record = distinct_rows.groupBy(RUN, "record_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col(LABEL).isNull(), F.col("copies")).otherwise(F.lit(0))).alias("unlabelled"),
        F.sum(F.when(nan_row, F.col("copies")).otherwise(F.lit(0))).alias("nan"),
    )
    per_run = per_record.groupBy(RUN).agg(
        F.sum("rows").alias("scored_rows"),
        F.count(F.lit(1)).alias("distinct_records"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        F.sum("unlabelled").alias("unlabelled_rows"),
        F.sum("nan").alias("nan_rows"),
    )
    counts = ["scored_rows", "distinct_records", "repeated_rows", "unlabelled_rows", "nan_rows"]
    return runs.join(per_run, RUN, "left").select(
        RUN,
        "status",
        (F.col("train_size") / (F.col("train_size") + F.col("test_size"))).alias("train_share"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def best_run_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The succeeded run with the highest ROC area (ties: accuracy, later start, higher id)."""
    runs = read_source(spark, data_dir, "model_runs").where(F.col("status") == "succeeded")
    m = metrics_report(spark, data_dir).where(F.col("roc_auc").isNotNull())
    cands = runs.join(m, RUN).select(RUN, "started_at", "roc_auc", "accuracy")
    return cands.orderBy(F.col("roc_auc").desc(), F.col("accuracy").desc(), F.col("started_at").desc(), F.col(RUN).desc()).limit(1)


def model_metrics_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics of succeeded runs per month of training start.

    Runs with metrics, their mean ROC area and accuracy, and the month's best
    run: a falling trend says retraining is not keeping up with the intake.
    """
    runs = read_source(spark, data_dir, "model_runs").where(F.col("status") == "succeeded")
    m = metrics_report(spark, data_dir)
    joined = runs.join(m, RUN).withColumn("month", F.to_date(F.date_trunc("month", "started_at")))
    best = F.max_by(F.col(RUN), F.struct(F.coalesce(F.col("roc_auc"), F.lit(-1.0)), F.col(RUN)))
    return joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("runs"),
        _ordered_mean("roc_auc").alias("mean_roc_auc"),
        _ordered_mean("accuracy").alias("mean_accuracy"),
        best.alias("best_run_id"),
        F.max("roc_auc").alias("best_roc_auc"),
    )


def _ordered_mean(col: str):
    """Mean of a month's few run metrics, summed in ascending order.

    Summing in a fixed order makes the result independent of how rows were
    partitioned; a month holds a handful of runs, so the list is small.
    """
    values = F.array_sort(F.collect_list(col))
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(values) > 0, total / F.size(values))


def metrics_sink(spark: SparkSession, data_dir: str, table: str = METRICS_TABLE) -> DataFrame:
    """Replace the one-row metrics table with the latest succeeded run's metrics."""
    runs = read_source(spark, data_dir, "model_runs").where(F.col("status") == "succeeded")
    latest = runs.orderBy(F.col("started_at").desc(), F.col(RUN).desc()).limit(1).select(RUN)
    scores = inputs.scores(spark, data_dir).join(latest, RUN, "left_semi")
    row = latest.join(metrics_report_frame(scores), RUN, "left")
    return overwrite_table(row, table, data_dir).frame


# Reference SQL (DuckDB dialect) for the run reports above.
_EVAL_ROWS = "(SELECT DISTINCT * FROM pe_scores WHERE TEP IS NOT NULL)"
_CM = f"(SELECT run_id, TEP AS label, prediction, count(*) AS rows FROM {_EVAL_ROWS} GROUP BY ALL)"
_CLASS_STATS = f"""(
  SELECT run_id, c,
    CAST(sum(CASE WHEN label = c THEN rows ELSE 0 END) AS DOUBLE) AS true_c,
    CAST(sum(CASE WHEN prediction = c THEN rows ELSE 0 END) AS DOUBLE) AS pred_c,
    CAST(sum(CASE WHEN label = c AND prediction = c THEN rows ELSE 0 END) AS DOUBLE) AS hit_c,
    CAST(sum(sum(CASE WHEN label = c THEN rows ELSE 0 END)) OVER (PARTITION BY run_id) AS DOUBLE) AS n
  FROM {_CM} cm JOIN (SELECT DISTINCT run_id AS r, CAST(label AS DOUBLE) AS c FROM {_CM} UNION SELECT DISTINCT run_id, prediction FROM {_CM}) k ON k.r = cm.run_id
  GROUP BY run_id, c
)"""
_BASE_METRICS = f"""(
  SELECT run_id,
    sum(hit_c) / max(n) AS accuracy,
    sum(CASE WHEN true_c > 0 THEN (CASE WHEN pred_c > 0 AND hit_c > 0 THEN 2 * (hit_c / pred_c) * (hit_c / true_c) / ((hit_c / pred_c) + (hit_c / true_c)) ELSE 0 END) * true_c / n ELSE 0 END) AS f1_score,
    max(CASE WHEN c = 0 AND true_c > 0 THEN hit_c / true_c END) AS recall,
    coalesce(max(CASE WHEN c = 0 AND pred_c > 0 THEN hit_c / pred_c END), 0.0) AS precision
  FROM {_CLASS_STATS} GROUP BY run_id
)"""
_AUC = f"""(
  SELECT a.run_id, CASE WHEN sum(a.label = 1) > 0 AND sum(a.label = 0) > 0 THEN
      CAST((SELECT sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0 END)
            FROM (SELECT run_id, TEP, raw_prediction[2] AS score FROM {_EVAL_ROWS}) p
            JOIN (SELECT run_id, TEP, raw_prediction[2] AS score FROM {_EVAL_ROWS}) q ON p.run_id = q.run_id
            WHERE p.run_id = a.run_id AND p.TEP = 1 AND q.TEP = 0 AND NOT isnan(p.score) AND NOT isnan(q.score)) AS DOUBLE)
      / (CAST(sum(a.label = 1) AS DOUBLE) * sum(a.label = 0)) END AS roc_auc
  FROM (SELECT run_id, TEP AS label FROM {_EVAL_ROWS} WHERE NOT isnan(raw_prediction[2])) a GROUP BY a.run_id
)"""
ACCURACY_SQL = f"SELECT run_id, accuracy FROM {_BASE_METRICS}"
WEIGHTED_F1_SQL = f"SELECT run_id, f1_score FROM {_BASE_METRICS}"
RECALL_BY_LABEL_SQL = f"SELECT run_id, recall FROM {_BASE_METRICS}"
PRECISION_BY_LABEL_SQL = f"SELECT run_id, precision FROM {_BASE_METRICS}"
ROC_AUC_SQL = f"SELECT run_id, roc_auc FROM {_AUC}"
METRICS_REPORT_SQL = f"SELECT b.run_id, b.accuracy, b.f1_score, b.recall, b.precision, a.roc_auc FROM {_BASE_METRICS} b LEFT JOIN {_AUC} a USING (run_id)"
CONFUSION_MATRIX_BY_RUN_SQL = f"SELECT run_id, label, prediction, CAST(rows AS BIGINT) AS rows FROM {_CM}"
CALIBRATION_BY_RUN_SQL = (
    f"SELECT run_id, CAST(least(trunc(probability[2] * 10), 9) AS INTEGER) AS band, CAST(count(*) AS BIGINT) AS rows, "
    f"avg(probability[2]) AS mean_probability, CAST(count(*) FILTER (WHERE TEP = 1) AS DOUBLE) / count(*) AS positive_rate "
    f"FROM {_EVAL_ROWS} WHERE NOT isnan(probability[2]) GROUP BY 1, 2"
)
THRESHOLD_SWEEP_SQL = (
    "SELECT run_id, t AS threshold, CAST(count(*) FILTER (WHERE p >= t AND TEP = 1) AS BIGINT) AS tp, "
    "CAST(count(*) FILTER (WHERE p >= t AND TEP = 0) AS BIGINT) AS fp, CAST(count(*) FILTER (WHERE p < t AND TEP = 0) AS BIGINT) AS tn, "
    "CAST(count(*) FILTER (WHERE p < t AND TEP = 1) AS BIGINT) AS fn, "
    "CASE WHEN count(*) FILTER (WHERE p >= t) > 0 THEN CAST(count(*) FILTER (WHERE p >= t AND TEP = 1) AS DOUBLE) / count(*) FILTER (WHERE p >= t) END AS precision_1, "
    "CASE WHEN count(*) FILTER (WHERE TEP = 1) > 0 THEN CAST(count(*) FILTER (WHERE p >= t AND TEP = 1) AS DOUBLE) / count(*) FILTER (WHERE TEP = 1) END AS recall_1 "
    f"FROM (SELECT run_id, TEP, probability[2] AS p FROM {_EVAL_ROWS} WHERE NOT isnan(probability[2])) "
    "CROSS JOIN (SELECT CAST(i AS DOUBLE) / 10 AS t FROM range(1, 10) r(i)) GROUP BY run_id, t"
)
RUN_AGREEMENT_SQL = (
    "WITH s AS (SELECT DISTINCT * FROM pe_scores), r AS (SELECT record_id, prediction FROM s WHERE run_id = 1018) "
    "SELECT o.run_id, CAST(count(*) AS BIGINT) AS common, CAST(count(*) FILTER (WHERE o.prediction = r.prediction) AS DOUBLE) / count(*) AS agreement "
    "FROM s o JOIN r ON o.record_id = r.record_id WHERE o.run_id <> 1018 GROUP BY o.run_id"
)
MODEL_RUN_AUDIT_SQL = (
    "SELECT m.run_id, m.status, m.train_size / (m.train_size + m.test_size) AS train_share, "
    "CAST(coalesce(a.scored_rows, 0) AS BIGINT) AS scored_rows, CAST(coalesce(a.distinct_records, 0) AS BIGINT) AS distinct_records, "
    "CAST(coalesce(a.scored_rows - d.distinct_rows, 0) AS BIGINT) AS repeated_rows, CAST(coalesce(a.unlabelled_rows, 0) AS BIGINT) AS unlabelled_rows, "
    "CAST(coalesce(a.nan_rows, 0) AS BIGINT) AS nan_rows FROM model_runs m "
    "LEFT JOIN (SELECT run_id, count(*) AS scored_rows, count(DISTINCT record_id) AS distinct_records, count(*) FILTER (WHERE TEP IS NULL) AS unlabelled_rows, "
    "count(*) FILTER (WHERE list_bool_or(list_transform(raw_prediction, lambda x: isnan(x))) OR list_bool_or(list_transform(probability, lambda x: isnan(x)))) AS nan_rows "
    "FROM pe_scores GROUP BY run_id) a USING (run_id) "
    "LEFT JOIN (SELECT run_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM pe_scores) GROUP BY run_id) d USING (run_id)"
)
BEST_RUN_SELECTION_SQL = (
    f"SELECT m.run_id, m.started_at, x.roc_auc, x.accuracy FROM model_runs m JOIN ({METRICS_REPORT_SQL}) x USING (run_id) "
    "WHERE m.status = 'succeeded' AND x.roc_auc IS NOT NULL ORDER BY x.roc_auc DESC, x.accuracy DESC, m.started_at DESC, m.run_id DESC LIMIT 1"
)
METRICS_SINK_SQL = (
    f"SELECT x.* FROM ({METRICS_REPORT_SQL}) x WHERE x.run_id = (SELECT run_id FROM model_runs WHERE status = 'succeeded' "
    "ORDER BY started_at DESC, run_id DESC LIMIT 1)"
)
MODEL_METRICS_TREND_SQL = (
    "SELECT CAST(date_trunc('month', timezone('UTC', m.started_at)) AS DATE) AS month, CAST(count(*) AS BIGINT) AS runs, "
    "CASE WHEN count(x.roc_auc) > 0 THEN list_reduce(list_sort(list(x.roc_auc) FILTER (WHERE x.roc_auc IS NOT NULL)), lambda a, b: a + b) / count(x.roc_auc) END AS mean_roc_auc, "
    "CASE WHEN count(x.accuracy) > 0 THEN list_reduce(list_sort(list(x.accuracy) FILTER (WHERE x.accuracy IS NOT NULL)), lambda a, b: a + b) / count(x.accuracy) END AS mean_accuracy, "
    "arg_max(m.run_id, (coalesce(x.roc_auc, -1.0), m.run_id)) AS best_run_id, max(x.roc_auc) AS best_roc_auc "
    f"FROM model_runs m JOIN ({METRICS_REPORT_SQL}) x USING (run_id) WHERE m.status = 'succeeded' GROUP BY 1"
)
STREAMING_RUN_METRICS_SQL = (
    "SELECT run_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE TEP = 1 AND prediction = 1) AS BIGINT) AS tp, "
    "CAST(count(*) FILTER (WHERE TEP = 0 AND prediction = 1) AS BIGINT) AS fp, CAST(count(*) FILTER (WHERE TEP = 0 AND prediction = 0) AS BIGINT) AS tn, "
    f"CAST(count(*) FILTER (WHERE TEP = 1 AND prediction = 0) AS BIGINT) AS fn FROM {_EVAL_ROWS} GROUP BY run_id"
)
