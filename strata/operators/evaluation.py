"""Hold-out metrics of classifier runs, computed for many runs at once.

Input rows are scorings: a run id, the true label, the predicted class and the
class-1 score (and probability). Exact repeated rows count once. Everything is
derived from two small aggregates per run:

* the confusion matrix ``(run, label, prediction) -> rows``, which yields
  accuracy, weighted F1, recall and precision for any label;
* the score histogram ``(run, score) -> positives, negatives``, which yields
  the exact ROC area through running totals of negatives over ascending
  scores, and the binned ROC area over at most ``num_bins`` groups of
  consecutive scores.

Both aggregates combine map-side, and the running totals are range-partitioned,
so a run holding a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.running import running_total

RUN = "run_id"


def evaluation_rows(scores: DataFrame, label: str = "TEP") -> DataFrame:
    """Labelled scorings with exact repeats removed."""
    return scores.where(F.col(label).isNotNull()).dropDuplicates()


def confusion_matrix(rows: DataFrame, label: str = "TEP", prediction: str = "prediction", by: str = RUN) -> DataFrame:
    """(run, label, prediction, rows) for every pair that occurs."""
    return rows.groupBy(by, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(F.count(F.lit(1)).alias("rows"))


def metrics_from_confusion(cm: DataFrame, metric_label: float = 0.0, by: str = RUN) -> DataFrame:
    """accuracy, f1_score (weighted by true-class share), recall and precision for ``metric_label``.

    Recall is NULL when the run has no row of that label; precision is 0 when
    it never predicts it.
    """
    lab = F.col("label").cast("double")
    pred = F.col("prediction").cast("double")
    rows, none = F.col("rows"), F.lit(0).cast("bigint")
    # Each matrix cell counts towards its true class and its predicted class, so one pass gives,
    # per (run, class c), the rows with label c, the rows predicted as c, and the hits.
    as_true = F.struct(lab.alias("c"), rows.alias("true_c"), none.alias("pred_c"), F.when(lab == pred, rows).otherwise(none).alias("hit_c"))
    as_predicted = F.struct(pred.alias("c"), none.alias("true_c"), rows.alias("pred_c"), none.alias("hit_c"))
    classes = cm.select(by, F.inline(F.array(as_true, as_predicted))).groupBy(by, "c").agg(*[F.sum(n).alias(n) for n in ("true_c", "pred_c", "hit_c")])
    classes = classes.withColumn("n", F.sum("true_c").over(Window.partitionBy(by)))
    precision_c = F.when(F.col("pred_c") > 0, F.col("hit_c") / F.col("pred_c")).otherwise(F.lit(0.0))
    recall_c = F.when(F.col("true_c") > 0, F.col("hit_c") / F.col("true_c")).otherwise(F.lit(0.0))
    f1_c = F.when(precision_c + recall_c > 0, 2 * precision_c * recall_c / (precision_c + recall_c)).otherwise(F.lit(0.0))
    ml = F.lit(float(metric_label))
    return classes.groupBy(by).agg(
        (F.sum("hit_c") / F.max("n")).cast("double").alias("accuracy"),
        F.sum(F.when(F.col("true_c") > 0, f1_c * F.col("true_c") / F.col("n")).otherwise(F.lit(0.0))).cast("double").alias("f1_score"),
        F.max(F.when((F.col("c") == ml) & (F.col("true_c") > 0), F.col("hit_c") / F.col("true_c"))).cast("double").alias("recall"),
        F.coalesce(F.max(F.when((F.col("c") == ml) & (F.col("pred_c") > 0), F.col("hit_c") / F.col("pred_c"))), F.lit(0.0)).cast("double").alias("precision"),
    )


def score_histogram(rows: DataFrame, score: Column, label: str = "TEP", by: str = RUN) -> DataFrame:
    """(run, score, pos, neg): labelled rows per distinct non-NaN score."""
    scored = rows.select(F.col(by), score.alias("score"), F.col(label).alias("_label")).where(~F.isnan("score") & F.col("score").isNotNull())
    return scored.groupBy(by, "score").agg(
        F.count(F.when(F.col("_label") == 1, True)).alias("pos"),
        F.count(F.when(F.col("_label") == 0, True)).alias("neg"),
    )


def exact_roc_auc(hist: DataFrame, by: str = RUN) -> DataFrame:
    """Area under the ROC curve: P(score of a positive > score of a negative) + half the ties.

    NULL when a run lacks positives or negatives.
    """
    cum = running_total(hist, [by], "score", ["neg", "pos"])
    below = F.col("cum_neg") - F.col("neg")
    contrib = F.col("pos").cast("double") * (below.cast("double") + F.col("neg").cast("double") * 0.5)
    agg = cum.groupBy(by).agg(F.sum(contrib).alias("_num"), F.max("total_pos").alias("_p"), F.max("total_neg").alias("_n"))
    return agg.select(by, F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_num") / (F.col("_p").cast("double") * F.col("_n"))).alias("roc_auc"))


def binned_roc_auc(hist: DataFrame, num_bins: int = 1000, by: str = RUN) -> DataFrame:
    """ROC area from a curve down-sampled to at most ``num_bins`` groups of consecutive scores.

    Scores are ranked from highest to lowest, and consecutive distinct scores
    are grouped as many at a time as keeps a run at ``num_bins`` groups or
    fewer. Each group becomes one point of the curve; the area is the
    trapezoidal sum over the points, starting at (0, 0).
    """
    ranked = running_total(hist.withColumn("_one", F.lit(1).cast("bigint")).withColumn("_desc", -F.col("score")), [by], "_desc", ["_one"])
    grouping = F.ceil(F.col("total__one") / F.lit(num_bins))
    idx = F.col("cum__one") - 1
    binned = ranked.withColumn("_bin", F.floor(idx / grouping))
    bins = binned.groupBy(by, "_bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    # At most num_bins bins per run, so a window per run is bounded.
    w = Window.partitionBy(by).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(by)
    pts = bins.select(
        by,
        "_bin",
        F.sum("pos").over(w).alias("tp"),
        F.sum("neg").over(w).alias("fp"),
        F.sum("pos").over(whole).alias("p"),
        F.sum("neg").over(whole).alias("n"),
    )
    prev = Window.partitionBy(by).orderBy("_bin")
    tpr = F.col("tp") / F.col("p")
    fpr = F.col("fp") / F.col("n")
    pts = pts.where((F.col("p") > 0) & (F.col("n") > 0)).select(by, "_bin", tpr.alias("tpr"), fpr.alias("fpr"))
    pts = pts.withColumn("ptpr", F.coalesce(F.lag("tpr").over(prev), F.lit(0.0))).withColumn("pfpr", F.coalesce(F.lag("fpr").over(prev), F.lit(0.0)))
    area = (F.col("fpr") - F.col("pfpr")) * (F.col("tpr") + F.col("ptpr")) / 2
    return pts.groupBy(by).agg(F.sum(area).alias("roc_auc_binned"))


def calibration_table(rows: DataFrame, prob1: Column, label: str = "TEP", bands: int = 10, by: str = RUN) -> DataFrame:
    """Rows, mean class-1 probability and observed positive rate per probability band."""
    p = rows.select(F.col(by), prob1.alias("p1"), F.col(label).alias("_label")).where(~F.isnan("p1") & F.col("p1").isNotNull())
    band = F.least((F.col("p1") * bands).cast("int"), F.lit(bands - 1))
    return p.groupBy(by, band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("p1").alias("mean_probability"),
        (F.count(F.when(F.col("_label") == 1, True)) / F.count(F.lit(1))).cast("double").alias("positive_rate"),
    )


def threshold_sweep(rows: DataFrame, prob1: Column, thresholds: list[float], label: str = "TEP", by: str = RUN) -> DataFrame:
    """tp, fp, tn, fn, precision and recall of class 1 per run and probability cut-off, in one pass."""
    p = rows.select(F.col(by), prob1.alias("p1"), F.col(label).alias("_label")).where(~F.isnan("p1") & F.col("p1").isNotNull())
    aggs = []
    for i, t in enumerate(thresholds):
        yes = F.col("p1") >= F.lit(t)
        pos = F.col("_label") == 1
        neg = F.col("_label") == 0
        aggs += [
            F.count(F.when(yes & pos, True)).alias(f"tp{i}"),
            F.count(F.when(yes & neg, True)).alias(f"fp{i}"),
            F.count(F.when(~yes & neg, True)).alias(f"tn{i}"),
            F.count(F.when(~yes & pos, True)).alias(f"fn{i}"),
        ]
    wide = p.groupBy(by).agg(*aggs)
    rows_out = F.explode(
        F.array(
            *[
                F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"), F.col(f"tn{i}").alias("tn"), F.col(f"fn{i}").alias("fn"))
                for i, t in enumerate(thresholds)
            ]
        )
    )
    out = wide.select(by, rows_out.alias("r")).select(by, "r.*")
    return out.withColumn("precision_1", F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp")))).withColumn(
        "recall_1", F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
    )
