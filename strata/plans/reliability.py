"""How far model runs can be trusted: intervals for their metrics, and probabilities that match observed rates."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import evaluation as ev
from strata.operators.asof import as_of_join
from strata.operators.running import running_total
from strata.plans import inputs
from strata.plans.runs import LABEL, RUN, class1_score, confusion_of, histogram_of, metrics_of_counts, scored_counts
from strata.session import stable
from strata.sources.tables import overwrite_table

log = logging.getLogger(__name__)

METRICS = ["accuracy", "f1_score", "recall", "precision", "roc_auc"]
RESAMPLES = 1000
BINS = 1000  # of consecutive scores, in which a run is resampled

CALIBRATION_TABLE = "gold.probability_calibration"
BLOCK = f"{RUN} long, lowest double, highest double, rows long, positives long, total double, squares double"


def _ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Elementwise quotient; NaN where the divisor is 0."""
    return np.divide(part, whole, out=np.full(np.shape(part), np.nan), where=whole > 0)


def resampled_confusion(draws: np.ndarray, labels: np.ndarray, predictions: np.ndarray, metric_label: float) -> dict[str, np.ndarray]:
    """The metrics of many confusion matrices; a column of ``draws`` holds one cell of each."""
    n = draws.sum(axis=1)
    metrics = {"accuracy": _ratio(draws[:, labels == predictions].sum(axis=1), n), "f1_score": np.zeros(len(draws))}
    metrics |= {"recall": np.full(len(draws), np.nan), "precision": np.zeros(len(draws))}
    for c in np.union1d(labels, predictions):
        true, predicted = draws[:, labels == c].sum(axis=1), draws[:, predictions == c].sum(axis=1)
        hit = draws[:, (labels == c) & (predictions == c)].sum(axis=1)
        metrics["f1_score"] += np.nan_to_num(_ratio(2 * hit, true + predicted)) * np.nan_to_num(_ratio(true, n))
        if c == metric_label:
            metrics |= {"recall": _ratio(hit, true), "precision": np.nan_to_num(_ratio(hit, predicted))}
    return metrics


def binned_area(pos: np.ndarray, neg: np.ndarray) -> np.ndarray:
    """ROC areas from positives and negatives in bins of rising score, one row for each sample."""
    below = neg.cumsum(axis=-1) - neg / 2
    return _ratio((pos * below).sum(axis=-1), pos.sum(axis=-1) * neg.sum(axis=-1))


def metric_intervals(scores: DataFrame, metric_label: float = 0.0, resamples: int = RESAMPLES) -> DataFrame:
    """The five metrics of each run with the middle 95% of their values over random resamples.

    A row is drawn a Poisson-distributed number of times, so a group of like rows can
    be drawn at once: the cells of a run's confusion matrix and at most a thousand bins
    of its scores, whatever its size. The draws follow from the run's number, hence the
    same scorings give the same intervals in any order. How binning shifts the ROC area
    is measured on the run itself and taken off.
    """
    counts = scored_counts(scores)
    values = metrics_of_counts(counts, metric_label)
    cells = confusion_of(counts).groupBy(RUN).agg(F.array_sort(F.collect_list(F.struct(F.col("label").cast("double").alias("label"), F.col("prediction").cast("double").alias("prediction"), "rows"))).alias("cells"))
    ranked = running_total(histogram_of(counts).withColumn("n", F.col("pos") + F.col("neg")), [RUN], "score", ["n"])
    place = F.floor((F.col("cum_n") - F.col("n")) * BINS / F.col("total_n"))
    bins = ranked.groupBy(RUN, place.alias("bin")).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    bins = bins.groupBy(RUN).agg(F.array_sort(F.collect_list(F.struct("bin", "pos", "neg"))).alias("bins"))

    @F.pandas_udf("array<struct<low: double, high: double>>")
    def intervals(run: pd.Series, cells: pd.Series, bins: pd.Series, area: pd.Series) -> pd.Series:
        out = []
        for number, matrix, curve, exact in zip(run, cells, bins, area):
            draw = np.random.default_rng([5, 0 if pd.isna(number) else int(number) % 2**63])
            label, prediction, rows = (np.array([cell[c] for cell in matrix]) for c in ("label", "prediction", "rows"))
            tried = resampled_confusion(draw.poisson(rows, (resamples, len(rows))).astype(float), label, prediction, metric_label)
            tried["roc_auc"] = np.full(1, np.nan)
            if curve is not None and exact is not None:
                pos, neg = (np.array([b[c] for b in curve], dtype=float) for c in ("pos", "neg"))
                sampled = binned_area(*(draw.poisson(side, (resamples, len(side))).astype(float) for side in (pos, neg)))
                tried["roc_auc"] = np.clip(sampled - binned_area(pos, neg) + exact, 0, 1)
            found = []
            for metric in METRICS:
                known = tried[metric][~np.isnan(tried[metric])]
                low, high = np.percentile(known, [2.5, 97.5]) if len(known) else (None, None)
                found.append({"low": low, "high": high})
            out.append(found)
        return pd.Series(out)

    joined = values.join(cells, RUN).join(bins, RUN, "left").withColumn("intervals", intervals(RUN, "cells", "bins", "roc_auc"))
    told = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col("intervals")[i].alias("at")) for i, m in enumerate(METRICS)])
    known = lambda end: F.when(F.col("value").isNotNull(), F.col(f"at.{end}")).alias(end)
    return joined.select(RUN, F.inline(told)).select(RUN, "metric", "value", known("low"), known("high"))


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five metrics of every model run, each with a 95% interval."""
    return metric_intervals(inputs.scores(spark, data_dir))


def _pooled(blocks: Iterator[tuple]) -> Iterator[tuple]:
    """Merge neighbours, given by rising probability, until the rate of positives rises from block to block."""
    done: list[tuple] = []
    for block in blocks:
        while done and done[-1][0] == block[0] and done[-1][4] * block[3] >= block[4] * done[-1][3]:
            run, lowest, _, *sums = done.pop()
            block = (run, lowest, block[2], *(a + b for a, b in zip(sums, block[3:])))
        if done and done[-1][0] != block[0]:
            yield from done
            done = []
        done.append(block)
    yield from done


def _as_rows(table: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def calibration_blocks(scores: DataFrame) -> DataFrame:
    """For each run, the never-falling steps from probability to observed rate that fit best.

    Ranges of a run's probabilities are pooled in parallel. Few blocks are left of each,
    and these are pooled once more for the whole run.
    """
    rows = ev.evaluation_rows(scores, LABEL).select(RUN, class1_score("probability").alias("p"), (F.col(LABEL) == 1).alias("positive"))
    rows = rows.where(F.col("p").isNotNull() & ~F.isnan("p"))
    n, hits, p = F.count(F.lit(1)), F.count_if("positive"), F.col("p")
    counts = rows.groupBy(RUN, "p").agg(n.alias("rows"), hits.alias("positives"))
    squares = F.col("positives") * (1 - p) * (1 - p) + (F.col("rows") - F.col("positives")) * p * p
    single = counts.select(RUN, p.alias("lowest"), p.alias("highest"), "rows", "positives", (p * F.col("rows")).alias("total"), squares.alias("squares"))
    kinds = [pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    schema = pa.schema(list(zip(single.columns, kinds)))

    def pool_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pooled = list(_pooled(row for batch in batches for row in _as_rows(batch)))
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*pooled) if pooled else [[]] * len(kinds), kinds)], schema=schema)

    def pool_run(table: pa.Table) -> pa.Table:
        pooled = _pooled(_as_rows(table.sort_by("lowest")))
        return pa.Table.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*pooled), kinds)], schema=schema)

    ranges = single.repartitionByRange(RUN, "lowest").sortWithinPartitions(RUN, "lowest").mapInArrow(pool_range, BLOCK)
    return ranges.groupBy(RUN).applyInArrow(pool_run, BLOCK)


def probability_calibration(spark: SparkSession, data_dir: str, table: str = CALIBRATION_TABLE) -> DataFrame:
    """Store what rate of embolisms each run's probabilities stand for, and log the runs' errors before and after."""
    blocks = stable(calibration_blocks(inputs.scores(spark, data_dir)))
    rate = F.col("positives") / F.col("rows")
    errors = blocks.groupBy(RUN).agg((F.sum("squares") / F.sum("rows")).alias("before"), (F.sum(F.col("rows") * rate * (1 - rate)) / F.sum("rows")).alias("after"))
    for run in errors.orderBy(RUN).collect():  # one row for each run
        log.info("run %s: mean squared error of its probabilities %.4f, calibrated %.4f", *run)
    by_run = "row_number() OVER (PARTITION BY run_id ORDER BY lowest) AS block"
    numbered = blocks.selectExpr(RUN, by_run, "lowest", "highest", "rows", "total / rows AS mean_probability", "positives / rows AS calibrated")
    return overwrite_table(numbered, table, data_dir).frame


def calibrate(rows: DataFrame, blocks: DataFrame, probability: str = "probability_1") -> DataFrame:
    """Add ``calibrated`` to scored rows: the rate of the last block that begins at or below their probability.

    Probabilities below all blocks of a run get its lowest rate, NaN gets null.
    """
    starts = blocks.select(RUN, F.when(F.col("block") == 1, float("-inf")).otherwise(F.col("lowest")).alias("since"), "calibrated")
    found = as_of_join(rows, starts.withColumnRenamed("calibrated", "rate"), [RUN], probability, "since", "rate", "calibrated")
    return found.select(*rows.columns, F.when(~F.isnan(probability), F.col("calibrated")).alias("calibrated"))
