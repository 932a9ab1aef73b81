"""Incoming patients ranked by embolism risk with what earlier records taught, without fitting anything."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.bands import BandRule
from strata.layout import CLINICAL_LAYOUT, Layout
from strata.operators.stats import ColumnStats
from strata.plans import inputs
from strata.plans.intake import DATA_SHEET, bronze_from_cells
from strata.plans.layers import saved_stats
from strata.plans.model import MAX_ITER, predictions, saved_model
from strata.plans.refine import KEY, bronze_to_silver, carried, carrying, gold_from_silver
from strata.session import stable
from strata.sources.tables import overwrite_table
from strata.sources.workbooks import read_workbooks

log = logging.getLogger(__name__)

UNREADABLE_TABLE = "bronze.workbooks_not_triaged"


def ranked_patients(
    bronze: DataFrame, model: PipelineModel, stats: dict[str, ColumnStats], rules: dict[str, list[BandRule]], layout: Layout = CLINICAL_LAYOUT
) -> DataFrame:
    """Risk and rank of each bronze row within its source file.

    A row that still lacks a feature after imputation has no probability and no
    rank; ``missing`` names what it lacks. Equal probabilities share a rank. A
    window holds one file, so its size is bounded by what a sheet can hold.
    """
    silver = bronze_to_silver(carrying(bronze, source_file=F.col("source_file"), source_row=F.col("source_row")), layout)
    # Written out first: cleaning and network in one plan take Spark long to compile.
    gold = stable(carried(gold_from_silver(silver, stats, rules, layout)))
    lacking = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in layout.names if c in layout.feature_columns])
    scored = predictions(model, gold, layout).select(KEY, "probability_1")
    rows = gold.select(KEY, "source_file", "source_row", F.array_compact(lacking).alias("missing")).join(scored, KEY, "left")
    place = F.rank().over(Window.partitionBy("source_file").orderBy(F.desc_nulls_last("probability_1")))
    return rows.select("source_file", "source_row", "missing", "probability_1", F.when(F.col("probability_1").isNotNull(), place).alias("risk_rank"))


def triage(
    spark: SparkSession, path: str | list[str], data_dir: str, layout: Layout = CLINICAL_LAYOUT, sheet_name: str | int = DATA_SHEET, max_iter: int = MAX_ITER
) -> DataFrame:
    """Rank the patients of workbooks by the model and statistics saved for a data folder.

    ``path`` is a workbook, a folder of them or a list of such paths. Workbooks that
    cannot be loaded are listed in a table with the reason; bronze stays as it is.
    """
    model, stats = saved_model(spark, data_dir, max_iter), saved_stats(spark, data_dir)
    cells = stable(read_workbooks(spark, path, sheet_name, headers=[c.header for c in layout.columns]))
    bronze, quarantine = bronze_from_cells(cells, layout, sheet_name)
    refused = overwrite_table(quarantine.where(F.col("reason").isNotNull()), UNREADABLE_TABLE, data_dir)
    log.info("workbooks that cannot be loaded: %d, listed in %s", refused.rows, UNREADABLE_TABLE)
    return ranked_patients(stable(bronze), model, stats, inputs.band_rules(spark, data_dir), layout)
