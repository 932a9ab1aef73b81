"""Withdrawing a source file: its patients leave every layer and the scores."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.bands import BandRule
from strata.operators.split import TRAIN, split_label
from strata.plans import inputs
from strata.plans.layers import refresh_layers
from strata.plans.loads import _split_sql, write_splits
from strata.plans.refine import KEY
from strata.sources.tables import BRONZE_TABLE, SCORES_TABLE, overwrite_table

log = logging.getLogger(__name__)

CONSOLIDATED_EXPORT = "registro_historico_consolidado.xlsx"


def withdraw(bronze: DataFrame, scores: DataFrame, rules: dict[str, list[BandRule]], source_file: str, data_dir: str = "") -> DataFrame:
    """Write all layers and the scores as if ``source_file`` had never been loaded.

    Statistics are fitted again on what remains; remaining records keep their
    split, which depends on their id alone. Returns the rows of each layer
    before, removed and after.
    """
    spark = bronze.sparkSession
    withdrawn = F.col("source_file").eqNullSafe(F.lit(source_file))
    in_train = split_label(F.col(KEY)) == TRAIN
    rows, train = bronze.agg(F.count(F.lit(1)), F.count_if(in_train)).first()
    before = {"bronze": rows, "silver": rows, "gold": rows, "train": train, "test": rows - train, "scores": scores.count()}

    written = {"bronze": overwrite_table(bronze.where(~withdrawn), BRONZE_TABLE, data_dir)}
    written |= refresh_layers(written["bronze"].frame, rules, data_dir=data_dir)
    written |= write_splits(written["gold"].frame, data_dir=data_dir)
    gone = bronze.where(withdrawn).select(KEY)
    written["scores"] = overwrite_table(scores.join(gone, KEY, "left_anti").select(scores.columns), SCORES_TABLE, data_dir)
    after = {layer: result.rows for layer, result in written.items()}
    log.info("rows after withdrawing %s: %s", source_file, after)
    return spark.createDataFrame(
        [(layer, n, n - after[layer], after[layer]) for layer, n in before.items()], "layer string, rows_before bigint, rows_removed bigint, rows_after bigint"
    )


def withdraw_source(spark: SparkSession, data_dir: str, source_file: str = CONSOLIDATED_EXPORT) -> DataFrame:
    """Withdraw one source file of a data folder from the layers derived from it."""
    return withdraw(inputs.bronze(spark, data_dir), inputs.scores(spark, data_dir), inputs.band_rules(spark, data_dir), source_file, data_dir)


# Reference SQL (DuckDB dialect) for the rows per layer.
WITHDRAW_SOURCE_SQL = f"""
WITH records AS (SELECT record_id, source_file = '{CONSOLIDATED_EXPORT}' AS gone, {_split_sql('record_id', 0.8, 0.2)} AS split FROM pe_bronze),
layers AS (
  SELECT layer, gone FROM records CROSS JOIN (VALUES ('bronze'), ('silver'), ('gold')) t(layer)
  UNION ALL SELECT split, gone FROM records
  UNION ALL SELECT 'scores', record_id IN (SELECT record_id FROM records WHERE gone) FROM pe_scores
)
SELECT layer, count(*) AS rows_before, count(*) FILTER (WHERE gone) AS rows_removed, count(*) FILTER (WHERE NOT gone) AS rows_after
FROM layers GROUP BY layer
"""
