"""Layer jobs: each reads its input, writes its layer table whole and reports rows written.

Statistics can also be fitted on training rows only and stored as a table, so
that later data (new loads, the test split) is made gold without refitting.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.layout import CLINICAL_LAYOUT, Layout
from strata.operators.split import TRAIN, split_label
from strata.operators.stats import collect_stats, quantiles_from_histogram
from strata.plans import inputs
from strata.plans.refine import KEY, bronze_to_silver, fit_silver_stats, gold_from_silver, silver_to_gold
from strata.session import stable
from strata.sources.tables import (
    BRONZE_TABLE,
    GOLD_TABLE,
    SILVER_TABLE,
    STATS_TABLE,
    WriteResult,
    overwrite_table,
    read_table,
    table_exists,
)

log = logging.getLogger(__name__)


def bronze_to_silver_job(spark: SparkSession, data_dir: str, table: str = SILVER_TABLE) -> DataFrame:
    """Clean bronze into the silver table (replaced whole) and return it."""
    result = overwrite_table(inputs.silver(spark, data_dir), table, data_dir)
    log.info("silver rows written: %d", result.rows)
    return result.frame


def silver_to_gold_job(spark: SparkSession, data_dir: str, table: str = GOLD_TABLE, stored: bool = False) -> DataFrame:
    """Refine silver into the gold table (replaced whole) and return it.

    With ``stored``, silver is what the cleaning job last wrote for this data
    folder; otherwise it is derived from bronze anew.
    """
    silver = read_table(spark, SILVER_TABLE, data_dir) if stored else inputs.silver(spark, data_dir)
    result = overwrite_table(silver_to_gold(silver, inputs.band_rules(spark, data_dir)), table, data_dir)
    log.info("gold rows written: %d", result.rows)
    return result.frame


def table_overwrite(spark: SparkSession, data_dir: str, table: str = BRONZE_TABLE) -> DataFrame:
    """Write bronze to its layer table twice; the second write replaces the first."""
    bronze = inputs.bronze(spark, data_dir)
    overwrite_table(bronze, table, data_dir)
    return overwrite_table(bronze, table, data_dir).frame


def refresh_layers(bronze: DataFrame, rules, layout: Layout = CLINICAL_LAYOUT, data_dir: str = "") -> dict[str, WriteResult]:
    """Rebuild silver and gold from the given bronze rows, replacing both tables."""
    silver = overwrite_table(bronze_to_silver(bronze, layout), SILVER_TABLE, data_dir)
    gold = overwrite_table(silver_to_gold(silver.frame, rules, layout), GOLD_TABLE, data_dir)
    log.info("rows written: silver %d, gold %d", silver.rows, gold.rows)
    return {"silver": silver, "gold": gold}


def hourly_gold_refresh(spark: SparkSession, data_dir: str, batch_time=None) -> DataFrame:
    """Rebuild silver and gold from bronze rows loaded up to ``batch_time`` (default: the latest load)."""
    bronze = inputs.bronze(spark, data_dir)
    if batch_time is None:
        batch_time = bronze.agg(F.max("loaded_at")).first()[0]
    written = refresh_layers(bronze.where(F.col("loaded_at") <= F.lit(batch_time)), inputs.band_rules(spark, data_dir), data_dir=data_dir)
    return written["gold"].frame


def layer_row_counts(spark: SparkSession, data_dir: str, train_size: float = 0.8, test_size: float = 0.2) -> DataFrame:
    """Rows of each layer and split, counted while each table is written."""
    from strata.plans.loads import write_splits

    written = {"bronze": overwrite_table(inputs.bronze(spark, data_dir), BRONZE_TABLE, data_dir)}
    written |= refresh_layers(written["bronze"].frame, inputs.band_rules(spark, data_dir), data_dir=data_dir)
    written |= write_splits(written["gold"].frame, train_size, test_size, data_dir=data_dir)
    return spark.createDataFrame([(layer, result.rows) for layer, result in written.items()], "layer string, rows bigint")


def fit_train_stats(silver: DataFrame, train_size: float = 0.8, test_size: float = 0.2, seed: int = 123, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Imputation statistics fitted on the train split of silver rows only."""
    train = silver.where(split_label(F.col(KEY), train_size, test_size, seed) == TRAIN)
    return fit_silver_stats(train, layout)


def fit_imputation_stats(spark: SparkSession, data_dir: str, table: str = STATS_TABLE) -> DataFrame:
    """Fit statistics on the train rows and store them as a table for later data."""
    return overwrite_table(fit_train_stats(inputs.silver(spark, data_dir)), table, data_dir).frame


def apply_imputation_stats(spark: SparkSession, data_dir: str, table: str = STATS_TABLE) -> DataFrame:
    """Gold rows for all silver rows, using stored statistics instead of refitting."""
    stats = collect_stats(fit_imputation_stats(spark, data_dir, table))
    return gold_from_silver(inputs.silver(spark, data_dir), stats, inputs.band_rules(spark, data_dir))


def saved_stats(spark: SparkSession, data_dir: str, table: str = STATS_TABLE) -> dict:
    """The statistics stored for a data folder; fitted first only if there are none."""
    if not table_exists(spark, table, data_dir):
        fit_imputation_stats(spark, data_dir, table)
    return collect_stats(read_table(spark, table, data_dir))


def median_load_time(bronze: DataFrame):
    """The lower median of ``loaded_at`` (a value that occurs), computed distributed."""
    hist = bronze.groupBy(F.lit("loaded_at").alias("column_name"), F.unix_micros("loaded_at").cast("double").alias("value")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    row = quantiles_from_histogram(hist, (0.5,)).first()
    return None if row is None or row["p50"] is None else int(row["p50"])


def score_new_records(spark: SparkSession, data_dir: str, after=None, max_iter: int = 100) -> DataFrame:
    """Score bronze rows loaded after ``after`` (default: the median load time) without refitting.

    Silver rows are made gold with the stored statistics and scored with the
    saved model of this data folder; what is not stored yet is fitted first.
    """
    from strata.plans import model as mdl

    bronze = inputs.bronze(spark, data_dir)
    saved = mdl.saved_model(spark, data_dir, max_iter)
    stats = saved_stats(spark, data_dir)
    if after is None:
        micros = median_load_time(bronze)
        new = bronze.where(F.unix_micros("loaded_at") > F.lit(micros))
    else:
        new = bronze.where(F.col("loaded_at") > F.lit(after))
    # Written out first: cleaning and network in one plan take Spark long to compile.
    gold = stable(gold_from_silver(bronze_to_silver(new), stats, inputs.band_rules(spark, data_dir)))
    return mdl.predictions(saved, gold).select(KEY, "prediction", "probability_1")


# Reference SQL (DuckDB dialect) for the jobs above.
def _layer_sql():
    from strata.plans.loads import _split_sql
    from strata.plans.refine import BRONZE_TO_SILVER_SQL, SILVER_CTE, SILVER_TO_GOLD_SQL, _gold_ctes, _stats_ctes

    bronze_all = "SELECT * FROM pe_bronze"
    counts = (
        "SELECT * FROM (VALUES ('bronze', (SELECT count(*) FROM pe_bronze)), ('silver', (SELECT count(*) FROM pe_bronze)), "
        "('gold', (SELECT count(*) FROM pe_bronze)), "
        f"('train', (SELECT count(*) FROM pe_bronze WHERE {_split_sql('record_id', 0.8, 0.2)} = 'train')), "
        f"('test', (SELECT count(*) FROM pe_bronze WHERE {_split_sql('record_id', 0.8, 0.2)} = 'test'))) t(layer, rows)"
    )
    train_silver = f"silver_train AS (SELECT * FROM silver WHERE {_split_sql('record_id', 0.8, 0.2)} = 'train')"
    train_stats = SILVER_CTE + ",\n" + train_silver + ",\n" + _stats_ctes("silver_train")
    fit = (
        "WITH " + train_stats + "\n"
        "SELECT column_name, kind, n, p25, p50, p75, lower_fence, upper_fence, mode FROM ("
        + " UNION ALL ".join(f"SELECT '{m}' AS column_name, 'measure' AS kind, {i} AS pos FROM (SELECT 1)" for i, m in enumerate(CLINICAL_LAYOUT.measures))
        + " UNION ALL "
        + " UNION ALL ".join(f"SELECT '{f}', 'flag', {100 + i} FROM (SELECT 1)" for i, f in enumerate(CLINICAL_LAYOUT.flags))
        + ") k LEFT JOIN (SELECT col, n AS nq, p25, p50, p75, lo AS lower_fence, hi AS upper_fence FROM fences) q ON q.col = k.column_name "
        "LEFT JOIN (SELECT col AS mcol, n AS nm, mode FROM modes) m ON m.mcol = k.column_name "
        "CROSS JOIN LATERAL (SELECT CAST(coalesce(nq, nm, 0) AS BIGINT) AS n)"
    )
    apply = "WITH " + train_stats + ",\n" + _gold_ctes() + "\nSELECT * FROM gold"
    return bronze_all, counts, fit, apply, BRONZE_TO_SILVER_SQL, SILVER_TO_GOLD_SQL


(
    TABLE_OVERWRITE_SQL,
    LAYER_ROW_COUNTS_SQL,
    FIT_IMPUTATION_STATS_SQL,
    APPLY_IMPUTATION_STATS_SQL,
    STREAMING_BRONZE_TO_SILVER_SQL,
    HOURLY_GOLD_REFRESH_SQL,
) = _layer_sql()
STREAMING_BRONZE_INGEST_SQL = TABLE_OVERWRITE_SQL
LAYER_CREATE_SQL = "SELECT * FROM (VALUES ('bronze'), ('silver'), ('gold')) t(namespace)"
HOURLY_INTAKE_COUNTS_SQL = (
    "WITH b AS (SELECT loaded_at, max(recorded_at) AS mx FROM pe_bronze GROUP BY loaded_at), "
    "w AS (SELECT loaded_at, max(mx) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 48 HOUR AS wm FROM b) "
    "SELECT date_trunc('hour', timezone('UTC', p.recorded_at)) AS window_start, CAST(count(*) AS BIGINT) AS records, "
    "CAST(count(*) FILTER (WHERE p.TEP = 1) AS BIGINT) AS positives FROM pe_bronze p JOIN w USING (loaded_at) "
    "WHERE p.recorded_at IS NOT NULL AND (w.wm IS NULL OR p.recorded_at >= w.wm) GROUP BY 1"
)
