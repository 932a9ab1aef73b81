"""Reports on bronze loads: versions, re-loads, lateness, sources, quarantine and splits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleaning import encode_category
from strata.layout import CLINICAL_LAYOUT, Layout
from strata.operators.split import TEST, TRAIN, assign_split
from strata.operators.versions import SOURCE_KEY, latest_version, merge_current_state, merged_loads, repeated_keys
from strata.plans import inputs
from strata.plans.cohorts import label_counts, rate
from strata.plans.refine import KEY, silver_column
from strata.session import stable
from strata.sources.tables import (
    GOLD_TABLE,
    QUARANTINE_TABLE,
    TEST_TABLE,
    TRAIN_TABLE,
    WriteResult,
    overwrite_parts,
    overwrite_table,
    read_table,
    table_exists,
)

log = logging.getLogger(__name__)

CURRENT_TABLE = "bronze.current_pe_data"


def bronze_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest load of each source row (ties: highest record id), columns unchanged."""
    return latest_version(inputs.bronze(spark, data_dir))


def source_file_profile(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Rows, distinct source rows, re-loads, load window and label rate per source file."""
    b = inputs.bronze(spark, data_dir)
    label = F.col(layout.label)
    return (
        b.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("source_row").alias("source_rows"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.count(label).alias("labelled"),
            F.count(F.when(label == 1, True)).alias("_pos"),
        )
        .select(
            "source_file",
            "rows",
            "source_rows",
            (F.col("rows") - F.col("source_rows")).alias("reloads"),
            "first_loaded_at",
            "last_loaded_at",
            "labelled",
            rate("_pos", "labelled").alias("positive_rate"),
        )
    )


def label_prevalence_daily(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Embolism prevalence per UTC day of entry, over current versions of source rows."""
    current = bronze_current_version(spark, data_dir).where(F.col("recorded_at").isNotNull())
    return (
        current.groupBy(F.date_from_unix_date(F.floor(F.unix_micros("recorded_at") / 86_400_000_000).cast("int")).alias("day"))
        .agg(*label_counts(layout.label))
        .withColumn("rate", rate("positives", "labelled"))
    )


def late_row_report(spark: SparkSession, data_dir: str, late_after_hours: int = 24) -> DataFrame:
    """Per load batch: rows, rows recorded more than a day before loading, missing entry times, largest lag."""
    b = inputs.bronze(spark, data_dir)
    lag_us = F.unix_micros("loaded_at") - F.unix_micros("recorded_at")
    return b.groupBy("loaded_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lag_us > F.lit(late_after_hours * 3_600_000_000), True)).alias("late_rows"),
        F.count(F.when(F.col("recorded_at").isNull(), True)).alias("missing_recorded_at"),
        F.max(F.expr("(unix_micros(loaded_at) - unix_micros(recorded_at)) div 1000000")).alias("max_lag_seconds"),
    )


def duplicate_record_report(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Source rows loaded more than once, and whether their loads disagree on a clinical value."""
    b = inputs.bronze(spark, data_dir)
    return repeated_keys(b, SOURCE_KEY, layout.names, "loaded_at")


def merge_batches_into_table(spark: SparkSession, batches: DataFrame, table: str = CURRENT_TABLE, rebuild: bool = False, data_dir: str = "") -> WriteResult:
    """Merge load batches into the current-state table.

    Which loads were merged is kept in a narrow table beside it. It is written
    last, so a merge that failed half way can simply be run again. With
    ``rebuild`` the table is replaced by the merge of ``batches`` alone.
    """
    ledger = f"{table}_loads"
    fresh = rebuild or not table_exists(spark, ledger, data_dir)
    state, merged = (None, None) if fresh else (read_table(spark, t, data_dir) for t in (table, ledger))
    loads = merged_loads(merged, batches)
    written = overwrite_table(merge_current_state(state, loads, batches), table, data_dir)
    overwrite_table(loads, ledger, data_dir)
    return written


def bronze_upsert_merge(spark: SparkSession, data_dir: str, table: str = CURRENT_TABLE) -> DataFrame:
    """Rebuild the current-state table by merging the bronze load history month by month.

    The last month is merged a second time to show that re-running a batch
    changes nothing. Returns the table as stored.
    """
    b = inputs.bronze(spark, data_dir)
    month = F.date_trunc("month", "loaded_at")
    months = [r[0] for r in b.select(month.alias("m")).distinct().orderBy("m").collect()]
    state = merge_batches_into_table(spark, b.where(F.lit(False)), table, rebuild=True, data_dir=data_dir)
    for m in [*months, *months[-1:]]:
        state = merge_batches_into_table(spark, b.where(month == F.lit(m)), table, data_dir=data_dir)
    return state.frame


def source_quality_monthly(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Intake quality per source file and month of loading.

    Rows loaded, shares of rows whose haemoglobin text cannot be read, whose
    gender cannot be encoded and whose label is missing, and the embolism
    rate among labelled rows: a drifting ward shows up as a jump in one of
    these shares.
    """
    b = inputs.bronze(spark, data_dir)
    hb_bad = F.col("HB").isNotNull() & silver_column(layout, "HB").isNull()
    gender_bad = F.col(layout.category).isNotNull() & encode_category(F.col(layout.category)).isNull()
    label = F.col(layout.label)
    return b.groupBy("source_file", F.to_date(F.date_trunc("month", "loaded_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(hb_bad.cast("double")).alias("unreadable_hb_share"),
        F.avg(gender_bad.cast("double")).alias("unreadable_gender_share"),
        F.avg(label.isNull().cast("double")).alias("missing_label_share"),
        F.try_divide(F.count(F.when(label == 1, True)), F.count(label)).cast("double").alias("positive_rate"),
    )


def quarantine_problems(bronze: DataFrame, layout: Layout = CLINICAL_LAYOUT, min_age: int = 0, max_age: int = 120) -> DataFrame:
    """Rows with values cleaning cannot read: (record_id, problem column names in layout order)."""
    checks = {}
    for c in layout.names:
        if c in layout.measures and layout.type_of(c) == "string" or c in layout.integer_text_flags:
            checks[c] = F.col(c).isNotNull() & silver_column(layout, c).isNull()
        elif c == layout.category:
            checks[c] = F.col(c).isNotNull() & encode_category(F.col(c)).isNull()
        elif c == layout.age:
            checks[c] = (F.col(c) < min_age) | (F.col(c) > max_age)
    problems = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]), lambda x: x.isNotNull())
    return bronze.select(KEY, problems.alias("problems")).where(F.size("problems") > 0)


def quarantine_invalid_rows(spark: SparkSession, data_dir: str, table: str = QUARANTINE_TABLE) -> DataFrame:
    """List bronze records with unreadable values in a quarantine table and return it."""
    result = overwrite_table(quarantine_problems(inputs.bronze(spark, data_dir)), table, data_dir)
    log.info("quarantined %d rows into %s", result.rows, table)
    return result.frame


def usable_rows(gold: DataFrame, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Mark gold rows the model can use: ``kept`` is false when any feature is missing."""
    kept = F.lit(True)
    for c in layout.feature_columns:
        kept = kept & F.col(c).isNotNull()
    return gold.select(KEY, kept.alias("kept"))


def drop_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which gold rows have every feature present; how many lack one is logged."""
    observation = Observation("usable_rows")
    dropped = F.count_if(~F.col("kept")).alias("dropped")
    marked = stable(usable_rows(inputs.gold(spark, data_dir)).observe(observation, dropped, F.count(F.lit(1)).alias("rows")))
    log.info("%(dropped)d of %(rows)d rows lack a feature and are dropped", observation.get)
    return marked


def train_test_split(spark: SparkSession, data_dir: str, train_size: float = 0.7, test_size: float = 0.2, seed: int = 123) -> DataFrame:
    """Seeded hash split of bronze record ids with normalised weights."""
    ids = inputs.bronze(spark, data_dir).select(KEY).distinct()
    return assign_split(ids, KEY, train_size, test_size, seed)


def write_splits(gold: DataFrame, train_size: float = 0.8, test_size: float = 0.2, seed: int = 123, data_dir: str = "") -> dict[str, WriteResult]:
    """Write the train and test tables from gold rows in one pass."""
    labelled = assign_split(gold, KEY, train_size, test_size, seed)
    written = overwrite_parts(labelled, "split", {TRAIN: TRAIN_TABLE, TEST: TEST_TABLE}, data_dir)
    log.info("split rows: %s", {name: part.rows for name, part in written.items()})
    return written


def split_gold(spark: SparkSession, data_dir: str, train_size: float = 0.8, test_size: float = 0.2, seed: int = 123, stored: bool = False) -> DataFrame:
    """Write the train and test tables from gold and return each record's split.

    With ``stored``, gold is what the refinement job last wrote for this data
    folder; otherwise it is derived from bronze anew.
    """
    gold = read_table(spark, GOLD_TABLE, data_dir) if stored else inputs.gold(spark, data_dir)
    written = write_splits(gold, train_size, test_size, seed, data_dir)
    parts = [part.frame.select(KEY, F.lit(name).alias("split")) for name, part in written.items()]
    return parts[0].unionByName(parts[1])


def seeded_random_split(spark: SparkSession, data_dir: str, seed: int = 123) -> DataFrame:
    """The seeded random 80/20 split as ``randomSplit`` draws it.

    The draw depends on how gold is partitioned; the hash split of
    :func:`split_gold` is the reproducible alternative.
    """
    gold = stable(inputs.gold(spark, data_dir).select(KEY))
    train, test = gold.randomSplit([0.8, 0.2], seed=seed)
    return train.withColumn("split", F.lit(TRAIN)).unionByName(test.withColumn("split", F.lit(TEST)))


# Reference SQL (DuckDB dialect) for the reports above.
_BRONZE_COLUMNS = "record_id, source_file, source_row, recorded_at, loaded_at, " + ", ".join(CLINICAL_LAYOUT.names)
BRONZE_CURRENT_VERSION_SQL = (
    f"SELECT {_BRONZE_COLUMNS} FROM (SELECT *, row_number() OVER (PARTITION BY source_file, source_row "
    "ORDER BY loaded_at DESC, record_id DESC) AS rn FROM pe_bronze) WHERE rn = 1"
)
SOURCE_FILE_PROFILE_SQL = (
    "SELECT source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT source_row) AS BIGINT) AS source_rows, "
    "CAST(count(*) - count(DISTINCT source_row) AS BIGINT) AS reloads, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, "
    "CAST(count(TEP) AS BIGINT) AS labelled, CASE WHEN count(TEP) > 0 THEN CAST(count(*) FILTER (WHERE TEP = 1) AS DOUBLE) / count(TEP) END AS positive_rate "
    "FROM pe_bronze GROUP BY source_file"
)
LABEL_PREVALENCE_DAILY_SQL = (
    "SELECT CAST(timezone('UTC', recorded_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS records, CAST(count(TEP) AS BIGINT) AS labelled, "
    "CAST(count(*) FILTER (WHERE TEP = 1) AS BIGINT) AS positives, "
    "CASE WHEN count(TEP) > 0 THEN CAST(count(*) FILTER (WHERE TEP = 1) AS DOUBLE) / count(TEP) END AS rate "
    "FROM (" + BRONZE_CURRENT_VERSION_SQL + ") WHERE recorded_at IS NOT NULL GROUP BY 1"
)
LATE_ROW_REPORT_SQL = (
    "SELECT loaded_at, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(recorded_at) > 86400000000) AS BIGINT) AS late_rows, "
    "CAST(count(*) FILTER (WHERE recorded_at IS NULL) AS BIGINT) AS missing_recorded_at, "
    "CAST(max(trunc((epoch_us(loaded_at) - epoch_us(recorded_at)) / 1000000)) AS BIGINT) AS max_lag_seconds "
    "FROM pe_bronze GROUP BY loaded_at"
)
DUPLICATE_RECORD_REPORT_SQL = (
    "SELECT source_file, source_row, CAST(count(*) AS BIGINT) AS loads, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, "
    "count(DISTINCT struct_pack(" + ", ".join(f"{c} := {c}" for c in CLINICAL_LAYOUT.names) + ")) > 1 AS differing "
    "FROM pe_bronze GROUP BY source_file, source_row HAVING count(*) >= 2"
)
BRONZE_UPSERT_MERGE_SQL = (
    f"SELECT {_BRONZE_COLUMNS}, first_loaded_at, load_count FROM (SELECT *, row_number() OVER w AS rn, "
    "min(loaded_at) OVER (PARTITION BY source_file, source_row) AS first_loaded_at, "
    "CAST(count(*) OVER (PARTITION BY source_file, source_row) AS BIGINT) AS load_count FROM pe_bronze "
    "WINDOW w AS (PARTITION BY source_file, source_row ORDER BY loaded_at DESC, record_id DESC)) WHERE rn = 1"
)


def _quarantine_sql() -> str:
    from strata.plans.cleaning import _DEC, _INT

    def num(t: str) -> str:
        return f"regexp_full_match(trim({t}, ' '), {_DEC})"

    g = "replace(replace(lower(trim(Genero, ' ')), 'm', '1'), 'f', '0')"
    checks = [
        ("HB", "HB IS NOT NULL AND NOT " + num("replace(HB, ',', '.')")),
        ("PLT", "PLT IS NOT NULL AND NOT " + num("replace(replace(PLT, ',', '.'), 'OO', '00')")),
        ("Hemoptisis", f"Hemoptisis IS NOT NULL AND NOT (regexp_full_match(trim(replace(Hemoptisis, 'N0', '0'), ' '), {_INT}) AND TRY_CAST(trim(replace(Hemoptisis, 'N0', '0'), ' ') AS INTEGER) IS NOT NULL)"),
        ("Edad", "Edad < 0 OR Edad > 120"),
        ("Genero", f"Genero IS NOT NULL AND NOT (regexp_full_match({g}, {_INT}) AND TRY_CAST({g} AS INTEGER) IS NOT NULL)"),
    ]
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in checks)
    return f"SELECT record_id, problems FROM (SELECT record_id, list_filter([{items}], lambda x: x IS NOT NULL) AS problems FROM pe_bronze) WHERE len(problems) > 0"


QUARANTINE_INVALID_ROWS_SQL = _quarantine_sql()


def _split_sql(key: str, train: float, test: float, seed: int = 123) -> str:
    u = f"CAST(CAST('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296.0"
    return f"CASE WHEN {u} < CAST({train} AS DOUBLE) / (CAST({train} AS DOUBLE) + CAST({test} AS DOUBLE)) THEN 'train' ELSE 'test' END"


TRAIN_TEST_SPLIT_SQL = f"SELECT DISTINCT record_id, {_split_sql('record_id', 0.7, 0.2)} AS split FROM pe_bronze"
SPLIT_GOLD_SQL = f"SELECT record_id, {_split_sql('record_id', 0.8, 0.2)} AS split FROM pe_bronze"


SOURCE_QUALITY_MONTHLY_SQL = (
    "SELECT source_file, CAST(date_trunc('month', timezone('UTC', loaded_at)) AS DATE) AS month, CAST(count(*) AS BIGINT) AS rows, "
    "avg(CASE WHEN HB IS NOT NULL AND NOT regexp_full_match(trim(replace(HB, ',', '.'), ' '), '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)') THEN 1.0 ELSE 0.0 END) AS unreadable_hb_share, "
    "avg(CASE WHEN Genero IS NULL OR regexp_full_match(replace(replace(lower(trim(Genero, ' ')), 'm', '1'), 'f', '0'), '[+-]?[0-9]+') "
    "AND TRY_CAST(replace(replace(lower(trim(Genero, ' ')), 'm', '1'), 'f', '0') AS INTEGER) IS NOT NULL THEN 0.0 ELSE 1.0 END) AS unreadable_gender_share, "
    "avg(CASE WHEN TEP IS NULL THEN 1.0 ELSE 0.0 END) AS missing_label_share, "
    "CASE WHEN count(TEP) > 0 THEN CAST(count(*) FILTER (WHERE TEP = 1) AS DOUBLE) / count(TEP) END AS positive_rate "
    "FROM pe_bronze GROUP BY 1, 2"
)


def _drop_invalid_sql() -> str:
    from strata.plans.cohorts import _gold_sql

    cond = " AND ".join(f"{c} IS NOT NULL" for c in CLINICAL_LAYOUT.feature_columns)
    return _gold_sql(f"SELECT record_id, ({cond}) AS kept FROM gold")


DROP_INVALID_ROWS_SQL = _drop_invalid_sql()
