"""Per-row cleaning views and column statistics of the silver layer.

Each function reads a data folder and returns one step of the refinement on
its own, so the step can be inspected or checked in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.bands import bucketize
from strata.functions.cleaning import (
    any_flag,
    encode_category,
    is_missing,
    normalize_flag,
    parse_decimal_comma,
    repair_and_parse_decimal,
    repair_and_parse_integer,
    threshold_flag,
)
from strata.layout import CLINICAL_LAYOUT, TYPO_REPAIRS, UNIT_RESCALES, Layout
from strata.operators import stats as st
from strata.plans import inputs
from strata.plans.refine import (
    KEY,
    fit_silver_stats,
    impute_median_frame,
    impute_mode_frame,
    impute_measure,
    rescaled_measure,
    silver_column,
    silver_type,
)
from strata.sources.tables import read_source


def _repairs(column: str) -> list[tuple[str, str]]:
    return [(w, r) for c, w, r in TYPO_REPAIRS if c == column]


def parse_decimal_comma_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Haemoglobin text with a decimal comma or point, parsed to double."""
    return inputs.bronze(spark, data_dir).select(KEY, parse_decimal_comma(F.col("HB")).alias("HB"))


def repair_typos_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platelets with letter-O slips repaired, and the haemoptysis flag with N0 repaired."""
    b = inputs.bronze(spark, data_dir)
    return b.select(
        KEY,
        repair_and_parse_decimal(F.col("PLT"), _repairs("PLT")).alias("PLT"),
        repair_and_parse_integer(F.col("Hemoptisis"), _repairs("Hemoptisis")).alias("Hemoptisis"),
    )


def normalize_flag_view(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """The yes/no word flags mapped to 0/1."""
    b = inputs.bronze(spark, data_dir)
    return b.select(KEY, *[normalize_flag(F.col(c)).alias(c) for c in layout.word_flags])


def encode_category_view(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Gender text encoded as an integer code."""
    b = inputs.bronze(spark, data_dir)
    return b.select(KEY, encode_category(F.col(layout.category)).alias(layout.category))


def threshold_flag_view(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Fever column (temperatures mixed with 0/1) as a 0/1 flag."""
    b = inputs.bronze(spark, data_dir)
    return b.select(KEY, threshold_flag(F.col(layout.threshold)).alias(layout.threshold))


def rescale_units_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saturation, white cells and platelets in unified units, truncated to int."""
    s = inputs.silver(spark, data_dir)
    return s.select(KEY, *[rescaled_measure(F.col(c), c).alias(c) for c, _, _ in UNIT_RESCALES])


def bucketize_view(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """One row per record and banded column: the silver value and its band code."""
    rules = inputs.band_rules(spark, data_dir)
    s = inputs.silver(spark, data_dir, layout)
    measures = [m for m in rules]
    pairs = F.explode(
        F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"), bucketize(F.col(m), rules[m]).alias("code")) for m in measures])
    )
    return s.select(KEY, pairs.alias("b")).select(KEY, "b.measure", "b.value", "b.code")


def discretize_measures_view(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Band codes of the measures (after unit rescaling) and age, without imputation."""
    rules = inputs.band_rules(spark, data_dir)
    s = inputs.silver(spark, data_dir, layout)
    return s.select(
        KEY,
        *[bucketize(rescaled_measure(F.col(m), m), rules.get(m, [])).alias(m) for m in layout.measures],
        bucketize(F.col(layout.age), rules.get(layout.age, [])).alias(layout.age),
    )


def any_flag_view(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Any-comorbidity flag: the largest of the disease flags, skipping missing ones."""
    b = inputs.bronze(spark, data_dir)
    return b.select(KEY, any_flag([silver_column(layout, d) for d in layout.diseases]).alias(layout.derived))


def select_columns(df: DataFrame, columns: list[str], key: str = KEY) -> DataFrame:
    """Keep the key and exactly ``columns`` in the given order; fail naming any absent one."""
    missing = [c for c in [key, *columns] if c not in df.columns]
    if missing:
        raise ValueError(f"columns absent from the input: {missing}")
    return df.select(key, *columns)


def select_columns_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record id and the layout columns of ``column_spec``, in layout order."""
    from strata.layout import layout_from_table

    layout = layout_from_table(read_source(spark, data_dir, "column_spec"))
    return select_columns(inputs.bronze(spark, data_dir), layout.names)


def flag_token_inventory(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Every stored spelling of each text flag, with its count and cleaned value.

    Spellings are counted first (map-side combined), so the cleaning rule runs
    once per distinct spelling rather than once per row.
    """
    b = inputs.bronze(spark, data_dir)
    cols = layout.text_flags
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("token")) for c in cols]))
    counts = b.select(pairs.alias("t")).select("t.column_name", "t.token").groupBy("column_name", "token").agg(F.count(F.lit(1)).alias("records"))
    return counts.select("column_name", "token", "records", _token_value(cols, layout))


def _token_value(cols: list[str], layout: Layout):
    """The cleaned value of ``token`` under the rule of the flag ``column_name`` names."""
    expr = None
    token = F.col("token")
    for c in cols:
        v = repair_and_parse_integer(token, _repairs(c)) if c in layout.integer_text_flags else normalize_flag(token)
        expr = F.when(F.col("column_name") == c, v) if expr is None else expr.when(F.col("column_name") == c, v)
    return expr.cast("int").alias("silver_value")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, NaNs and blank texts per bronze column, in one pass."""
    b = inputs.bronze(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    specs = []
    for field in b.schema.fields:
        c = F.col(f"`{field.name}`")
        t = field.dataType.typeName()
        nans = F.count(F.when(F.isnan(c), True)) if t in ("double", "float") else F.lit(0).cast("bigint")
        blanks = F.count(F.when(F.trim(c) == "", True)) if t == "string" else F.lit(0).cast("bigint")
        aggs += [F.count(F.when(c.isNull(), True)).alias(f"n_{len(specs)}"), nans.alias(f"a_{len(specs)}"), blanks.alias(f"b_{len(specs)}")]
        specs.append(field.name)
    wide = b.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col("_rows").alias("rows"),
                    F.col(f"n_{i}").alias("nulls"),
                    F.col(f"a_{i}").cast("bigint").alias("nans"),
                    F.col(f"b_{i}").cast("bigint").alias("blanks"),
                )
                for i, name in enumerate(specs)
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def quartile_profile(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Exact quartiles and fences of the measures over all silver rows."""
    return st.quartile_profile(inputs.silver(spark, data_dir, layout), layout.measures)


def approx_quartile_profile(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """One-pass sketch quartiles (rank error at most n/20000) and fences of the measures."""
    return st.approx_quartile_profile(inputs.silver(spark, data_dir, layout), layout.measures)


def mode_profile(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Most frequent value of each flag over all silver rows."""
    return st.mode_profile(inputs.silver(spark, data_dir, layout), layout.flags)


def impute_median_view(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Measures with missing values filled by their medians."""
    s = inputs.silver(spark, data_dir, layout)
    stats = st.collect_stats(fit_silver_stats(s, layout, columns=layout.measures))
    return impute_median_frame(s, stats, layout, replace_outliers=False)


def replace_outliers_view(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Median-imputed measures with values outside the fences replaced by the median."""
    s = inputs.silver(spark, data_dir, layout)
    stats = st.collect_stats(fit_silver_stats(s, layout, columns=layout.measures))
    return impute_median_frame(s, stats, layout, replace_outliers=True)


def impute_mode_view(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Flags with missing values filled by their most frequent value."""
    s = inputs.silver(spark, data_dir, layout)
    stats = st.collect_stats(fit_silver_stats(s, layout, columns=layout.flags))
    return impute_mode_frame(s, stats, layout)


def outlier_counts(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Per measure: all rows, missing values (imputed) and values outside the fences."""
    s = inputs.silver(spark, data_dir, layout)
    stats = st.collect_stats(fit_silver_stats(s, layout, columns=layout.measures))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, m in enumerate(layout.measures):
        c = F.col(m).cast("double")
        aggs.append(F.count(F.when(is_missing(c), True)).alias(f"m_{i}"))
        ms = stats.get(m)
        if ms is None or ms.p50 is None:
            aggs.append(F.lit(0).cast("bigint").alias(f"o_{i}"))
        else:
            outside = (~is_missing(c)) & ((c < F.lit(float(ms.lower_fence))) | (c > F.lit(float(ms.upper_fence))))
            aggs.append(F.count(F.when(outside, True)).alias(f"o_{i}"))
    wide = s.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(m).alias("measure"), F.col("_rows").alias("rows"), F.col(f"m_{i}").alias("missing"), F.col(f"o_{i}").cast("bigint").alias("outliers"))
                for i, m in enumerate(layout.measures)
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def rescale_counts(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Per rescaled column: candidates in silver and values actually rescaled in gold."""
    s = inputs.silver(spark, data_dir, layout)
    stats = st.collect_stats(fit_silver_stats(s, layout, columns=layout.measures))
    aggs = []
    for i, (c, _factor, bound) in enumerate(UNIT_RESCALES):
        raw = F.col(c).cast("double")
        repaired = impute_measure(F.col(c), stats.get(c), silver_type(layout, c)).cast("double")
        aggs.append(F.count(F.when((raw > 0) & (raw < bound), True)).alias(f"r_{i}"))
        aggs.append(F.count(F.when((repaired > 0) & (repaired < bound), True)).alias(f"s_{i}"))
    wide = s.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"r_{i}").alias("raw_candidates"), F.col(f"s_{i}").alias("rescaled"))
                for i, (c, _, _) in enumerate(UNIT_RESCALES)
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


# Reference SQL (DuckDB dialect) for the views above.
def _with(ctes: str, tail: str) -> str:
    return "WITH " + ctes + "\n" + tail


def _silver_sql(tail: str) -> str:
    from strata.plans.refine import SILVER_CTE

    return _with(SILVER_CTE, tail)


def _stats_sql(tail: str) -> str:
    from strata.plans.refine import SILVER_CTE, STATS_CTES

    return _with(SILVER_CTE + ",\n" + STATS_CTES, tail)


_L = CLINICAL_LAYOUT
_DEC = r"'[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)'"
_INT = r"'[+-]?[0-9]+'"


def _num(t: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({t}, ' '), {_DEC}) THEN CAST(trim({t}, ' ') AS DOUBLE) END"


def _band(expr: str, measure: str) -> str:
    from strata.plans.refine import _band_sql

    return f"CAST({_band_sql(expr, measure)} AS INTEGER)"


def _rescaled(c: str) -> str:
    for col, factor, bound in UNIT_RESCALES:
        if col == c:
            return f"TRY_CAST(trunc(CASE WHEN {c} > 0 AND {c} < {bound} THEN {c} * {factor} ELSE CAST({c} AS DOUBLE) END) AS INTEGER)"
    return c


PARSE_DECIMAL_COMMA_SQL = "SELECT record_id, " + _num("replace(HB, ',', '.')") + " AS HB FROM pe_bronze"
REPAIR_TYPOS_SQL = (
    "SELECT record_id, " + _num("replace(replace(PLT, ',', '.'), 'OO', '00')") + " AS PLT, "
    f"CASE WHEN regexp_full_match(trim(replace(Hemoptisis, 'N0', '0'), ' '), {_INT}) THEN TRY_CAST(trim(replace(Hemoptisis, 'N0', '0'), ' ') AS INTEGER) END AS Hemoptisis "
    "FROM pe_bronze"
)
NORMALIZE_FLAG_SQL = _silver_sql("SELECT record_id, " + ", ".join(_L.word_flags) + " FROM silver")
ENCODE_CATEGORY_SQL = (
    "SELECT record_id, CASE WHEN regexp_full_match(replace(replace(lower(trim(Genero, ' ')), 'm', '1'), 'f', '0'), "
    + _INT
    + ") THEN TRY_CAST(replace(replace(lower(trim(Genero, ' ')), 'm', '1'), 'f', '0') AS INTEGER) END AS Genero FROM pe_bronze"
)
THRESHOLD_FLAG_SQL = _silver_sql("SELECT record_id, Fiebre FROM silver")
ANY_FLAG_SQL = _silver_sql("SELECT record_id, Otra_Enfermedad FROM silver")
RESCALE_UNITS_SQL = _silver_sql("SELECT record_id, " + ", ".join(f"{_rescaled(c)} AS {c}" for c, _, _ in UNIT_RESCALES) + " FROM silver")
DISCRETIZE_MEASURES_SQL = _silver_sql(
    "SELECT record_id, " + ", ".join(f"{_band(_rescaled(m), m)} AS {m}" for m in _L.measures) + f", {_band(_L.age, _L.age)} AS {_L.age} FROM silver"
)
BUCKETIZE_SQL = _silver_sql(
    "SELECT s.record_id, m.measure, CASE m.measure "
    + " ".join(f"WHEN '{c}' THEN CAST(s.{c} AS DOUBLE)" for c in _L.banded)
    + " END AS value, CAST(coalesce((SELECT r.code FROM band_rules r WHERE r.measure = m.measure "
    "AND (r.lower_bound IS NULL OR (CASE m.measure "
    + " ".join(f"WHEN '{c}' THEN CAST(s.{c} AS DOUBLE)" for c in _L.banded)
    + " END) >= r.lower_bound) AND (r.upper_bound IS NULL OR (CASE m.measure "
    + " ".join(f"WHEN '{c}' THEN CAST(s.{c} AS DOUBLE)" for c in _L.banded)
    + " END) < r.upper_bound) ORDER BY r.rule_order LIMIT 1), -1) AS INTEGER) AS code "
    "FROM silver s CROSS JOIN (SELECT DISTINCT measure FROM band_rules) m"
)
SELECT_COLUMNS_SQL = "SELECT record_id, " + ", ".join(_L.names) + " FROM pe_bronze"
FLAG_TOKEN_INVENTORY_SQL = (
    "SELECT column_name, token, CAST(count(*) AS BIGINT) AS records, CAST(CASE WHEN column_name = 'Hemoptisis' THEN "
    f"(CASE WHEN regexp_full_match(trim(replace(token, 'N0', '0'), ' '), {_INT}) THEN TRY_CAST(trim(replace(token, 'N0', '0'), ' ') AS INTEGER) END) "
    "ELSE (CASE WHEN lower(trim(token, ' ')) IN ('0', 'no', 'ni', 'n') THEN 0 ELSE 1 END) END AS INTEGER) AS silver_value FROM ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS token FROM pe_bronze" for c in _L.text_flags)
    + ") GROUP BY column_name, token"
)
QUARTILE_PROFILE_SQL = _stats_sql(
    "SELECT m.measure, CAST(coalesce(f.n, 0) AS BIGINT) AS n, f.p25, f.p50, f.p75, f.lo AS lower_fence, f.hi AS upper_fence FROM ("
    + " UNION ALL ".join(f"SELECT '{m}' AS measure" for m in _L.measures)
    + ") m LEFT JOIN fences f ON f.col = m.measure"
)
MODE_PROFILE_SQL = _stats_sql(
    "SELECT c.column_name, CAST(coalesce(m.n, 0) AS BIGINT) AS n, m.mode FROM ("
    + " UNION ALL ".join(f"SELECT '{f}' AS column_name" for f in _L.flags)
    + ") c LEFT JOIN modes m ON m.col = c.column_name"
)


def _median_sql(outliers: bool) -> str:
    cols = []
    for m in _L.measures:
        t = "BIGINT" if _L.type_of(m) == "bigint" else "DOUBLE"
        filled = f"coalesce(s.{m}, CAST(st.{m}__p50 AS {t}))"
        if outliers:
            filled = f"CASE WHEN CAST({filled} AS DOUBLE) < st.{m}__lo OR CAST({filled} AS DOUBLE) > st.{m}__hi THEN CAST(st.{m}__p50 AS {t}) ELSE {filled} END"
        cols.append(f"{filled} AS {m}")
    return _stats_sql("SELECT s.record_id, " + ", ".join(cols) + " FROM silver s CROSS JOIN st")


IMPUTE_MEDIAN_SQL = _median_sql(False)
REPLACE_OUTLIERS_SQL = _median_sql(True)
IMPUTE_MODE_SQL = _stats_sql(
    "SELECT s.record_id, "
    + ", ".join(
        f"coalesce(s.{f}, CAST(md.{f}__mode AS {dict(bigint='BIGINT', double='DOUBLE').get(_L.type_of(f), 'INTEGER')})) AS {f}" for f in _L.flags
    )
    + " FROM silver s CROSS JOIN md"
)
OUTLIER_COUNTS_SQL = _stats_sql(
    " UNION ALL ".join(
        f"SELECT '{m}' AS measure, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE s.{m} IS NULL) AS BIGINT) AS missing, "
        f"CAST(count(*) FILTER (WHERE s.{m} IS NOT NULL AND (CAST(s.{m} AS DOUBLE) < st.{m}__lo OR CAST(s.{m} AS DOUBLE) > st.{m}__hi)) AS BIGINT) AS outliers "
        "FROM silver s CROSS JOIN st"
        for m in _L.measures
    )
)


def _rescale_counts_sql() -> str:
    parts = []
    for c, _f, bound in UNIT_RESCALES:
        t = "BIGINT" if _L.type_of(c) == "bigint" else "DOUBLE"
        filled = f"coalesce(s.{c}, CAST(st.{c}__p50 AS {t}))"
        rep = f"(CASE WHEN CAST({filled} AS DOUBLE) < st.{c}__lo OR CAST({filled} AS DOUBLE) > st.{c}__hi THEN CAST(st.{c}__p50 AS {t}) ELSE {filled} END)"
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE s.{c} > 0 AND s.{c} < {bound}) AS BIGINT) AS raw_candidates, "
            f"CAST(count(*) FILTER (WHERE {rep} > 0 AND {rep} < {bound}) AS BIGINT) AS rescaled FROM silver s CROSS JOIN st"
        )
    return _stats_sql(" UNION ALL ".join(parts))


RESCALE_COUNTS_SQL = _rescale_counts_sql()


def _null_profile_sql() -> str:
    from strata.layout import CLINICAL_LAYOUT as lay

    fields = [("record_id", "bigint"), ("source_file", "string"), ("source_row", "bigint"), ("recorded_at", "timestamp"), ("loaded_at", "timestamp")]
    fields += [(c.name, c.bronze_type) for c in lay.columns]
    parts = []
    for name, t in fields:
        nans = f"count(*) FILTER (WHERE isnan({name}))" if t == "double" else "0"
        blanks = f"count(*) FILTER (WHERE trim({name}, ' ') = '')" if t == "string" else "0"
        parts.append(
            f"SELECT '{name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE {name} IS NULL) AS BIGINT) AS nulls, "
            f"CAST({nans} AS BIGINT) AS nans, CAST({blanks} AS BIGINT) AS blanks FROM pe_bronze"
        )
    return " UNION ALL ".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()
