"""Bronze -> silver -> gold refinement of patient records.

* Silver parses text numbers, repairs typing slips, maps yes/no words to 0/1,
  turns NaN into NULL and derives the any-comorbidity flag. It is a single
  projection: no shuffle.
* Gold imputes measures with medians, replaces outliers outside the 1.5 IQR
  fences, imputes flags with modes, encodes gender, unifies units and turns
  age and measures into band codes. Its statistics come from one aggregation
  over silver, collected as one small row per column; applying them is again a
  single projection, so gold reads its input twice in total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.bands import BandRule, bucketize
from strata.functions.cleaning import (
    any_flag,
    encode_category,
    nan_to_null,
    normalize_flag,
    repair_and_parse_decimal,
    repair_and_parse_integer,
    rescale_units,
    threshold_flag,
    truncate_to_int,
)
from strata.layout import CLINICAL_LAYOUT, COMPAT, DECIMAL_COMMA_COLUMNS, TYPO_REPAIRS, UNIT_RESCALES, Layout, Rules
from strata.operators.stats import ColumnStats, collect_stats, fit_imputation_stats

KEY = "record_id"


def _repairs(column: str) -> list[tuple[str, str]]:
    return [(wrong, right) for col, wrong, right in TYPO_REPAIRS if col == column]


def silver_type(layout: Layout, name: str) -> str:
    """Spark type a column has in silver."""
    t = layout.type_of(name)
    if name in layout.measures and t == "string":
        return "double"
    if name in layout.flags and t == "string":
        return "int"
    if name == layout.threshold:
        return "int"
    if name == layout.derived:
        return "double"
    return t


def silver_column(layout: Layout, name: str, preset: Rules = COMPAT) -> Column:
    """The silver expression of one column, over bronze columns."""
    c = F.col(name)
    t = layout.type_of(name)
    if name == layout.threshold:
        return threshold_flag(c, missing_value=preset.missing_fever).alias(name)
    if name == layout.derived:
        return any_flag([silver_column(layout, d, preset) for d in layout.diseases]).alias(name)
    if t == "double":
        return nan_to_null(c).alias(name)
    if t == "string" and name in layout.measures:
        return repair_and_parse_decimal(c, _repairs(name), decimal_comma=name in DECIMAL_COMMA_COLUMNS).alias(name)
    if t == "string" and name in layout.integer_text_flags:
        return repair_and_parse_integer(c, _repairs(name)).alias(name)
    if t == "string" and name in layout.word_flags:
        return normalize_flag(c, missing_value=preset.missing_word_flag).alias(name)
    return c.alias(name)


def bronze_to_silver(bronze: DataFrame, layout: Layout = CLINICAL_LAYOUT, preset: Rules = COMPAT) -> DataFrame:
    """Silver rows: record_id and the layout columns, cleaned, one per bronze row."""
    return bronze.select(F.col(KEY), *[silver_column(layout, n, preset) for n in layout.names])


def carrying(bronze: DataFrame, **extra: Column) -> DataFrame:
    """Bronze rows whose key also holds other columns.

    The key passes through silver and gold as it is, so what it holds arrives
    there without a join. ``carried`` takes it apart again.
    """
    return bronze.withColumn(KEY, F.struct(F.col(KEY), *[c.alias(name) for name, c in extra.items()]))


def carried(rows: DataFrame) -> DataFrame:
    """Silver or gold rows with what ``carrying`` put into their key as columns."""
    return rows.select(f"{KEY}.*", *[c for c in rows.columns if c != KEY])


def _lit_as(value: float | None, type_name: str) -> Column:
    return F.lit(value).cast(type_name)


def impute_measure(col: Column, stats: ColumnStats | None, type_name: str, replace_outliers: bool = True) -> Column:
    """Missing -> median; then (optionally) a value strictly outside the fences -> median."""
    if stats is None or stats.p50 is None:
        return col
    median = _lit_as(stats.p50, type_name)
    filled = F.coalesce(nan_to_null(col) if type_name == "double" else col, median)
    if not replace_outliers:
        return filled
    v = filled.cast("double")
    outside = (v < F.lit(float(stats.lower_fence))) | (v > F.lit(float(stats.upper_fence)))
    return F.when(outside, median).otherwise(filled)


def impute_flag(col: Column, stats: ColumnStats | None, type_name: str) -> Column:
    """Missing -> the most frequent value."""
    if stats is None or stats.mode is None:
        return col
    base = nan_to_null(col) if type_name == "double" else col
    return F.coalesce(base, _lit_as(stats.mode, type_name))


def impute_median_frame(silver: DataFrame, stats: dict[str, ColumnStats], layout: Layout = CLINICAL_LAYOUT, replace_outliers: bool = False) -> DataFrame:
    """record_id and the measures with missing values filled by medians (and outliers replaced if asked)."""
    return silver.select(
        KEY,
        *[impute_measure(F.col(m), stats.get(m), silver_type(layout, m), replace_outliers).alias(m) for m in layout.measures],
    )


def impute_mode_frame(silver: DataFrame, stats: dict[str, ColumnStats], layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """record_id and the flags with missing values filled by their modes."""
    return silver.select(KEY, *[impute_flag(F.col(f), stats.get(f), silver_type(layout, f)).alias(f) for f in layout.flags])


def rescaled_measure(col: Column, name: str) -> Column:
    """Unify units of a measure; the rescaled ones are truncated to int."""
    for column, factor, bound in UNIT_RESCALES:
        if column == name:
            return truncate_to_int(rescale_units(col, factor, bound))
    return col


def unify_units(silver: DataFrame, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Silver rows with the rescaled measures already in unified units (as doubles)."""
    rescaled = {c: rescale_units(F.col(c), factor, bound) for c, factor, bound in UNIT_RESCALES}
    return silver.select(F.col(KEY), *[rescaled[n].alias(n) if n in rescaled else F.col(n) for n in layout.names])


def gold_from_silver(
    silver: DataFrame,
    stats: dict[str, ColumnStats],
    rules: dict[str, list[BandRule]],
    layout: Layout = CLINICAL_LAYOUT,
    preset: Rules = COMPAT,
) -> DataFrame:
    """Apply fitted statistics, encoding, rescaling and banding to silver rows.

    Written as three projections (impute, rescale, band) so that each
    intermediate value is computed once per row rather than re-inlined into
    every branch of the band expressions. With ``preset.rescale_before_outliers``
    the statistics must have been fitted on :func:`unify_units` rows.
    """
    if preset.rescale_before_outliers:
        silver = unify_units(silver, layout)
    imputed = {m: impute_measure(F.col(m), stats.get(m), silver_type(layout, m)) for m in layout.measures}
    imputed.update({f: impute_flag(F.col(f), stats.get(f), silver_type(layout, f)) for f in layout.flags})
    step1 = silver.select(F.col(KEY), *[imputed[n].alias(n) if n in imputed else F.col(n) for n in layout.names])
    unified = {c for c, _, _ in UNIT_RESCALES} if preset.rescale_before_outliers else set()
    step2 = step1.select(
        F.col(KEY),
        *[
            (truncate_to_int(F.col(n)) if n in unified else rescaled_measure(F.col(n), n)).alias(n) if n in layout.measures else F.col(n)
            for n in layout.names
        ],
    )
    exprs: dict[str, Column] = {m: bucketize(F.col(m), rules.get(m, [])) for m in layout.measures}
    exprs[layout.age] = bucketize(F.col(layout.age), rules.get(layout.age, []))
    exprs[layout.category] = encode_category(F.col(layout.category))
    exprs[layout.derived] = any_flag([F.col(d) for d in layout.diseases])
    exprs[layout.threshold] = F.col(layout.threshold).cast("int")
    return step2.select(F.col(KEY), *[exprs[n].alias(n) if n in exprs else F.col(n) for n in layout.names])


def fit_silver_stats(silver: DataFrame, layout: Layout = CLINICAL_LAYOUT, preset: Rules = COMPAT, columns: list[str] | None = None) -> DataFrame:
    """Imputation statistics of silver rows (one row per measure and flag, of ``columns`` if given)."""
    if preset.rescale_before_outliers:
        silver = unify_units(silver, layout)
    wanted = set(layout.names if columns is None else columns)
    if layout.derived in wanted:
        wanted.update(layout.diseases)
    return fit_imputation_stats(silver, [m for m in layout.measures if m in wanted], [f for f in layout.flags if f in wanted])


def silver_to_gold(silver: DataFrame, rules: dict[str, list[BandRule]], layout: Layout = CLINICAL_LAYOUT, preset: Rules = COMPAT, columns: list[str] | None = None) -> DataFrame:
    """Gold rows, or their key and ``columns``, with statistics fitted on the same silver rows."""
    stats = collect_stats(fit_silver_stats(silver, layout, preset, columns))
    gold = gold_from_silver(silver, stats, rules, layout, preset)
    return gold if columns is None else gold.select(KEY, *columns)


# Reference SQL (DuckDB dialect) stating the silver and gold layers over the
# pe_bronze and band_rules tables; used to check the Spark jobs.
_DECIMAL_RE = r"'[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)'"
_INTEGER_RE = r"'[+-]?[0-9]+'"


def _nan_null(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}"


def _num_text(expr: str, alias: str) -> str:
    t = f"trim({expr}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, {_DECIMAL_RE}) THEN CAST({t} AS DOUBLE) END AS {alias}"


def _word_flag(c: str) -> str:
    return f"CAST(CASE WHEN lower(trim({c}, ' ')) IN ('0', 'no', 'ni', 'n') THEN 0 ELSE 1 END AS INTEGER) AS {c}"


def _silver_select_sql() -> str:
    lay = CLINICAL_LAYOUT
    cols = []
    for c in lay.names:
        t = lay.type_of(c)
        if c == "HB":
            cols.append(_num_text("replace(HB, ',', '.')", "HB"))
        elif c == "PLT":
            cols.append(_num_text("replace(replace(PLT, ',', '.'), 'OO', '00')", "PLT"))
        elif c == "Hemoptisis":
            t2 = "trim(replace(Hemoptisis, 'N0', '0'), ' ')"
            cols.append(f"CASE WHEN regexp_full_match({t2}, {_INTEGER_RE}) THEN TRY_CAST({t2} AS INTEGER) END AS Hemoptisis")
        elif c in lay.word_flags:
            cols.append(_word_flag(c))
        elif c == lay.threshold:
            cols.append(f"CAST(CASE WHEN {c} IS NULL OR isnan({c}) OR {c} >= 38 OR {c} = 1 THEN 1 ELSE 0 END AS INTEGER) AS {c}")
        elif c == lay.derived:
            continue
        elif t == "double":
            cols.append(_nan_null(c))
        else:
            cols.append(c)
    diseases = ", ".join(f"CAST({d} AS DOUBLE)" for d in lay.diseases)
    inner = ",\n    ".join(["record_id", *cols])
    outer = ",\n    ".join(
        ["record_id", *[(f"greatest({diseases}) AS {c}" if c == lay.derived else c) for c in lay.names]]
    )
    return f"silver0 AS (\n  SELECT\n    {inner}\n  FROM pe_bronze\n),\nsilver AS (\n  SELECT\n    {outer}\n  FROM silver0\n)"


SILVER_CTE = _silver_select_sql()


def _band_sql(expr: str, measure: str) -> str:
    return (
        f"coalesce((SELECT r.code FROM band_rules r WHERE r.measure = '{measure}' "
        f"AND (r.lower_bound IS NULL OR CAST({expr} AS DOUBLE) >= r.lower_bound) "
        f"AND (r.upper_bound IS NULL OR CAST({expr} AS DOUBLE) < r.upper_bound) "
        f"ORDER BY r.rule_order LIMIT 1), -1)"
    )


def _stats_ctes(source: str = "silver") -> str:
    lay = CLINICAL_LAYOUT
    m_cols = ", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in lay.measures)
    f_cols = ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in lay.flags)
    st_cols = []
    for m in lay.measures:
        for k in ("p25", "p50", "p75", "lo", "hi"):
            st_cols.append(f"max({k}) FILTER (WHERE col = '{m}') AS {m}__{k}")
    md_cols = [f"max(mode) FILTER (WHERE col = '{f}') AS {f}__mode" for f in lay.flags]
    return f"""measure_long AS (
  SELECT col, v FROM (UNPIVOT (SELECT {m_cols} FROM {source}) ON COLUMNS(*) INTO NAME col VALUE v) WHERE NOT isnan(v)
),
measure_hist AS (SELECT col, v, count(*) AS c FROM measure_long GROUP BY col, v),
measure_cum AS (
  SELECT col, v, CAST(sum(c) OVER (PARTITION BY col ORDER BY v) AS DOUBLE) AS cum, CAST(sum(c) OVER (PARTITION BY col) AS DOUBLE) AS n
  FROM measure_hist
),
quartiles AS (
  SELECT col, CAST(max(n) AS BIGINT) AS n,
    min(v) FILTER (WHERE cum >= 0.25 * n) AS p25,
    min(v) FILTER (WHERE cum >= 0.5 * n) AS p50,
    min(v) FILTER (WHERE cum >= 0.75 * n) AS p75
  FROM measure_cum GROUP BY col
),
fences AS (
  SELECT col, n, p25, p50, p75, p25 - CAST(1.5 AS DOUBLE) * (p75 - p25) AS lo, p75 + CAST(1.5 AS DOUBLE) * (p75 - p25) AS hi FROM quartiles
),
flag_long AS (
  SELECT col, v FROM (UNPIVOT (SELECT {f_cols} FROM {source}) ON COLUMNS(*) INTO NAME col VALUE v) WHERE NOT isnan(v)
),
flag_hist AS (SELECT col, v, count(*) AS c FROM flag_long GROUP BY col, v),
modes AS (SELECT col, CAST(sum(c) AS BIGINT) AS n, first(v ORDER BY c DESC, v ASC) AS mode FROM flag_hist GROUP BY col),
st AS (SELECT {", ".join(st_cols)} FROM fences),
md AS (SELECT {", ".join(md_cols)} FROM modes)"""


def _gold_ctes() -> str:
    lay = CLINICAL_LAYOUT
    cols = ["s.record_id"]
    for m in lay.measures:
        t = "BIGINT" if lay.type_of(m) == "bigint" else "DOUBLE"
        filled = f"coalesce(s.{m}, CAST(st.{m}__p50 AS {t}))"
        repaired = f"(CASE WHEN CAST({filled} AS DOUBLE) < st.{m}__lo OR CAST({filled} AS DOUBLE) > st.{m}__hi THEN CAST(st.{m}__p50 AS {t}) ELSE {filled} END)"
        cols.append(f"{repaired} AS {m}")
    for f in lay.flags:
        t = {"bigint": "BIGINT", "double": "DOUBLE"}.get(lay.type_of(f), "INTEGER")
        cols.append(f"coalesce(s.{f}, CAST(md.{f}__mode AS {t})) AS {f}")
    cols += [f"s.{lay.age}", f"s.{lay.category}", f"s.{lay.threshold}", f"s.{lay.label}"]
    imputed = ",\n    ".join(cols)
    out = ["record_id"]
    for m in lay.measures:
        v = m
        for col, factor, bound in UNIT_RESCALES:
            if col == m:
                v = f"TRY_CAST(trunc(CASE WHEN {m} > 0 AND {m} < {bound} THEN {m} * {factor} ELSE CAST({m} AS DOUBLE) END) AS INTEGER)"
        out.append(f"CAST({_band_sql(v, m)} AS INTEGER) AS {m}")
    for f in lay.flags:
        out.append(f)
    g = f"replace(replace(lower(trim({lay.category}, ' ')), 'm', '1'), 'f', '0')"
    diseases = ", ".join(f"CAST({d} AS DOUBLE)" for d in lay.diseases)
    extra = {
        lay.age: f"CAST({_band_sql(lay.age, lay.age)} AS INTEGER) AS {lay.age}",
        lay.category: f"CASE WHEN regexp_full_match({g}, {_INTEGER_RE}) THEN TRY_CAST({g} AS INTEGER) END AS {lay.category}",
        lay.derived: f"greatest({diseases}) AS {lay.derived}",
        lay.threshold: lay.threshold,
        lay.label: lay.label,
    }
    ordered = ["record_id"] + [next(o for o in out if o.endswith(f" AS {n}") or o == n) if n not in extra else extra[n] for n in lay.names]
    final = ",\n    ".join(ordered)
    return f"""imputed AS (
  SELECT
    {imputed}
  FROM silver s CROSS JOIN st CROSS JOIN md
),
gold AS (
  SELECT
    {final}
  FROM imputed
)"""


STATS_CTES = _stats_ctes()
GOLD_CTES = SILVER_CTE + ",\n" + STATS_CTES + ",\n" + _gold_ctes()
BRONZE_TO_SILVER_SQL = "WITH " + SILVER_CTE + "\nSELECT * FROM silver"
SILVER_TO_GOLD_SQL = "WITH " + GOLD_CTES + "\nSELECT * FROM gold"
