"""Column statistics for imputation: quartiles, fences and modes.

All statistics of a fit come from one scan: the columns are unpivoted into
``(column_name, value)`` pairs and counted per distinct value (a map-side
combined aggregation, so only the value histogram is shuffled). Exact
quantiles then come from running totals over the histogram, and modes from a
max-by over it. The result is one small row per column, which is collected
once and applied to the data as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleaning import is_missing
from strata.operators.running import running_total
from strata.session import stable

QUARTILES = (0.25, 0.5, 0.75)
FENCE_WIDTH = 1.5
STATS_SCHEMA = (
    "column_name string, kind string, n bigint, p25 double, p50 double, p75 double, "
    "lower_fence double, upper_fence double, mode double"
)


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot ``columns`` into (column_name, value double), dropping NULL and NaN."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]))
    long = df.select(pairs.alias("kv")).select("kv.column_name", "kv.value")
    return long.where(~is_missing(F.col("value")))


def value_histogram(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, cnt): how often each non-missing value occurs.

    Pairs are grouped on the column's position (an int, cheap to hash) and the
    name is attached after the aggregation, on the few histogram rows.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("idx"), F.col(c).cast("double").alias("value")) for i, c in enumerate(columns)]))
    long = df.select(pairs.alias("kv")).select("kv.idx", "kv.value").where(~is_missing(F.col("value")))
    hist = long.groupBy("idx", "value").agg(F.count(F.lit(1)).alias("cnt"))
    names = F.array(*[F.lit(c) for c in columns])
    return hist.select(F.element_at(names, F.col("idx") + 1).alias("column_name"), "value", "cnt")


def _names_frame(spark: SparkSession, names: list[str], kind: str | None = None) -> DataFrame:
    if kind is None:
        return spark.createDataFrame([(n, i) for i, n in enumerate(names)], "column_name string, _pos int")
    return spark.createDataFrame([(n, kind, i) for i, n in enumerate(names)], "column_name string, kind string, _pos int")


def quantiles_from_histogram(hist: DataFrame, probs: tuple[float, ...] = QUARTILES) -> DataFrame:
    """Exact lower quantiles per column from a value histogram.

    The q-quantile is the smallest value v with at least q*n values <= v, so
    it is always a data value and never interpolated.
    """
    cum = running_total(hist, ["column_name"], "value", ["cnt"])
    aggs = [F.max("total_cnt").alias("n")]
    for q in probs:
        hit = F.col("cum_cnt").cast("double") >= F.lit(float(q)) * F.col("total_cnt").cast("double")
        aggs.append(F.min(F.when(hit, F.col("value"))).alias(_qname(q)))
    return cum.groupBy("column_name").agg(*aggs)


def _qname(q: float) -> str:
    return f"p{int(round(q * 100))}"


def add_fences(df: DataFrame, width: float = FENCE_WIDTH) -> DataFrame:
    """Outlier fences 1.5 interquartile ranges beyond the quartiles."""
    iqr = F.col("p75") - F.col("p25")
    return df.withColumn("lower_fence", F.col("p25") - F.lit(width) * iqr).withColumn("upper_fence", F.col("p75") + F.lit(width) * iqr)


def modes_from_histogram(hist: DataFrame) -> DataFrame:
    """Most frequent value per column; ties go to the lowest value."""
    return hist.groupBy("column_name").agg(
        F.sum("cnt").alias("n"),
        F.max_by("value", F.struct(F.col("cnt"), -F.col("value"))).alias("mode"),
    )


def quartile_profile(df: DataFrame, measures: list[str]) -> DataFrame:
    """Exact quartiles and outlier fences per measure (n 0 and NULLs when empty)."""
    spark = df.sparkSession
    q = add_fences(quantiles_from_histogram(value_histogram(df, measures)))
    return (
        _names_frame(spark, measures)
        .join(q, "column_name", "left")
        .select(
            F.col("column_name").alias("measure"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            "p25", "p50", "p75", "lower_fence", "upper_fence", "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )


def approx_quartile_profile(df: DataFrame, measures: list[str], accuracy: int = 20_000) -> DataFrame:
    """Quartiles from a one-pass quantile sketch: rank error at most n/accuracy.

    Each returned quantile is a data value; n is exact.
    """
    spark = df.sparkSession
    long = long_values(df, measures)
    q = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", list(QUARTILES), accuracy).alias("qs"),
    )
    q = q.select("column_name", "n", *[F.col("qs")[i].alias(_qname(p)) for i, p in enumerate(QUARTILES)])
    q = add_fences(q)
    return (
        _names_frame(spark, measures)
        .join(q, "column_name", "left")
        .select(
            F.col("column_name").alias("measure"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            "p25", "p50", "p75", "lower_fence", "upper_fence", "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )


def mode_profile(df: DataFrame, flags: list[str]) -> DataFrame:
    """Most frequent value per flag (lowest on ties), with the count of values."""
    spark = df.sparkSession
    m = modes_from_histogram(value_histogram(df, flags))
    return (
        _names_frame(spark, flags)
        .join(m, "column_name", "left")
        .select("column_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "mode", "_pos")
        .orderBy("_pos")
        .drop("_pos")
    )


def fit_imputation_stats(df: DataFrame, measures: list[str], flags: list[str]) -> DataFrame:
    """Quartiles and fences of the measures and modes of the flags, from one scan.

    One row per column: column_name, kind ('measure' or 'flag'), n, p25, p50,
    p75, lower_fence, upper_fence (NULL for flags) and mode (NULL for measures).
    """
    spark = df.sparkSession
    if not measures + flags:
        return spark.createDataFrame([], STATS_SCHEMA)
    hist = value_histogram(df, measures + flags)
    # Both the quantiles and the modes read the histogram: materialise it so
    # the input is scanned once.
    hist = stable(hist)
    measure_hist = hist.where(F.col("column_name").isin(measures))
    flag_hist = hist.where(F.col("column_name").isin(flags))
    q = add_fences(quantiles_from_histogram(measure_hist))
    m = modes_from_histogram(flag_hist)
    names = _names_frame(spark, measures, "measure").unionByName(_names_frame(spark, flags, "flag").withColumn("_pos", F.col("_pos") + len(measures)))
    stats = (
        names.join(q.withColumnRenamed("n", "n_q"), "column_name", "left")
        .join(m.withColumnRenamed("n", "n_m"), "column_name", "left")
        .select(
            "column_name",
            "kind",
            F.coalesce(F.col("n_q"), F.col("n_m"), F.lit(0)).cast("bigint").alias("n"),
            "p25", "p50", "p75", "lower_fence", "upper_fence",
            F.col("mode").cast("double").alias("mode"),
            "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )
    return stats


@dataclass(frozen=True)
class ColumnStats:
    column_name: str
    kind: str
    n: int
    p25: float | None
    p50: float | None
    p75: float | None
    lower_fence: float | None
    upper_fence: float | None
    mode: float | None


_MAX_STATS_ROWS = 100_000


def collect_stats(stats: DataFrame) -> dict[str, ColumnStats]:
    """Bring the statistics (one row per column) to the driver as literals."""
    rows = stats.limit(_MAX_STATS_ROWS + 1).collect()
    if len(rows) > _MAX_STATS_ROWS:
        raise ValueError("statistics table has more rows than columns could need")
    return {r["column_name"]: ColumnStats(**{k: r[k] for k in ColumnStats.__dataclass_fields__}) for r in rows}
