"""Reports over gold records: embolism rates by band, cohort summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.layout import CLINICAL_LAYOUT, Layout
from strata.plans import inputs


def label_counts(label: str = "TEP") -> list[Column]:
    """records, labelled (non-null label), positives (label = 1)."""
    return [
        F.count(F.lit(1)).alias("records"),
        F.count(F.col(label)).alias("labelled"),
        F.count(F.when(F.col(label) == 1, True)).alias("positives"),
    ]


def rate(num: str, den: str) -> Column:
    """num / den as a double, NULL when den is 0."""
    return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den))


def embolism_rate_by_band(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Embolism rate per (age band, haemoglobin band) of gold records."""
    g = inputs.gold(spark, data_dir, layout, [layout.age, "HB", layout.label])
    return (
        g.groupBy(F.col(layout.age).alias("age_band"), F.col("HB").alias("hb_band"))
        .agg(*label_counts(layout.label))
        .withColumn("rate", rate("positives", "labelled"))
    )


def band_distribution(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Records, labelled, positives and rate per band code of age and each measure."""
    banded = layout.banded
    g = inputs.gold(spark, data_dir, layout, [*banded, layout.label])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("code")) for c in banded]))
    long = g.select(pairs.alias("b"), F.col(layout.label)).select("b.measure", "b.code", layout.label)
    return long.groupBy("measure", "code").agg(*label_counts(layout.label)).withColumn("rate", rate("positives", "labelled"))


def cohort_summary(spark: SparkSession, data_dir: str, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Counts, embolism rate and comorbidity share per (age band, gender code)."""
    g = inputs.gold(spark, data_dir, layout, [layout.age, layout.category, layout.derived, layout.label])
    comorbid = F.col(layout.derived)
    return g.groupBy(F.col(layout.age).alias("age_band"), F.col(layout.category).alias("gender")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col(layout.label) == 1, True)).alias("positives"),
        F.count(F.col(layout.label)).alias("labelled"),
        F.try_divide(F.count(F.when(comorbid == 1, True)), F.count(comorbid)).cast("double").alias("comorbid_share"),
    )


# Reference SQL (DuckDB dialect) for the reports above.
def _gold_sql(tail: str) -> str:
    from strata.plans.refine import GOLD_CTES

    return "WITH " + GOLD_CTES + "\n" + tail


_LABEL_COUNTS_SQL = (
    "CAST(count(*) AS BIGINT) AS records, CAST(count(TEP) AS BIGINT) AS labelled, "
    "CAST(count(*) FILTER (WHERE TEP = 1) AS BIGINT) AS positives, "
    "CASE WHEN count(TEP) > 0 THEN CAST(count(*) FILTER (WHERE TEP = 1) AS DOUBLE) / count(TEP) END AS rate"
)
EMBOLISM_RATE_BY_BAND_SQL = _gold_sql(f"SELECT Edad AS age_band, HB AS hb_band, {_LABEL_COUNTS_SQL} FROM gold GROUP BY Edad, HB")
BAND_DISTRIBUTION_SQL = _gold_sql(
    "SELECT measure, code, "
    + _LABEL_COUNTS_SQL
    + " FROM ("
    + " UNION ALL ".join(f"SELECT '{c}' AS measure, {c} AS code, TEP FROM gold" for c in CLINICAL_LAYOUT.banded)
    + ") GROUP BY measure, code"
)
COHORT_SUMMARY_SQL = _gold_sql(
    "SELECT Edad AS age_band, Genero AS gender, CAST(count(*) AS BIGINT) AS records, "
    "CAST(count(*) FILTER (WHERE TEP = 1) AS BIGINT) AS positives, CAST(count(TEP) AS BIGINT) AS labelled, "
    "CASE WHEN count(Otra_Enfermedad) > 0 THEN CAST(count(*) FILTER (WHERE Otra_Enfermedad = 1) AS DOUBLE) / count(Otra_Enfermedad) END AS comorbid_share "
    "FROM gold GROUP BY Edad, Genero"
)
