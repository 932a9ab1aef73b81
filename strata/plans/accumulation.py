"""Quartiles of the measures as loads accumulate, kept up to date without reading old rows again.

A table holds one quantile sketch for each measure and day of loading, over all rows up
to the end of that day. A new day starts from the last sketch, so only its own rows are
read, and results of earlier days stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.layout import CLINICAL_LAYOUT, Layout
from strata.operators.stats import QUARTILES
from strata.plans import inputs
from strata.plans.refine import bronze_to_silver, carried, carrying
from strata.sources.tables import overwrite_table, read_table, table_exists

SKETCH_TABLE = "silver.measure_sketches"
SKETCH_SIZE = 1000  # values kept on the top level; a quantile's rank is then off by about 0.3%


def with_days(known: DataFrame | None, silver: DataFrame, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """The sketches of ``known`` and those of later days: (day, measure, n, sketch).

    ``silver`` has the layout's columns and ``day``; a day must come whole and after all known ones.
    """
    value = F.struct(F.array(*[F.col(m).cast("double") for m in layout.measures]).alias("values"))["values"]
    long = silver.select("day", F.posexplode(value).alias("place", "value"))
    measure = F.get(F.array(*map(F.lit, layout.measures)), F.col("place")).alias("measure")
    days = long.withColumn("value", F.when(~F.isnan("value"), F.col("value"))).groupBy("day", "place").agg(
        F.count("value").alias("n"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")
    ).select("day", measure, "n", "sketch")
    if known is not None:
        last, first = known.agg(F.max("day")).first()[0], days.agg(F.min("day")).first()[0]
        if first is not None and last is not None and first <= last:
            raise ValueError(f"{first} is not after {last}, the last day known")
        days = days.unionByName(known.where(F.col("day") == F.lit(last)))
    so_far = Window.partitionBy("measure").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    summed = days.select("day", "measure", F.sum("n").over(so_far).alias("n"), F.kll_merge_agg_double("sketch").over(so_far).alias("sketch"))
    return summed if known is None else known.unionByName(summed.where(F.col("day") > F.lit(last)))


def add_days(spark: SparkSession, bronze: DataFrame, data_dir: str = "", layout: Layout = CLINICAL_LAYOUT, rebuild: bool = False) -> DataFrame:
    """Take the loads of new days into the stored sketches and return all quartiles."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))
    silver = carried(bronze_to_silver(carrying(bronze, day=day), layout))
    known = read_table(spark, SKETCH_TABLE, data_dir) if not rebuild and table_exists(spark, SKETCH_TABLE, data_dir) else None
    stored = overwrite_table(with_days(known, silver, layout), SKETCH_TABLE, data_dir).frame
    at = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(f"p{100 * q:.0f}") for q in QUARTILES]
    return stored.select("day", "measure", "n", *at)


def quartiles_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of each measure over all rows loaded up to the end of each day."""
    return add_days(spark, inputs.bronze(spark, data_dir), data_dir, rebuild=True)
