"""What changed between two versions of the gold table.

Each version is stored in ranges of record ids with a checksum for each. Only ranges
whose checksums differ are read again and compared row by row.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.marks import row_mark
from strata.layout import CLINICAL_LAYOUT, Layout
from strata.plans import inputs
from strata.plans.refine import KEY, bronze_to_silver, silver_to_gold
from strata.plans.withdrawal import CONSOLIDATED_EXPORT
from strata.sources.tables import overwrite_table

REFRESHED = datetime(2026, 6, 1, tzinfo=timezone.utc)
RANGES = 256  # of record ids, at most, in which a version is stored


def store_version(gold: DataFrame, table: str, width: int, data_dir: str = "") -> tuple[DataFrame, DataFrame]:
    """Store gold rows in ranges of ``width`` ids; returns the rows and the checksum of each range."""
    ranged = gold.withColumn("range", F.floor(F.col(KEY) / width))
    stored = overwrite_table(ranged, table, data_dir, partition_by="range").frame
    # A sum of row hashes doesn't depend on the order of rows; its remainder fits a long.
    total = lambda seed: F.pmod(F.sum(row_mark(gold.columns, seed).cast("decimal(38,0)")), F.lit(2**62).cast("decimal(38,0)")).cast("long")
    sums = stored.groupBy(F.col("range").cast("long").alias("range")).agg(F.count(F.lit(1)).alias("rows"), total(1).alias("first"), total(2).alias("second"))
    return stored, overwrite_table(sums, f"{table}_checksums", data_dir).frame


def differing_ranges(old_sums: DataFrame, new_sums: DataFrame) -> list[int]:
    """Ranges that differ between two versions or that only one of them has."""
    once = old_sums.unionByName(new_sums).groupBy(*old_sums.columns).count().where("count = 1")
    return sorted(row.range for row in once.select("range").distinct().collect())  # at most RANGES for a version


def changed_rows(old: DataFrame, new: DataFrame, ranges: list[int], columns: list[str]) -> DataFrame:
    """Records that were added, removed or changed, looked for in the given ranges of stored versions only."""
    side = lambda df, name: df.where(F.col("range").isin(ranges)).select(KEY, F.struct(*columns).alias(name))
    both = side(old, "old").join(side(new, "new"), KEY, "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]
    names = F.when(change == "changed", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    return both.select(KEY, change.alias("change"), names.alias("changed_columns")).where("change <> 'changed' OR size(changed_columns) > 0")


def compare_versions(old: DataFrame, new: DataFrame, columns: list[str], data_dir: str = "") -> DataFrame:
    """Store two versions of gold and list the records that differ between them."""
    highest = max(df.agg(F.coalesce(F.max(KEY), F.lit(0))).first()[0] for df in (old, new))
    width = max(1, -(-(highest + 1) // RANGES))
    (old, old_sums), (new, new_sums) = (store_version(df, f"gold.{name}_version", width, data_dir) for df, name in ((old, "old"), (new, "new")))
    return changed_rows(old, new, differing_ranges(old_sums, new_sums), columns)


def gold_changes(
    spark: SparkSession, data_dir: str, refreshed: datetime = REFRESHED, withdrawn: str = CONSOLIDATED_EXPORT, layout: Layout = CLINICAL_LAYOUT
) -> DataFrame:
    """How gold differs between a refresh at a given time and today, a source file having been withdrawn since."""
    bronze, rules = inputs.bronze(spark, data_dir), inputs.band_rules(spark, data_dir)
    gold = lambda rows: silver_to_gold(bronze_to_silver(rows, layout), rules, layout)
    before = gold(bronze.where(F.col("loaded_at") <= F.lit(refreshed)))
    after = gold(bronze.where(~F.col("source_file").eqNullSafe(F.lit(withdrawn))))
    return compare_versions(before, after, layout.names, data_dir)
