"""Relational tables read in parallel key ranges and replaced whole.

A table is read as ``num_partitions`` contiguous ranges of a numeric key; the
bounds come from one ``MIN``/``MAX`` query pushed to the database, and Spark
adds the first and last range's open ends, so every row is read exactly once
whatever the number of ranges. Writes replace the table (``overwrite`` with
``truncate`` keeps the table's definition where the database allows it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest key, computed by the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return (None, None) if row is None else (row["lo"], row["hi"])


def read_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    key: str = "record_id",
    num_partitions: int = 8,
    properties: dict | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` through ``url`` as ``num_partitions`` parallel key ranges."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    lo, hi = key_bounds(spark, url, table, key, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1, numPartitions=max(1, num_partitions), properties=props)


def write_replacing(df: DataFrame, url: str, table: str, properties: dict | None = None, nan_as_null: bool = True) -> None:
    """Replace ``table`` with ``df``. NaN, which many databases reject, is written as NULL."""
    out = df
    if nan_as_null:
        out = df.select(
            *[
                F.when(~F.isnan(F.col(f"`{f.name}`")), F.col(f"`{f.name}`")).alias(f.name) if f.dataType.typeName() in ("double", "float") else F.col(f"`{f.name}`")
                for f in df.schema.fields
            ]
        )
    out.write.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=properties or {})
