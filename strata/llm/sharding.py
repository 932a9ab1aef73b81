"""Sharding a corpus so that every shard matches the mixture of its sources.

Proportional stratified interleaving: the rows of each source are shuffled by a
seeded hash and ranked; a row's rank as a fraction of its source says where in
the whole corpus it belongs. Sorted by that fraction, every stretch of rows holds
the sources in their overall proportions, and equal stretches are the shards.
Ranks are counted by buckets of the hash and of the fraction, both of which are
even, so no source and no sort is left to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.frames import free_name, unit_interval
from strata.operators.running import bounded_broadcast
from strata.session import stable


def _ranks(rows: DataFrame, group: list[str], bucket: str, order: list[Column]) -> DataFrame:
    """Number the rows of each group from 0 by bucket, then by ``order``, as ``rank``."""
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*group, F.col(bucket).alias("_b")).agg(F.count("*").alias("_m"))
    starts = counts.select(*[F.col(g).alias(f"_{g}") for g in group], "_b", F.coalesce(F.sum("_m").over(before), F.lit(0)).alias("_start"))
    same = F.col(bucket) == F.col("_b")
    for g in group:
        same &= F.col(g) == F.col(f"_{g}")
    inside = F.row_number().over(Window.partitionBy(*group, bucket).orderBy(*order))
    return rows.withColumn("_inside", inside).join(bounded_broadcast(starts), same).select(*rows.columns, (F.col("_start") + F.col("_inside") - 1).alias("rank"))


def interleave(docs: DataFrame, shards: int, order: list[str], source: str = "source", seed: int = 29, bucket_rows: int = 5_000) -> DataFrame:
    """Assign each row a shard (from 0) and a gapless slot in it.

    Shard sizes differ by one row at most. ``order`` names the columns that tell
    rows apart: rows that agree in them are interchangeable. Null is a source of
    its own, and with fewer rows than shards some shards stay empty. Adds a
    struct column ``placed`` with ``shard`` and ``slot``. Rows are shuffled and
    checkpointed, so pass ids and measures here, not texts.
    """
    at = free_name(docs, "placed")
    rows = docs.select(
        F.struct(*[F.col(c) for c in docs.columns]).alias("row"),
        F.xxhash64(F.lit(seed), source, F.col(source).isNull()).alias("group"),
        unit_interval(F.xxhash64(F.lit(seed), *order)).alias("place"),
    )
    ties = [F.col("row")[c] for c in order]
    counts = rows.groupBy(F.col("group").alias("g")).agg(F.count("*").alias("n"))
    rows = rows.join(bounded_broadcast(counts), F.col("group") == F.col("g")).drop("g")
    rows = rows.withColumn("bucket", F.floor(F.col("place") * F.ceil(F.col("n") / bucket_rows)))
    rows = _ranks(rows, ["group"], "bucket", [F.col("place"), *ties])

    total = counts.agg(F.sum("n")).first()[0] or 1
    rows = rows.select("row", "group", ((F.col("rank") + 0.5) / F.col("n")).alias("place"), F.lit(0).alias("all"))
    rows = stable(rows.withColumn("bucket", F.floor(F.col("place") * -(-total // bucket_rows))))
    rows = _ranks(rows, ["all"], "bucket", [F.col("place"), F.col("group")])
    shard = F.expr(f"rank * {shards} DIV {total}")
    first = F.expr(f"(shard * {total} + {shards - 1}) DIV {shards}")
    return rows.withColumn("shard", shard).select("row.*", F.struct("shard", (F.col("rank") - first).alias("slot")).alias(at))
