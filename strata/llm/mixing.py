"""Mixing sources to target weights by pivotal dependent rounding.

A source is to supply a target number of words, so each of its documents is
wanted ``target / source size`` times. The whole part is taken as it is. The
fractional parts are rounded together: two open documents exchange copy
probability, at random but with unchanged expectation and an unchanged sum of
words, until one of them is at 0 or 1. One document per chunk stays open; the
open documents of neighbouring chunks meet in the next round, and so on up a
tree. A source so misses its target by less than one document.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from strata.llm.frames import free_name, unit_interval
from strata.operators.running import bounded_broadcast, running_total
from strata.session import stable

CHUNK_ROWS = 4_000  # documents rounded by one task before their remainder is handed on
FAN_IN = 32  # chunks whose remainders meet in one task of the next round


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Share the words of all sources among them by weight.

    ``sources`` has ``source``, unique, and ``source_size``. Sources in code
    point order, null last, take the weights in turn. No target exceeds ``most``
    times its source; what lies above is shared again among the others by weight.
    Returns ``sources`` with ``target``. Without any words all targets are 0.
    """
    ranked = running_total(
        sources.select("source", "source_size", F.lit(1).alias("g"), F.lit(1).alias("one"), F.struct(F.col("source").isNull().alias("n"), F.coalesce("source", F.lit("")).alias("s")).alias("place")),
        ["g"], "place", ["one"],
    )
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.col("cum_one") - 1) % len(weights) + 1).cast("int"))
    weighted = ranked.select("source", "source_size", "g", turn.cast("long").alias("weight"), (F.col("source_size") * most).alias("bound"), F.col("cum_one").alias("rank"))
    # Sources reach their bound in the order of bound / weight: find the first that does not.
    filled = running_total(weighted.withColumn("level", F.struct((F.col("bound") / F.col("weight")).alias("at"), "rank")), ["g"], "level", ["bound", "weight", "source_size"])
    level = (F.col("total_source_size") - F.col("cum_bound") + F.col("bound")) / (F.col("total_weight") - F.col("cum_weight") + F.col("weight"))
    share = filled.where(level <= F.col("level.at") * (1 + 1e-12)).agg(F.min_by(level, "level")).first()[0] or 0.0
    return weighted.select("source", "source_size", F.least(F.col("bound"), F.lit(share) * F.col("weight")).alias("target"))


def mix(docs: DataFrame, size: str, order: list[str], source: str = "source", seed: int = 17,
        weights: tuple[int, ...] = (5, 2, 1), most: int = 3, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Decide how many copies of each row the mix takes.

    ``size`` names the column with a row's words and ``order`` the columns that
    tell rows apart; rows that agree in them are interchangeable. Returns the
    rows with ``copies`` (0 to ``most``), ``source_size`` and ``target`` in a
    struct column ``mix``. Rows without words get whole copies only. Results
    depend on the rows and the seed, not on partitioning. ``docs`` is read three
    times; checkpoint it first if it is costly and narrow.
    """
    at = free_name(docs, "mix")
    place = F.xxhash64(F.lit(seed), *order)
    rows = docs.select(F.col(source).alias("source"), F.col(size).cast("long").alias("size"))
    totals = stable(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")))
    targets = source_targets(totals.select("source", "source_size"), weights, most)
    wanted = F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    plan = stable(
        targets.join(totals.select(F.col("source").alias("s"), "rows"), F.col("source").eqNullSafe(F.col("s")))
        .select("source", "source_size", "target", wanted.alias("wanted"), F.ceil(F.col("rows") / chunk_rows).alias("chunks"))
    )
    most_chunks = plan.agg(F.max("chunks")).first()[0] or 1

    def dealt(frame: DataFrame, carried: list) -> DataFrame:
        """Rows with their chunk and copy probability, each chunk together and in order."""
        p = plan.select(F.struct("*").alias(at))
        joined = frame.join(bounded_broadcast(p), frame[source].eqNullSafe(F.col(f"{at}.source")))
        chunk = F.floor(unit_interval(place) * F.col(f"{at}.chunks"))
        whole = F.floor(F.col(f"{at}.wanted"))
        return joined.select(
            F.xxhash64(F.lit(seed), source, F.col(source).isNull()).alias("group"), chunk.alias("chunk"), F.col(f"{at}.chunks").alias("chunks"),
            place.alias("place"), F.col(size).cast("long").alias("size"), whole.alias("whole"), (F.col(f"{at}.wanted") - whole).alias("part"), *carried,
        )

    # The remainders climb the tree on their own; they are few, at most one per chunk.
    left = stable(_round(dealt(docs, []), seed).where("open").drop("copies", "open"))
    decided = None
    chunks = most_chunks
    climbing = left.withColumn("first_chunk", F.col("chunk"))
    while chunks > 1:
        chunks = math.ceil(chunks / FAN_IN)
        climbing = climbing.withColumn("chunk", F.floor(F.col("chunk") / FAN_IN)).withColumn("chunks", F.ceil(F.col("chunks") / FAN_IN))
        done = stable(_round(climbing, seed + chunks))
        closed = done.where("NOT open").select("group", "first_chunk", "copies")
        decided = closed if decided is None else decided.unionByName(closed)
        climbing = done.where("open").drop("copies", "open")

    row, told = F.struct(*[F.col(c) for c in docs.columns]).alias("row"), F.struct(f"{at}.source_size", f"{at}.target").alias("told")
    out = _round(dealt(docs, [row, told]), seed)
    copies = F.col("copies")
    if decided is not None:
        late = decided.select(F.col("group").alias("g"), F.col("first_chunk").alias("c"), F.col("copies").alias("late"))
        out = out.join(bounded_broadcast(late), F.col("open") & (F.col("group") == F.col("g")) & (F.col("chunk") == F.col("c")), "left")
        copies = F.when(F.col("open"), F.col("late")).otherwise(copies)
    return out.select("row.*", F.struct(copies.alias("copies"), "told.source_size", "told.target").alias(at))


def _round(rows: DataFrame, seed: int) -> DataFrame:
    """One level of the tree: adds ``copies`` and ``open``, true for a chunk's remainder, and updates ``part``."""
    ordered = rows.repartition("group", "chunk").sortWithinPartitions("group", "chunk", "place", "size")
    schema = StructType([*rows.schema.fields, StructField("copies", LongType()), StructField("open", BooleanType())])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, draw, last_chunks = None, None, 1
        held = None  # the open row: its batch, its place there, its words and its copy probability

        def close() -> None:
            # A source's last remainder is rounded on its own; others wait for the next level.
            if held is not None:
                batch, i, _, part = held
                if last_chunks <= 1:
                    batch.copies[i] += draw.random() < part
                else:
                    batch.open[i], batch.part[i] = True, part

        for arrow in batches:
            kept = held[0] if held else None
            batch = _Batch(arrow)
            columns = [arrow.column(c).to_pylist() for c in ("group", "chunk", "chunks", "size")]
            for i, (group, chunk, chunks, size) in enumerate(zip(*columns)):
                if (group, chunk) != key:
                    close()
                    key, held, last_chunks = (group, chunk), None, chunks
                    draw = random.Random(f"{seed}:{group}:{chunk}")
                part = batch.part[i]
                if part <= 0 or size <= 0:
                    continue
                if held is None:
                    held = (batch, i, size, part)
                    continue
                other, j, other_size, other_part = held
                # Words that can move either way until one document is at 0 or 1.
                up = min(size * (1 - part), other_size * other_part)
                down = min(size * part, other_size * (1 - other_part))
                moved = up if draw.random() * (up + down) < down else -down
                part, other_part = part + moved / size, other_part - moved / other_size
                if abs(part - round(part)) <= abs(other_part - round(other_part)):
                    batch.copies[i] += round(part)
                    held = (other, j, other_size, other_part)
                else:
                    other.copies[j] += round(other_part)
                    held = (batch, i, size, part)
                if not 1e-9 < held[3] < 1 - 1e-9:
                    held[0].copies[held[1]] += round(held[3])
                    held = None
            # Hand the batch on, but for the open row, of which the next batch may decide.
            if kept is not None and (held is None or held[0] is not kept):
                yield kept.told()
            if held is not None and held[0] is batch:
                alone = batch.alone(held[1])
                yield batch.told(without=held[1])
                held = (alone, 0, *held[2:])
            else:
                yield batch.told()
        if held is not None:
            close()
            yield held[0].told()

    return ordered.mapInArrow(settle, schema)


class _Batch:
    """Rows of an Arrow batch with the copies decided so far."""

    def __init__(self, arrow: pa.RecordBatch) -> None:
        self.arrow = arrow
        self.copies = arrow.column("whole").to_pylist()
        self.part = arrow.column("part").to_pylist()
        self.open = [False] * arrow.num_rows

    def alone(self, i: int) -> _Batch:
        return _Batch(self.arrow.slice(i, 1))

    def told(self, without: int | None = None) -> pa.RecordBatch:
        names = self.arrow.schema.names
        columns = [pa.array(self.part, pa.float64()) if n == "part" else self.arrow.column(n) for n in names]
        out = pa.RecordBatch.from_arrays([*columns, pa.array(self.copies, pa.int64()), pa.array(self.open, pa.bool_())], [*names, "copies", "open"])
        return out if without is None else out.filter(pa.array([i != without for i in range(out.num_rows)], pa.bool_()))
