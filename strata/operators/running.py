"""Running totals within groups, computed without gathering a group in one task.

A window ``sum(...) OVER (PARTITION BY g ORDER BY o)`` sends every row of a
group to a single task, so one hot group (say a model run holding a third of
all scores) would serialise the job. Instead the rows are range-partitioned on
``(g, o)``, each partition totals its slice of every group, and each slice
adds the totals of the slices before it. Only the per-slice totals (at most
partitions + groups rows) are combined across partitions.

Input rows must be unique in ``group_cols + [order_col]`` (aggregate first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import stable

_PART = "_slice"
_MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = _MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def running_total(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_cols: list[str],
    prefix: str = "cum_",
    total_prefix: str = "total_",
) -> DataFrame:
    """Add inclusive running sums ``cum_<v>`` and group totals ``total_<v>``.

    Sums run over ``order_col`` ascending within each group.
    """
    ranged = df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in group_cols + [order_col]])
    # The slice number must not change if the input is recomputed.
    ranged = stable(ranged.withColumn(_PART, F.spark_partition_id()))

    slice_totals = ranged.groupBy(*group_cols, _PART).agg(*[F.sum(v).alias(f"_slice_{v}") for v in value_cols])
    before = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = slice_totals.select(
        *group_cols,
        _PART,
        *[F.coalesce(F.sum(f"_slice_{v}").over(before), F.lit(0)).alias(f"_offset_{v}") for v in value_cols],
        *[F.sum(f"_slice_{v}").over(whole).alias(f"{total_prefix}{v}") for v in value_cols],
    )
    joined = ranged.join(bounded_broadcast(offsets), on=[*group_cols, _PART], how="inner")
    local = Window.partitionBy(*group_cols, _PART).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    out = joined.select(
        *df.columns,
        *[(F.col(f"_offset_{v}") + F.sum(v).over(local)).alias(f"{prefix}{v}") for v in value_cols],
        *[F.col(f"{total_prefix}{v}") for v in value_cols],
    )
    return out
