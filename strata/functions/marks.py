"""Numbers that tell rows apart without comparing them column by column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_mark(columns: list[str], seed: int = 0) -> Column:
    """A 64-bit number for the values of columns in their order; null is a value of its own.

    Rows with equal values have equal marks. Marks with different seeds are independent.
    """
    return F.xxhash64(F.lit(seed), *[part for c in columns for part in (F.col(c).isNull(), F.col(c))])
