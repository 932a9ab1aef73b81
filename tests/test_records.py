"""Current loads, linked records and leak-free splits against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations
from strata.functions.marks import row_mark


def test_marks_tell_where_a_value_is_missing(spark):
    rows = [(1, None, "a"), (None, 1, "a"), (1, None, "a"), (1, 1, None), (None, None, None)]
    marks = [tuple(r) for r in spark.createDataFrame(rows, "x int, y int, z string").select(row_mark(["x", "y", "z"], 1), row_mark(["x", "y", "z"], 2)).collect()]
    assert marks[0] == marks[2] and len(set(marks)) == 4 and all(one != other for one, other in marks)
