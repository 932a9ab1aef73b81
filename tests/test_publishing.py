"""Published counts give nothing away, and changes between versions are found where checksums differ."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.plans import changes, inputs, publishing


def gives_away(shown, small):
    """Whether a small count is a combination of the shown ones."""
    rank = np.linalg.matrix_rank(shown) if len(shown) else 0
    return any(np.linalg.matrix_rank(np.vstack([shown, row]) if len(shown) else row[None]) == rank for row in small)


@pytest.mark.parametrize("seed", range(3))
def test_hidden_counts_cannot_be_worked_out(spark, seed):
    draw = random.Random(seed)
    rows = [(draw.choice([None, 0, 1, 2]), draw.choice([0, 1, None]), int(draw.random() < 0.3)) for _ in range(90)] + [(7, 1, 1)] * 2
    columns = ["age_band", "gender", "label"]
    cube = publishing.published_cube(spark.createDataFrame(rows, "age_band int, gender int, label long"), columns).collect()
    finest = sorted(set(rows), key=str)
    counts, vectors = {}, {}
    for r in cube:
        summed = r.summed.split(",")
        inside = [all(c in summed or v == r[c] for c, v in zip(columns, row)) for row in finest]
        key = tuple(r[:4])
        counts[key], vectors[key] = sum(rows.count(row) for row, yes in zip(finest, inside) if yes), np.array(inside, dtype=float)
        assert r.records in (None, counts[key])
    assert len(counts) == len(cube) and any(r.summed == "age_band,gender,label" and r.records == len(rows) for r in cube)
    small = [vectors[k] for k, n in counts.items() if n < 5]
    shown = [vectors[tuple(r[:4])] for r in cube if r.records is not None]
    hidden = [tuple(r[:4]) for r in cube if r.records is None]
    assert small and not gives_away(np.array(shown), small)
    assert all(counts[k] < 5 or gives_away(np.array([*shown, vectors[k]]), small) for k in hidden)


def test_cube_over_gold(spark, odd_dir):
    cube = publishing.cohort_cube_hidden_cells(spark, odd_dir)
    assert cube.columns == ["age_band", "gender", "label", "summed", "records"]
    assert cube.where("summed = 'age_band,gender,label'").first().records == inputs.bronze(spark, odd_dir).count()
    assert cube.where("records < 5").count() == 0


def test_changes_equal_a_full_comparison(spark):
    old = spark.range(1000).select(F.col("id").alias("record_id"), (F.col("id") % 7).alias("a"), F.when(F.col("id") % 3 > 0, F.col("id")).alias("b"))
    new = old.where("record_id NOT BETWEEN 100 AND 104").unionByName(spark.range(2000, 2003).selectExpr("id AS record_id", "1L AS a", "2L AS b"))
    new = new.withColumns({"a": F.when(F.col("record_id") == 500, 99).otherwise(F.col("a")), "b": F.when(F.col("record_id").isin(500, 501), None).otherwise(F.col("b"))})
    got = {r.record_id: (r.change, r.changed_columns) for r in changes.compare_versions(old, new, ["a", "b"]).collect()}
    assert got == {i: ("removed", []) for i in range(100, 105)} | {i: ("added", []) for i in range(2000, 2003)} | {500: ("changed", ["a", "b"])}
    back = {r.record_id: r.change for r in changes.compare_versions(new, old, ["a", "b"]).collect()}
    assert back == {i: {"removed": "added", "added": "removed"}.get(c, c) for i, (c, _) in got.items()}
    assert changes.compare_versions(old, old, ["a", "b"]).count() == 0
    assert changes.compare_versions(old.where("false"), old, ["a", "b"]).where("change = 'added'").count() == 1000


def test_equal_ranges_are_not_read(spark):
    old = spark.range(1000).selectExpr("id AS record_id", "id % 7 AS a")
    (one, sums), (two, other) = (changes.store_version(df, f"gold.{n}", 10) for n, df in (("v1", old), ("v2", old.where("record_id <> 42"))))
    ranges = changes.differing_ranges(sums, other)
    assert ranges == [4] and changes.changed_rows(one, two, ranges, ["a"]).first().record_id == 42
    read = lambda df: df.where(F.col("range").isin(ranges)).select(F.input_file_name().alias("f")).distinct().collect()
    assert all("range=4" in r.f for df in (one, two) for r in read(df))
    plan = changes.changed_rows(one, two, ranges, ["a"])._jdf.queryExecution().toString()
    assert plan.count("PartitionFilters: [isnotnull(range") + plan.count("PartitionFilters: [(range") + plan.count("PartitionFilters: [range") >= 2
