"""Quantile, fence and mode definitions, and running totals against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from strata.operators import stats as st
from strata.operators.running import running_total
from strata.plans.refine import impute_measure
from strata.operators.stats import ColumnStats


def _profile(spark, values):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")
    return st.quartile_profile(df, ["x"]).first()


def test_quartiles_are_data_values(spark):
    r = _profile(spark, [10, 12, 14, 16, 100, None])
    assert (r.n, r.p25, r.p50, r.p75, r.lower_fence, r.upper_fence) == (5, 12, 14, 16, 6, 22)
    assert _profile(spark, [1, 2, 3, 4]).p50 == 2
    empty = _profile(spark, [None, float("nan")])
    assert empty.n == 0 and empty.p50 is None


def _impute(spark, values):
    df = spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate(values)], "i int, x double")
    r = st.quartile_profile(df, ["x"]).first()
    s = ColumnStats("x", "measure", r.n, r.p25, r.p50, r.p75, r.lower_fence, r.upper_fence, None)
    return [row[0] for row in df.orderBy("i").select(impute_measure(F.col("x"), s, "double")).collect()]


def test_median_imputation_and_outliers(spark):
    assert _impute(spark, [10, 12, 14, 16, 100, None]) == [10, 12, 14, 16, 14, 14]
    assert _impute(spark, [6, 12, 14, 16, 22]) == [6, 12, 14, 16, 22]
    assert _impute(spark, [5, 5, 5, 5, 6]) == [5, 5, 5, 5, 5]


def test_modes_prefer_lowest_on_ties(spark):
    df = spark.createDataFrame([(1.0, 0.0, 1.0), (1.0, 1.0, float("nan")), (0.0, None, float("nan")), (None, None, None)], "a double, b double, c double")
    got = {r.column_name: (r.n, r.mode) for r in st.mode_profile(df, ["a", "b", "c"]).collect()}
    assert got == {"a": (3, 1.0), "b": (2, 0.0), "c": (1, 1.0)}


def test_running_total_matches_brute_force(spark):
    rnd = random.Random(7)
    # One hot group holding most rows, several small ones, and a single-row group.
    rows = [("hot", float(i), rnd.randint(1, 5)) for i in range(3000)]
    rows += [(f"g{g}", float(rnd.randint(0, 10_000)) + g / 10, rnd.randint(1, 3)) for g in range(20) for _ in range(30)]
    rows += [("single", 1.0, 4)]
    dedup = {}
    for g, v, c in rows:
        dedup[(g, v)] = dedup.get((g, v), 0) + c
    df = spark.createDataFrame([(g, v, c) for (g, v), c in dedup.items()], "g string, v double, c bigint").repartition(5)
    got = {(r.g, r.v): (r.cum_c, r.total_c) for r in running_total(df, ["g"], "v", ["c"]).collect()}
    expected = {}
    for g in {k[0] for k in dedup}:
        items = sorted((v, c) for (gg, v), c in dedup.items() if gg == g)
        total, acc = sum(c for _, c in items), 0
        for v, c in items:
            acc += c
            expected[(g, v)] = (acc, total)
    assert got == expected


def test_sketch_quartiles_within_rank_error(spark):
    rnd = random.Random(3)
    values = [rnd.gauss(100, 15) for _ in range(20_000)] + [None] * 10
    df = spark.createDataFrame([(v,) for v in values], "x double")
    r = st.approx_quartile_profile(df, ["x"]).first()
    data = sorted(v for v in values if v is not None)
    n = len(data)
    assert r.n == n
    for q, est in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
        assert est in data
        below = sum(1 for v in data if v < est)
        at_or_below = sum(1 for v in data if v <= est)
        assert below - n / 10_000 <= q * n <= at_or_below + n / 10_000
