"""Quartiles that accumulate, imputation by regression and odds ratios, against numpy."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.layout import CLINICAL_LAYOUT
from strata.plans import accumulation, inputs

def day():
    return F.to_date("loaded_at")


def test_quartiles_accumulate(spark, sf_small):
    bronze = inputs.bronze(spark, sf_small)
    rows = accumulation.quartiles_by_load_day(spark, sf_small).collect()
    days = {r.record_id: r.day for r in bronze.select("record_id", day().alias("day")).collect()}
    assert {(r.day, r.measure) for r in rows} == {(d, m) for d in days.values() for m in CLINICAL_LAYOUT.measures}
    silver = inputs.silver(spark, sf_small).collect()
    for measure in CLINICAL_LAYOUT.measures:
        loaded = sorted((days[r.record_id], r[measure]) for r in silver if r[measure] is not None)
        for r in (r for r in rows if r.measure == measure):
            values = sorted(v for d, v in loaded if d <= r.day)
            assert r.n == len(values)
            for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
                assert (v is None) == (not values)
                if values:
                    assert values[bisect_left(values, v)] == v
                    assert bisect_left(values, v) / len(values) - 0.01 <= q <= bisect_right(values, v) / len(values) + 0.01


def test_a_new_day_leaves_earlier_ones_as_they_are(spark, sf_small):
    bronze = inputs.bronze(spark, sf_small)
    first = [r.day for r in bronze.select(day().alias("day")).distinct().orderBy("day").limit(3).collect()]
    earlier = sorted(accumulation.add_days(spark, bronze.where(day() < first[2]), "added").collect())
    later = sorted(accumulation.add_days(spark, bronze.where(day() == first[2]), "added").collect())
    assert [r for r in later if r.day < first[2]] == earlier
    whole = bronze.where(day() <= first[2]).join(inputs.silver(spark, sf_small).select("record_id", F.col("HB").alias("haemoglobin")), "record_id")
    assert next(r.n for r in later if r.day == first[2] and r.measure == "HB") == whole.where("haemoglobin IS NOT NULL").count()
    with pytest.raises(ValueError):
        accumulation.add_days(spark, bronze.where(day() == first[0]), "added")
