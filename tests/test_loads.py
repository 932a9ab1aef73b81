"""Splits, current versions, batch merges and duplicate detection on made-up rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from strata.operators.split import assign_split, split_weights, uniform_hash

import pytest


def test_split_is_seeded_hash_and_partition_proof(spark):
    ids = spark.range(0, 2000).withColumnRenamed("id", "record_id")
    a = {r.record_id: r.split for r in assign_split(ids, train_size=0.7, test_size=0.2).collect()}
    b = {r.record_id: r.split for r in assign_split(ids.repartition(7).orderBy(F.rand(1)), train_size=0.7, test_size=0.2).collect()}
    assert a == b and set(a.values()) == {"train", "test"} and len(a) == 2000
    for rid in (0, 1, 123, 1999):
        u = int(hashlib.md5(f"123:{rid}".encode()).hexdigest()[:8], 16) / 2**32
        assert a[rid] == ("train" if u < 0.7 / 0.9 else "test")
    got = ids.where(F.col("record_id") == 5).select(uniform_hash(F.col("record_id"), 123)).first()[0]
    assert got == int(hashlib.md5(b"123:5").hexdigest()[:8], 16) / 2**32


def test_split_sizes_must_be_positive():
    with pytest.raises(ValueError):
        split_weights(0.8, 0)
    with pytest.raises(ValueError):
        split_weights("{{ params.size }}", 0.2)


def _loads(spark, rows):
    return spark.createDataFrame(
        rows, "record_id bigint, source_file string, source_row bigint, loaded_at timestamp, HB string, VIH double"
    )


def _ts(h):
    import datetime as dt

    return dt.datetime(2026, 1, 1, h, 15)


# Made-up loads: the same source row loaded three times, a tie on load time,
# a file name differing only by a trailing space, NULL and NaN values.
ROWS = [
    (1, "a.xlsx", 1, _ts(1), "13,5", 0.0),
    (2, "a.xlsx", 1, _ts(3), "13,5", 0.0),
    (3, "a.xlsx", 1, _ts(3), None, float("nan")),
    (4, "a.xlsx ", 1, _ts(2), "12", 1.0),
    (5, "b.xlsx", 7, _ts(1), None, float("nan")),
    (6, "b.xlsx", 7, _ts(4), None, float("nan")),
]
