"""What the database source asks of Spark's reader and writer; no database is needed."""

from __future__ import annotations

import pytest

from strata.sources import jdbc

URL = "jdbc:postgresql://host/db"


@pytest.fixture
def reads(spark, monkeypatch):
    """Calls of the reader, which finds keys from 5 to 90, or none in the table ``empty``."""
    calls = []

    def read(self, url, table, **options):
        calls.append((url, table, options))
        bounds = (None, None) if "FROM empty" in table else (5, 90)
        return spark.createDataFrame([bounds], "lo long, hi long")

    monkeypatch.setattr(type(spark.read), "jdbc", read)
    return calls


def test_a_table_is_read_in_key_ranges(spark, reads):
    given = {"user": "reader"}
    jdbc.read_in_ranges(spark, URL, "silver.patients", num_partitions=4, properties=given)
    (_, bounds, _), (url, table, options) = reads
    assert "MIN(record_id)" in bounds and "MAX(record_id)" in bounds and "FROM silver.patients" in bounds
    assert (url, table) == (URL, "silver.patients")
    assert options == {"column": "record_id", "lowerBound": 5, "upperBound": 91, "numPartitions": 4, "properties": {"user": "reader", "fetchsize": "10000"}}
    assert given == {"user": "reader"}


def test_an_empty_table_is_read_without_ranges(spark, reads):
    jdbc.read_in_ranges(spark, URL, "empty")
    assert reads[-1] == (URL, "empty", {"properties": {"fetchsize": "10000"}})


def test_a_write_replaces_the_table_and_turns_nan_into_null(spark, monkeypatch):
    seen = {}
    writer = type(spark.range(0).write)
    monkeypatch.setattr(writer, "mode", lambda self, mode: seen.update(mode=mode) or self)
    monkeypatch.setattr(writer, "option", lambda self, key, value: seen.update({key: value}) or self)
    monkeypatch.setattr(writer, "jdbc", lambda self, url, table, properties: seen.update(url=url, table=table, rows=self._df.collect()))
    df = spark.createDataFrame([(1, float("nan"), "a"), (2, 1.5, None), (3, None, "NaN")], "id long, `a.b` double, word string")
    jdbc.write_replacing(df, URL, "gold.patients")
    assert [tuple(r) for r in seen.pop("rows")] == [(1, None, "a"), (2, 1.5, None), (3, None, "NaN")]
    assert seen == {"mode": "overwrite", "truncate": "true", "url": URL, "table": "gold.patients"}
