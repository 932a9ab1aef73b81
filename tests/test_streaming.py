"""Streaming jobs over small made-up file drops, stopped and restarted."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time


from strata.sources.tables import read_table
from strata.streaming import jobs

SCHEMA = "record_id bigint, loaded_at timestamp, recorded_at timestamp, TEP bigint"


def _drop(spark, folder, name, rows, mtime):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (mtime, mtime))


def _ts(day, hour, minute=0):
    return dt.datetime(2026, 1, day, hour, minute)


def test_append_survives_restart_exactly_once(spark):
    root = tempfile.mkdtemp(prefix="strata-stream-")
    src, sink, ckpt = (os.path.join(root, p) for p in ("src", "sink", "ckpt"))
    os.makedirs(src)
    base = time.time() - 100
    for i in range(4):
        _drop(spark, src, f"b{i}", [(i * 10 + k, _ts(1 + i, 1), _ts(1 + i, 0), k % 2) for k in range(5)], base + i)
    schema = spark.read.parquet(os.path.join(src, "b0")).schema
    first = jobs.bronze_ingest(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*"), sink, ckpt, available_now=False)
    while not first.recentProgress:
        time.sleep(0.2)
    first.stop()
    jobs.bronze_ingest(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*"), sink, ckpt).awaitTermination()
    got = sorted(r.record_id for r in spark.read.parquet(sink).collect())
    assert got == sorted(i * 10 + k for i in range(4) for k in range(5))


def test_hourly_counts_apply_lateness_per_load_batch(spark):
    root = tempfile.mkdtemp(prefix="strata-stream-")
    src, out, ckpt = (os.path.join(root, p) for p in ("src", "out", "ckpt"))
    os.makedirs(src)
    base = time.time() - 100
    # Made-up loads: batch 2 carries a row 3 days older than anything seen,
    # batch 3 a row 47 hours older than the largest entry time so far.
    batches = [
        [(1, _ts(5, 10, 15), _ts(5, 9), 1), (2, _ts(5, 10, 15), _ts(5, 10), 0)],
        [(3, _ts(5, 11, 15), _ts(2, 9), 1), (4, _ts(5, 11, 15), _ts(5, 11), 1)],
        [(5, _ts(5, 12, 15), _ts(3, 12), 1), (6, _ts(5, 12, 15), None, 1)],
        [(7, _ts(9, 10, 15), _ts(9, 10), 0)],
        # The rest of the same load comes later and is judged as its first part was.
        [(8, _ts(9, 10, 15), _ts(3, 13), 0)],
        [(9, _ts(9, 11, 15), _ts(9, 11), 0)],
    ]
    for i, rows in enumerate(batches):
        _drop(spark, src, f"b{i}", rows, base + i)
    schema = spark.read.parquet(os.path.join(src, "b0")).schema
    # Two load batches per micro-batch: the rule must still apply per load batch.
    jobs.hourly_counts_stream(spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(f"{src}/*"), out, ckpt).awaitTermination()
    got = {r.window_start: (r.records, r.positives) for r in jobs.hourly_counts(spark, out).collect()}
    assert got == {_ts(5, 9): (1, 1), _ts(5, 10): (1, 0), _ts(5, 11): (1, 1), _ts(3, 12): (1, 1), _ts(9, 10): (1, 0), _ts(3, 13): (1, 0), _ts(9, 11): (1, 0)}
    # Windows ending 48 hours or more before the latest entry of an earlier load have been emitted and left the state.
    emitted = {r.window_start for r in spark.read.parquet(f"{out}/windows").collect()}
    assert emitted == {_ts(5, 9), _ts(5, 10), _ts(5, 11), _ts(3, 12), _ts(3, 13)}


def test_redelivered_scores_count_once_however_late(spark):
    root = tempfile.mkdtemp(prefix="strata-stream-")
    src, state, ckpt = (os.path.join(root, p) for p in ("src", "state", "ckpt"))
    os.makedirs(src)
    schema = "run_id bigint, record_id bigint, TEP bigint, probability array<double>, prediction double, scored_at timestamp"
    row = lambda record, day, label=1, pred=1.0: (7, record, label, [0.5, float("nan")], pred, _ts(day, 9))
    # Made-up scorings: the last delivery repeats the first, eight days after newer ones were seen.
    for i, rows in enumerate([[row(1, 1), row(1, 1), row(2, 1, 0)], [row(3, 9, 0, 0.0), row(4, 9, None)], [row(1, 1), row(5, 1, 1, 0.0)]]):
        path = os.path.join(src, f"b{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (time.time() - 100 + i,) * 2)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    jobs.run_confusion_stream(stream, "gold.late_scores", state, ckpt).awaitTermination()
    assert [tuple(r) for r in read_table(spark, "gold.late_scores").collect()] == [(7, 4, 1, 1, 1, 1)]
