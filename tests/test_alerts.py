"""Alerts for silent sources, over a made-up stream of loads that is stopped and restarted."""

from __future__ import annotations

import datetime as dt
import os
import random
import time
from itertools import pairwise

import pytest

from strata.streaming import alerts

DAY = dt.timedelta(hours=24)


def expected(loads):
    last_of_all = max(t for _, t in loads)
    for source in {s for s, _ in loads}:
        times = sorted({t for s, t in loads if s == source})
        for n, (t, after) in enumerate(pairwise([*times, None]), start=1):
            if n >= 3 and (after is None or after > t + DAY) and last_of_all > t + DAY:
                yield source, t, t + DAY, n


@pytest.mark.parametrize("cut", [7, 40])
def test_each_silence_raises_one_alert(spark, tmp_path, cut):
    draw = random.Random(8)
    start = dt.datetime(2026, 1, 1, 0, 15)
    loads = sorted((start + dt.timedelta(hours=h), f"s{s}") for h in range(240) for s in range(5) if draw.random() < 0.25 / (1 + 2 * s) and not (s == 0 and 100 < h < 150))
    loads += [(start + dt.timedelta(hours=240), "z")]
    rows = [(source, at) for at, source in loads for _ in range(2)]
    src = tmp_path / "src"
    src.mkdir()
    for i in range(0, len(rows), cut):  # a delivery may be cut in two
        part = str(src / f"b{i:04d}")
        spark.createDataFrame(rows[i : i + cut], "source_file string, loaded_at timestamp").coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            os.utime(os.path.join(part, name), (time.time() - 10_000 + i,) * 2)
    run = lambda now: alerts.silent_sources(
        spark.readStream.schema("source_file string, loaded_at timestamp").option("maxFilesPerTrigger", 3).parquet(f"{src}/*"), str(tmp_path / "out"), str(tmp_path / "state"), available_now=now
    )
    first = run(False)
    while first.isActive and not first.recentProgress:
        time.sleep(0.2)
    first.stop()
    run(True).awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()]
    assert sorted(got) == sorted(expected(rows)) and len(got) > 5
