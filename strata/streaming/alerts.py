"""Alerts for sources that stop delivering.

Each source has a small state of its own (its last delivery and how many came so
far) and a timer that the next delivery resets. Time is that of the loads: a timer
goes off once any source has delivered later than that. State and timers lie in the
checkpoint, so a restarted query neither loses nor repeats an alert.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from strata.streaming.jobs import append_stream

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ALERT = "source string, last long, deliveries long"


class SilenceProcessor(StatefulProcessor):
    """Alerts ``silence`` microseconds after a source's last delivery, from its ``least``-th delivery on."""

    def __init__(self, silence: int, least: int) -> None:
        self.silence, self.least = silence, least

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState("deliveries", "last long, deliveries long, alerted boolean")

    def _timer(self, last: int) -> int:
        return (last + self.silence) // 1000 + 1  # in milliseconds, the first one after the silence

    def _alert(self, source: str, last: int, deliveries: int) -> pd.DataFrame:
        return pd.DataFrame({"source": [source], "last": [last], "deliveries": [deliveries]})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        (source,) = key
        times = sorted({int(time) for part in rows for time in part["time"]})
        last, deliveries, alerted = self.state.get() if self.state.exists() else (None, 0, False)
        if last is not None and not alerted:
            self.handle.deleteTimer(self._timer(last))
        for time in times:
            if last is not None and time <= last:  # more rows of a delivery that was seen already
                continue
            if last is not None and not alerted and deliveries >= self.least and time - last > self.silence:
                yield self._alert(source, last, deliveries)
            last, deliveries, alerted = time, deliveries + 1, False
        self.state.update((last, deliveries, alerted))
        if not alerted:
            self.handle.registerTimer(self._timer(last))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, deliveries, alerted = self.state.get()
        if not alerted and deliveries >= self.least and expiredTimerInfo.getExpiryTimeInMs() == self._timer(last):
            self.state.update((last, deliveries, True))
            yield self._alert(key[0], last, deliveries)

    def close(self) -> None:
        pass


@contextmanager
def settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Change settings of a session for a while."""
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def silent_sources(
    loads: DataFrame, sink_path: str, checkpoint: str, silence: timedelta = timedelta(hours=24), least: int = 3, available_now: bool = True, partitions: int = 32
) -> StreamingQuery:
    """Append an alert whenever a source delivers nothing for ``silence`` after at least ``least`` deliveries.

    ``loads`` is a stream with ``source_file`` and ``loaded_at`` in ascending order of
    ``loaded_at``; all rows of a source with the same ``loaded_at`` are one delivery.
    A source that resumes and falls silent again raises a new alert. The state is kept in
    ``partitions`` parts, a number that a checkpoint is bound to.
    """
    micros = silence // timedelta(microseconds=1)
    # A second's delay, as the rows of one delivery may come in two parts.
    timed = loads.select("source_file", "loaded_at", F.unix_micros("loaded_at").alias("time")).withWatermark("loaded_at", "1 second")
    found = timed.groupBy("source_file").transformWithStateInPandas(SilenceProcessor(micros, least), ALERT, "Append", "EventTime")
    alerts = found.select(
        F.col("source").alias("source_file"), F.timestamp_micros("last").alias("last_loaded_at"), F.timestamp_micros(F.col("last") + micros).alias("alert_at"), "deliveries"
    )
    # Timers need this store. A query keeps the settings it was started with.
    with settings(loads.sparkSession, {"spark.sql.streaming.stateStore.providerClass": STATE_STORE, "spark.sql.shuffle.partitions": str(partitions)}):
        return append_stream(alerts, sink_path, checkpoint, available_now)
