"""Structured Streaming jobs over incoming loads and scorings.

All jobs keep their progress in a checkpoint folder, so they can be stopped
and restarted at any point without losing or repeating rows:

* :func:`append_stream` appends rows (raw bronze, or bronze cleaned into
  silver, a row-local rule) to a Parquet file sink, which commits each
  micro-batch exactly once through its metadata log;
* :func:`run_confusion_stream` keeps per-run confusion counts, leaving
  out rows that a stored table of row digests knows already;
* :func:`hourly_counts_stream` counts records per hour of entry under a
  lateness allowance measured per load batch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.layout import CLINICAL_LAYOUT, Layout
from strata.plans.refine import bronze_to_silver
from strata.sources.tables import overwrite_table


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """Parquet files arriving under ``path``, oldest first, a few files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def append_stream(rows: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet sink, exactly once per row across restarts."""
    writer = rows.writeStream.format("parquet").option("path", sink_path).option("checkpointLocation", checkpoint).outputMode("append")
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def bronze_ingest(bronze_stream: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append newly loaded bronze rows to the bronze sink."""
    return append_stream(bronze_stream, sink_path, checkpoint, available_now)


def bronze_to_silver_stream(bronze_stream: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True, layout: Layout = CLINICAL_LAYOUT) -> StreamingQuery:
    """Clean bronze rows into the silver sink as they arrive (the rules are row-local)."""
    return append_stream(bronze_to_silver(bronze_stream, layout), sink_path, checkpoint, available_now)


def run_confusion_stream(scores_stream: DataFrame, table: str, state: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per-run confusion counts over labelled scorings; exact repeats count once, however late they come.

    Under ``state``, micro-batch n writes the digests of its new rows, by day of
    scoring, and its counts. A repeat has the same scoring time, so only the days
    that occur in a micro-batch are read to find it. Replaying a micro-batch after a
    failure writes the same again. The result table is replaced with the total.
    """
    text = lambda columns: F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns]))

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col("TEP").isNotNull())
        rows = rows.withColumns({"day": F.to_date("scored_at"), "row": F.md5(text(rows.columns))}).dropDuplicates(["day", "row"])
        if batch_id:
            days = [r.day for r in rows.select("day").distinct().collect()]
            known = spark.read.schema("row string, v long, day date").parquet(f"{state}/rows")
            rows = rows.join(known.where((F.col("v") < batch_id) & F.col("day").isin(days)), ["day", "row"], "left_anti")
        rows = rows.select("day", "row", "run_id", "TEP", "prediction").persist()
        rows.select("row", "day").write.mode("overwrite").partitionBy("day").parquet(f"{state}/rows/v={batch_id}")
        case = lambda label, pred: F.count_if((F.col("TEP") == label) & (F.col("prediction") == pred))
        counts = rows.groupBy("run_id").agg(
            F.count(F.lit(1)).alias("rows"), case(1, 1).alias("tp"), case(0, 1).alias("fp"), case(0, 0).alias("tn"), case(1, 0).alias("fn")
        )
        counts.write.mode("overwrite").parquet(f"{state}/counts/v={batch_id}")
        rows.unpersist()
        kinds = "run_id long, rows long, tp long, fp long, tn long, fn long, v long"
        so_far = spark.read.schema(kinds).parquet(f"{state}/counts").where(F.col("v") <= batch_id)
        overwrite_table(so_far.groupBy("run_id").agg(*[F.sum(c).alias(c) for c in counts.columns[1:]]), table)

    writer = scores_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def _hourly_step(batch: DataFrame, previous: DataFrame | None, lateness: timedelta, batch_col: str, event_col: str, label: str) -> DataFrame:
    """New state after one micro-batch: window counts, and the largest entry time of each load batch.

    A load batch's watermark is the largest entry time of all earlier load
    batches minus ``lateness``, whether they come in one micro-batch or many,
    and however a load batch is divided among them.
    """
    rows = batch.where(F.col(event_col).isNotNull())
    loads = rows.select(F.col(batch_col).alias("load"), F.col(event_col).alias("max_seen"))
    if previous is not None:
        loads = loads.unionByName(previous.where(F.col("window_start").isNull()).select("load", "max_seen"))
    loads = loads.groupBy("load").agg(F.max("max_seen").alias("max_seen"))
    # One row per load batch: a few thousand a year, ordered in one task.
    earlier = Window.orderBy("load").rowsBetween(Window.unboundedPreceding, -1)
    watermark = F.max("max_seen").over(earlier) - F.expr(f"INTERVAL {int(lateness.total_seconds())} SECONDS")
    marks = loads.select(F.col("load").alias(batch_col), watermark.alias("_watermark"))
    counted = rows.join(marks, batch_col).where(F.col("_watermark").isNull() | (F.col(event_col) >= F.col("_watermark")))
    windows = counted.groupBy(F.date_trunc("hour", event_col).alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col(label) == 1, True)).alias("positives")
    )
    if previous is not None:
        still_open = previous.where(F.col("window_start").isNotNull()).select("window_start", "records", "positives")
        windows = windows.unionByName(still_open).groupBy("window_start").agg(F.sum("records").alias("records"), F.sum("positives").alias("positives"))
    return windows.unionByName(loads, allowMissingColumns=True)


def hourly_counts_stream(
    bronze_stream: DataFrame,
    root: str,
    checkpoint: str,
    lateness_hours: int = 48,
    batch_col: str = "loaded_at",
    event_col: str = "recorded_at",
    label: str = "TEP",
    available_now: bool = True,
) -> StreamingQuery:
    """Records and positives per hour of entry, dropping rows later than the allowance.

    State (counts of open windows and the largest entry time of each load batch) is
    versioned by micro-batch id under ``<root>/state``: batch n reads version
    n-1 and writes version n, so replaying a batch after a failure rewrites
    the same version. A window is emitted to ``<root>/windows`` once its end
    passes the watermark (it can receive no more rows) and leaves the state,
    which therefore holds only the last ``lateness_hours`` of windows.
    """
    lateness = timedelta(hours=lateness_hours)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = spark.read.parquet(f"{root}/state/v={batch_id - 1}") if batch_id > 0 else None
        merged = _hourly_step(batch, previous, lateness, batch_col, event_col, label)
        merged = merged.cache()
        # More rows of the newest load batch may follow, which only earlier ones can make late.
        loads = merged.where(F.col("window_start").isNull())
        newest = loads.agg(F.max("load")).first()[0]
        seen = loads.where(F.col("load") < F.lit(newest)).agg(F.max("max_seen")).first()[0]
        if seen is None:
            final = F.lit(False)
        else:
            watermark = seen - lateness
            final = F.col("window_start").isNotNull() & (F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.lit(watermark))
        merged.where(final).select("window_start", "records", "positives").write.mode("overwrite").parquet(f"{root}/windows/v={batch_id}")
        merged.where(~final).write.mode("overwrite").parquet(f"{root}/state/v={batch_id}")
        merged.unpersist()

    writer = bronze_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """All windows so far: those already emitted and those still open."""
    emitted = spark.read.parquet(f"{root}/windows").select("window_start", "records", "positives")
    states = spark.read.parquet(f"{root}/state")
    latest = states.agg(F.max("v")).first()[0]
    still_open = states.where((F.col("v") == latest) & F.col("window_start").isNotNull()).select("window_start", "records", "positives")
    return emitted.unionByName(still_open)
