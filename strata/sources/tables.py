"""Parquet inputs and the layer tables.

Layers live in three namespaces (``bronze``, ``silver``, ``gold``). The files of a
table lie at a path that follows from its name and, if given, the data folder it was
derived from, under the folder that the setting ``strata.layers.dir`` names (by
default ``layers`` in the warehouse). Sessions with a catalog of their own thus find
each other's tables. Every write is a full replacement that readers and other writers
can't collide with (see ``strata.sources.versions``), and row counts are taken while
writing through ``DataFrame.observe`` instead of in a second pass over the table.
"""

from __future__ import annotations

import os
import uuid
import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.session import compiled
from strata.sources.versions import current_place, new_place, point_to

LAYERS = ("bronze", "silver", "gold")

# Layer tables: namespace.table for each step's output.
BRONZE_TABLE = "bronze.raw_pe_data"
SILVER_TABLE = "silver.clean_pe_data"
GOLD_TABLE = "gold.ml_train_pe_data"
TRAIN_TABLE = "gold.train_ml_data"
TEST_TABLE = "gold.test_ml_data"
METRICS_TABLE = "gold.model_metrics"
STATS_TABLE = "gold.imputation_stats"
SCORES_TABLE = "gold.model_scores"
FOLD_METRICS_TABLE = "gold.fold_metrics"
QUARANTINE_TABLE = "bronze.quarantined_rows"
WORKBOOK_QUARANTINE_TABLE = "bronze.quarantined_workbooks"
CELLS_TABLE = "bronze.workbook_cells"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def create_namespace(spark: SparkSession, namespace: str) -> None:
    """Create a namespace if absent; existing namespaces and tables are left alone."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")


def create_layers(spark: SparkSession, layers: tuple[str, ...] = LAYERS) -> DataFrame:
    """Create the layer namespaces that are absent and list them."""
    for layer in layers:
        create_namespace(spark, layer)
    present = {row[0] for row in spark.sql("SHOW NAMESPACES").collect()}
    missing = [layer for layer in layers if layer not in present]
    if missing:
        raise RuntimeError(f"namespaces not created: {missing}")
    return spark.createDataFrame([(layer,) for layer in layers], "namespace string")


@dataclass
class WriteResult:
    table: str
    rows: int
    frame: DataFrame  # what was written, whatever replaces the table later


def overwrite_table(df: DataFrame, table: str, data_dir: str = "", partition_by: str | None = None) -> WriteResult:
    """Replace ``table`` (content and schema) with ``df`` and count rows written.

    The namespace is created when absent. The count is observed during the
    write itself, so the data is read once.
    """
    spark = df.sparkSession
    observation = Observation(f"rows_{uuid.uuid4().hex}")
    place = new_place(table_path(spark, table, data_dir))
    with compiled(spark):
        df.observe(observation, F.count(F.lit(1)).alias("rows")).write.parquet(place, partitionBy=partition_by)
    if partition_by and not observation.get["rows"]:  # then no file holds the columns
        df.where(F.lit(False)).write.mode("append").parquet(place)
    return WriteResult(table, int(observation.get["rows"]), _publish(spark, table, place, data_dir))


def overwrite_parts(df: DataFrame, column: str, tables: dict[str, str], data_dir: str = "") -> dict[str, WriteResult]:
    """Replace one table for each value of ``column``, all in a single pass over ``df``.

    ``tables`` maps each value of the string column to its table, which lacks the column.
    """
    spark = df.sparkSession
    observation = Observation(f"rows_{uuid.uuid4().hex}")
    place = new_place(table_path(spark, "_".join(tables.values()), data_dir))
    counts = [F.count_if(F.col(column) == value).alias(value) for value in tables]
    with compiled(spark):
        df.observe(observation, *counts).write.partitionBy(column).parquet(place)
    written = {}
    for value, table in tables.items():
        part = f"{place}/{column}={value}"
        if not observation.get[value]:  # no row, so no folder either
            df.where(F.lit(False)).drop(column).write.parquet(part)
        written[value] = WriteResult(table, int(observation.get[value]), _publish(spark, table, part, data_dir))
    return written


def _publish(spark: SparkSession, table: str, place: str, data_dir: str) -> DataFrame:
    """Make what was written the table's content, also for SQL under the table's name."""
    point_to(spark, table_path(spark, table, data_dir), place)
    if "." in table:
        create_namespace(spark, table.split(".", 1)[0])
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM parquet.`{place}`")
    return spark.read.parquet(place)


def folder_key(data_dir: str) -> str:
    """A short name for a data folder, fit for paths and tables."""
    return f"data_{zlib.crc32(data_dir.rstrip('/').encode()):08x}"


def table_path(spark: SparkSession, table: str, data_dir: str = "") -> str:
    """The folder that holds a table's files."""
    folder = spark.conf.get("strata.layers.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/layers"
    return "/".join([folder, *([folder_key(data_dir)] if data_dir else []), *table.split(".")])


def table_exists(spark: SparkSession, table: str, data_dir: str = "") -> bool:
    """Whether any session has written the table."""
    return current_place(spark, table_path(spark, table, data_dir)) is not None


def read_table(spark: SparkSession, table: str, data_dir: str = "") -> DataFrame:
    """The current content of a table; a later replacement does not change what is read."""
    folder = table_path(spark, table, data_dir)
    return spark.read.parquet(current_place(spark, folder) or folder)
