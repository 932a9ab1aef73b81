"""Session helpers: building a session, the checkpoint folder and artifact paths."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


# Bytecode size above which HotSpot does not compile a method.
JIT_METHOD_LIMIT = 8000


def build_session(app_name: str = "strata", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC session time, adaptive execution with partition coalescing and skew
    handling. Whole-stage code generation gives up on a stage whose generated
    method exceeds 8000 bytes of bytecode, the size above which the HotSpot JIT
    leaves a method interpreted; the wide cleaning projections otherwise run
    several times slower. Checkpoints are deleted once nothing refers to them.
    On a cluster leave ``master`` unset and let
    spark-submit decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
        .config("spark.sql.codegen.hugeMethodLimit", str(JIT_METHOD_LIMIT))
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    It comes from ``spark.checkpoint.dir`` (or one already set on the context).
    Only a local-mode session without one gets a fresh private folder; on a
    cluster a missing setting is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="strata-checkpoints-")
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@contextmanager
def compiled(spark: SparkSession) -> Iterator[None]:
    """Within it, wide stages run as methods that the JVM compiles, whatever limit the session has."""
    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, min(int(before), JIT_METHOD_LIMIT))
    try:
        yield
    finally:
        spark.conf.set(limit, before)


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows and partition
    assignment, even if an executor is lost and work is recomputed.
    """
    checkpoint_dir(df.sparkSession)
    with compiled(df.sparkSession):
        return df.checkpoint(eager=True)


def artifact_path(spark: SparkSession, *parts: str) -> str:
    """A path for saved models and statistics under the session's warehouse."""
    base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return os.path.join(base, "_artifacts", *parts)
