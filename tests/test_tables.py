"""Tables that several sessions write, and merges in any order."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

from pyspark.sql import functions as F

from strata.functions.text import parse_decimal, parse_integer
from strata.operators.evaluation import binned_roc_auc, exact_roc_auc
from strata.sources.tables import overwrite_parts, overwrite_table, read_table, table_exists

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

# Each session replaces one table and merges one load into another.
SESSION = """
import sys
from strata.session import build_session
from strata.plans.loads import merge_batches_into_table
from strata.sources.tables import overwrite_table, read_table
from pyspark.sql import functions as F
n = int(sys.argv[1])
spark = build_session(master="local[2]", shuffle_partitions=2)
overwrite_table(spark.range(n).withColumn(f"c{n}", F.lit(n)), "gold.shared")
load = spark.range(n, n + 2).selectExpr("id AS record_id", "'a' AS source_file", "id AS source_row", f"timestamp_seconds({n}) AS loaded_at")
print("ROWS", read_table(spark, "gold.shared").count(), merge_batches_into_table(spark, load, "bronze.merged").rows, read_table(spark, "bronze.merged").count())
"""


def test_sessions_share_tables(tmp_path):
    env = os.environ | {"PYTHONPATH": ROOT, "PYSPARK_SUBMIT_ARGS": f"--conf spark.sql.warehouse.dir={tmp_path}/warehouse pyspark-shell"}
    told = []
    for n in (3, 4):
        run = subprocess.run([sys.executable, "-c", SESSION, str(n)], env=env, cwd=tmp_path, capture_output=True, text=True, timeout=300)
        told += [line for line in run.stdout.splitlines() if line.startswith("ROWS")] or [run.stderr[-2000:]]
    assert told == ["ROWS 3 2 2", "ROWS 4 3 3"]


# Each session runs a job that replaces tables which the others replace or read.
JOB = """
import sys
from strata.session import build_session
from strata.plans import loads, model
spark = build_session(master="local[2]", shuffle_partitions=2)
name, folder = sys.argv[1:]
jobs = {"split": loads.split_gold, "train": lambda s, d: model.train_job(s, d, 2), "evaluate": lambda s, d: model.evaluate_job(s, d, 2)}
for _ in range(3):
    print("ROWS", jobs[name](spark, folder).count())
"""


def test_jobs_run_side_by_side(tmp_path, sf_small):
    env = os.environ | {"PYTHONPATH": ROOT, "PYSPARK_SUBMIT_ARGS": f"--conf spark.sql.warehouse.dir={tmp_path}/warehouse --driver-memory 2g pyspark-shell"}
    started = {}
    for name in ("split", "train", "evaluate"):
        (tmp_path / name).mkdir()
        started[name] = subprocess.Popen([sys.executable, "-c", JOB, name, sf_small], env=env, cwd=tmp_path / name, stdout=subprocess.PIPE, stderr=subprocess.PIPE, text=True)
    for name, run in started.items():
        out, err = run.communicate(timeout=900)
        told = [line for line in out.splitlines() if line.startswith("ROWS")]
        assert len(told) == 3 and len(set(told)) == 1, (name, err[-2000:])


def test_a_reader_keeps_what_it_found(spark):
    old = overwrite_table(spark.range(3), "gold.kept")
    found = read_table(spark, "gold.kept")
    new = overwrite_table(spark.range(5).withColumn("more", F.lit(1)), "gold.kept")
    assert (old.frame.count(), found.count(), new.frame.count(), new.rows) == (3, 3, 5, 5)
    assert spark.table("gold.kept").columns == ["id", "more"] == read_table(spark, "gold.kept").columns
    assert not table_exists(spark, "gold.kept", "another folder")


def test_parts_without_rows_are_empty_tables(spark):
    parts = overwrite_parts(spark.range(4).withColumn("part", F.lit("a")), "part", {"a": "gold.part_a", "b": "gold.part_b"})
    assert {name: (part.rows, part.frame.count(), part.frame.columns) for name, part in parts.items()} == {"a": (4, 4, ["id"]), "b": (0, 0, ["id"])}


def loads(spark, rows):
    hour = lambda h: dt.datetime(2026, 1, 1, h, 15)
    return spark.createDataFrame([(i, "a", row, hour(h), v) for i, row, h, v in rows], "record_id bigint, source_file string, source_row bigint, loaded_at timestamp, HB string")


def test_binned_curve_has_few_points_and_is_close(spark):
    hist = spark.range(1500).select(F.lit(1).cast("long").alias("run_id"), F.col("id").cast("double").alias("score"), (F.col("id") % 3).alias("pos"), (F.col("id") % 2).alias("neg"))
    exact, binned = exact_roc_auc(hist).first()[1], binned_roc_auc(hist, 1000).first()[1]
    assert abs(exact - binned) < 0.01


def test_numbers_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("13\n",), ("13",)], "t string").select(parse_decimal(F.col("t")), parse_integer(F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [(None, None), (13.0, 13)]
