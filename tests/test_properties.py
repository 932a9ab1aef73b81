"""Properties of the layers and parsers, checked over generated and stored rows."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from strata.functions.cleaning import encode_category, parse_decimal_comma, repair_and_parse_decimal
from strata.layout import CLINICAL_LAYOUT
from strata.plans import inputs
from strata.plans.loads import merge_batches_into_table

_DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)")
_INTEGER = re.compile(r"[+-]?[0-9]+")


def _python_decimal(text, repairs=()):
    """The parsing rule stated in plain Python, as a brute-force check."""
    if text is None:
        return None
    t = text.replace(",", ".")
    for wrong, right in repairs:
        t = t.replace(wrong, right)
    t = t.strip(" ")
    return float(t) if _DECIMAL.fullmatch(t) else None


def _python_category(text):
    if text is None:
        return None
    t = text.strip(" ").lower().replace("m", "1").replace("f", "0")
    if not _INTEGER.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def test_parsers_match_a_plain_statement_of_the_rule(spark):
    rnd = random.Random(42)
    alphabet = "0123456789,. +-Oaeg/mfM "
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 8))) for _ in range(3000)] + [None, "", " ", ".", "1.", ".5", "1,2,3"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select(
        "i",
        parse_decimal_comma(F.col("t")).alias("hb"),
        repair_and_parse_decimal(F.col("t"), [("OO", "00")]).alias("plt"),
        encode_category(F.col("t")).alias("g"),
    ).collect()
    for r in got:
        t = texts[r.i]
        assert r.hb == _python_decimal(t), t
        assert r.plt == _python_decimal(t, [("OO", "00")]), t
        assert r.g == _python_category(t), t


def test_layers_keep_rows_and_imputation_fills_every_gap(spark, sf_small):
    bronze = inputs.bronze(spark, sf_small)
    silver = inputs.silver(spark, sf_small)
    gold = inputs.gold(spark, sf_small)
    assert bronze.count() == silver.count() == gold.count()
    filled = CLINICAL_LAYOUT.measures + CLINICAL_LAYOUT.flags + [CLINICAL_LAYOUT.age, CLINICAL_LAYOUT.derived, CLINICAL_LAYOUT.threshold]
    nulls = gold.select(*[F.count(F.when(F.col(c).isNull(), True)).alias(c) for c in filled]).first().asDict()
    assert all(v == 0 for v in nulls.values()), {k: v for k, v in nulls.items() if v}


def test_merging_a_batch_twice_changes_nothing(spark, sf_small):
    bronze = inputs.bronze(spark, sf_small)
    table = "bronze.merge_property_check"
    first_day = bronze.agg(F.min(F.to_date("loaded_at"))).first()[0]
    early = bronze.where(F.to_date("loaded_at") <= F.lit(first_day))
    later = bronze.where(F.to_date("loaded_at") > F.lit(first_day))
    merge_batches_into_table(spark, early, table, rebuild=True)
    merge_batches_into_table(spark, later, table)
    once = sorted(spark.table(table).select("record_id", "load_count", "first_loaded_at").collect())
    merge_batches_into_table(spark, later, table)
    twice = sorted(spark.table(table).select("record_id", "load_count", "first_loaded_at").collect())
    assert once == twice
    assert sum(r.load_count for r in once) == bronze.count()
