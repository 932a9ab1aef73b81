"""Cleaning rules on small made-up values, including odd spellings."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from strata.functions.bands import BandRule, bucketize
from strata.functions.cleaning import (
    any_flag,
    encode_category,
    normalize_flag,
    parse_decimal_comma,
    repair_and_parse_decimal,
    repair_and_parse_integer,
    rescale_units,
    threshold_flag,
    truncate_to_int,
)


def _apply(spark, values, fn, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_decimal_comma(spark):
    got = _apply(spark, ["13,5", "13.5", "13", " 12,1", "1,3,5", "13,5 g/dl", "hemolizada", None, "250,000", ".5", "+7"], parse_decimal_comma)
    assert got == [13.5, 13.5, 13.0, 12.1, None, None, None, None, 250.0, 0.5, 7.0]


def test_platelet_and_haemoptysis_repairs(spark):
    plt = _apply(spark, ["2500OO", "250,000", "250OOO", "1,250,000", "250000", "agregados"], lambda c: repair_and_parse_decimal(c, [("OO", "00")]))
    assert plt == [250000.0, 250.0, None, None, 250000.0, None]
    hemo = _apply(spark, ["N0", "1 ", "NO", "si", "0", None], lambda c: repair_and_parse_integer(c, [("N0", "0")]))
    assert hemo == [0, 1, None, None, 0, None]


def test_yes_no_flags(spark):
    got = _apply(spark, ["0", " No ", "NI", "n", "N", "no", "1", "si", "false", "0.0", "N0", "", None, "leve"], normalize_flag)
    assert got == [0, 0, 0, 0, 0, 0, 1, 1, 1, 1, 1, 1, 1, 1]


def test_category_codes(spark):
    got = _apply(spark, ["M", " m", "F", "f ", "mf", "2", "male", "Masculino", "", None, "F "], encode_category)
    assert got == [1, 1, 0, 0, 10, 2, None, None, None, None, None]


def test_fever_flag(spark):
    got = _apply(spark, [1.0, 38.0, 39.5, float("nan"), None, 0.0, 2.0, 37.9], threshold_flag, "double")
    assert got == [1, 1, 1, 1, 1, 0, 0, 0]


def test_unit_rescaling(spark):
    sat = _apply(spark, [0.5, 0.57, 0.0, 1.0, 97.9, None], lambda c: truncate_to_int(rescale_units(c, 100.0, 1.0)), "double")
    assert sat == [50, 56, 0, 1, 97, None]
    wbc = _apply(spark, [7.5, 999.0, 1000.0, -5.0, 4.1], lambda c: truncate_to_int(rescale_units(c, 1000.0, 1000.0)), "double")
    assert wbc == [7500, 999000, 1000, -5, 4100]


def test_band_codes(spark):
    age = [BandRule(1, 0, 20, 0), BandRule(2, 20, 41, 1), BandRule(3, 41, 61, 2), BandRule(4, 61, 81, 3), BandRule(5, 81, None, 4)]
    assert _apply(spark, [0.0, 19.0, 20.0, 40.0, 41.0, 80.0, 81.0, -1.0, None], lambda c: bucketize(c, age), "double") == [0, 0, 1, 1, 2, 3, 4, -1, -1]
    hb = [BandRule(i, 6.0 + 2 * (i - 1), 8.0 + 2 * (i - 1), i) for i in range(1, 9)] + [BandRule(9, None, 6.0, 9), BandRule(10, 22.0, None, 10)]
    assert _apply(spark, [5.9, 6.0, 21.9, 22.0], lambda c: bucketize(c, hb), "double") == [9, 1, 8, 10]
    # The first matching rule wins even when a later one also matches.
    overlapping = [BandRule(1, None, 40.0, 9), BandRule(2, 30.0, None, 5)]
    assert _apply(spark, [35.0], lambda c: bucketize(c, overlapping), "double") == [9]


def test_any_flag_skips_missing(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (0.0, None), (None, None), (1.0, float("nan"))], "a double, b double")
    got = [r[0] for r in df.select(any_flag([F.col("a"), F.col("b")])).collect()]
    assert got[:4] == [0.0, 1.0, 0.0, None] and got[4] == 1.0 and not math.isnan(got[4])


def test_corrected_rules_keep_blank_words_missing_and_rescale_first(spark):
    from strata.layout import CLINICAL_LAYOUT, CORRECTED
    from strata.plans.refine import silver_to_gold, bronze_to_silver
    from strata.functions.bands import BandRule

    got = _apply(spark, [None, "", " No ", "si"], lambda c: normalize_flag(c, missing_value=None))
    assert got == [None, None, 0, 1]
    assert _apply(spark, [None, float("nan"), 39.0], lambda c: threshold_flag(c, missing_value=0), "double") == [0, 0, 1]
    # Made-up bronze rows: saturation mostly in percent, one written as a fraction.
    names = CLINICAL_LAYOUT.names
    rows = []
    for i, sat in enumerate([95.0, 96.0, 97.0, 94.0, 0.95]):
        row = {n: None for n in names}
        row.update({"Saturacion_de_la_sangre": sat, "WBC": 0.5 if i == 0 else 8000.0, "Edad": 50})
        rows.append((i, *[row[n] for n in names]))
    types = {"bigint": "bigint", "double": "double", "string": "string"}
    schema = "record_id bigint, " + ", ".join(f"{n} {types[CLINICAL_LAYOUT.type_of(n)]}" for n in names)
    bronze = spark.createDataFrame(rows, schema)
    rules = {"Saturacion_de_la_sangre": [BandRule(1, 90.0, None, 1), BandRule(2, None, 90.0, 2)], "WBC": [BandRule(1, 100_000.0, None, 7), BandRule(2, None, 100_000.0, 3)]}
    corrected = {r.record_id: (r.Saturacion_de_la_sangre, r.WBC) for r in silver_to_gold(bronze_to_silver(bronze, CLINICAL_LAYOUT, CORRECTED), rules, CLINICAL_LAYOUT, CORRECTED).collect()}
    compat = {r.record_id: r.Saturacion_de_la_sangre for r in silver_to_gold(bronze_to_silver(bronze), rules).collect()}
    # Rescaled first, the fraction is a normal 95 % reading; a white-cell count of
    # 0.5 thousand becomes 500 once, not 500000.
    assert corrected[4][0] == 1 and corrected[0][1] == 3
    assert compat[4] == 1
