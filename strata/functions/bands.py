"""Band codes from ordered interval rules.

A rule table has one row per rule: ``measure``, ``rule_order``, ``lower_bound``
(NULL = open), ``upper_bound`` (NULL = open) and ``code``. A value gets the
code of the first rule (lowest ``rule_order``) with lower <= value < upper;
NULL or no match gives -1. Rule tables are small parameter tables, so they are
compiled into one ``CASE WHEN`` per measure and stay inside generated code
instead of becoming a range join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_BAND = -1
_MAX_RULES = 100_000


@dataclass(frozen=True)
class BandRule:
    order: int
    lower: float | None
    upper: float | None
    code: int


def load_band_rules(rules: DataFrame) -> dict[str, list[BandRule]]:
    """Collect a rule table (bounded in size) into ordered rules per measure.

    Repeated rows of the same (measure, rule_order) are copies and count once.
    """
    rows = (
        rules.select("measure", "rule_order", "lower_bound", "upper_bound", "code")
        .dropDuplicates(["measure", "rule_order"])
        .limit(_MAX_RULES + 1)
        .collect()
    )
    if len(rows) > _MAX_RULES:
        raise ValueError("band rule table is larger than a parameter table may be")
    out: dict[str, list[BandRule]] = {}
    for r in rows:
        out.setdefault(r["measure"], []).append(BandRule(r["rule_order"], r["lower_bound"], r["upper_bound"], r["code"]))
    for measure in out:
        out[measure].sort(key=lambda rule: rule.order)
    return out


def bucketize(col: Column, rules: list[BandRule]) -> Column:
    """Code of the first matching ``[lower, upper)`` rule, else -1."""
    v = col.cast("double")
    expr = None
    for rule in rules:
        cond = F.lit(True)
        if rule.lower is not None:
            cond = cond & (v >= F.lit(float(rule.lower)))
        if rule.upper is not None:
            cond = cond & (v < F.lit(float(rule.upper)))
        cond = v.isNotNull() & cond
        expr = F.when(cond, F.lit(rule.code)) if expr is None else expr.when(cond, F.lit(rule.code))
    if expr is None:
        return F.lit(NO_BAND).cast("int")
    return expr.otherwise(F.lit(NO_BAND)).cast("int")
