"""Guarded text-to-number parsing.

Casting is guarded by a regular expression so that exactly the documented
spellings parse and every other text becomes NULL instead of failing the job
(Spark's ANSI casts raise on bad input).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\z"
# Optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number with an optional exponent, as typed workbook loads accept.
SCIENTIFIC_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    return F.trim(col)


def parse_decimal(col: Column) -> Column:
    """Text to double when it is a plain decimal number after trimming spaces."""
    t = trim_spaces(col)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_integer(col: Column, to: str = "int") -> Column:
    """Text to an integer type when it is optionally signed digits after trimming spaces."""
    t = trim_spaces(col)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(to))


def parse_typed(col: Column, bronze_type: str) -> Column:
    """Parse cell text into a bronze type; strings pass through unchanged."""
    if bronze_type == "string":
        return col
    t = trim_spaces(col)
    if bronze_type == "bigint":
        return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))
    if bronze_type == "double":
        return F.when(t.rlike(SCIENTIFIC_PATTERN), t.try_cast("double"))
    raise ValueError(f"unsupported type {bronze_type}")


def replace_all(col: Column, search: str, replacement: str) -> Column:
    """Replace every occurrence of ``search``, scanning left to right."""
    return F.replace(col, F.lit(search), F.lit(replacement))
