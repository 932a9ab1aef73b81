"""Column-level cleaning rules (Column -> Column), all JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import INTEGER_PATTERN, parse_decimal, parse_integer, replace_all, trim_spaces
from strata.layout import CATEGORY_LETTERS, FALSE_WORDS, FEVER_THRESHOLD


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL so that only observed values count as values."""
    return F.when(~F.isnan(col), col)


def is_missing(col: Column) -> Column:
    """NULL or NaN."""
    return col.isNull() | F.isnan(col)


def parse_decimal_comma(col: Column) -> Column:
    """Number text with a decimal comma or point -> double (``'13,5'`` -> 13.5)."""
    return parse_decimal(replace_all(col, ",", "."))


def repair_and_parse_decimal(col: Column, repairs: list[tuple[str, str]], decimal_comma: bool = True) -> Column:
    """Number text with typing slips repaired first (``'2500OO'`` -> 250000).

    With ``decimal_comma`` every ',' is read as the decimal point first.
    """
    fixed = replace_all(col, ",", ".") if decimal_comma else col
    for wrong, right in repairs:
        fixed = replace_all(fixed, wrong, right)
    return parse_decimal(fixed)


def repair_and_parse_integer(col: Column, repairs: list[tuple[str, str]]) -> Column:
    """Integer text with typing slips repaired first (``'N0'`` -> 0)."""
    fixed = col
    for wrong, right in repairs:
        fixed = replace_all(fixed, wrong, right)
    return parse_integer(fixed, "int")


def normalize_flag(col: Column, false_words: tuple[str, ...] = FALSE_WORDS, missing_value: int | None = 1) -> Column:
    """Yes/no word -> 0/1. Only the listed "no" words give 0; any other word gives 1.

    A missing or blank word gives ``missing_value`` (1 by default, like any
    other unrecognised word; None keeps it missing).
    """
    word = F.lower(trim_spaces(col))
    mapped = F.when(word.isin(*false_words), F.lit(0)).otherwise(F.lit(1))
    if missing_value == 1:
        return mapped.cast("int")
    return F.when(col.isNull() | (word == ""), F.lit(missing_value)).otherwise(mapped).cast("int")


def encode_category(col: Column, letters: tuple[tuple[str, str], ...] = CATEGORY_LETTERS) -> Column:
    """Gender text -> integer code: letters become digits, then an integer parse.

    ``'M'`` -> 1, ``'f '`` -> 0, ``'mf'`` -> 10; other spellings -> NULL.
    """
    t = F.lower(trim_spaces(col))
    for letter, digit in letters:
        t = replace_all(t, letter, digit)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def threshold_flag(col: Column, threshold: float = FEVER_THRESHOLD, missing_value: int = 1) -> Column:
    """A column mixing temperatures and 0/1 flags -> 0/1.

    1 when at or above ``threshold`` or equal to 1; a missing value (NULL or
    NaN) gives ``missing_value``.
    """
    return (
        F.when(is_missing(col), F.lit(missing_value))
        .when((col >= threshold) | (col == 1), F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def rescale_units(col: Column, factor: float, bound: float) -> Column:
    """Multiply values strictly between 0 and ``bound`` by ``factor``, in double."""
    c = col.cast("double")
    return F.when((c > 0) & (c < bound), c * F.lit(factor)).otherwise(c)


def truncate_to_int(col: Column) -> Column:
    """Truncate toward zero into an int; out-of-range values become NULL."""
    return col.try_cast("int")


def any_flag(cols: list[Column]) -> Column:
    """Largest of several flags as a double, skipping missing ones (NULL if all are)."""
    return F.greatest(*[nan_to_null(c.cast("double")) for c in cols])
