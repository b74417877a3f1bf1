"""Strict number parsing for raw text fields.

Spark's cast accepts ``NaN``, ``Infinity`` and surrounding white space, and Java's regex
``$`` also matches before a final carriage return. The patterns here are anchored with
``\\A`` and ``\\z`` so that only plain decimal text is accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number: optional sign, digits with optional fraction (or a bare fraction), optional exponent.
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
DECIMAL_FULL = r"\A" + DECIMAL + r"\z"
DIGITS_FULL = r"\A[0-9]+\z"

_INF = float("inf")


def finite_double(col: Column | str) -> Column:
    """``col`` as a double when it is a finite decimal number, else null; ``-0`` becomes 0."""
    c = F.col(col) if isinstance(col, str) else col
    x = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_FULL) & (F.abs(x) < F.lit(_INF)), F.when(x == 0.0, F.lit(0.0)).otherwise(x))


def is_whole_number(col: Column) -> Column:
    """True when ``col`` consists only of ASCII digits, however many."""
    return col.rlike(DIGITS_FULL)


def whole_number(col: Column | str) -> Column:
    """``col`` as a bigint when it consists only of ASCII digits and fits, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DIGITS_FULL), c.try_cast("bigint"))
