"""Numeric comma-separated lines: every field is a number.

A line splits at every comma with trailing empty fields dropped. It is valid when it has
exactly ``width`` fields and each, with spaces trimmed, is a finite decimal number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import with_computed
from quarry.functions.numbers import finite_double
from quarry.functions.text import split_fields


def parse_numeric(lines: DataFrame, value_col: str = "value", width: int = 6) -> DataFrame:
    """Add ``field_count``, ``numbers`` (array<double>, null entries for bad fields) and ``valid``."""
    staged = with_computed(lines, _fields=split_fields(F.col(value_col), ","))
    staged = with_computed(
        staged,
        field_count=F.size("_fields"),
        numbers=F.transform("_fields", lambda f: finite_double(F.trim(f))),
    )
    return with_computed(
        staged, valid=(F.col("field_count") == width) & F.forall("numbers", lambda x: x.isNotNull())
    ).drop("_fields")


def numeric_vectors(lines: DataFrame, value_col: str = "value", width: int = 6) -> DataFrame:
    """Valid lines only, with ``features`` holding their numbers in field order."""
    return (
        parse_numeric(lines, value_col, width)
        .where("valid")
        .withColumnRenamed("numbers", "features")
        .drop("valid", "field_count")
    )


def labelled_points(lines: DataFrame, value_col: str = "value", width: int = 6) -> DataFrame:
    """Valid lines as ``label`` (field 0) and ``features`` (the other fields, in order)."""
    return (
        parse_numeric(lines, value_col, width)
        .where("valid")
        .withColumn("label", F.get(F.col("numbers"), 0))
        .withColumn("features", F.slice("numbers", 2, width - 1))
        .drop("numbers", "valid", "field_count")
    )
