"""LibSVM lines: ``label index:value ...`` with 1-based, strictly increasing indices.

Each line is trimmed; empty lines and lines starting with ``#`` are skipped. The rest is
split on runs of spaces (a tab is not a separator). The label must be a finite decimal
number, each index a positive integer and each value a finite decimal number. Lines that
break a rule are invalid and kept apart, rather than failing the job. The vector width is
the largest index over all valid lines, as Spark's LibSVM reader infers it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import with_computed
from quarry.functions.numbers import DECIMAL, DECIMAL_FULL
from quarry.functions.vectors import dense_range

SKIPPED, VALID, INVALID = "skipped", "valid", "invalid"
# A whole line: a decimal label, then space-separated index:value entries. The possessive
# repetition keeps the matcher from recursing once per entry on wide lines.
_LINE_FULL = r"\A" + DECIMAL + r"(?: +[0-9]+:" + DECIMAL + r")*+\z"


def parse_libsvm(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``status``, ``label``, ``indices`` (array<int>) and ``values`` (array<double>).

    ``status`` is ``skipped``, ``valid`` or ``invalid``; the parsed columns are null unless
    the line is valid. One regular expression checks the whole line's shape; indices and
    values are then extracted and cast as arrays, and the remaining rules (positive,
    strictly increasing indices; finite numbers) use array functions, so no per-entry
    lambda or regex runs.
    """
    text = F.regexp_replace(F.col(value_col), r"\A\s+|\s+\z", "")
    staged = with_computed(lines, _text=text)
    t = F.col("_text")
    staged = with_computed(
        staged,
        _blank=(t == F.lit("")) | t.startswith("#"),
        _shape=t.rlike(_LINE_FULL),
        _label=F.substring_index(t, " ", 1).try_cast("double"),
        _idx=F.regexp_extract_all(t, F.lit(r"(?<= )([0-9]+):"), 1).try_cast("array<int>"),
        _vals=F.regexp_extract_all(t, F.lit(r":(\S+)"), 1).try_cast("array<double>"),
    )
    idx, vals, label = F.col("_idx"), F.col("_vals"), F.col("_label")
    inf = F.lit(float("inf"))
    valid = (
        F.col("_shape")
        & (F.abs(label) < inf)
        & (F.size(F.array_compact(idx)) == F.size(idx))
        & F.coalesce(F.array_min(idx) > 0, F.lit(True))
        & (F.array_sort(F.array_distinct(idx)) == idx)
        & ~F.array_contains(vals, inf)
        & ~F.array_contains(vals, -inf)
    )
    status = F.when(F.col("_blank"), F.lit(SKIPPED)).when(valid, F.lit(VALID)).otherwise(F.lit(INVALID))
    is_valid = F.col("status") == VALID
    return (
        with_computed(staged, status=status)
        .withColumn("label", F.when(is_valid, F.when(label == 0.0, F.lit(0.0)).otherwise(label)))
        .withColumn("indices", F.when(is_valid, idx))
        .withColumn("values", F.when(is_valid, F.transform(vals, lambda v: F.when(v == 0.0, F.lit(0.0)).otherwise(v))))
        .drop("_text", "_blank", "_shape", "_label", "_idx", "_vals")
    )


def valid_points(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == VALID)


def last_index(indices: Column) -> Column:
    return F.get(indices, F.size(indices) - 1)


def data_width(points: DataFrame) -> int | None:
    """Largest index over the valid points (the data's vector width), or None."""
    row = points.agg(F.max(last_index(F.col("indices"))).alias("d")).first()
    return None if row is None or row["d"] is None else int(row["d"])


def dense_features(width: int) -> Column:
    """All ``width`` positions of each point as a dense array, zeros included."""
    return dense_range(F.col("indices"), F.col("values"), 0, width)


def tail_features(width: int, n: int = 150) -> Column:
    """Positions ``width - n + 1`` to ``width`` of each point (all of them when shorter)."""
    start = max(width - n, 0)
    return dense_range(F.col("indices"), F.col("values"), start, width - start)


def has_negative(values: Column) -> Column:
    return F.exists(values, lambda v: v < 0)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Spark's own LibSVM reader for clean files: ``label double, features vector``."""
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


__all__ = [
    "SKIPPED",
    "VALID",
    "INVALID",
    "DECIMAL_FULL",
    "parse_libsvm",
    "valid_points",
    "data_width",
    "dense_features",
    "tail_features",
    "has_negative",
    "read_libsvm",
]
