"""Dense arrays from sparse (index, value) arrays, built with JVM higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dense_range(indices: Column, values: Column, start: Column | int, width: Column | int) -> Column:
    """Dense ``array<double>`` of 1-based positions ``start + 1`` to ``start + width``.

    ``indices`` must be strictly increasing. Missing positions hold 0. Each entry of the range
    becomes the zeros before it and its value, so it costs O(width + entries) per row. Spark
    computes an array function again wherever it is named, so the entries are filtered in one place.
    """
    start_c = F.lit(start) if isinstance(start, int) else start
    width_c = F.lit(width) if isinstance(width, int) else width
    previous = F.concat(F.array(start_c), indices)
    entries = F.arrays_zip(indices.alias("i"), previous.alias("previous"), values.alias("v"))
    kept = F.filter(entries, lambda e: (e["i"] > start_c) & (e["i"] <= start_c + width_c))
    pieces = F.transform(
        kept,
        lambda e: F.array_append(
            F.array_repeat(F.lit(0.0), (e["i"] - F.greatest(e["previous"], start_c) - 1).cast("int")), e["v"].cast("double")
        ),
    )
    return F.slice(F.concat(F.flatten(pieces), F.array_repeat(F.lit(0.0), width_c.cast("int"))), 1, width_c)


def increasing(arr: Column) -> Column:
    """True when every element of ``arr`` is larger than the one before it."""
    n = F.greatest(F.size(arr) - 1, F.lit(0))
    return F.forall(F.zip_with(F.slice(arr, 2, n), F.slice(arr, 1, n), lambda a, b: a > b), lambda ok: ok)
