"""Computing expensive columns once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, each computed once per row.

    The optimizer pushes a filter on a derived column below the projection that derives it
    by copying the expression into the filter, so a costly parse would run twice (and below
    any repartition). Columns produced by a generator cannot be copied that way: they are
    computed once, and later filters read the stored value.
    """
    fields = [c.alias(name) for name, c in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
