"""0-based rank of a name within its group, without sending a whole group to one task.

``row_number() OVER (PARTITION BY group ORDER BY name)`` sorts each group in a single task,
so one folder holding most files would run on one core. Instead the rows are range
partitioned by (group, name) into balanced slices; each slice is ranked locally and shifted
by the number of rows of the same group in earlier slices. Only a table of per-slice counts
(at most groups + slices rows) is joined back; adaptive execution broadcasts it when its
measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import work_root


def rank_within(df: DataFrame, group: str, name: str, slices: int | None = None) -> DataFrame:
    """Add ``label`` (bigint): how many rows of the same ``group`` have a smaller ``name``.

    ``name`` must not repeat within a group. Names compare as strings by code point.
    """
    spark = df.sparkSession
    work_root(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (
        df.repartitionByRange(n, group, name)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy(group, "_slice").orderBy(name)) - 1
    )
    counts = sliced.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    ranked = local.join(offsets, [group, "_slice"], "inner")
    return ranked.withColumn("label", (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_slice", "_local", "_offset"
    )
