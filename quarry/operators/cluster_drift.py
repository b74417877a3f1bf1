"""Clusters that follow records from month to month.

The first month is clustered by k-means. Every later month moves the saved centres: half of a
cluster's weight stays with its old centre, and each new member adds one to it. Centres and weights
are saved after each month, so a stopped run goes on where it was, and a month that is given again
changes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.clustering import assign, kmeans_centres
from quarry.session import persisted, spread

log = logging.getLogger(__name__)

COLUMNS = ("year", "month", "cluster", "size", "weight", "centre")
SCHEMA = "year int, month int, cluster int, size long, weight double, centre array<double>"
KEPT_WEIGHT = 0.5
ROWS_PER_TASK = 500_000


def write_months(records: DataFrame, path: str) -> None:
    """Store ``records`` (year, month, features) by month, so that each month is read alone."""
    # Rebalancing gives every month few files, and a month that holds most rows several tasks.
    records.hint("rebalance", "year", "month").write.partitionBy("year", "month").parquet(path)


def read_centres(spark: SparkSession, path: str) -> DataFrame:
    """Size, weight and centre of every cluster after each month saved under ``path``."""
    return spark.read.schema(SCHEMA).parquet(path).select(*COLUMNS)


def save_centres(spark: SparkSession, rows: list[tuple], path: str) -> None:
    """Write ``rows`` in place of what ``path`` holds for their month."""
    writer = spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(path)


def first_clusters(points: DataFrame, k: int, seed: int) -> list[tuple]:
    """cluster, size, weight and centre of a k-means fit.

    With fewer than ``k`` different points the last centre stands for the missing ones, without weight.
    """
    with persisted(spread(points, ROWS_PER_TASK)) as rows:
        centres = kmeans_centres(rows, k=k, seed=seed)
        sizes = {r["cluster"]: r["n"] for r in assign(rows, centres).groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
    centres += [centres[-1]] * (k - len(centres))
    return [(c, sizes.get(c, 0), float(sizes.get(c, 0)), centre) for c, centre in enumerate(centres)]


def moved_clusters(points: DataFrame, clusters: list[tuple]) -> list[tuple]:
    """``clusters`` after the records of one more month have joined their nearest centres."""
    centres = [centre for *_, centre in clusters]
    sums = [F.sum(F.get("features", F.lit(i))).alias(f"s{i}") for i in range(len(centres[0]))]
    joined = {r["cluster"]: r for r in assign(points, centres).groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect()}
    moved = []
    for cluster, _, weight, centre in clusters:
        kept, new = weight * KEPT_WEIGHT, joined.get(cluster)
        size = new["n"] if new else 0
        if new:
            centre = [(c * kept + new[f"s{i}"]) / (kept + size) for i, c in enumerate(centre)]
        moved.append((cluster, size, kept + size, centre))
    return moved


def follow_clusters(records: DataFrame, path: str, k: int = 3, seed: int = 1) -> DataFrame:
    """Bring the centres saved under ``path`` up to date with ``records`` and return all of them.

    ``records`` has year, month and features; rows without a month are left out and counted in the
    log. Months already saved are skipped. A new month that lies before a saved one raises an error,
    since later centres were moved without it.
    """
    spark = records.sparkSession
    save_centres(spark, [], path)
    saved = {}
    for r in read_centres(spark, path).orderBy("year", "month", "cluster").collect():
        saved.setdefault((r["year"], r["month"]), []).append((r["cluster"], r["size"], r["weight"], r["centre"]))
    counts = {(r["year"], r["month"]): r["n"] for r in records.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n")).collect()}
    log.info("records left out for their month or year: %d", counts.pop((None, None), 0))
    last = max(saved, default=None)
    for month in sorted(counts.keys() - saved.keys()):
        if last and month < last:
            raise ValueError(f"records of {month} come after the centres of {last} were saved")
        points = records.where((F.col("year") == month[0]) & (F.col("month") == month[1])).select("features")
        saved[month] = moved_clusters(points, saved[last]) if last else first_clusters(points, k, seed)
        save_centres(spark, [(*month, *c) for c in saved[month]], path)
        last = month
    return read_centres(spark, path)
