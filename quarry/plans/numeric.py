"""Jobs over ``breath_numeric_lines``: encoded breath-test records as numeric text lines."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import bayes, clustering
from quarry.operators.splits import hash_split
from quarry.session import new_path, persisted, spread
from quarry.sources.numeric_csv import labelled_points, numeric_vectors, parse_numeric
from quarry.sources.tables import read_table
from quarry.sources.text import write_quarantine

log = logging.getLogger(__name__)

TABLE = "breath_numeric_lines"
ROWS_PER_TASK = 500_000


def lines_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def numeric_csv_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Valid numeric lines as six-value feature vectors."""
    return numeric_vectors(lines_of(spark, folder)).select("line_id", "features")


def numeric_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine lines that are not six finite numbers into their own Parquet folder."""
    bad = parse_numeric(lines_of(spark, folder)).where(~F.col("valid")).select(
        "line_id", "value", F.col("field_count").cast("int")
    )
    return write_quarantine(bad, new_path(spark, "numeric-quarantine"))


def labelled_csv_points(spark: SparkSession, folder: str) -> DataFrame:
    """Valid numeric lines as labelled points: field 0 the label, fields 1 to 5 the features."""
    return labelled_points(lines_of(spark, folder)).select("line_id", "label", "features")


def naive_bayes_labelled_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes predicting the gender code from the other five codes: 70/30 split by a
    hash of the line id, one row of train_rows, test_rows and test accuracy in percent.
    Lines with a negative feature are left out."""
    pts = labelled_points(lines_of(spark, folder)).where(~F.exists("features", lambda x: x < 0))
    return bayes.fit_report(hash_split(pts.select("line_id", "label", "features"), "line_id"))


def fit_numeric_kmeans(lines: DataFrame, k: int = 3, seed: int = 1):
    """Parse, count the invalid lines left out, and fit k-means on the valid ones; returns
    the centres and the counts. The text is parsed once, into a cache that lasts for the fit.
    """
    with persisted(parse_numeric(spread(lines, ROWS_PER_TASK)).select("valid", F.col("numbers").alias("features"))) as parsed:
        counts = {bool(r["valid"]): int(r["n"]) for r in parsed.groupBy("valid").agg(F.count(F.lit(1)).alias("n")).collect()}
        log.info("numeric lines: %d valid, %d left out as invalid", counts.get(True, 0), counts.get(False, 0))
        centres = clustering.kmeans_centres(parsed.where("valid").select("features"), k=k, seed=seed)
    return centres, counts


def kmeans_breath_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """k-means (k = 3) on valid numeric lines: one row per cluster with size, centre, the
    row count and the cost (sum of squared distances to the nearest centre)."""
    lines = lines_of(spark, folder)
    centres, _ = fit_numeric_kmeans(lines)
    return clustering.cluster_report(clustering.assign(numeric_vectors(lines), centres), centres)


def kmeans_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid line's nearest centre of a k = 3 fit and its squared distance."""
    lines = lines_of(spark, folder)
    centres, _ = fit_numeric_kmeans(lines)
    return clustering.assign(numeric_vectors(lines), centres).select(
        "line_id", "cluster", "distance"
    )


def kmeans_cluster_count(spark: SparkSession, folder: str, counts: Sequence[int] = range(2, 9)) -> DataFrame:
    """How well two to eight clusters suit the valid numeric lines: centres, cost and silhouette
    of each fit, and which number of clusters has the highest silhouette."""
    return clustering.compare_cluster_counts(numeric_vectors(spread(lines_of(spark, folder), ROWS_PER_TASK)), counts)
