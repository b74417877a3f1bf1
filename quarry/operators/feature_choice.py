"""Which features of sparse labelled points to keep for a classifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import with_computed
from quarry.operators.bayes import fit_report
from quarry.sources.libsvm import dense_features


def separation_scores(points: DataFrame) -> DataFrame:
    """index and score of every feature that ``points`` (label, indices, values) hold.

    The score is the share of the feature's variance that lies between labels; absent values are 0.
    It comes from sums per label, so only entries that are there are read.
    """
    sizes = points.groupBy("label").agg(F.count(F.lit(1)).alias("points")).collect()
    total = sum(r["points"] for r in sizes)
    sizes = points.sparkSession.createDataFrame([tuple(r) for r in sizes], "label double, points long")
    entries = points.select("label", F.inline(F.arrays_zip(F.col("indices").alias("index"), F.col("values").alias("value"))))
    sums = entries.groupBy("index", "label").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("sum"), F.sum(F.col("value") * F.col("value")).alias("squares"),
        F.min("value").alias("low"), F.max("value").alias("high"))
    # One row per label, as many as the classifier has classes.
    features = sums.join(F.broadcast(sizes), "label").groupBy("index").agg(
        F.sum("n").alias("n"), F.sum("sum").alias("sum"), F.sum("squares").alias("squares"), F.min("low").alias("low"),
        F.max("high").alias("high"), F.sum(F.col("sum") * F.col("sum") / F.col("points")).alias("by_label"))
    centre = F.col("sum") * F.col("sum") / total
    constant = (F.col("low") == F.col("high")) & ((F.col("n") == total) | (F.col("low") == 0))
    return features.select("index", F.when(constant, 0.0).otherwise((F.col("by_label") - centre) / (F.col("squares") - centre)).alias("score"))


def best_features(points: DataFrame, width: int, n: int) -> list[int]:
    """The ``n`` indices up to ``width`` with the highest scores to 9 decimals (ties: the smaller), ascending."""
    every = points.sparkSession.range(1, width + 1).select(F.col("id").cast("int").alias("index"))
    score = F.abs(F.round(F.coalesce("score", F.lit(0.0)), 9))
    ranked = every.join(separation_scores(points), "index", "left").orderBy(score.desc(), "index").limit(n)
    return sorted(r["index"] for r in ranked.select("index").collect())


def accuracy_with(points: DataFrame, width: int, features: Sequence[int]) -> float | None:
    """Percent of the test points that Naive Bayes predicts right from ``features`` (ascending, up to ``width``) alone.

    The other entries are dropped first, so that no point is laid out over its full width.
    """
    places = {feature: place for place, feature in enumerate(features, 1)}
    place = F.array(*[F.lit(places.get(i, 0)) for i in range(width + 1)])
    kept = F.filter(F.arrays_zip("indices", "values"), lambda e: F.get(place, e["indices"]) > 0)
    entries = with_computed(points, kept=kept).select(
        "label", "split", F.transform("kept.indices", lambda i: F.get(place, i)).alias("indices"), F.col("kept.values").alias("values"))
    dense = entries.select("label", "split", dense_features(len(features)).alias("features"))
    return fit_report(dense).first()["accuracy_percent"]
