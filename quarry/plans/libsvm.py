"""LibSVM jobs over the ``libsvm_lines`` table (one row per line of the export files).

The vector width D is the largest index over all valid lines, found with one aggregation
before the vectors are built, as Spark's own LibSVM reader does.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import bayes, neural
from quarry.operators.feature_choice import accuracy_with, best_features
from quarry.operators.metrics import accuracy_percent, classification_summary
from quarry.operators.splits import TEST, TRAIN, hash_split, random_split
from quarry.session import new_path, persisted, spread
from quarry.sources import libsvm as svm
from quarry.sources.tables import read_table
from quarry.sources.text import write_quarantine

log = logging.getLogger(__name__)

TABLE = "libsvm_lines"
TAIL = 150
DENSE_ROWS_PER_TASK = 50_000


def parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return svm.parse_libsvm(read_table(spark, folder, TABLE))


def points_and_width(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Valid points and the data's width D (0 when no valid line has an index)."""
    pts = svm.valid_points(parsed_lines(spark, folder))
    return pts, svm.data_width(pts) or 0


def libsvm_points(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines as sparse points: label, size D, indices and values."""
    pts = svm.valid_points(parsed_lines(spark, folder))
    width = svm.data_width(pts)
    return pts.select("line_id", "label", F.lit(width).cast("int").alias("size"), "indices", "values")


def libsvm_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid lines (not blank, not comments) into their own Parquet folder."""
    bad = parsed_lines(spark, folder).where(F.col("status") == svm.INVALID).select("line_id", "source_file", "value")
    return write_quarantine(bad, new_path(spark, "libsvm-quarantine"))


def libsvm_tail_features(spark: SparkSession, folder: str) -> DataFrame:
    """The last 150 positions of each point's dense vector (all D when D < 150)."""
    pts, width = points_and_width(spark, folder)
    return pts.select("line_id", "label", svm.tail_features(width, TAIL).alias("features"))


def libsvm_dense_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid point as a dense vector of the data's full width, zeros included."""
    pts, width = points_and_width(spark, folder)
    return pts.select("line_id", "label", svm.dense_features(width).alias("features"))


def libsvm_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid points per label, to show class balance and label gaps."""
    pts = svm.valid_points(parsed_lines(spark, folder))
    return pts.groupBy("label").agg(F.count(F.lit(1)).alias("points"))


def libsvm_scan_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row: lines, skipped, valid, invalid, width D and valid lines with a negative value."""
    return scan_report(parsed_lines(spark, folder))


def scan_report(parsed: DataFrame) -> DataFrame:
    status = F.col("status")

    def count_if(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    return parsed.agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(status == svm.SKIPPED).alias("skipped"),
        count_if(status == svm.VALID).alias("valid"),
        count_if(status == svm.INVALID).alias("invalid"),
        F.max(F.get(F.col("indices"), F.size("indices") - 1)).cast("int").alias("width"),
        count_if((status == svm.VALID) & svm.has_negative(F.col("values"))).alias("negative"),
    )


def libsvm_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten parsed points with their last 150 features."""
    pts, width = points_and_width(spark, folder)
    return pts.limit(10).select("line_id", "label", svm.tail_features(width, TAIL).alias("features"))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid point's split by a repeatable hash of its line id."""
    pts = svm.valid_points(parsed_lines(spark, folder))
    return hash_split(pts.select("line_id"), "line_id")


def random_split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of a 70/30 random split of the valid points with seed 13."""
    pts = svm.valid_points(parsed_lines(spark, folder)).select("line_id")
    return random_split(pts, (0.7, 0.3), 13).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


def tail_points(spark: SparkSession, folder: str) -> DataFrame:
    """Valid points without negative values: line_id, label, tail features."""
    return countable_tails(*points_and_width(spark, folder))


def countable_tails(pts: DataFrame, width: int) -> DataFrame:
    kept = pts.where(~svm.has_negative(F.col("values")))
    return kept.select("line_id", "label", svm.tail_features(width, TAIL).alias("features"))


def _hash_split_fit(spark: SparkSession, folder: str) -> tuple[bayes.NaiveBayesFit, DataFrame]:
    split = hash_split(tail_points(spark, folder), "line_id")
    with persisted(split.where(F.col("split") == TRAIN)) as train:
        fit = bayes.fit_naive_bayes(train)
    return fit, split.where(F.col("split") == TEST)


def naive_bayes_model(spark: SparkSession, folder: str) -> DataFrame:
    """Parameters of Naive Bayes (smoothing 1) fitted on the hash-split training points."""
    fit, _ = _hash_split_fit(spark, folder)
    return bayes.model_table(spark, fit)


def naive_bayes_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted label of each hash-split test point, with its true label."""
    fit, test = _hash_split_fit(spark, folder)
    return bayes.predict(fit, test).select("line_id", "label", "prediction")


def naive_bayes_accuracy_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Test points, correct predictions and accuracy in percent of the hash-split Naive Bayes."""
    return accuracy_percent(naive_bayes_predictions(spark, folder))


def naive_bayes_weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted F1 and accuracy (a fraction) of the hash-split Naive Bayes predictions."""
    return classification_summary(naive_bayes_predictions(spark, folder)).select("weighted_f1", "accuracy")


def naive_bayes_libsvm(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes on the last 150 features with a 70/30 random split (seed 13): one row of
    points, train_rows, test_rows and test accuracy in percent. Invalid lines and points
    with a negative value are left out and their numbers logged."""
    with persisted(parsed_lines(spark, folder).select("line_id", "status", "label", "indices", "values")) as parsed:
        scan = scan_report(parsed).first()
        log.info("libsvm lines left out: %d invalid, %d with a negative value", scan["invalid"] or 0, scan["negative"] or 0)
        points = countable_tails(svm.valid_points(parsed), scan["width"] or 0)
        return bayes.split_fit_report(spark, points, (0.7, 0.3), 13, with_points=True)


def naive_bayes_feature_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy of Naive Bayes on the last 150 features and on the 150 that best tell the labels apart."""
    with persisted(svm.valid_points(parsed_lines(spark, folder)).select("line_id", "label", "indices", "values")) as pts:
        width = svm.data_width(pts) or 0
        split = hash_split(pts.where(~svm.has_negative(F.col("values"))), "line_id")
        choices = {
            "last": list(range(max(width - TAIL, 0) + 1, width + 1)),
            "best": best_features(split.where(F.col("split") == TRAIN), width, TAIL),
        }
        rows = [(name, kept, accuracy_with(split, width, kept)) for name, kept in choices.items()]
    return spark.createDataFrame(rows, "choice string, features array<int>, accuracy_percent double")


def perceptron_libsvm_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Perceptron D-5-5-(largest label + 1) on full-width points, 60/40 random split (seed 1234)."""
    lines = spread(read_table(spark, folder, TABLE), DENSE_ROWS_PER_TASK)
    points = svm.valid_points(svm.parse_libsvm(lines)).select("line_id", "label", "indices", "values")
    with persisted(points) as pts:
        width = svm.data_width(pts) or 0
        dense = pts.select("line_id", "label", svm.dense_features(width).alias("features"))
        split = random_split(dense, (0.6, 0.4), 1234)
        classes = int(split.agg(F.max("label")).first()[0]) + 1
        model = neural.fit_perceptron(split.where(F.col("split") == TRAIN), [width, 5, 5, classes])
        is_test = F.col("split") == TEST
        row = neural.score(model, split).agg(
            F.sum(F.when(~is_test, 1).otherwise(0)).cast("bigint").alias("train_rows"),
            F.sum(F.when(is_test, 1).otherwise(0)).cast("bigint").alias("test_rows"),
            F.avg(F.when(is_test, (F.col("prediction") == F.col("label")).cast("double"))).alias("accuracy"),
        ).first()
    return spark.createDataFrame([tuple(row)], "train_rows bigint, test_rows bigint, accuracy double")


def naive_bayes_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of (true label, predicted label) for the hash-split test points."""
    from quarry.operators.metrics import confusion

    conf = confusion(naive_bayes_predictions(spark, folder))
    return conf.select(F.col("actual").alias("label"), F.col("predicted").alias("prediction"), F.col("n").alias("rows"))


def libsvm_feature_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per label and feature index: points using the index and the sum of its values, to
    see which indices separate the classes before choosing how many features to keep."""
    pts = svm.valid_points(parsed_lines(spark, folder))
    entries = pts.select("label", F.inline(F.arrays_zip(F.col("indices").alias("index"), F.col("values").alias("value"))))
    return entries.groupBy("label", "index").agg(
        F.count(F.lit(1)).alias("points"), F.sum("value").alias("total")
    )
