"""Multinomial Naive Bayes that predicts labels, not class positions.

``pyspark.ml``'s Naive Bayes numbers classes by position and predicts that position. The
training labels are therefore mapped to positions 0 to C-1 in ascending label order, and
predictions are mapped back, so labels like 0, 1, 2, 4, 7 or 99 come out as themselves. The
smallest label wins ties, since Spark takes the first largest score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class NaiveBayesFit:
    model: NaiveBayesModel
    labels: list[float]

    def label_array(self):
        return F.array(*[F.lit(float(v)) for v in self.labels])


def fit_naive_bayes(train: DataFrame, label_col: str = "label", features_col: str = "features",
                    smoothing: float = 1.0) -> NaiveBayesFit:
    """Fit on ``train`` (``features`` an ``array<double>`` of non-negative counts)."""
    labels = sorted(float(r[0]) for r in train.select(label_col).distinct().collect())
    fit = NaiveBayesFit(model=None, labels=labels)
    data = train.select(
        (F.array_position(fit.label_array(), F.col(label_col).cast("double")) - 1).cast("double").alias("label"),
        array_to_vector(F.col(features_col)).alias("features"),
    )
    fit.model = NaiveBayes(modelType="multinomial", smoothing=smoothing, featuresCol="features",
                           labelCol="label").fit(data)
    return fit


def predict(fit: NaiveBayesFit, df: DataFrame, features_col: str = "features") -> DataFrame:
    """Add ``prediction``: the label with the largest log-posterior."""
    scored = fit.model.transform(df.withColumn("_nb_features", array_to_vector(F.col(features_col))), params={fit.model.featuresCol: "_nb_features", fit.model.predictionCol: "_nb_pos",
               fit.model.rawPredictionCol: "_nb_raw", fit.model.probabilityCol: "_nb_prob"})
    return scored.withColumn(
        "prediction", F.element_at(fit.label_array(), F.col("_nb_pos").cast("int") + 1)
    ).drop("_nb_features", "_nb_pos", "_nb_raw", "_nb_prob")


def model_table(spark: SparkSession, fit: NaiveBayesFit) -> DataFrame:
    """The model's parameters: one row per label and feature position (0-based), with the
    natural-log ``log_prior`` and ``log_likelihood``."""
    pi = fit.model.pi.toArray()
    theta = fit.model.theta.toArray()
    rows = [
        (fit.labels[c], j, float(pi[c]), float(theta[c][j]))
        for c in range(len(fit.labels))
        for j in range(theta.shape[1])
    ]
    return spark.createDataFrame(rows, "label double, feature int, log_prior double, log_likelihood double")


def split_fit_report(spark: SparkSession, points: DataFrame, weights=(0.7, 0.3), seed: int = 13,
                     key: str = "line_id", with_points: bool = False) -> DataFrame:
    """Split ``points`` at random, fit on the first part, and report one row: train_rows,
    test_rows and the test accuracy in percent (null without test rows); ``points`` too
    when ``with_points``. The points are cached while the fit and the report read them."""
    from quarry.operators.splits import random_split

    return fit_report(random_split(points, weights, seed, key=key), with_points)


def fit_report(points: DataFrame, with_points: bool = False) -> DataFrame:
    """Fit on the ``points`` whose ``split`` is train and report as ``split_fit_report`` does."""
    from quarry.operators.splits import TEST, TRAIN
    from quarry.session import persisted

    spark = points.sparkSession
    with persisted(points) as split:
        fit = fit_naive_bayes(split.where(F.col("split") == TRAIN))
        is_test = F.col("split") == TEST
        row = predict(fit, split).agg(
            F.count(F.lit(1)).alias("points"),
            F.sum(F.when(~is_test, 1).otherwise(0)).cast("bigint").alias("train_rows"),
            F.sum(F.when(is_test, 1).otherwise(0)).cast("bigint").alias("test_rows"),
            (F.lit(100.0) * F.avg(F.when(is_test, (F.col("prediction") == F.col("label")).cast("int")))).alias(
                "accuracy_percent"
            ),
        ).first()
    if with_points:
        return spark.createDataFrame(
            [(row["points"], row["train_rows"], row["test_rows"], row["accuracy_percent"])],
            "points bigint, train_rows bigint, test_rows bigint, accuracy_percent double",
        )
    return spark.createDataFrame(
        [(row["train_rows"], row["test_rows"], row["accuracy_percent"])],
        "train_rows bigint, test_rows bigint, accuracy_percent double",
    )
