"""The most likely reason of breath-test lines whose reason is not recognised.

A categorical Naive Bayes model is a small table of counts: training lines per reason, and per
reason and feature value. It is saved as Parquet and loaded again by the stream that scores
arriving lines, so that training and scoring can run at different times and places.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.codebooks import CODED_FIELDS, REASON, UNKNOWN_CODE
from quarry.operators.breath import encodable, raw_field, with_codes, with_fields

FEATURES = ("day_type", "time_band", "age_band", "gender")
#: Every feature has its codebook's values and the unknown code.
CATEGORIES = sum(len(book) + 1 for name, _, book in CODED_FIELDS if name in FEATURES)
HEADER = "reason"


def coded_lines(lines: DataFrame) -> DataFrame:
    return with_codes(encodable(with_fields(lines)))


def save_reason_model(lines: DataFrame, path: str) -> None:
    """Count the lines with a known reason, and write the counts as the model.

    One row per reason and feature value; the rows without a feature count the reason's lines.
    """
    known = coded_lines(lines).where(F.col("reason") != UNKNOWN_CODE)
    values = [F.struct(F.lit(f).alias("feature"), F.col(f).alias("code")) for f in FEATURES]
    whole = F.struct(F.lit(None).cast("string").alias("feature"), F.lit(None).cast("int").alias("code"))
    combined = known.groupBy("reason", *FEATURES).agg(F.count(F.lit(1)).alias("n"))
    counts = combined.select("reason", "n", F.inline(F.array(whole, *values))).groupBy("reason", "feature", "code").agg(F.sum("n").alias("lines"))
    counts.write.mode("errorifexists").parquet(path)


@dataclass
class ReasonModel:
    """Training lines per reason, and per (reason, feature, code)."""

    lines: dict[int, int] = field(default_factory=dict)
    matching: dict[tuple[int, str, int], int] = field(default_factory=dict)

    def weight(self, reason: int) -> Column:
        """How well ``reason`` fits a row of codes; 0 for a reason without training lines."""
        n = self.lines.get(reason, 0)
        if not n:
            return F.lit(0.0)
        weight = F.lit((n + 1) / (sum(self.lines.values()) + len(self.lines)))
        for f in FEATURES:
            seen = {code: count for (r, name, code), count in self.matching.items() if (r, name) == (reason, f)}
            share = F.lit(1 / (len(FEATURES) * n + CATEGORIES))
            for code, count in sorted(seen.items()):
                share = F.when(F.col(f) == code, F.lit((count + 1) / (len(FEATURES) * n + CATEGORIES))).otherwise(share)
            weight = weight * share
        return weight


def load_reason_model(spark: SparkSession, path: str) -> ReasonModel:
    """The model saved at ``path``: at most one row per reason and feature value."""
    model = ReasonModel()
    for r in spark.read.parquet(path).collect():
        if r["feature"] is None:
            model.lines[r["reason"]] = r["lines"]
        else:
            model.matching[r["reason"], r["feature"], r["code"]] = r["lines"]
    return model


def score_reasons(lines: DataFrame, model: ReasonModel) -> DataFrame:
    """line_id, reason (the most likely, the smaller on ties) and probability of each reason.

    Scored are encodable lines whose reason is unknown, except header lines. Both results are
    null if the model saw no training lines.
    """
    unknown = coded_lines(lines).where((F.col("reason") == UNKNOWN_CODE) & (raw_field(0) != HEADER))
    weights = unknown.select("line_id", F.array(*[model.weight(r) for r in range(len(REASON))]).alias("weights"))
    total = F.aggregate("weights", F.lit(0.0), lambda a, w: a + w)
    best = F.when(total > 0, F.array_position("weights", F.array_max("weights")) - 1)
    return weights.select("line_id", best.cast("int").alias("reason"),
                          F.when(total > 0, F.transform("weights", lambda w: w / total)).alias("probability"))


def start_reason_scores(lines: DataFrame, model_path: str, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Score arriving lines with the saved model and append them to the Parquet table ``sink``.

    Spark's file sink records which files each micro-batch wrote, so a restart from the checkpoint
    loses and repeats no row. Runs until stopped.
    """
    scored = score_reasons(lines, load_reason_model(lines.sparkSession, model_path))
    writer = scored.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
