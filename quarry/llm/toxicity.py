"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up word weights, so it misses words that are harmless alone and toxic
together, such as an insult next to the mention of a group. A factorization machine also
learns a weight for every pair of terms, from a short factor vector per term.

Texts are split into lower-case words, which are hashed to ``BUCKETS`` presence features. The
buckets that show any link to the label on the training rows go into the model. The bar is low,
since a term that is toxic only in pairs has a weak link of its own. Whole texts are read, and one
insult weighs as much in a long text as in a short one.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.store import id_and_text

BUCKETS = 2**16
MAX_TRAINING_ROWS = 20_000
FIT_PARTITIONS = 8  # the sample is bounded, and every step of the fit runs one task per partition
CHANCE = 6.6  # chi-square with one degree of freedom; one unrelated term in a hundred exceeds it
LEAST_TEXTS = 5  # in fewer training texts a term's link to the label means nothing
TOXIC = 0.3  # texts that score at least this count as toxic


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are kept for measuring the model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def separating_terms(rows: DataFrame) -> list[int]:
    """The buckets whose presence depends on the label, by the chi-square statistic.

    At least one bucket is returned, even if none depends on the label.
    """
    present = {int(r["label"]): (r["n"], r["df"].toArray()) for r in rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), Summarizer.numNonZeros(F.col("terms")).alias("df")).collect()}
    if len(present) < 2:
        return [0]
    (n0, df0), (n1, df1) = present[0], present[1]
    share = (df0 + df1) / (n0 + n1)
    gap = df1 / n1 - df0 / n0
    chi_square = gap**2 / np.maximum(share * (1 - share) * (1 / n0 + 1 / n1), 1e-12)
    linked = (chi_square > CHANCE) & (df0 + df1 >= LEAST_TEXTS)
    return np.flatnonzero(linked).tolist() or [int(chi_square.argmax())]


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> PipelineModel:
    """Fit on the documents that ``labels`` (doc_id, label 0 or 1) covers.

    At most ``max_rows`` labels are used, picked by a hash of doc_id, so the sample to broadcast
    is bounded. Rows with a null label or id are left out. An empty clean text is always added, so
    that without any labels nothing counts as toxic.
    """
    usable = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
    sample = usable.select("doc_id", F.col("label").cast("double")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+")
    terms = HashingTF(inputCol="words", outputCol="terms", numFeatures=BUCKETS, binary=True)
    texts = id_and_text(docs).join(F.broadcast(sample), "doc_id").select("label", "text")
    texts = texts.union(docs.sparkSession.createDataFrame([(0.0, "")], texts.schema))
    rows = terms.transform(words.transform(texts))
    rows = rows.select("label", "terms").persist()
    try:
        chosen = VectorSlicer(inputCol="terms", outputCol="features", indices=separating_terms(rows))
        machine = FMClassifier(factorSize=4, maxIter=200, stepSize=0.05, regParam=1e-4, seed=7)
        model = machine.fit(chosen.transform(rows).select("label", "features").coalesce(FIT_PARTITIONS))
    finally:
        rows.unpersist()
    return PipelineModel([words, terms, chosen, model])


def score(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """doc_id and score (0 to 1, higher: toxic more likely) of every row; null texts count as empty.

    Repeated rows are scored as often as they occur; an empty table gives no rows.
    """
    scored = model.transform(id_and_text(docs))
    return scored.select("doc_id", vector_to_array("probability")[1].alias("score"))


def drop_toxic(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose own text scores below ``TOXIC``."""
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    return model.transform(rows).where(vector_to_array("probability")[1] < TOXIC).select("row.*")
