"""From raw documents to packed training sequences, in five stages.

Toxic documents go first, then exact and near copies; what is left is mixed to even out the
sources and packed. Each stage is written as Parquet before the next one reads it, so a lost
executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from quarry.llm.store import default_tokenizer, written
from quarry.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that a model fitted on the labelled ones does not call toxic."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.drop_toxic(toxicity.fit(docs, labels), docs)


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each text."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents in mixture order; those of small sources up to twice."""
    return mixing.mixed_documents(docs, max_passes=2.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of 2048."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
