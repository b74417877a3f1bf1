"""The corpus operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    divergence, exact_dedup, mixing, near_dedup, near_vectors, packing, repeats, sharding, token_files,
    topk_search, toxicity, vector_codes,
)
from quarry.llm.store import default_tokenizer
from quarry.session import new_path
from quarry.sources.tables import read_table


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one stays of all that have the same text."""
    return exact_dedup.mark_copies(read_table(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store and report what reading it back gives."""
    path = new_path(spark, "tokens")
    token_files.write_tokens(read_table(spark, folder, "documents"), default_tokenizer(), path)
    return token_files.read_tokens(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    pieces = packing.pack(read_table(spark, folder, "documents"), default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors most like each query vector (every fiftieth id), by exact inner product."""
    table = read_table(spark, folder, "embeddings")
    vectors = table.select("vec_id", topk_search.whole_numbers(F.col("embedding")).alias("vector"))
    return topk_search.top_matches(vectors, F.col("vec_id") % 50 == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a model that never saw the held-out labels."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return toxicity.score(model, docs).select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of nearly equal bytes, equal texts together, with each document's place."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its group of near-duplicates and which document of it stays."""
    return near_dedup.mark_near_copies(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which to read documents so that no source is read more than twice and small ones weigh more."""
    return mixing.mixture(read_table(spark, folder, "documents"), max_passes=2.0)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 100-byte passages that occur earlier."""
    left = repeats.without_repeats(read_table(spark, folder, "documents"), length=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word use of each source lies from that of its language and of the other sources."""
    return divergence.source_divergences(read_table(spark, folder, "documents"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as four codebook indexes, with the error that this compression leaves."""
    return vector_codes.vector_codes(read_table(spark, folder, "embeddings"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every vector, its near-duplicates of the same label and which vector of the group stays."""
    return near_vectors.mark_near_vectors(read_table(spark, folder, "embeddings"))
