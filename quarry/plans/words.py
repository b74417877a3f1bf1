"""Word-count jobs over ``word_stream`` (one row per received line) read as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import words as W
from quarry.sources.tables import read_table

TABLE = "word_stream"


def lines_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of every received line: line id, arrival time, position and word."""
    return W.line_tokens(lines_of(spark, folder), keep=("line_id", "received_at"))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per distinct word over all received lines."""
    return W.word_counts(lines_of(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent words over all received lines, ties filled in word order."""
    return W.top_words(lines_of(spark, folder), 10)


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent words estimated in bounded memory (Misra-Gries summaries)."""
    return W.approx_top_words(lines_of(spark, folder), 10)


def stream_batch_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per word within each 10-second batch of arrival time."""
    return W.batch_word_counts(lines_of(spark, folder))


def stream_batch_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, tokens and distinct words of each 10-second batch."""
    return W.batch_line_counts(lines_of(spark, folder))


def stream_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the feeders delivered again or that were stored twice, with the redelivery delay."""
    return W.redeliveries(lines_of(spark, folder))
