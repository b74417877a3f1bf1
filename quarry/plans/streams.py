"""Streaming jobs over ``word_stream`` and ``breath_test_lines``, each table read as a stream.

Each job runs until the table is exhausted and returns what its sink then holds. The ``start_``
functions of ``quarry.streaming`` run the same jobs until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import new_path
from quarry.sources.tables import read_table
from quarry.streaming import breath_load, deliveries, reason_scores
from quarry.streaming import top_words as st

TABLE = "word_stream"
TO_THE_END = {"availableNow": True}


def table_rows(spark: SparkSession, folder: str, table: str = TABLE) -> DataFrame:
    return st.table_stream(spark, f"{folder.rstrip('/')}/{table}.parquet")


def stream_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Run the per-batch top-ten stream over the table until its rows are exhausted and
    return every batch's top ten from the sink."""
    path = f"{folder.rstrip('/')}/{TABLE}.parquet"
    sink = new_path(spark, "stream-top-words")
    checkpoint = new_path(spark, "stream-top-words-checkpoint")
    query = st.start_stream_top_words(
        st.table_stream(spark, path), sink, checkpoint, trigger={"availableNow": True}
    )
    query.awaitTermination()
    return st.read_top_words(spark, sink)


def stream_running_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """After each 10-second batch (by arrival time), the ten most frequent words over
    everything received up to it."""
    sink, checkpoint = new_path(spark, "running-top-words"), new_path(spark, "running-top-words-checkpoint")
    st.start_batch_running_top_words(table_rows(spark, folder), sink, checkpoint, trigger=TO_THE_END).awaitTermination()
    return st.read_top_words(spark, sink)


def stream_trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words rising fastest in each 10 seconds of sending time, each line counted once."""
    sink, checkpoint = new_path(spark, "trending-words"), new_path(spark, "trending-words-checkpoint")
    deliveries.start_trending_words(table_rows(spark, folder), sink, checkpoint, trigger=TO_THE_END).awaitTermination()
    return deliveries.read_trending_words(spark, sink)


def stream_feeder_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each feeder's sessions, parted by silences of over a minute, with the silence before each."""
    sink, checkpoint = new_path(spark, "feeder-sessions"), new_path(spark, "feeder-sessions-checkpoint")
    deliveries.start_feeder_sessions(table_rows(spark, folder), sink, checkpoint, trigger=TO_THE_END).awaitTermination()
    return deliveries.read_feeder_sessions(spark, sink)


def stream_recent_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """About how many different words arrived in the ten minutes up to each 10-second batch."""
    sink, checkpoint = new_path(spark, "word-sketches"), new_path(spark, "word-sketches-checkpoint")
    deliveries.start_word_sketches(table_rows(spark, folder), sink, checkpoint, trigger=TO_THE_END).awaitTermination()
    return deliveries.recent_distinct_words(spark, sink)


def stream_reason_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The most likely reason of every breath-test line whose reason is not recognised."""
    model = new_path(spark, "reason-model")
    reason_scores.save_reason_model(read_table(spark, folder, "breath_test_lines"), model)
    sink, checkpoint = new_path(spark, "reason-scores"), new_path(spark, "reason-scores-checkpoint")
    lines = table_rows(spark, folder, "breath_test_lines")
    reason_scores.start_reason_scores(lines, model, sink, checkpoint, TO_THE_END).awaitTermination()
    return spark.read.schema("line_id long, reason int, probability array<double>").parquet(sink)


def breath_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all breath-test lines as they arrive, and report per file what was loaded, rejected or is missing."""
    sink, checkpoint = new_path(spark, "breath-load"), new_path(spark, "breath-load-checkpoint")
    lines = table_rows(spark, folder, "breath_test_lines")
    breath_load.start_breath_load(lines, sink, checkpoint, TO_THE_END).awaitTermination()
    return breath_load.load_ledger(spark, sink)
