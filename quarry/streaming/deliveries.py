"""Streams of lines that may arrive late, in any order and more than once.

A line counts once, as its earliest delivery, at the time that its sender stamped (its arrival
time if there is none). Spark's state store keeps the earliest delivery of every line id, so an
earlier one that arrives later replaces it.

Time is cut into slots of ``SLOT_SECONDS``. Each micro-batch saves the lines that it changed under
every slot that any of their deliveries falls in, and then works out these slots anew from the
latest state of their lines. A line that moves to another time thus leaves its old slot, and no
line is too late. Only the slots that a micro-batch touches are read. Every write replaces its own
folders, so a replayed micro-batch changes nothing, and a restart from the checkpoint neither loses
nor repeats lines.

Two jobs use this: the words that rise fastest from batch to batch, and each source's sessions
between silences. A third one saves distinct-count sketches, for which repeats do no harm.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.words import BATCH_SECONDS, batch_start, words
from quarry.session import persisted

SLOT_SECONDS = 600
SILENCE_SECONDS = 60
SKETCH_BITS = 13  # 8,192 registers: a standard error of about 1.2%
LINE = "time timestamp, source string, value string"


def slot_of(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / SLOT_SECONDS)


def replace_slots(df: DataFrame, path: str, *keys: str) -> None:
    """Write ``df`` in place of what ``path`` holds for the same keys."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def start_line_slots(lines: DataFrame, sink: str, checkpoint: str, summary: Callable[[DataFrame], DataFrame],
                     reach_seconds: int = 0, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``summary`` of every slot's lines up to date under ``<sink>/summary``.

    ``lines`` is a stream of line_id, source, sent_at, received_at and value. ``summary`` gets rows of
    slot, time, source and value; a line is also given to the slot ``reach_seconds`` after its time.
    """
    spark = lines.sparkSession
    time = F.coalesce("sent_at", "received_at")
    reached = F.array(slot_of(time), slot_of(time + F.make_dt_interval(secs=F.lit(reach_seconds))))
    firsts = lines.groupBy("line_id").agg(
        F.min(F.struct("received_at", time.alias("time"), "source", "value")).alias("first"), F.collect_set(reached).alias("slots"))

    def emit(batch: DataFrame, epoch: int) -> None:
        changed = batch.select("line_id", "first.time", "first.source", "first.value",
                               F.explode(F.array_distinct(F.flatten("slots"))).alias("slot"), F.lit(epoch).alias("epoch"))
        with persisted(changed) as rows:
            slots = [r["slot"] for r in rows.select("slot").distinct().collect()]
            if not slots:
                return
            replace_slots(rows, f"{sink}/lines", "slot", "epoch")
        touched = [f"{sink}/lines/slot={s}" for s in slots]
        saved = spark.read.schema(f"line_id long, {LINE}, slot long, epoch long").option("basePath", f"{sink}/lines").parquet(*touched)
        latest = saved.groupBy("slot", "line_id").agg(F.max_by(F.struct("time", "source", "value"), "epoch").alias("line"))
        # A slot without rows would keep its old summary, so every slot gets one empty row.
        every = spark.createDataFrame([(s,) for s in slots], "slot long")
        found = summary(latest.select("slot", "line.*"))
        replace_slots(found.unionByName(every, allowMissingColumns=True), f"{sink}/summary", "slot")

    writer = lines_writer(firsts.writeStream.outputMode("update").foreachBatch(emit), checkpoint, trigger)
    return writer.start()


def lines_writer(writer, checkpoint: str, trigger: dict | None):
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": f"{BATCH_SECONDS} seconds"}))


def rising_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each batch of each slot that rise most over the batch before.

    A word adds to its own batch and takes from the next one, so no batch is joined with another.
    """
    step = F.make_dt_interval(secs=F.lit(BATCH_SECONDS))
    own = batch_start("time")
    effects = F.array(F.struct(own.alias("batch_start"), F.lit(1).alias("count"), F.lit(1).alias("rise")),
                      F.struct((own + step).alias("batch_start"), F.lit(0).alias("count"), F.lit(-1).alias("rise")))
    tokens = words(lines.withColumn("effects", effects), keep=("slot", "effects"))
    changes = tokens.groupBy("slot", "effects", "word").agg(F.count(F.lit(1)).alias("n")).select("slot", "word", "n", F.inline("effects"))
    totals = changes.where(slot_of(F.col("batch_start")) == F.col("slot")).groupBy("slot", "batch_start", "word").agg(
        F.sum(F.col("n") * F.col("count")).alias("count"), F.sum(F.col("n") * F.col("rise")).alias("rise"))
    order = Window.partitionBy("slot", "batch_start").orderBy(F.desc("rise"), "word")
    return totals.where("rise > 0").withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def start_trending_words(lines: DataFrame, sink: str, checkpoint: str, k: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Keep the fastest rising words of every 10 seconds of sending time; runs until stopped."""
    return start_line_slots(lines, sink, checkpoint, lambda rows: rising_words(rows, k), BATCH_SECONDS, trigger)


def read_trending_words(spark: SparkSession, sink: str) -> DataFrame:
    """batch_start, word, count (in the batch) and rise (over the batch before)."""
    rows = spark.read.schema("batch_start timestamp, word string, count long, rise long, slot long").parquet(f"{sink}/summary")
    return rows.where("word IS NOT NULL").drop("slot")


def busy_stretches(lines: DataFrame) -> DataFrame:
    """Each source's first and last time and number of lines in every stretch shorter than a silence.

    Lines of one stretch always share a session, so a busy source is one row per stretch.
    """
    stretch = F.floor(F.unix_seconds("time") / SILENCE_SECONDS)
    return lines.where(slot_of(F.col("time")) == F.col("slot")).groupBy("slot", "source", stretch.alias("stretch")).agg(
        F.min("time").alias("started_at"), F.max("time").alias("ended_at"), F.count(F.lit(1)).alias("lines")).drop("stretch")


def start_feeder_sessions(lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the stretches from which ``read_feeder_sessions`` builds sessions; runs until stopped."""
    return start_line_slots(lines, sink, checkpoint, busy_stretches, trigger=trigger)


def read_feeder_sessions(spark: SparkSession, sink: str) -> DataFrame:
    """source, started_at, ended_at, lines and silence (seconds since the session before) of every session.

    A line more than ``SILENCE_SECONDS`` after the one before it starts a new session.
    """
    schema = "source string, started_at timestamp, ended_at timestamp, lines long, slot long"
    parts = spark.read.schema(schema).parquet(f"{sink}/summary").where("started_at IS NOT NULL")
    in_order = Window.partitionBy("source").orderBy("started_at")
    gap = (F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))) / 1e6
    parts = parts.withColumn("gap", gap)
    starts = F.col("gap").isNull() | (F.col("gap") > SILENCE_SECONDS)
    numbered = parts.withColumn("session", F.sum(starts.cast("int")).over(in_order))
    return numbered.groupBy("source", "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("lines").alias("lines"),
        F.min_by("gap", "started_at").alias("silence")).drop("session")


def start_word_sketches(lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Save a distinct-word sketch per 10 seconds of arrival time and micro-batch; runs until stopped.

    Sketches have a bounded size and can be united in any order, as often as wanted.
    """
    # The sketch skips empty strings, and the empty word is a word.
    word = F.concat(F.lit("."), F.col("word"))

    def emit(batch: DataFrame, epoch: int) -> None:
        # A line without words still makes its batch appear.
        tokens = words(batch.withColumn("batch_start", batch_start("received_at")), keep=("batch_start",)).select("batch_start", word.alias("word"))
        empty = batch.select(batch_start("received_at").alias("batch_start"), F.lit(None).cast("string").alias("word"))
        sketches = tokens.unionByName(empty).groupBy("batch_start").agg(F.hll_sketch_agg("word", SKETCH_BITS).alias("sketch"))
        replace_slots(sketches.withColumn("slot", slot_of(F.col("batch_start"))).withColumn("epoch", F.lit(epoch)), sink, "slot", "epoch")

    return lines_writer(lines.writeStream.foreachBatch(emit), checkpoint, trigger).start()


def saved_sketches(spark: SparkSession, sink: str) -> DataFrame:
    """One sketch per 10-second batch that has lines."""
    rows = spark.read.schema("batch_start timestamp, sketch binary, slot long, epoch long").parquet(sink)
    return rows.groupBy("batch_start").agg(F.hll_union_agg("sketch").alias("sketch"))


def distinct_words_between(spark: SparkSession, sink: str, start: str, end: str) -> int:
    """About how many different words arrived from ``start`` to before ``end`` (both on batch boundaries)."""
    within = saved_sketches(spark, sink).where((F.col("batch_start") >= F.lit(start).cast("timestamp")) & (F.col("batch_start") < F.lit(end).cast("timestamp")))
    return within.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0))).first()[0]


def recent_distinct_words(spark: SparkSession, sink: str, seconds: int = 600) -> DataFrame:
    """batch_start and distinct_words: about how many different words the last ``seconds`` up to each batch hold."""
    sketches = saved_sketches(spark, sink)
    counted = F.transform(F.sequence(F.lit(0), F.lit(seconds // BATCH_SECONDS - 1)),
                          lambda i: F.timestamp_seconds(F.unix_seconds("batch_start") + i * BATCH_SECONDS))
    reached = sketches.select(F.explode(counted).alias("batch_start"), "sketch")
    united = reached.groupBy("batch_start").agg(F.hll_union_agg("sketch").alias("sketch"))
    present = sketches.select("batch_start")
    return united.join(present, "batch_start", "left_semi").select("batch_start", F.hll_sketch_estimate("sketch").alias("distinct_words"))
