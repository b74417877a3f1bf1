"""Top words per 10-second batch of a line stream.

A batch is ten seconds of arrival time. Each micro-batch saves its own partial counts and then
recomputes the top words of the hours it touched from all partial counts, so a late line
corrects its batch however late it comes. Both writes overwrite their own partitions: a
replayed micro-batch rewrites its counts instead of adding to them, and a restart from the
checkpoint neither loses nor repeats lines.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.running import running_top_counts
from quarry.operators.words import BATCH_SECONDS, top_per_group, words
from quarry.session import persisted

HOUR = "hour"


def table_stream(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table read as a stream of rows.

    A table stored as a folder of part files is streamed as that folder. A table stored as a
    single file is streamed from its parent folder, filtered to that file's name.
    """
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    reader = spark.readStream.schema(batch.schema)
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").rsplit("/", 1)[-1]):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def socket_lines(spark: SparkSession, host: str = "localhost", port: int = 17000) -> DataFrame:
    """Lines from a TCP text socket (Spark connects as a client), stamped on arrival."""
    return (
        spark.readStream.format("socket").option("host", host).option("port", port)
        .option("includeTimestamp", True).load().withColumnRenamed("timestamp", "received_at")
    )


def folder_lines(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of new text files appearing under ``path`` (sub-folders included), split at
    ``\n`` only and stamped with the file's modification time."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", True).option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path).select("value", F.col("_metadata.file_modification_time").alias("received_at"))


def _overwrite(df: DataFrame, path: str, *keys: str) -> None:
    """Write ``df`` over the partitions that it has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def hour_of(time: str) -> Column:
    return F.floor(F.unix_seconds(time) / 3600)


def save_counts(partial: DataFrame, path: str) -> list[int]:
    """Save a micro-batch's counts by hour and epoch; returns the hours that it touches."""
    with persisted(partial) as rows:
        _overwrite(rows, path, HOUR, "epoch")
        return sorted(r[HOUR] for r in rows.select(HOUR).distinct().collect())


def read_hours(like: DataFrame, path: str, hours: list[int]) -> DataFrame:
    """The rows saved for ``hours``, with the columns of ``like``. No other folder is listed."""
    reader = like.sparkSession.read.schema(like.schema).option("basePath", path)
    return reader.parquet(*[f"{path}/{HOUR}={h}" for h in hours])


def start_stream_top_words(lines: DataFrame, sink: str, checkpoint: str, k: int = 10,
                           seconds: int = BATCH_SECONDS, time_col: str = "received_at",
                           trigger: dict | None = None) -> StreamingQuery:
    """Start the streaming job; it runs until stopped (or until the input is exhausted when
    ``trigger`` is ``{"availableNow": True}``). No line is too late to count."""
    spark = lines.sparkSession
    start = F.timestamp_seconds(F.floor(F.unix_seconds(time_col) / seconds) * seconds)

    def emit(batch: DataFrame, epoch_id: int) -> None:
        tokens = words(batch.withColumn("batch_start", start), keep=("batch_start",))
        counts = tokens.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count"))
        partial = counts.select("*", hour_of("batch_start").alias(HOUR), F.lit(epoch_id).alias("epoch"))
        hours = save_counts(partial, f"{sink}/counts")
        if hours:
            totals = read_hours(partial, f"{sink}/counts", hours).groupBy(HOUR, "batch_start", "word").agg(F.sum("count").alias("count"))
            _overwrite(top_per_group(totals, "batch_start", k), f"{sink}/top", HOUR)

    writer = lines.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": f"{seconds} seconds"}))
    return writer.start()


def read_top_words(spark: SparkSession, sink: str) -> DataFrame:
    rows = spark.read.schema(f"batch_start timestamp, word string, count bigint, {HOUR} bigint").parquet(f"{sink}/top")
    return rows.select("batch_start", "word", "count")


def start_folder_top_words(lines: DataFrame, sink: str, checkpoint: str, k: int = 10,
                           seconds: int = BATCH_SECONDS, trigger: dict | None = None) -> StreamingQuery:
    """Top ``k`` words of each micro-batch of lines, counts restarting every batch.

    This is the processing-time form: a micro-batch is whatever arrived during one trigger
    interval (every ``seconds``), so no state is kept between batches. Output rows carry the
    micro-batch id and each batch overwrites its own partition, so a replay rewrites it.
    """

    def emit(batch: DataFrame, epoch_id: int) -> None:
        counts = words(batch).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k).withColumn("batch_id", F.lit(epoch_id))
        top.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(sink)

    writer = lines.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": f"{seconds} seconds"}))
    return writer.start()


def folder_top_words(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Watch ``path`` for text files until no new file is left, one or more files per batch,
    and return each batch's top ten words (``batch_id``, ``word``, ``count``)."""
    from quarry.session import new_path

    sink = new_path(spark, "folder-top-words")
    checkpoint = new_path(spark, "folder-top-words-checkpoint")
    stream = (
        spark.readStream.format("text").option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True).option("lineSep", "\n").load(path)
    )
    query = start_folder_top_words(stream, sink, checkpoint, trigger={"availableNow": True})
    query.awaitTermination()
    return spark.read.parquet(sink).select("batch_id", "word", "count")


def socket_top_words(spark: SparkSession, host: str, port: int, sink: str, checkpoint: str,
                     k: int = 10, seconds: int = BATCH_SECONDS) -> StreamingQuery:
    """Read lines from a TCP text socket and keep the top ``k`` words of each 10-second
    batch; runs until stopped. The socket source cannot replay, so a restart loses the
    lines sent while the job was down."""
    return start_folder_top_words(socket_lines(spark, host, port).select("value"), sink, checkpoint, k, seconds)


def _previous_top(spark: SparkSession, sink: str, epoch_id: int) -> DataFrame | None:
    """The list written by micro-batch ``epoch_id - 1``, read from its own folder.

    Micro-batch ids are consecutive, also across restarts from the checkpoint, so the
    previous list is found without listing the sink, which grows with the stream's age. A
    batch writes no folder only while the top is still empty, so a missing folder means an
    empty previous list.
    """
    if epoch_id == 0:
        return None
    try:
        return spark.read.parquet(f"{sink}/batch_id={epoch_id - 1}").select("word", "count")
    except AnalysisException:
        return None


def start_stream_running_top_words(lines: DataFrame, sink: str, checkpoint: str, k: int = 10,
                                   seconds: int = BATCH_SECONDS, trigger: dict | None = None) -> StreamingQuery:
    """After every micro-batch, the ``k`` most frequent words over everything received so far.

    Running counts live in Spark's state store (an update-mode count per word), so a restart
    from ``checkpoint`` resumes them without losing or double counting rows. Each micro-batch
    brings the words whose totals changed; the new top ``k`` is taken over those and the
    previous batch's top ``k`` (a word outside the top that did not change cannot enter it).
    Output is keyed by micro-batch id, so a replayed batch overwrites its own rows.
    """
    counts = words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    spark = lines.sparkSession

    def emit(batch: DataFrame, epoch_id: int) -> None:
        candidates = batch.select("word", "count")
        previous = _previous_top(spark, sink, epoch_id)
        if previous is not None:
            changed = candidates.select("word")
            candidates = candidates.unionByName(previous.join(changed, "word", "left_anti"))
        top = candidates.orderBy(F.desc("count"), F.asc("word")).limit(k).withColumn("batch_id", F.lit(epoch_id))
        top.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(sink)

    writer = counts.writeStream.outputMode("update").foreachBatch(emit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": f"{seconds} seconds"}))
    return writer.start()


def saved_hours(spark: SparkSession, path: str) -> set[int]:
    """The hours that ``path`` has folders for; empty if nothing was saved yet."""
    try:
        return {r[HOUR] for r in spark.read.parquet(path).select(F.col(HOUR).cast("bigint")).distinct().collect()}
    except AnalysisException:
        return set()


def start_batch_running_top_words(lines: DataFrame, sink: str, checkpoint: str, k: int = 10,
                                  seconds: int = BATCH_SECONDS, trigger: dict | None = None) -> StreamingQuery:
    """After each batch of arrival time, the ``k`` most frequent words over everything up to it.

    Every hour's counts are saved, with the total of all hours before it. A micro-batch works out
    the lists of the hours that it touches from these; only where lines come late do later hours
    follow. Replays overwrite, and a restart goes on from what is saved.
    """
    spark = lines.sparkSession
    start = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / seconds) * seconds)
    known = saved_hours(spark, f"{sink}/counts")

    def emit(batch: DataFrame, epoch_id: int) -> None:
        placed = batch.withColumn("batch_start", start)
        # A row without a word marks a batch that has lines.
        tokens = words(placed, keep=("batch_start",)).unionByName(placed.select("batch_start", F.lit(None).cast("string").alias("word")))
        counts = tokens.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count"))
        partial = counts.select("*", hour_of("batch_start").alias(HOUR), F.lit(epoch_id).alias("epoch"))
        touched = save_counts(partial, f"{sink}/counts")
        known.update(touched)
        for hour in sorted(h for h in known if touched and h >= touched[0]):
            before = max((h for h in known if h < hour), default=None)
            base = None
            if before is not None:
                past = read_hours(partial, f"{sink}/counts", [before]).where("word IS NOT NULL").select("word", "count")
                if before != min(known):
                    past = past.unionByName(spark.read.schema("word string, count bigint").parquet(f"{sink}/before/{HOUR}={before}"))
                past.groupBy("word").agg(F.sum("count").alias("count")).write.mode("overwrite").parquet(f"{sink}/before/{HOUR}={hour}")
                base = spark.read.schema("word string, count bigint").parquet(f"{sink}/before/{HOUR}={hour}")
            own = read_hours(partial, f"{sink}/counts", [hour])
            totals = own.where("word IS NOT NULL").groupBy("batch_start", "word").agg(F.sum("count").alias("count"))
            top = running_top_counts(totals, own.select("batch_start").distinct(), base, k, seconds)
            _overwrite(top.withColumn(HOUR, F.lit(hour)), f"{sink}/top", HOUR)

    writer = lines.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": f"{seconds} seconds"})).start()
