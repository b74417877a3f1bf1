"""Loading arriving breath-test lines into a table of codes, each line once.

Spark's state store remembers every line id, so a copy is dropped however late it comes. Each
micro-batch writes its new lines into folders of its own: encodable ones as codes, the rest apart.
A replayed micro-batch replaces its folders, so a restart from the checkpoint neither loses nor
repeats lines. With many lines, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB
provider, which keeps the ids on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.codebooks import UNKNOWN_CODE
from quarry.operators.breath import CODE_COLUMNS, count_if, malformed_lines, record_codes
from quarry.session import persisted

PLACE = ("line_id", "force_code", "source_file", "line_no")
PLACE_SCHEMA = "line_id long, force_code string, source_file string, line_no int"
CODES_SCHEMA = f"{PLACE_SCHEMA}, gender int, reason int, day_type int, time_band int, reading string, age_band int"
REJECTED_SCHEMA = f"{PLACE_SCHEMA}, value string, field_count int"


def start_breath_load(lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add the new lines of a stream to ``<sink>/codes`` and ``<sink>/rejected``; runs until stopped."""

    def load(batch: DataFrame, epoch: int) -> None:
        with persisted(batch) as new:
            parts = {"codes": record_codes(new, PLACE), "rejected": malformed_lines(new).select(*PLACE, "value", "field_count")}
            for name, rows in parts.items():
                writer = rows.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").partitionBy("epoch")
                writer.option("partitionOverwriteMode", "dynamic").parquet(f"{sink}/{name}")

    once = lines.select(*PLACE, "value").dropDuplicates(["line_id"])
    writer = once.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def loaded_codes(spark: SparkSession, sink: str) -> DataFrame:
    """The loaded lines: where each came from and its codes."""
    return spark.read.schema(CODES_SCHEMA).parquet(f"{sink}/codes").drop("epoch")


def rejected_lines(spark: SparkSession, sink: str) -> DataFrame:
    """The lines with too few fields to encode, with their file and line number."""
    return spark.read.schema(REJECTED_SCHEMA).parquet(f"{sink}/rejected").drop("epoch")


def load_ledger(spark: SparkSession, sink: str) -> DataFrame:
    """Per source file: lines loaded, rejected and loaded with an unknown code, and line numbers still missing.

    Missing are the numbers from 1 to the file's largest that no line has yet.
    """
    unknown = F.array_contains(F.array(*CODE_COLUMNS), UNKNOWN_CODE)
    loaded = loaded_codes(spark, sink).select("source_file", "line_no", F.lit(True).alias("loaded"), unknown.alias("unknown"))
    rejected = rejected_lines(spark, sink).select("source_file", "line_no", F.lit(False).alias("loaded"), F.lit(False).alias("unknown"))
    # Counted per number first, so that a large file is spread over many tasks.
    numbers = loaded.union(rejected).groupBy("source_file", "line_no").agg(
        count_if(F.col("loaded")).alias("loaded"), count_if(~F.col("loaded")).alias("rejected"), count_if(F.col("unknown")).alias("with_unknown"))
    return numbers.groupBy("source_file").agg(
        F.sum("loaded").alias("loaded"), F.sum("rejected").alias("rejected"), F.sum("with_unknown").alias("with_unknown"),
        (F.greatest(F.max("line_no"), F.lit(0)) - count_if(F.col("line_no") > 0)).cast("long").alias("missing"))
