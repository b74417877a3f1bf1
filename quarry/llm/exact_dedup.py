"""Exact deduplication by merging sorted runs of text digests in a tree.

Every scan partition is one run: its rows reduced to one row per distinct text, with the
smallest doc_id and the number of copies. Rounds then merge ``FAN_IN`` runs at a time. In each
round Spark deals the entries by digest, sorts them anew and streams the groups, so a task
holds one group's state, never a group's rows. A text that fills a third of the corpus reaches
a merge as one row per run.

Digests are verified at every level: a run entry is keyed by SHA-256, byte length and a
second, unrelated hash, so two texts only merge when all three agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.store import named_rows, written

FAN_IN = 16
ROUNDS = 2
KEY = ["digest", "n_bytes", "second_hash"]


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id and the digest key of each row's normalised text."""
    text = normalised(F.col("text"))
    return docs.select(
        "doc_id",
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("n_bytes"),
        F.xxhash64(text).alias("second_hash"),
    )


def merged_runs(digests: DataFrame) -> DataFrame:
    """One row per distinct text: its key, ``first`` (with the smallest doc_id, null only if all are), ``copies``."""
    runs = (
        digests.withColumn("run", F.spark_partition_id())
        .groupBy("run", *KEY)
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("first"), F.count(F.lit(1)).alias("copies"))
    )
    for _ in range(ROUNDS):
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / FAN_IN))
            .groupBy("run", *KEY)
            .agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))
        )
    return runs.groupBy(*KEY).agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest doc_id stays (``kept``); ``keep_id`` is its id.
    Null texts equal empty ones. A row with a null doc_id stays only if no copy has an id.
    Rows that repeat a doc_id count as copies in ``group_size`` and share its verdict.
    An empty table gives an empty result. Other columns of ``docs`` are not read.
    """
    digests = text_digests(docs)
    # Read from files, this side is either small enough to broadcast or lets Spark split the rows of a
    # very common text over several tasks.
    shared = written(merged_runs(digests).where("copies > 1"), "shared-texts")
    keep_id = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id"))
    return digests.join(shared, KEY, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, one for each text, also where ids are null or repeated."""
    rows = named_rows(docs)
    dropped = mark_copies(rows).where(~F.col("kept")).select("doc_id")
    return rows.join(dropped, "doc_id", "left_anti").select("row.*")
