"""Tables that a job writes once and reads again, in the session's shared working folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import new_path

TOKENIZER_FILE = "byte_bpe_50k.json"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read back.

    Cuts the lineage: later jobs read the files instead of recomputing, also after an
    executor is lost.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def default_tokenizer() -> str:
    """Path of the byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only the two columns that text operators read; a null text counts as empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def named_rows(docs: DataFrame) -> DataFrame:
    """``row`` (all columns), text, and a doc_id that no two rows share.

    Rows whose id is null or repeated are written once with new ids, above all others while
    there is room, so they come last where the smallest id wins.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    ids = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 OR doc_id IS NULL")
    ids = written(ids.select(F.col("doc_id").alias("shared_id")), "shared-ids")
    if ids.isEmpty():
        return rows
    shared = F.col("doc_id").eqNullSafe(F.col("shared_id"))
    # The upper bits of these numbers are the partition, the lower 33 the place in it.
    unnamed = rows.join(ids, shared, "left_semi").withColumn("number", F.monotonically_increasing_id())
    unnamed = written(unnamed.withColumn("part", F.shiftright("number", 33)), "unnamed-rows")
    sizes = unnamed.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("number").alias("least")).orderBy("part").collect()
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    total = sum(r["n"] for r in sizes)
    start = (high or 0) + 1
    if start + total >= 2**63:
        start = low - total
    begins = []
    for r in sizes:
        begins.append((r["part"], start - r["least"]))
        start += r["n"]
    begins = docs.sparkSession.createDataFrame(begins, "part long, shift long")
    renamed = unnamed.join(F.broadcast(begins), "part").select("row", (F.col("number") + F.col("shift")).alias("doc_id"), "text")
    return rows.join(ids, shared, "left_anti").unionByName(renamed)
