"""Word counting over line tables and line streams.

Tokens follow ``line.split(" ")``: U+0020 is the only separator, trailing empty tokens are
dropped, and case, punctuation and Unicode form are kept. Every function here works on batch
DataFrames; the tokenising and per-batch ones also work on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import split_words

BATCH_SECONDS = 10


def batch_start(ts: Column | str, seconds: int = BATCH_SECONDS) -> Column:
    """``ts`` truncated down to a multiple of ``seconds`` since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    step = seconds * 1_000_000
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def line_tokens(lines: DataFrame, keep: tuple[str, ...] = (), value_col: str = "value") -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(split_words(F.col(value_col))).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def words(lines: DataFrame, keep: tuple[str, ...] = (), value_col: str = "value") -> DataFrame:
    """One row per token: ``keep`` columns and ``word``."""
    return lines.select(*keep, F.explode(split_words(F.col(value_col))).alias("word"))


def word_counts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Tokens per distinct word over all lines (partial counts are combined before the shuffle)."""
    return words(lines, value_col=value_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_counts(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest counts; ties at the cut are filled in word order."""
    return counts.orderBy(F.desc("count"), F.asc("word")).limit(k)


def top_words(lines: DataFrame, k: int = 10, value_col: str = "value") -> DataFrame:
    """The ``k`` most frequent words over all lines."""
    return top_counts(word_counts(lines, value_col), k)


def top_per_group(counts: DataFrame, group: str, k: int = 10) -> DataFrame:
    """The ``k`` largest counts within each ``group`` (ties filled in word order).

    ``row_number() <= k`` lets Spark cut each group to ``k`` rows before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(F.desc("count"), F.asc("word"))
    return counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def batch_word_counts(lines: DataFrame, time_col: str = "received_at", seconds: int = BATCH_SECONDS) -> DataFrame:
    """Tokens per word within each batch of ``seconds`` (by ``time_col``); counts restart per batch."""
    return (
        words(lines.withColumn("batch_start", batch_start(time_col, seconds)), keep=("batch_start",))
        .groupBy("batch_start", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def batch_top_words(
    lines: DataFrame, k: int = 10, time_col: str = "received_at", seconds: int = BATCH_SECONDS
) -> DataFrame:
    """The ``k`` most frequent words of each batch."""
    return top_per_group(batch_word_counts(lines, time_col, seconds), "batch_start", k)


def batch_line_counts(lines: DataFrame, time_col: str = "received_at", seconds: int = BATCH_SECONDS) -> DataFrame:
    """Per batch: lines, tokens and distinct words, from one scan.

    Each line yields a null-word marker (counting the line) and one row per token; a
    (batch, word) aggregation then gives token counts and distinct words, and the markers
    give lines, so no batch's words are ever gathered into one row.
    """
    marker = F.array(F.struct(F.lit(None).cast("string").alias("word"), F.lit(1).alias("line")))
    tokens = F.transform(split_words(F.col("value")), lambda t: F.struct(t.alias("word"), F.lit(0).alias("line")))
    items = lines.select(
        batch_start(time_col, seconds).alias("batch_start"), F.inline(F.concat(marker, tokens))
    )
    per_word = items.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n"), F.sum("line").alias("lines"))
    is_word = F.col("word").isNotNull()
    return per_word.groupBy("batch_start").agg(
        F.sum(F.when(~is_word, F.col("lines"))).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(is_word, F.col("n"))), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.when(is_word, F.lit(1))).cast("bigint").alias("distinct_words"),
    )


def approx_top_words(lines: DataFrame, k: int = 10, tracked: int = 10_000, value_col: str = "value") -> DataFrame:
    """Estimate the ``k`` most frequent words in bounded memory.

    Spark's frequent-items sketch keeps at most ``tracked`` words per partition, so a word
    holding a third of all tokens stays one entry, and counts are exact while there are fewer
    distinct words than that.
    """
    top = words(lines, value_col=value_col).agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("word"), F.col("count").cast("bigint").alias("count"))


def redeliveries(lines: DataFrame, time_col: str = "received_at") -> DataFrame:
    """Lines received more than once: per line id, deliveries (distinct arrival times),
    stored rows, and the delay from first to last arrival in seconds."""
    return (
        lines.groupBy("line_id")
        .agg(
            F.countDistinct(time_col).alias("deliveries"),
            F.count(F.lit(1)).alias("rows"),
            ((F.unix_micros(F.max(time_col)) - F.unix_micros(F.min(time_col))) / F.lit(1e6)).alias("delay_seconds"),
        )
        .where(F.col("rows") > 1)
    )
