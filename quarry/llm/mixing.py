"""Mixing sources to target weights by temperature.

The token share of each source is raised to an exponent between 0 (all sources equal) and 1
(shares as they are) and normalised. Bisection finds the most even mixture that keeps a limit
on repetition, or the least change that reaches a target entropy. The largest source is read
once and the others at least once, so no document is lost.

The weights are realised by permuting blocks: a hash deals each source's documents to blocks,
every pass over the source reads its blocks in a new order and the documents of a block in a new
order too, and the last pass stops where the token budget ends. ``position`` spreads each source
evenly over the mixture, every document at a place of its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.shingles import UNSPACED
from quarry.llm.store import written

BLOCKS = 1_024
#: Characters of scripts written without spaces, as the inside of a character class.
ALONE = "".join(rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in UNSPACED)
#: The plain range comes first: it rules out most characters at once.
UNSPACED_CHARACTER = rf"[\x{{{UNSPACED[0][0]:X}}}-\x{{10FFFF}}&&[{ALONE}]]"
UNSPACED_WORD = rf"[{ALONE}]|[^\s{ALONE}]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; a null text has none.

    In scripts written without spaces every character counts as a word.
    """
    unspaced = (F.octet_length(text) > F.char_length(text)) & F.regexp_like(text, F.lit(UNSPACED_CHARACTER))
    words = F.when(unspaced, F.regexp_count(text, F.lit(UNSPACED_WORD))).otherwise(F.regexp_count(text, F.lit(r"\S+")))
    return F.coalesce(words, F.lit(0)).cast("long")


def tempered(shares: np.ndarray, exponent: float) -> np.ndarray:
    """Shares raised to ``exponent``, summing to 1."""
    powers = np.exp(exponent * (np.log(shares) - np.log(shares).max()))
    return powers / powers.sum()


def passes(shares: np.ndarray, exponent: float) -> np.ndarray:
    """How often each source is read if the least repeated one is read once."""
    ratio = tempered(shares, exponent) / shares
    return ratio / ratio.min()


def entropy(weights: np.ndarray) -> float:
    return float(-(weights * np.log(np.maximum(weights, 1e-300))).sum())


def fitted_exponent(shares: np.ndarray, max_passes: float | None = None, min_entropy: float | None = None) -> float:
    """The largest exponent that reaches ``min_entropy`` (without one: 0), raised as far as ``max_passes`` asks.

    An entropy above that of equal weights cannot be reached and gives 0. Without any limit the
    shares stay as they are.
    """
    return limited_exponent(shares, lambda exponent: entropy(tempered(shares, exponent)), max_passes, min_entropy)


def limited_exponent(
    shares: np.ndarray, entropy_at: Callable[[float], float], max_passes: float | None, min_entropy: float | None
) -> float:
    """The exponent within both limits; where they conflict, the limit of passes holds.

    Of ``shares`` only the least and the largest matter.
    """
    wanted = []
    if max_passes is not None:
        wanted.append(within_passes(shares, max_passes))
    if min_entropy is not None:
        wanted.append(even_enough(entropy_at, min_entropy))
    return max(wanted, default=1.0)


def within_passes(shares: np.ndarray, max_passes: float) -> float:
    """The smallest exponent that reads no source more than ``max_passes`` times."""
    if passes(shares, 0.0).max() <= max_passes:
        return 0.0
    return bisected(lambda exponent: passes(shares, exponent).max() > max_passes)[1]


def bisected(raise_it: Callable[[float], bool]) -> tuple[float, float]:
    """The exponents on both sides of the point from which ``raise_it`` is false."""
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if raise_it(middle) else (low, middle)
    return low, high


def even_enough(entropy_at: Callable[[float], float], min_entropy: float) -> float:
    """The largest exponent whose entropy reaches ``min_entropy``."""
    return 1.0 if entropy_at(1.0) >= min_entropy else bisected(lambda exponent: entropy_at(exponent) >= min_entropy)[0]


def source_reads(totals: DataFrame, max_passes: float | None, min_entropy: float | None) -> DataFrame:
    """``totals`` (source, n) with ``reads``: how often each source is read.

    The totals stay in Spark. The least and the most repeated source decide on a limit of
    passes; an entropy takes one small aggregate for each step of the bisection.
    """
    counted = totals.where("n > 0")
    least, most = counted.agg(F.min("n"), F.max("n")).first()
    if most is None:
        return totals.withColumn("reads", F.lit(1.0))
    share = F.col("n") / F.lit(float(most))

    def entropy_at(exponent: float) -> float:
        power = F.pow(share, F.lit(exponent))
        total, logs = counted.agg(F.sum(power), F.sum(power * exponent * F.log(share))).first()
        return math.log(total) - logs / total

    exponent = limited_exponent(np.array([least, most]) / (least + most), entropy_at, max_passes, min_entropy)
    return totals.withColumn("reads", F.when(F.col("n") > 0, F.pow(share, F.lit(exponent - 1))).otherwise(1.0))


def mixture(docs: DataFrame, max_passes: float | None = 2.0, min_entropy: float | None = None, seed: int = 7) -> DataFrame:
    """One row per use of a document: doc_id, source, tokens, pass_number (from 0), position (0 to 1).

    Read in the order of ``position``, the rows hold the sources in their target weights
    throughout. If both limits are given, sources are mixed no more evenly than ``min_entropy``
    asks and never read more than ``max_passes`` times. ``tokens`` counts the words of the text. A
    null source is a source of its own; a source without words is read once. Repeated rows are
    separate documents; an empty table gives no rows. There may be any number of sources.
    """
    rows = docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("tokens"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS)).cast("int").alias("block"),
    )
    return _uses(rows, max_passes, min_entropy, seed).select("doc_id", "source", "tokens", "pass_number", "position")


def mixed_documents(docs: DataFrame, max_passes: float = 2.0, seed: int = 7) -> DataFrame:
    """The mixture as documents: all columns of ``docs``, in mixture order within and across partitions."""
    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("tokens"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS)).cast("int").alias("block"),
    )
    uses = _uses(rows, max_passes, None, seed).select("row", "position")
    return uses.repartitionByRange("position").sortWithinPartitions("position").select("row.*")


def _uses(rows: DataFrame, max_passes: float | None, min_entropy: float | None, seed: int) -> DataFrame:
    """``rows`` once per use, with pass_number and position."""
    # Every document is as wide as its words and one more, so those without words have places too.
    blocks = rows.groupBy("source", "block").agg(F.sum("tokens").alias("block_tokens"), F.sum(F.col("tokens") + 1).alias("width"))
    blocks = written(blocks, "blocks")
    totals = written(blocks.groupBy("source").agg(F.sum("block_tokens").alias("n")), "sources")
    plan = source_reads(totals, max_passes, min_entropy).select(
        F.col("source").alias("read_source"), "reads",
        F.sequence(F.lit(0), F.ceil(F.col("reads") - 1e-9).cast("int") - 1).alias("all_passes"),
    )
    order = Window.partitionBy("source", "pass_number").orderBy(F.xxhash64(F.lit(seed), "pass_number", "block"), "block")
    whole = Window.partitionBy("source", "pass_number")
    ordered = (
        blocks.join(plan, F.col("source").eqNullSafe(F.col("read_source")))
        .withColumn("pass_number", F.explode("all_passes"))
        .withColumn("end", F.sum("width").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("all", F.sum("width").over(whole))
        .select(F.col("source").alias("block_source"), F.col("block").alias("block_number"), "pass_number", "reads",
                (F.col("pass_number") + (F.col("end") - F.col("width")) / F.col("all")).alias("block_start"),
                (F.col("width") / F.col("all")).alias("share"))
        .where((F.col("pass_number") == 0) | (F.col("block_start") < F.col("reads")))
    )
    of_block = F.col("source").eqNullSafe(F.col("block_source")) & (F.col("block") == F.col("block_number"))
    within = F.pmod(F.xxhash64(F.lit(seed + 1), "pass_number", "doc_id", "tokens"), F.lit(2**32)) / 2**32
    placed = rows.join(ordered, of_block).withColumn("place", F.col("block_start") + F.col("share") * within)
    # Passes after the first stop at the budget.
    return placed.where((F.col("pass_number") == 0) | (F.col("place") < F.col("reads"))).withColumn(
        "position", F.col("place") / F.col("reads"))
