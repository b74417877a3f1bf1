"""Running top words: after every batch, the most frequent words over everything so far.

Counts only grow, so a word that is outside a set's top ``k`` and gets no new tokens stays
outside it. Hence the top ``k`` after a batch is among the previous top ``k`` and the words
seen in that batch. Words are hash-sharded; each shard replays its own (batch, word) counts
in batch order and keeps its shard top ``k`` (ties broken by word). The overall top ``k`` of
a batch is the top ``k`` of the shard lists in force at that batch. Work per shard is its
share of (batch, word) pairs; a word holding a third of all tokens adds one pair per batch,
not one row per token.

The batch timeline is cut into ranges at quantiles of the batches. A shard emits only what
changes in its list (a word's new count, or its leaving), which is at most one row per
(batch, word) pair it received, and a snapshot of its list at the start of every range
(at most shards x ranges x k rows). Each range then replays its snapshots and changes in
batch order, keeping the candidates sorted, and emits the top ``k`` for every batch that
has rows. No shard list is copied to every batch.
"""

from __future__ import annotations

import bisect

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.words import BATCH_SECONDS, batch_start, batch_word_counts

_TOP_SCHEMA = "bidx bigint, word string, count bigint"
# kind 0: a word of a shard's list at the start of range q; kind 1: a word's new count in a
# shard's list at batch bidx (null count: it left the list); kind 2: a batch with rows.
_EVENT_SCHEMA = "q int, kind int, bidx bigint, word string, count bigint"


def _shard_changes(k: int, bounds: list[int]):
    """Replay one shard: the changes of its top ``k`` per batch, and its list at the start
    of every range after the first (ranges start at ``bounds``)."""

    def replay(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        running: dict[str, int] = {}
        top: dict[str, int] = {}
        out: list[tuple] = []
        snapped = 0

        def snapshot_until(q: int) -> None:
            nonlocal snapped
            while snapped < q:
                snapped += 1
                start = bounds[snapped - 1]
                out.extend((snapped, 0, start - 1, w, c) for w, c in top.items())

        pdf = pdf.sort_values("bidx", kind="stable")
        for bidx, grp in pdf.groupby("bidx", sort=True):
            b = int(bidx)
            q = bisect.bisect_right(bounds, b)
            snapshot_until(q)
            words = grp["word"].tolist()
            for w, c in zip(words, grp["count"].tolist()):
                running[w] = running.get(w, 0) + int(c)
            cand = {w: running[w] for w in top}
            for w in words:
                cand[w] = running[w]
            new_top = dict(sorted(cand.items(), key=lambda wc: (-wc[1], wc[0]))[:k])
            out.extend((q, 1, b, w, None) for w in top if w not in new_top)
            out.extend((q, 1, b, w, c) for w, c in new_top.items() if top.get(w) != c)
            top = new_top
        snapshot_until(len(bounds))
        return pd.DataFrame(
            {
                "q": [r[0] for r in out],
                "kind": [r[1] for r in out],
                "bidx": [r[2] for r in out],
                "word": [r[3] for r in out],
                "count": pd.array([r[4] for r in out], dtype="Int64"),
            },
            columns=["q", "kind", "bidx", "word", "count"],
        )

    return replay


def _sweep_top(k: int):
    """Replay one range in batch order: snapshots and changes set a word's count in the
    candidates (or remove it); every batch marker emits the top ``k`` candidates. Each word
    belongs to one shard, so candidates are kept per word, sorted by (-count, word)."""

    def sweep(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["bidx", "kind"], kind="stable")
        current: dict[str, int] = {}
        order: list[tuple[int, str]] = []
        out_b, out_w, out_c = [], [], []
        for b, kind, w, c in zip(pdf["bidx"].tolist(), pdf["kind"].tolist(), pdf["word"].tolist(),
                                 pdf["count"].tolist()):
            if kind == 2:
                for neg, word in order[:k]:
                    out_b.append(int(b))
                    out_w.append(word)
                    out_c.append(-neg)
                continue
            old = current.pop(w, None)
            if old is not None:
                del order[bisect.bisect_left(order, (-old, w))]
            if c is not None and not pd.isna(c):
                current[w] = int(c)
                bisect.insort(order, (-int(c), w))
        return pd.DataFrame({"bidx": out_b, "word": out_w, "count": out_c}, columns=["bidx", "word", "count"])

    return sweep


def _range_of(bidx, bounds: list[int]):
    """0-based range of a batch: how many range starts (after the first range) it reaches."""
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(int(x)) for x in bounds]), lambda x: x <= bidx))


def running_top_words(lines: DataFrame, k: int = 10, time_col: str = "received_at",
                      seconds: int = BATCH_SECONDS, shards: int | None = None,
                      ranges: int | None = None) -> DataFrame:
    """``batch_start``, ``word``, ``count``: the ``k`` most frequent words over all rows whose
    batch is at or before each batch that has rows (ties filled in word order)."""
    batches = lines.select(batch_start(time_col, seconds).alias("batch_start")).distinct()
    return running_top_counts(batch_word_counts(lines, time_col, seconds), batches, None, k, seconds, shards, ranges)


def running_top_counts(counts: DataFrame, batches: DataFrame, base: DataFrame | None = None, k: int = 10,
                       seconds: int = BATCH_SECONDS, shards: int | None = None, ranges: int | None = None) -> DataFrame:
    """``running_top_words`` from each batch's word counts (batch_start, word, count).

    ``batches`` holds every batch_start that gets a list, once. ``base`` has the counts (word, count)
    of everything before the first of them.
    """
    spark = counts.sparkSession
    n = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    r = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    step = seconds * 1_000_000
    index = F.floor(F.unix_micros("batch_start") / F.lit(step)).cast("bigint").alias("bidx")
    batches = batches.select(index)
    fractions = [i / r for i in range(1, r)]
    stats = batches.agg(
        F.min("bidx").alias("first"),
        (F.percentile_approx("bidx", fractions, 10_000) if fractions else F.array()).alias("cuts"),
    ).first()
    if stats["first"] is None:
        return spark.createDataFrame([], "batch_start timestamp, word string, count bigint")
    bounds = sorted(set(int(x) for x in stats["cuts"] if x > stats["first"]))

    counts = counts.select(index, "word", "count")
    if base is not None:
        counts = counts.unionByName(base.select(F.lit(stats["first"] - 1).cast("bigint").alias("bidx"), "word", "count"))
    sharded = counts.withColumn("shard", F.pmod(F.xxhash64("word"), F.lit(n)).cast("int"))
    changes = sharded.groupBy("shard").applyInPandas(_shard_changes(k, bounds), schema=_EVENT_SCHEMA)
    markers = batches.select(
        _range_of(F.col("bidx"), bounds).alias("q"), F.lit(2).alias("kind"), "bidx",
        F.lit(None).cast("string").alias("word"), F.lit(None).cast("bigint").alias("count"),
    )
    top = changes.unionByName(markers).groupBy("q").applyInPandas(_sweep_top(k), schema=_TOP_SCHEMA)
    return top.select(F.timestamp_micros(F.col("bidx") * F.lit(step)).alias("batch_start"), "word", "count")
