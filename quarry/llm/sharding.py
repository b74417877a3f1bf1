"""Cutting a corpus into shards of nearly equal bytes without separating equal texts.

Texts are dealt to ``groups`` ordered groups by a hash, so equal texts share a group, and the
group sizes are the only thing gathered on the driver: their number is fixed, whatever the
corpus size. The smallest feasible shard capacity is found by binary search; a greedy pass
checks each candidate. Cuts then aim at an equal share of what is left, within the bounds
that the capacity allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import rank_within

GROUPS = 65_536
ROW_BYTES = 16


def greedy_ends(before: np.ndarray, shards: int, capacity: int) -> list[int] | None:
    """Where each shard ends if every one takes all that fits; None if groups are left over.

    ``before[i]`` is the size of the first ``i`` groups.
    """
    ends, start = [], 0
    for _ in range(shards):
        start = int(np.searchsorted(before, before[start] + capacity, "right")) - 1
        ends.append(start)
    return ends if start == len(before) - 1 else None


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity with which ``shards`` contiguous shards hold all groups."""
    before = np.concatenate([[0], np.cumsum(sizes)])
    low, high = int(max(sizes.max(initial=0), -(-before[-1] // shards))), int(before[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if greedy_ends(before, shards, middle) else (middle + 1, high)
    return low


def balanced_ends(sizes: np.ndarray, shards: int) -> list[int]:
    """The end of each shard: no shard above the smallest capacity, sizes as even as that allows."""
    capacity = smallest_capacity(sizes, shards)
    before = np.concatenate([[0], np.cumsum(sizes)])
    backwards = greedy_ends(np.concatenate([[0], np.cumsum(sizes[::-1])]), shards, capacity)
    least = [len(sizes) - e for e in backwards[::-1]][1:] + [len(sizes)]
    ends, start = [], 0
    for i in range(shards):
        most = int(np.searchsorted(before, before[start] + capacity, "right")) - 1
        goal = before[start] + (before[-1] - before[start]) / (shards - i)
        near = int(np.searchsorted(before, goal))
        if near > 0 and goal - before[near - 1] < before[min(near, len(sizes))] - goal:
            near -= 1
        start = max(start, min(max(near, least[i]), most))
        ends.append(start)
    return ends


def assign_shards(docs: DataFrame, shards: int = 40, groups: int = GROUPS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard (from 0), slot (gapless from 0 in its shard).

    ``size`` is the text's UTF-8 bytes plus ``ROW_BYTES``; a null text counts as empty. Equal
    texts always share a shard, so a text whose copies outweigh an equal share makes its shard
    that much larger. Slots follow doc_id, which must not repeat. An empty table gives no rows;
    other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(groups)).cast("int").alias("group"),
    )
    sizes = np.zeros(groups, np.int64)
    for group, size in rows.groupBy("group").agg(F.sum("size")).collect():
        sizes[group] = size
    ends = F.array(*(F.lit(e) for e in balanced_ends(sizes, shards)))
    placed = rows.withColumn("shard", F.size(F.filter(ends, lambda e: e <= F.col("group"))))
    return rank_within(placed.drop("group"), "shard", "doc_id").withColumnRenamed("label", "slot")
