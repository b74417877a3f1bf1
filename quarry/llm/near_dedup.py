"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

Every distinct shingle of a text is a Poisson process whose rate is the shingle's weight. Each
arrival picks one of the signature's registers, which keeps the shingle that arrives first. A
shingle drops out once its next arrival lies behind the latest first arrival of all registers,
so most shingles stop after one draw. Two texts agree in a register with a probability equal to
the probability Jaccard similarity of their weighted shingles.

Texts that agree in all registers of a band share a bucket. Within a bucket, texts are compared
with its most central member, the leader, not with each other. Where that leaves followers of a
leader in several groups, two of them are compared only if they share one of their rare
shingles. In any common order, the first shared element of two similar sets stands early in
both, and earlier still in the smaller one. The order puts the leader's shingles last, so two texts
that differ too much from the leader to be its copies are not paired by what all its followers hold.
Every link inside a bucket is found without listing its pairs. Each comparison is the exact Jaccard
similarity of the two whole texts' weighted shingles. The probability Jaccard similarity of the same
weights is never lower, so texts that pass the comparison share a band almost surely.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import component_of
from quarry.llm.shingles import BASE, Shingler, jaccard, mixed, weighted
from quarry.llm.store import id_and_text, named_rows, written
from quarry.llm.tokens import slices

BANDS, BAND_REGISTERS = 24, 5
TEXT_BYTES = 500_000  # of text shingled at once; the arrays of hashes take about 40 times as much
SIMILARITY = 0.8
ROUNDING = 1e-6  # what sums of weights may be off
#: Texts of too different weights cannot be similar, whatever they hold.
ALIKE = f"least(shingles, size) >= {SIMILARITY} * greatest(shingles, size) - {ROUNDING}"
#: How much of a text's weight may stand before the first shingle it shares with a similar text of
#: at least its own weight, and with one of at most its own weight.
BEFORE_IN_SMALLER, BEFORE_IN_LARGER = (1 - SIMILARITY) / (1 + SIMILARITY), 1 - SIMILARITY


def signatures(text_of: np.ndarray, shingles: np.ndarray, weights: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """The shingle in each register of each text (texts x registers); 0 for texts without shingles."""
    first = np.full(texts * registers, np.inf)
    chosen = np.zeros(texts * registers, np.uint64)
    time = np.zeros(len(shingles))
    draw = 0
    while len(shingles):
        draw += 1
        random = mixed(shingles + np.array([draw], np.uint64) * BASE)
        time = time - np.log(((random >> np.uint64(11)).astype(float) + 0.5) / 2**53) / weights
        slot = text_of * registers + (mixed(random) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = time == first[slot]
        chosen[slot[won]] = shingles[won]
        going = time < first.reshape(texts, registers).max(1)[text_of]
        text_of, shingles, weights, time = text_of[going], shingles[going], weights[going], time[going]
    return chosen.reshape(texts, registers)


def text_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, a digest of the text, the weight of its shingles and one hash per band for rows of doc_id and text."""
    shingler = Shingler()
    for batch in slices(batches, size=TEXT_BYTES):
        text_of, shingles, weights = weighted(*shingler.hashes(batch["text"]))
        registers = signatures(text_of, shingles, weights, batch.num_rows, BANDS * BAND_REGISTERS)
        bands = np.tile(np.arange(BANDS, dtype=np.uint64), (batch.num_rows, 1))
        for part in registers.reshape(-1, BANDS, BAND_REGISTERS).transpose(2, 0, 1):
            bands = mixed(bands * BASE + part)
        weight = np.bincount(text_of, weights, batch.num_rows).astype(float)
        digests = [hashlib.blake2b(t.as_buffer(), digest_size=16).digest() for t in batch["text"]]
        lists = [b if w else [] for b, w in zip(bands.view(np.int64), weight)]
        columns = [batch["doc_id"], pa.array(digests), pa.array(weight), pa.array(lists, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "shingles", "bands"])


def document_bands(docs: DataFrame) -> DataFrame:
    """doc_id, a digest of the text, the weight of its shingles and one hash per band.

    A text without words has no bands.
    """
    known = id_and_text(docs).where(F.col("doc_id").isNotNull())
    return known.mapInArrow(text_bands, "doc_id long, digest binary, shingles double, bands array<long>")


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (a, b and more) with the whole texts of both sides, text_a and text_b."""
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select(*pairs.columns, "text_a", "text_b")


def similar_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """a and b of the rows whose text_a and text_b have a shingle similarity of at least ``SIMILARITY``."""
    shingler = Shingler()
    for batch in slices(batches, "text_a", TEXT_BYTES):
        near = pa.array(jaccard(shingler, batch["text_a"], batch["text_b"]) >= SIMILARITY)
        yield batch.select(["a", "b"]).filter(near)


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole texts have a shingle similarity of at least ``SIMILARITY``."""
    return with_texts(pairs.select("a", "b"), texts).mapInArrow(similar_pairs, "a long, b long")


def rare_shingles(shingler: Shingler, texts: pa.Array, leaders: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and place of the shingles of which two similar followers of a leader share one.

    A place is the weight of all shingles before it, by hash, the leader's shingles last. At most a
    fifth of a text's weight may be missing from a similar one, so shingles behind that are left out.
    """
    text_of, shingles, weights = weighted(*shingler.hashes(texts))
    keyed = lambda row, value: mixed(value + row.astype(np.uint64) * BASE)
    common = np.isin(keyed(text_of, shingles), keyed(*shingler.hashes(leaders)))
    order = np.lexsort((shingles, common, text_of))
    sizes = np.bincount(text_of, weights, len(texts))
    place = np.cumsum(weights[order]) - weights[order] - (np.cumsum(sizes) - sizes)[text_of]
    early = place <= BEFORE_IN_LARGER * sizes[text_of] + ROUNDING
    return text_of[order[early]], shingles[order[early]], place[early]


def pairs_by_rare_shingles(followers: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of followers of one leader that may be similar and lie in different groups.

    ``followers`` has a (the follower), b (its leader), shingles, and the groups of both,
    component and own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in slices(batches, "text_a", TEXT_BYTES):
            row, shingles, place = rare_shingles(shingler, batch["text_a"], batch["text_b"])
            leader = batch["b"].to_numpy().astype(np.uint64)
            keys = pa.array(mixed(shingles + mixed(leader)[row]).view(np.int64))
            rest = batch.select(["a", "shingles", "component", "own"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([keys, pa.array(place), *rest.columns], ["key", "place", *rest.schema.names])

    schema = "key long, place double, a long, shingles double, component long, own long"
    keys = written(with_texts(followers, texts).mapInArrow(run, schema), "rare-shingles")
    groups = keys.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    keys = written(keys.join(groups.where("low != high").select("key"), "key"), "shared-shingles")
    others = keys.select("key", F.col("a").alias("b"), F.col("shingles").alias("size"),
                         F.col("component").alias("other"), F.col("place").alias("other_place"))
    # The leader's own group may be large; only texts outside it look for partners, first for those
    # of at least their own weight, then for lighter ones.
    outside = keys.where("component != own")
    heavier = outside.where(F.col("place") <= BEFORE_IN_SMALLER * F.col("shingles") + ROUNDING).join(others, "key").where("shingles <= size")
    lighter = outside.join(others.where(F.col("other_place") <= BEFORE_IN_SMALLER * F.col("size") + ROUNDING), "key").where("shingles > size")
    # Similar texts share at least this weight, none of which stands before the first shared shingle.
    least_shared = (F.col("shingles") + F.col("size")) * (SIMILARITY / (1 + SIMILARITY)) - ROUNDING
    early = (F.col("shingles") - F.col("place") >= least_shared) & (F.col("size") - F.col("other_place") >= least_shared)
    pairs = heavier.union(lighter).where("component != other").where(early)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_links(docs: DataFrame, bands: DataFrame) -> DataFrame:
    """component and node for the distinct texts of ``bands`` that have a near-duplicate."""
    entries = bands.select("doc_id", "shingles", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = written(entries.join(shared, "bucket"), "buckets")
    # A text that many others resemble lies in large buckets, so it leads them. Written first, the
    # ids have a known size, and while they are few Spark picks their texts without a shuffle.
    central = written(members.groupBy("doc_id").agg(F.sum("n").alias("weight")), "weights")
    leaders = members.join(central, "doc_id").groupBy("bucket").agg(
        F.max(F.struct("weight", (-F.col("doc_id")).alias("id"), "shingles")).alias("leader"))
    # Read from files, they don't tie a large bucket's members to the task that chose its leader.
    leaders = written(leaders, "leaders")
    followers = members.join(leaders, "bucket").select(
        F.col("doc_id").alias("a"), (-F.col("leader.id")).alias("b"), "shingles", F.col("leader.shingles").alias("size"))
    followers = written(followers.distinct(), "followers")
    texts = written(id_and_text(docs).join(central.select("doc_id"), "doc_id", "left_semi"), "texts")

    links = written(verified(followers.where("a != b").where(ALIKE), texts), "links")
    groups = written(component_of(links), "groups")
    group_of = lambda node, name: groups.select(F.col("node").alias(node), F.col("component").alias(name))
    placed = followers.join(group_of("a", "component"), "a", "left").join(group_of("b", "own"), "b", "left").select(
        "a", "b", "shingles", F.coalesce("component", "a").alias("component"), F.coalesce("own", "b").alias("own"))
    placed = written(placed, "followers")
    divided = placed.where("component != own").select("b").distinct()
    pairs = written(pairs_by_rare_shingles(placed.join(divided, "b", "left_semi"), texts), "pairs")
    found = written(verified(pairs, texts), "links")
    return groups if found.isEmpty() else written(component_of(links.union(found)), "groups")


def mark_near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id (its group's smallest doc_id), group_size, kept.

    Groups are the connected components of the links between documents whose five-word shingles,
    weighted by 1 plus the logarithm of how often they occur, have a Jaccard similarity of at least
    0.8; equal texts always share a group. Texts
    without words (null and empty ones too) are near-duplicates of equal texts only. Rows with a
    null doc_id cannot be named and are left out; rows that repeat a doc_id count as copies. An
    empty table gives no rows. Other columns are not read.
    """
    bands = written(document_bands(docs), "bands")
    first = bands.groupBy("digest").agg(F.min(F.struct("doc_id", "shingles", "bands")).alias("first"))
    distinct = written(first.select("digest", "first.*"), "distinct")
    groups = near_links(docs, distinct).select(F.col("node").alias("doc_id"), "component")
    named = distinct.join(groups, "doc_id", "left").select(
        "digest", F.coalesce("component", "doc_id").alias("keep_id")
    )
    rows = written(bands.select("doc_id", "digest").join(named, "digest").drop("digest"), "near-copies")
    # Read from files, the sizes don't tie the rows of a very large group to the task that counted it.
    sizes = written(rows.groupBy("keep_id").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1"), "group-sizes")
    return rows.join(sizes, "keep_id", "left").select(
        "doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, one of each group of near-duplicates, whatever their ids."""
    rows = named_rows(docs)
    dropped = mark_near_copies(rows).where(~F.col("kept")).select("doc_id")
    return rows.join(dropped, "doc_id", "left_anti").select("row.*")
