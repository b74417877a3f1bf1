"""Removing passages that occur earlier in the corpus, byte for byte.

Every ``length``-byte string is assigned to an anchor: the ``ANCHOR``-byte string with the
smallest hash inside it. Equal strings have equal anchors, so

1. anchors that occur once in the corpus rule out all strings around them;
2. for the others, the bytes around each occurrence go to the task of that anchor;
3. each task builds a run-length compressed index of its distinct stretches and marks every
   string that starts earlier;
4. the marks return to their documents, which drop the covered bytes.

Equal stretches within a partition are sent once, the later ones being repeats already, so a
passage that stands in a third of all documents reaches its task a few times only. At its edges
every document continues differently. So the strings around very common anchors are sent one by
one, as digests, to the task of the whole string: equal strings still meet, and no task gets all
that surrounds such an anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.run_index import RunIndex
from quarry.llm.shingles import BASE, BYTE_VALUES, mixed
from quarry.llm.store import id_and_text, written
from quarry.llm.tokens import slices

ANCHOR = 32
HIGH_HALF = np.uint64(0xFFFFFFFF00000000)
INDEX_BYTES = 2_000_000
REMEMBERED = 500_000
DIGEST = 16
#: One in ``SAMPLED`` pieces of text is searched for common anchors: those found over ``COMMON`` times.
SAMPLED, PIECE, COMMON = 64, 1_024, 125


def told_apart(texts: DataFrame) -> tuple[DataFrame, list[str]]:
    """``texts`` and the columns that name one row of it.

    That is doc_id alone if no id repeats. Otherwise ``copy`` numbers the rows of an id by their
    texts; equal rows may swap numbers when they are computed again, which changes nothing.
    """
    ids = texts.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    ids = written(ids, "repeated-ids")
    if ids.isEmpty():
        return texts, ["doc_id"]
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("text")).cast("long")
    single = texts.join(ids, "doc_id", "left_anti").withColumn("copy", F.lit(1).cast("long"))
    return single.unionByName(texts.join(ids, "doc_id", "left_semi").withColumn("copy", copy)), ["doc_id", "copy"]


def longs(names: list[str]) -> str:
    """The schema of columns that hold whole numbers."""
    return ", ".join(f"{name} long" for name in names)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the borders between texts."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def anchors(data: np.ndarray, borders: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, place, first string and number of strings of each anchor; strings never cross a border."""
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64)
    hashes, width, power = BYTE_VALUES[data], 1, int(BASE)
    while width < ANCHOR:
        hashes = hashes[:-width] * np.uint64(power) + hashes[width:]
        width, power = width * 2, power * power % 2**64
    hashes = mixed(hashes)
    # The place in the low half makes the leftmost of equal hashes win and tells occurrences apart.
    places = np.arange(len(hashes), dtype=np.uint64)
    # Sliding minimum over all anchors inside a string, by doubling.
    span, covered, least = length - ANCHOR + 1, 1, hashes & HIGH_HALF | places
    while covered < span:
        step = min(covered, span - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    # A string belongs to a text if it ends before the next border.
    inside = np.ones(n, bool)
    for border in borders[1:-1].tolist():
        inside[max(0, border - length + 1) : border] = False
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(new)
    last = inside.copy()
    last[:-1] &= new[1:] | ~inside[1:]
    at = (least[starts] & ~HIGH_HALF).astype(np.int64)
    return hashes[at], at, starts, np.flatnonzero(last) - starts + 1


def anchor_hashes(texts: list[bytes]) -> np.ndarray:
    """The hashes that ``anchors`` gives to these strings of ``ANCHOR`` bytes."""
    data = np.frombuffer(b"".join(texts), np.uint8).reshape(-1, ANCHOR)
    hashes = np.zeros(len(data), np.uint64)
    for column in data.T:
        hashes = hashes * BASE + BYTE_VALUES[column]
    return mixed(hashes)


def common_anchors(docs: DataFrame, length: int) -> set[int]:
    """Hashes of the anchors with so many occurrences that their surroundings could fill a task.

    The sample decides only how strings are dealt to tasks, never which ones count as repeats.
    Each hash stands for thousands of occurrences, so the set is small beside the corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in slices(batches):
            data, _ = text_bytes(batch["text"])
            pieces = data[: len(data) // PIECE * PIECE].reshape(-1, PIECE)
            sample = pieces[rng.random(len(pieces)) * SAMPLED < 1].ravel()
            found = anchors(sample, np.arange(0, len(sample) + 1, PIECE), length)[0]
            keys, times = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], ["key", "times"])

    sampled = docs.select("text").mapInArrow(run, "key long, times long")
    return {r["key"] for r in sampled.groupBy("key").agg(F.sum("times").alias("n")).where(F.col("n") > COMMON).collect()}


def anchor_table(docs: DataFrame, names: list[str], length: int) -> DataFrame:
    """key, the row's ``names`` and place: the strings of each document by their anchors.

    ``place`` holds four numbers, which keeps the largest shuffle narrow: the first string's
    start, the number of strings and the anchor's offset in the first string (both below
    ``length``), and whether the anchor occurs again in the same slice of texts. Of such anchors
    only the first keeps the anchor's hash as its key. The others need no further company, so
    they get keys of their own, and an anchor in a third of all texts fills no single task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, borders = text_bytes(batch["text"])
            found, at, starts, strings = anchors(data, borders, length)
            text = np.searchsorted(borders, starts, "right") - 1
            _, first, which, copies = np.unique(found, return_index=True, return_inverse=True, return_counts=True)
            later = np.ones(len(found), bool)
            later[first] = False
            key = np.where(later, mixed(found + np.arange(len(found), dtype=np.uint64) * BASE), found)
            place = ((starts - borders[text]) * length + strings) * length + at - starts
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), *batch.select(names).take(pa.array(text)).columns,
                 pa.array(place * 2 + (copies[which] > 1))],
                ["key", *names, "place"],
            )

    return docs.mapInArrow(run, longs(["key", *names, "place"]))


def stretches(spots: DataFrame, names: list[str], common: set[int], length: int) -> DataFrame:
    """The bytes around each anchor of ``spots`` (``names``, text, spots), in ascending order of ``names``.

    A stretch seen before in the partition has null bytes: all its strings are repeats. Around a
    ``common`` anchor, each string is a row of its own, with a digest for its bytes and anchor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()

        def new(data: bytes) -> bytes | None:
            """The digest of ``data`` if it was not seen before."""
            nonlocal seen
            digest = hashlib.blake2b(data, digest_size=DIGEST).digest()
            if digest in seen:
                return None
            if len(seen) > REMEMBERED:
                seen = set()
            seen.add(digest)
            return digest

        for batch in slices(batches):
            rows, fresh, middles = [], [], []
            for *row, text, own in zip(*(batch[c].to_pylist() for c in (*names, "text", "spots"))):
                data = text.encode()
                for place in sorted(own):
                    first, offset = divmod(place // 2, length)
                    start, strings = divmod(first, length)
                    stretch = data[start : start + strings + length - 1]
                    if new(stretch) is None:
                        rows.append((None, *row, start, strings, None))
                        continue
                    fresh.append((row, start, strings, stretch))
                    middles.append(stretch[offset : offset + ANCHOR])
            for anchor, (row, start, strings, stretch) in zip(anchor_hashes(middles).view(np.int64).tolist(), fresh):
                if anchor not in common:
                    rows.append((anchor, *row, start, strings, stretch))
                    continue
                for i in range(strings):
                    # The mark keeps a string apart from the stretch of one string noted above.
                    digest = new(stretch[i : i + length] + b"1")
                    key = digest and int.from_bytes(digest[:8], "little", signed=True)
                    rows.append((key, *row, start + i, 1, digest))
            types = [pa.int64()] * (1 + len(names)) + [pa.int32(), pa.int32(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", *names, "start", "strings", "stretch"])

    return spots.mapInArrow(run, f"{longs(['anchor', *names])}, start int, strings int, stretch binary")


def marked(group: pa.Table, names: list[str], length: int) -> pa.RecordBatch:
    """The row's ``names``, first and end of the bytes covered by repeated strings, for whole anchors."""
    group = group.sort_by([(name, "ascending") for name in (*names, "start")]).combine_chunks()
    coded = group["stretch"].combine_chunks().dictionary_encode()
    which = coded.indices.to_numpy()
    # Digests equal each other or nothing, so only the stretches need an index.
    whole = pc.greater_equal(pc.binary_length(coded.dictionary), length)
    data, borders = text_bytes(coded.dictionary.filter(whole))
    # One separator after each distinct stretch; first occurrences stand in corpus order.
    text = np.insert(data.astype(np.int16) + 1, borders[1:], 0)
    begins = np.full(len(coded.dictionary), len(text))
    begins[whole.to_numpy(zero_copy_only=False)] = borders[:-1] + np.arange(len(borders) - 1)
    repeat = np.append(RunIndex(text).repeated(length), False)
    seen_before = np.ones(len(which), bool)
    seen_before[np.unique(which, return_index=True)[1]] = False
    strings = group["strings"].to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(which)), strings)
    place = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
    hit = seen_before[row] | repeat[begins[which][row] + place]
    row, place = row[hit], place[hit]
    cut = np.ones(len(row) + 1, bool)
    cut[1:-1] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
    first, last = np.flatnonzero(cut[:-1]), np.flatnonzero(cut[1:])
    starts = group["start"].to_numpy()[row[first]]
    return pa.RecordBatch.from_arrays(
        [*(group[name].combine_chunks().take(pa.array(row[first])) for name in names),
         pa.array((starts + place[first]).astype(np.int32)), pa.array((starts + place[last] + length).astype(np.int32))],
        [*names, "first", "end"],
    )


def repeated_spans(found: DataFrame, names: list[str], length: int) -> DataFrame:
    """The row's ``names``, first, end of the repeated bytes; ``found`` is sorted by anchor in each partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in slices(batches, "stretch"):
            known = batch.filter(pc.is_null(batch["stretch"]))
            if known.num_rows:
                ends = pc.add(pc.add(known["start"], known["strings"]), pa.scalar(length - 1, pa.int32()))
                yield pa.RecordBatch.from_arrays([*known.select([*names, "start"]).columns, ends], [*names, "first", "end"])
            batch = batch.filter(pc.is_valid(batch["stretch"]))
            if not batch.num_rows:
                continue
            if size > INDEX_BYTES:
                # All rows of the last anchor seen belong together; cut where a new one begins.
                open_anchor = held[-1]["anchor"][-1].as_py()
                more = int(np.searchsorted(batch["anchor"].to_numpy(), open_anchor, "right"))
                held.append(batch.slice(0, more))
                batch = batch.slice(more)
                if not batch.num_rows:
                    continue
                yield marked(pa.Table.from_batches(held), names, length)
                held, size = [], 0
            held.append(batch)
            size += batch["stretch"].nbytes
        if held:
            yield marked(pa.Table.from_batches(held), names, length)

    return found.mapInArrow(run, f"{longs(names)}, first int, end int")


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """One row per document: doc_id, kept (its remaining bytes), n_bytes, n_removed, n_spans.

    A byte goes if a string of ``length`` bytes covers it that also starts earlier: in a document
    with a smaller doc_id, or earlier in its own. Strings are judged on the input. ``n_spans``
    counts the maximal runs of removed bytes. Null texts count as empty; shorter texts stay
    whole. Rows that share a doc_id are documents of their own, in the order of their texts, so
    of equal rows one keeps its text. Rows with a null doc_id have no order and are left out. An
    empty table gives no rows; other columns are not read.
    """
    # Both joins below read these rows by the same names; with equal filters Spark shuffles them once.
    texts, names = told_apart(id_and_text(docs).where(F.col("doc_id").isNotNull()))
    table = anchor_table(texts, names, length)
    # A slice of texts adds one row at most to a key, so these groups stay small.
    shared = table.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("n > 1 OR place % 2 = 1")
    spots = shared.groupBy(*names).agg(F.collect_list("place").alias("spots"))
    found = stretches(texts.join(spots, names).sortWithinPartitions(*names), names, common_anchors(texts, length), length)
    # Stretches without bytes need no company, so they are spread by document.
    found = found.withColumn("anchor", F.coalesce("anchor", F.xxhash64(*names))).repartition("anchor").sortWithinPartitions("anchor")
    spans = repeated_spans(found, names, length).groupBy(*names).agg(F.collect_list(F.struct("first", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text, own in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "spans"))):
                data, kept, at, n_spans, n_removed = text.encode(), [], 0, 0, 0
                for first, end in sorted((s["first"], s["end"]) for s in own or ()):
                    if first > at or not n_spans:
                        kept.append(data[at:first])
                        n_spans += 1
                        at = first
                    n_removed += max(0, end - at)
                    at = max(at, end)
                rows.append((doc_id, b"".join([*kept, data[at:]]), len(data), n_removed, n_spans))
            types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return texts.join(spans, names, "left").mapInArrow(
        run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )
