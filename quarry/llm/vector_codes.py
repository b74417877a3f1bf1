"""Vectors compressed to one codebook index per part, with codebooks fitted by active-entry Lloyd rounds.

A vector is cut into equal parts, and each part position has its own codebook. A round assigns
every part to the nearest entry and then moves each entry to the mean of its parts. The exact
distance to the assigned entry is stored with each row. If that entry did not move since, no
other unmoved entry can have come closer, so only the moved ones are compared with the stored
distance. Parts whose entry moved are compared with the whole codebook. All arithmetic is on
whole numbers, so ties are exact and go to the lower index.

Each round is written as a table before the next one reads it. The driver holds only codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.store import written

#: Components of at least this size are out of range: squared distances must fit 64 bits.
RANGE = 65_536
EXACT = 2**53  # doubles hold every integer up to here


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distance and number of the nearest entry for each part, the lower number on ties."""
    widest = int(np.abs(parts).max(initial=0)) + int(np.abs(entries).max(initial=0))
    if 4 * widest**2 * parts.shape[1] < EXACT:
        # Every product and sum below is a whole number that doubles hold exactly.
        x, c = parts.astype(float), entries.astype(float)
        gaps = (c * c).sum(1) - 2 * (x @ c.T)
        best = gaps.argmin(1)
        return (gaps[np.arange(len(x)), best] + (x * x).sum(1)).astype(np.int64), best
    least, best = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), np.int64)
    for i, entry in enumerate(entries):
        gap = ((parts - entry) ** 2).sum(1)
        closer = gap < least
        least[closer], best[closer] = gap[closer], i
    return least, best


def reassigned(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, distance: np.ndarray, chosen: np.ndarray):
    """New distances and entries of parts, given the stored ones and which entries moved since."""
    distance, chosen = distance.copy(), chosen.copy()
    lost = moved[chosen]
    if lost.any():
        distance[lost], chosen[lost] = nearest(parts[lost], entries)
    active, kept = np.flatnonzero(moved), np.flatnonzero(~lost)
    if len(active) and len(kept):
        gap, best = nearest(parts[kept], entries[active])
        best = active[best]
        better = (gap < distance[kept]) | ((gap == distance[kept]) & (best < chosen[kept]))
        distance[kept[better]], chosen[kept[better]] = gap[better], best[better]
    return distance, chosen


def assigned(rows: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``rows`` with ``chosen`` and ``distance`` brought up to date with ``books`` (part, entry, component)."""
    parts = len(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            table = lambda name: batch[name].flatten().to_numpy().reshape(batch.num_rows, -1)
            vectors, chosen, distance = table("vector").astype(np.int64), table("chosen"), table("distance")
            cut = np.split(vectors, parts, axis=1)
            new = [reassigned(cut[p], books[p], moved[p], distance[:, p], chosen[:, p]) for p in range(parts)]
            ends = pa.array(np.arange(batch.num_rows + 1) * parts, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.stack(side, 1).reshape(-1), kind))
                     for side, kind in zip(zip(*new), (pa.int64(), pa.int32()))]
            kept = batch.select(["vec_id", "label", "vector"])
            yield pa.RecordBatch.from_arrays([*kept.columns, lists[1], lists[0]], [*kept.schema.names, "chosen", "distance"])

    return rows.mapInArrow(run, rows.schema)


def moved_books(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry replaced by the mean of its parts, rounded down."""
    parts, _, width = books.shape
    own = F.transform("chosen", lambda entry, p: F.struct(
        p.alias("part"), entry.alias("entry"), F.slice("vector", p * width + 1, F.lit(width)).alias("x")))
    sums = rows.select(F.inline(own)).groupBy("part", "entry").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.get("x", F.lit(i)).cast("long")).alias(f"s{i}") for i in range(width)])
    new = books.copy()
    for part, entry, n, *total in sums.collect():  # at most one row per codebook entry
        new[part, entry] = [s // n for s in total]
    return new


def vector_codes(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of every usable vector.

    ``vectors`` has vec_id, label and embedding. Components become floor(scale * x). The codebooks
    start as the parts of the vectors with the smallest ids and move for ``rounds`` rounds. ``code``
    has two hex digits per part (the entry's number), ``error`` is the summed squared distance to the
    entries, ``label_error`` its sum over the rows of equal label (null is a label too), and the
    digest covers all final entries' components in order, joined by commas.

    Left out are vectors that are null, hold null or non-finite components or ones of 65,536 and
    more, or cannot be cut into equal parts, and those whose length differs from that of the usable
    vector with the smallest id. Repeated rows count as often as they occur. With fewer vectors
    than entries the codebooks are shorter. An empty table gives no rows.
    """
    in_range = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < RANGE))
    usable = vectors.where(F.col("vec_id").isNotNull() & in_range & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    empty = lambda kind: F.array_repeat(F.lit(0).cast(kind), parts)
    rows = usable.select("vec_id", "label", whole.alias("vector"), empty("int").alias("chosen"), empty("long").alias("distance"))
    first = rows.orderBy("vec_id", "vector").select(F.size("vector")).first()
    rows = rows.where(F.size("vector") == (first[0] if first else 0))
    start = [r[0] for r in rows.orderBy("vec_id", "vector").select("vector").limit(entries).collect()]
    width = first[0] // parts if first else 1
    books = np.array(start, np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    moved = np.ones(books.shape[:2], bool)
    for _ in range(rounds if start else 0):
        rows = written(assigned(rows, books, moved), "codes")
        new = moved_books(rows, books)
        books, moved = new, (new != books).any(2)
    rows = written(assigned(rows, books, moved), "codes")

    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    digits = F.transform("chosen", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0")))
    error = F.aggregate("distance", F.lit(0).cast("long"), lambda total, d: total + d)
    coded = rows.select("vec_id", "label", F.array_join(digits, "").alias("code"), error.alias("error"))
    # Written first, so that Spark knows how small the table of labels is.
    labels = written(coded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("own")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
