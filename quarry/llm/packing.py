"""Packing documents into fixed-length training sequences with a bounded number of open windows.

Each partition keeps ``open_windows`` partly filled windows. A document's ids, less the
windows that it fills alone, go into the fullest window that still has room for them (best
fit). If none has, the fullest window is closed, after its gap took the first ids of the
document unless the gap is under ``smallest_piece``. At the end of a partition the windows
left open are merged, cutting pieces where needed, so at most one sequence per partition is
far from full. Memory is the open windows plus one slice of texts, whatever the input size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quarry.llm.store import id_and_text
from quarry.llm.tokens import encoder, slices

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)
BATCH_PIECES = 1_000
TEXT_BYTES = 1_000_000  # of text encoded at once


class Windows:
    """The open windows of one partition and the pieces of the sequences already closed."""

    def __init__(self, length: int, open_windows: int, smallest_piece: int, first_id: int):
        self.length, self.most, self.smallest = length, open_windows, smallest_piece
        self.next_id = first_id
        self.open: list[tuple[int, list[tuple]]] = []  # ids held, pieces
        self.rows: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), total, self.next_id, offset, ids.tobytes()))
            offset += len(ids)
        self.next_id += 1

    def put(self, index: int, piece: tuple) -> None:
        held, pieces = self.open[index]
        pieces.append(piece)
        self.open[index] = (held + len(piece[2]), pieces)
        if self.open[index][0] == self.length:
            self.close(self.open.pop(index)[1])

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        total, start = len(ids), 0
        while total - start >= self.length:
            self.close([(doc_id, start, ids[start : start + self.length], total)])
            start += self.length
        if start == total:
            return
        room = self.length - (total - start)
        fits = [(held, i) for i, (held, _) in enumerate(self.open) if held <= room]
        if not fits and len(self.open) == self.most:
            held, fullest = max((held, i) for i, (held, _) in enumerate(self.open))
            gap = self.length - held
            if gap >= self.smallest:
                self.put(fullest, (doc_id, start, ids[start : start + gap], total))
                start += gap
            else:
                self.close(self.open.pop(fullest)[1])
        if not fits:
            self.open.append((0, []))
            fits = [(0, len(self.open) - 1)]
        self.put(max(fits)[1], (doc_id, start, ids[start:], total))

    def merge_leftovers(self) -> None:
        held, merged = 0, []
        for doc_id, start, ids, total in (p for _, pieces in self.open for p in pieces):
            while len(ids):
                part = ids[: self.length - held]
                merged.append((doc_id, start, part, total))
                ids, start, held = ids[len(part) :], start + len(part), held + len(part)
                if held == self.length:
                    self.close(merged)
                    held, merged = 0, []
        if merged:
            self.close(merged)
        self.open = []


def pack(
    docs: DataFrame,
    tokenizer: str,
    length: int = 2048,
    end_id: int = 1,
    open_windows: int = 64,
    smallest_piece: int = 32,
) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``length`` ids.

    Columns: doc_id, start (its document's ids before it), length, doc_tokens (the document's
    ids with the end id), sequence_id, offset (its place in the sequence) and ids
    (little-endian unsigned 32-bit). Every document ends with ``end_id``; a null or empty
    text is that id alone. Repeated rows are packed as often as they occur, a null doc_id
    stays null, an empty table gives no rows. Other columns of ``docs`` are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(length, open_windows, smallest_piece, TaskContext.get().partitionId() << 33)
        for batch in slices(batches, size=TEXT_BYTES):
            flat, counts = encoder(tokenizer).encode(batch["text"], end_id)
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), np.split(flat, np.cumsum(counts)[:-1])):
                windows.add(doc_id, ids)
                if len(windows.rows) >= BATCH_PIECES:
                    yield as_batch(windows)
            windows.open = [(n, [(d, s, i.copy(), t) for d, s, i, t in p]) for n, p in windows.open]
        windows.merge_leftovers()
        yield as_batch(windows)

    def as_batch(windows: Windows) -> pa.RecordBatch:
        rows, windows.rows = windows.rows, []
        columns = list(zip(*rows)) or [[] for _ in range(7)]
        types = [pa.int64()] * 6 + [pa.binary()]
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return id_and_text(docs).mapInArrow(run, PIECES)
