"""Token ids of whole texts, each distinct space-separated chunk encoded once per worker.

A byte-level BPE tokenizer first splits a text by its pattern, and such a split always falls
before a space that follows other text. So a text can be cut at its spaces, and equal chunks
have equal ids wherever they stand. The only exception is a run of three or more white-space
characters, whose split depends on what follows it: such texts are encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_CHUNKS = 400_000
LEARNED_AT_ONCE = 20_000
SLICE_BYTES = 4_000_000


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, at least one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


@lru_cache(maxsize=1)
def encoder(path: str) -> ChunkEncoder:
    """The encoder of this Python worker, which keeps its chunks from task to task."""
    return ChunkEncoder(path)


class ChunkEncoder:
    """Encodes arrays of texts with the tokenizer stored at ``path``.

    ``known`` numbers the chunks seen so far; chunk ``i`` has the ids ``pool[begins[i]:][:sizes[i]]``.
    """

    def __init__(self, path: str):
        # Spark runs one task per core, so the tokenizer's own threads would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pool = np.zeros(0, np.uint32)
        self.begins = self.sizes = np.zeros(0, np.int64)
        self.recurred = np.zeros(0, bool)

    def _make_room(self) -> None:
        """Keep the chunks that came again after they were learned, unless even these fill half the room."""
        kept, names = np.flatnonzero(self.recurred), list(self.known)
        sizes, begins, pool = self.sizes[kept], self.begins[kept], self.pool
        self._forget()
        if 0 < len(kept) <= CACHED_CHUNKS // 2:
            ends = np.cumsum(sizes)
            self.known = {names[i]: n for n, i in enumerate(kept.tolist())}
            self.pool = pool[np.repeat(begins - (ends - sizes), sizes) + np.arange(ends[-1])]
            self.begins, self.sizes, self.recurred = ends - sizes, sizes, np.zeros(len(kept), bool)

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks, all in one call: the tokenizer takes them as ready-made words."""
        coded = self.tokenizer.encode(chunks, is_pretokenized=True, add_special_tokens=False)
        sizes = np.bincount(np.array(coded.word_ids, np.int64), minlength=len(chunks))
        self.known.update(zip(chunks, range(len(self.sizes), len(self.sizes) + len(chunks))))
        self.begins = np.concatenate([self.begins, len(self.pool) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.pool = np.concatenate([self.pool, np.array(coded.ids, np.uint32)])
        self.recurred = np.concatenate([self.recurred, np.zeros(len(chunks), bool)])

    def _numbers(self, chunks: list[str]) -> np.ndarray:
        """The number of each chunk."""
        if len(self.known) > CACHED_CHUNKS:
            self._make_room()
        found = np.fromiter(map(self.known.get, chunks, repeat(-1)), np.int64, len(chunks))
        self.recurred[found[found >= 0]] = True
        new = np.flatnonzero(found < 0)
        if len(new):
            found[new] = np.arange(len(new)) + len(self.sizes)
            # The tokenizer's own result takes far more memory than the ids kept of it.
            for start in range(0, len(new), LEARNED_AT_ONCE):
                self._learn([chunks[i] for i in new[start : start + LEARNED_AT_ONCE].tolist()])
        return found

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids (uint32, text after text) and how many belong to each text.

        ``end_id`` is appended to every text, also to an empty one. Null counts as empty.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        split = pc.split_pattern(texts, " ")
        ends = split.offsets.to_numpy()[1:].astype(np.int64) - split.offsets.to_numpy()[0]
        firsts = np.concatenate([[0], ends[:-1]])
        coded = split.flatten().dictionary_encode()
        # A text's first chunk has no space before it; key 2i stands for chunk i with one, 2i+1 without.
        key = coded.indices.to_numpy().astype(np.int64) * 2
        key[firsts] += 1
        seen = np.zeros(2 * len(coded.dictionary), bool)
        seen[key] = True
        used = np.flatnonzero(seen)
        words = coded.dictionary.take(pa.array(used >> 1)).to_numpy(zero_copy_only=False).tolist()
        chunks = [w if bare else " " + w for w, bare in zip(words, (used & 1).tolist())]
        place = np.zeros(len(seen), np.int64)
        place[used] = np.arange(len(used))
        which = place[key]

        odd = self._long_runs(chunks, which, firsts)
        number = self._numbers(chunks)
        n = self.sizes[number][which]
        total = np.cumsum(n)
        flat = self.pool[np.repeat(self.begins[number][which] - (total - n), n) + np.arange(total[-1])]
        counts = np.add.reduceat(n, firsts)
        if len(odd):
            parts = np.split(flat, np.cumsum(counts)[:-1])
            for i in odd.tolist():
                parts[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
            flat, counts = np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))
        if end_id is not None:
            flat = np.insert(flat, np.cumsum(counts), np.uint32(end_id))
            counts = counts + 1
        return flat, counts

    @staticmethod
    def _long_runs(chunks: list[str], which: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The texts in which a lone space follows white space that is not at the text's start."""
        if " " not in chunks:
            return np.zeros(0, np.int64)
        blank = np.fromiter((c == " " for c in chunks), bool, len(chunks))
        spaced = np.fromiter((c[-1:].isspace() for c in chunks), bool, len(chunks))
        run = np.zeros(len(which), bool)
        run[1:] = blank[which[1:]] & spaced[which[:-1]]
        run[firsts] = False
        return np.flatnonzero(np.logical_or.reduceat(run, firsts))
