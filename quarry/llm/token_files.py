"""Token ids stored by frequency rank in one to four bytes, with the lengths kept apart.

Within a block of documents, ids are replaced by their frequency rank, so the commonest 256
take one byte and nearly all others two. The block holds the bytes of all ranks one after
another (``data``) and, apart from them, two bits per id that say how many bytes it takes
(``control``, four ids to a byte). Readers turn control bytes into lengths through a 256-row
table and gather the values with numpy, without a loop over ids.

Every block carries its own rank table (``id_at_rank``), so texts are tokenized once, blocks
can be read alone, and nothing passes through the driver but one count per writing task. The
store is a Parquet folder: Spark commits whole tasks, so a lost executor leaves no partial
block behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.store import id_and_text
from quarry.llm.tokens import encoder, slices

BLOCKS = (
    "part int, ids_before long, n_ids long, doc_ids binary, doc_lengths binary, "
    "id_at_rank binary, control binary, data binary"
)
NO_ID = np.iinfo(np.int64).min  # stands for a null doc_id
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.int64) + 1


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = extra
    codes = codes.reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    used = np.arange(4) <= extra[:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values written by :func:`encode_ranks`."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    begins = np.cumsum(lengths) - lengths
    raw = np.frombuffer(data + bytes(3), np.uint8)
    out = raw[begins].astype(np.uint32)
    for k in range(1, 4):
        longer = np.flatnonzero(lengths > k)
        out[longer] |= raw[begins[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def ranked(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids by falling frequency (ties: smaller first), and each id's place among them."""
    counts = np.bincount(ids)
    id_at_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    rank_of = np.zeros(len(counts), np.uint32)
    rank_of[id_at_rank] = np.arange(len(id_at_rank), dtype=np.uint32)
    return id_at_rank, rank_of[ids]


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Write the token store of ``docs`` to the new folder ``path``, in ascending doc_id order.

    ``end_id`` closes every document; a null or empty text is that id alone. Rows with a null
    doc_id come first; rows that share a doc_id are written in the order of their texts, repeated
    ones as often as they occur. An empty table gives an empty store. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            flat, counts = encoder(tokenizer).encode(batch["text"], end_id)
            id_at_rank, ranks = ranked(flat)
            control, data = encode_ranks(ranks)
            doc_ids = pc.fill_null(batch["doc_id"], NO_ID).to_numpy().astype("<i8")
            arrays = [doc_ids, counts.astype("<i8"), id_at_rank]
            row = [part, before, len(flat), *(a.tobytes() for a in arrays), control, data]
            before += len(flat)
            types = [pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 5]
            names = [column.split()[0] for column in BLOCKS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, BLOCKS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the store: doc_id, start (ids of all documents before it), ids.

    ``ids`` are little-endian unsigned 32-bit.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = sorted(blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).collect())
    offsets = dict(zip((p for p, _ in parts), np.cumsum([0, *(n for _, n in parts)]).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                id_at_rank = np.frombuffer(block["id_at_rank"], "<u4")
                ids = id_at_rank[decode_ranks(block["control"], block["data"], block["n_ids"])]
                doc_ids = np.frombuffer(block["doc_ids"], "<i8")
                lengths = np.frombuffer(block["doc_lengths"], "<i8")
                ends = np.cumsum(lengths)
                borders = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32))
                out = [
                    pa.array(doc_ids, mask=doc_ids == NO_ID),
                    pa.array(ends - lengths + offsets[block["part"]] + block["ids_before"]),
                    pa.Array.from_buffers(pa.binary(), len(ends), [None, borders, pa.py_buffer(ids)]),
                ]
                yield pa.RecordBatch.from_arrays(out, ["doc_id", "start", "ids"])

    return blocks.mapInArrow(run, "doc_id long, start long, ids binary")
