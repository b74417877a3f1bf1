"""Near-duplicate vectors by a pigeonhole join over low-dimensional blocks.

Unit vectors with a cosine of at least ``s`` lie within a squared distance of 2 - 2s. After a
rotation, which spreads every difference evenly, vectors are split into blocks of about
``BLOCK_WIDTH`` dimensions. The squared distances of the blocks add up to the whole, so at least
one block stays within its proportional share of the budget. Each block is range-joined under
that share: a grid over its first dimensions brings all pairs in range together in exactly one
cell, where blocks are compared first and whole vectors after that.

A pair that is in range in several blocks counts in the first of them only, so no list of pairs
is ever made distinct or leaves a task. A cell passes on one row per vector: how many links it
has, and one of its links' smallest ids. Cells with more than ``TILE`` vectors are compared
tile by tile in several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import component_of
from quarry.llm.store import written

BLOCK_WIDTH = 8
GRID_DIMENSIONS = 2
CELL_RADII = 4  # a cell's side, in radii of the range join
TILE = 4_096
STRIP = 512
PAIRS = 65_536
CELL = ["label", "dims", "block", "x", "y"]


@lru_cache(maxsize=16)
def rotation(dims: int) -> np.ndarray:
    """An orthogonal matrix, the same on every machine: its entries are rounded to 24 bits."""
    matrix = np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))[0]
    return np.round(matrix * 2**24) / 2**24


class Blocks:
    """Where blocks of ``dims`` dimensions start, and the budget, radius and cell side of each."""

    def __init__(self, dims: int, similarity: float):
        count = max(1, dims // BLOCK_WIDTH)
        self.starts = np.arange(count) * dims // count
        widths = np.diff(np.append(self.starts, dims))
        # The slack covers the rounding of the rotation and of the sums.
        self.budgets = (2 - 2 * similarity) * (1 + 1e-4) * widths / dims + 1e-12
        self.radii = np.sqrt(self.budgets)
        self.sides = CELL_RADII * self.radii

    def own(self, block: int) -> slice:
        ends = [*self.starts[1:].tolist(), None]
        return slice(int(self.starts[block]), ends[block])

    def homes(self, rotated: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's own cell in ``block``, and the cell that the upper end of its range reaches."""
        x = rotated[:, self.own(block)][:, :GRID_DIMENSIONS]
        x = np.pad(x, ((0, 0), (0, GRID_DIMENSIONS - x.shape[1])))
        ends = (x, x + self.radii[block] * (1 + 1e-9))
        return tuple(np.floor(end / self.sides[block]).astype(np.int64) for end in ends)


def rotated_units(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors after the rotation, summed in a fixed order so that every task gets the same."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    squares = np.zeros(len(scaled))
    for k in range(scaled.shape[1]):
        squares += scaled[:, k] ** 2
    scaled /= np.sqrt(squares)[:, None]
    out = np.zeros_like(scaled)
    for k, row in enumerate(rotation(scaled.shape[1])):
        out += scaled[:, k : k + 1] * row
    return out


def matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1).astype(float)


def placed(classes: DataFrame, similarity: float, whole: bool) -> DataFrame:
    """A row per class and grid cell that it may meet others in; vectors only if ``whole``."""
    fields = ["id", "copies", "vector"] if whole else ["id"]
    kinds = {f.name: f.dataType.simpleString() for f in classes.schema}
    schema = ", ".join(f"{c} {kinds[c]}" for c in [*fields, "label", "dims"]) + ", block int, x long, y long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["dims"].to_numpy()
            for dims in np.unique(lengths).tolist():
                rows = batch.take(pa.array(np.flatnonzero(lengths == dims)))
                blocks, rotated = Blocks(dims, similarity), rotated_units(matrix(rows["vector"]))
                for block in range(len(blocks.starts)):
                    home, reach = blocks.homes(rotated, block)
                    for up in np.ndindex(*[2] * GRID_DIMENSIONS):
                        step = np.array(up)
                        at = np.flatnonzero(((reach > home) | (step == 0)).all(1))
                        cell = (home + step)[at]
                        kept = rows.select([*fields, "label", "dims"]).take(pa.array(at))
                        added = [pa.array(np.full(len(at), block), pa.int32()), pa.array(cell[:, 0]), pa.array(cell[:, 1])]
                        yield pa.RecordBatch.from_arrays([*kept.columns, *added], [*kept.schema.names, "block", "x", "y"])

    return classes.mapInArrow(run, schema)


def merged(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (the smallest place linked to each) after linking ``a`` with ``b``."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return root


def cell_links(rows: pa.Table, similarity: float) -> pa.Table:
    """id, links and linked (the smallest id that links lead to) for the linked vectors of one cell."""
    rows = rows.sort_by("id")
    vectors, copies, tile = matrix(rows["vector"]), rows["copies"].to_numpy(), rows["tile"].to_numpy()
    block, low, high = (rows[c][0].as_py() for c in ("block", "low", "high"))
    blocks, rotated = Blocks(vectors.shape[1], similarity), rotated_units(vectors)
    part = rotated[:, blocks.own(block)]
    squares = (part * part).sum(1)
    home = blocks.homes(rotated, block)[0]
    here = np.array([rows["x"][0].as_py(), rows["y"][0].as_py()])
    norms = np.sqrt((vectors * vectors).sum(1))
    links, root = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    left, right = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
    for start in range(0, len(left), STRIP):
        strip = left[start : start + STRIP]
        apart = squares[strip][:, None] + squares[right] - 2 * part[strip] @ part[right].T
        i, j = np.nonzero(apart <= blocks.budgets[block] + 1e-9)
        i, j = strip[i], right[j]
        if low == high:
            i, j = i[i < j], j[i < j]
        for first in range(0, len(i), PAIRS):
            a, b = i[first : first + PAIRS], j[first : first + PAIRS]
            cosine = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b])
            near = (cosine >= similarity) & (np.maximum(home[a], home[b]) == here).all(1)
            a, b = a[near], b[near]
            gaps = np.add.reduceat((rotated[a] - rotated[b]) ** 2, blocks.starts, axis=1)
            fits = (gaps <= blocks.budgets) & (np.arange(len(blocks.starts)) <= block)
            mine = fits.argmax(1) == block
            a, b = a[mine & fits[:, block]], b[mine & fits[:, block]]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            root = merged(root, a, b)
    found = np.flatnonzero(links)
    ids = rows["id"].to_numpy()
    return pa.table({"id": ids[found], "links": links[found], "linked": ids[root[found]]})


def near_vector_links(classes: DataFrame, similarity: float) -> DataFrame:
    """id, links and linked for the linked rows of ``classes`` (id, copies, label, dims, vector), in parts."""
    # Cells are counted without their vectors; only those above the tile size are listed.
    large = placed(classes, similarity, whole=False).groupBy(*CELL).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > TILE)
    large = written(large.select(*CELL, F.ceil(F.col("n") / TILE).cast("int").alias("tiles")), "large-cells")
    rows = placed(classes, similarity, whole=True).join(large, CELL, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    rows = rows.withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    rows = rows.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
    return rows.groupBy(*CELL, "low", "high").applyInArrow(
        lambda cell: cell_links(cell, similarity), "id long, links long, linked long")


def mark_near_vectors(vectors: DataFrame, similarity: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept (whether it is its component's first).

    ``vectors`` has vec_id, label and embedding. Two vectors are linked if their labels are equal,
    their lengths too, and their cosine is at least ``similarity``. ``n_links`` counts the others
    linked directly, copies included, and ``component_id`` is the smallest vec_id that links lead to.

    Nothing is linked with a vector that is null, all zero, or holds null or non-finite
    components, or whose label or vec_id is null. Rows that repeat an id are counted one by one but
    share a component. An empty table gives no rows. Other columns are not read.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    # Equal vectors are compared once, as their first.
    classes = usable.groupBy("label", F.col("embedding").alias("vector")).agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")).withColumn("dims", F.size("vector"))
    classes = written(classes, "vectors")
    parts = written(near_vector_links(classes, similarity), "links")
    counts = parts.groupBy("id").agg(F.sum("links").alias("links"))
    components = component_of(parts.select(F.col("id").alias("a"), F.col("linked").alias("b")))
    found = written(counts.join(components.withColumnRenamed("node", "id"), "id", "left"), "linked")

    shared = classes.where("copies > 1").select("label", F.col("vector").alias("embedding"), "id", "copies")
    rows = vectors.select("vec_id", "label", "embedding").join(written(shared, "copies"), ["label", "embedding"], "left")
    rows = rows.select("vec_id", F.coalesce("id", "vec_id").alias("id"), F.coalesce("copies", F.lit(1)).alias("copies"))
    component = F.coalesce("component", "id")
    return rows.join(found, "id", "left").select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
