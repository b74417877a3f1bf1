"""Exact top-k inner-product search: tiles of a query matrix times a shard matrix.

Queries are dealt to blocks and candidates to shards by a hash of their id, so that one tile
(a block times a shard) has a bounded expected size however many vectors there are. A tile is
one matrix product; of its scores only each query's best ``k`` leave the task. The lists of
all shards are then merged in a tree, ``FAN_IN`` shards to one, up to a single list per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_QUERIES = 2_048
SHARD_VECTORS = 8_192
FAN_IN = 16
TILE = ["dims", "block", "shard"]
EXACT = 2**53  # doubles hold every integer up to here
LOWEST, HIGHEST = -(2**63), 2**63 - 1  # the range of a score


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component as bigint; null for a vector with a null or non-finite one.

    Components beyond the range of a bigint become its nearest limit.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def tile_best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """Row and column numbers and scores of each query's ``k`` best vectors, smaller ids first on ties.

    ``ids`` ascend. A query never matches its own id. Scores beyond the range of a bigint count as
    its nearest limit.
    """
    n = len(ids)
    size = lambda rows: max(int(rows.max(initial=0)), -int(rows.min(initial=0)))
    largest = size(queries) * size(vectors) * queries.shape[1]
    if (largest + 1) * (n + 1) < EXACT:
        # One number orders by score, then by place: all products and sums below are exact.
        rank = (queries.astype(float) @ vectors.T.astype(float)) * n - np.arange(n)
        rank[query_ids[:, None] == ids] = -np.inf
        best = np.argpartition(rank, n - k, axis=1)[:, n - k :] if k < n else np.tile(np.arange(n), (len(rank), 1))
    else:
        scores = queries.astype(object) @ vectors.T.astype(object)
        rank = np.minimum(np.maximum(scores, LOWEST), HIGHEST) * n - np.arange(n)
        own = query_ids[:, None] == ids
        best = np.array([sorted(range(n), key=lambda j: (own[i, j], -rank[i, j]))[:k] for i in range(len(rank))])
    row = np.repeat(np.arange(len(queries)), best.shape[1])
    col = best.reshape(-1)
    other = query_ids[row] != ids[col]
    row, col = row[other], col[other]
    return row, col, [int(-(-rank[i, j] // n)) for i, j in zip(row.tolist(), col.tolist())]


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` best scoring other vectors of every query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and vector (array of bigint); ``is_query`` picks the query rows. The
    score is the inner product; ties go to the smaller vec_id. A query with fewer than ``k``
    others gets all. Rows with a null id or vector, or a null component, take no part. Equal rows
    count once. Of different vectors with one id, all can be found, and the smallest asks. Vectors
    are compared with those of their own length. An empty table gives an empty result.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    own = usable.select("vec_id", "vector").distinct().withColumn("dims", F.size("vector"))
    asking = own.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("dims", F.size("vector"))
    sizes = vectors.agg(F.count_if(is_query).alias("queries"), F.count(F.lit(1)).alias("all")).first()
    blocks = math.ceil(max(1, sizes["queries"]) / BLOCK_QUERIES)
    shards = math.ceil(max(1, sizes["all"]) / SHARD_VECTORS)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = asking.select("vec_id", "vector", "dims", block.alias("block"), every(shards).alias("shard"))
    others = own.select("vec_id", "vector", "dims", every(blocks).alias("block"), shard.alias("shard"))
    tiles = queries.withColumn("query", F.lit(True)).unionByName(others.withColumn("query", F.lit(False)))

    def best(tile: pa.Table) -> pa.Table:
        out = {"query_id": [], "shard": [], "vec_id": [], "score": []}
        asked = tile.filter(tile["query"])
        held = tile.filter(pc.invert(tile["query"])).sort_by("vec_id")
        if asked.num_rows and held.num_rows:
            query_ids, ids = asked["vec_id"].to_numpy(), held["vec_id"].to_numpy()
            row, col, score = tile_best(query_ids, _matrix(asked), ids, _matrix(held), k)
            at = tile["shard"][0].as_py()
            out = {"query_id": query_ids[row], "shard": [at] * len(row), "vec_id": ids[col], "score": score}
        types = {"query_id": pa.int64(), "shard": pa.int32(), "vec_id": pa.int64(), "score": pa.int64()}
        return pa.table({name: pa.array(v, types[name]) for name, v in out.items()})

    lists = tiles.groupBy(*TILE).applyInArrow(best, "query_id long, shard int, vec_id long, score long")
    while shards > 1:
        shards = math.ceil(shards / FAN_IN)
        lists = _shorter(lists.withColumn("shard", F.floor(F.col("shard") / FAN_IN)), k)
    return _shorter(lists, k).select("query_id", "rank", "vec_id", "score")


def _matrix(rows: pa.Table) -> np.ndarray:
    """The vectors of ``rows``, which have equal lengths, as rows of a matrix."""
    numbers = [chunk.flatten().to_numpy() for chunk in rows["vector"].chunks]
    return np.concatenate(numbers).reshape(rows.num_rows, -1)


def _shorter(lists: DataFrame, k: int) -> DataFrame:
    """The first ``k`` entries of each (query, shard) list, numbered from 1."""
    order = Window.partitionBy("query_id", "shard").orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
