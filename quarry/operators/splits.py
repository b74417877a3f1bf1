"""Train/test splits: by a repeatable key hash, or at random with a seed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import key_fraction

TRAIN, TEST = "train", "test"


def hash_split(df: DataFrame, key: str, train_fraction: float = 0.7, seed: int = 13) -> DataFrame:
    """Add ``split``: ``train`` when the key's hash fraction is below ``train_fraction``.

    The result depends only on the key, not on partitioning or row order.
    """
    return df.withColumn(
        "split", F.when(key_fraction(key, seed) < train_fraction, F.lit(TRAIN)).otherwise(F.lit(TEST))
    )


def hash_folds(key: str, folds: int = 5, seed: int = 29) -> Column:
    """Fold number 0 to ``folds - 1`` from a key hash independent of the train/test hash."""
    return F.floor(key_fraction(key, seed) * folds).cast("int")


def uniform_draw(key: str, seed: int) -> Column:
    """A seeded pseudo-random number in [0, 1) per key: 53 bits of ``xxhash64(seed, key)``.

    Unlike ``rand(seed)``, the draw does not depend on partitioning or row order, so every
    plan that reads the split, and every task recomputed after a lost executor, sees the
    same assignment.
    """
    bits = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(2**53))
    return bits.cast("double") / F.lit(float(2**53))


def random_split(df: DataFrame, weights: Sequence[float] = (0.7, 0.3), seed: int = 13,
                 names: Sequence[str] = (TRAIN, TEST), key: str = "line_id",
                 proportional: bool = True) -> DataFrame:
    """Add ``split`` at random by ``weights`` with ``seed``, one draw per row's ``key``.

    Each row falls in exactly one part, so the parts are disjoint and complete. Rows sharing
    a key (stored copies) share a part. With ``proportional`` the cut points are the weight
    quantiles of the draws (one ``percentile_approx`` pass over the key column), so part
    sizes follow the weights to about 1e-4 of the rows instead of varying like coin flips;
    otherwise each row is an independent draw compared with the cumulative weights.
    """
    total = float(sum(weights))
    cumulative = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        cumulative.append(acc)
    u = uniform_draw(key, seed)
    cuts = cumulative
    if proportional and cumulative:
        row = df.select(u.alias("_u")).agg(F.percentile_approx("_u", cumulative, 10000).alias("q")).first()
        if row is not None and row["q"] is not None:
            cuts = [float(q) for q in row["q"]]
    expr = None
    for cut, name in zip(cuts, names[:-1]):
        cond = u <= F.lit(cut) if proportional else u < F.lit(cut)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    last = F.lit(names[len(weights) - 1])
    return df.withColumn("split", last if expr is None else expr.otherwise(last))
