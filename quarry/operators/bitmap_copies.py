"""Near copies among bitmaps, by multi-index hashing.

If two bitmaps differ in at most ``d`` pixels and the pixels are dealt to ``d + 1`` blocks, the
two agree in at least one whole block. So only bitmaps that share a block are compared. A pair
counts in the first block that it shares, which avoids making pairs distinct. Bitmaps are compared
by their bits (is the pixel 1?), which is exact unless a pixel is neither 0 nor 1. Every bitmap goes
to the join once per block, so its row holds little more than its bits: they are kept block by block,
and so also tell which blocks two bitmaps share.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import with_computed
from quarry.session import saved
from quarry.sources.bitmaps import PIXELS

WORD_BITS = 50
GOLDEN = 0.6180339887498949


def spread_blocks(blocks: int, pixels: int = PIXELS) -> list[list[int]]:
    """Pixel numbers dealt to ``blocks`` blocks, each spread over the whole bitmap."""
    order = sorted(range(pixels), key=lambda p: p * GOLDEN % 1)
    return [sorted(order[b::blocks]) for b in range(blocks)]


def block_words(most: int) -> list[dict[str, list[int]]]:
    """For each of ``most + 1`` blocks the fields that hold its bits, with the pixels of each."""
    return [{f"b{b}_{i}": block[i:i + WORD_BITS] for i in range(0, len(block), WORD_BITS)}
            for b, block in enumerate(spread_blocks(most + 1))]


def pixels_at(pixels: Column, positions: list[int]) -> Column:
    return F.transform(F.array(*[F.lit(p) for p in positions]), lambda p: F.get(pixels, p))


def packed_bits(pixels: Column, most: int) -> Column:
    """One bit per pixel, set where it is 1, in the fields of ``block_words``."""
    digits = lambda word: F.array_join(F.transform(pixels_at(pixels, word), lambda v: F.when(v == 1, F.lit("1")).otherwise(F.lit("0"))), "")
    return F.struct(*[F.conv(digits(word), 2, 10).cast("long").alias(name) for words in block_words(most) for name, word in words.items()])


def unpacked_bits(bits: Column, most: int) -> Column:
    """The pixels of ``packed_bits``, each 0 or 1."""
    words = {name: word for words in block_words(most) for name, word in words.items()}
    digits = F.concat(*[F.lpad(F.conv(bits[name].cast("string"), 10, 2), len(word), "0") for name, word in words.items()])
    place = {p: i for i, p in enumerate((p for word in words.values() for p in word), 1)}
    return F.transform(F.array(*[F.lit(place[p]) for p in range(PIXELS)]), lambda i: F.substring(digits, i, F.lit(1)).cast("double"))


def is_grey(pixels: Column) -> Column:
    return F.exists(pixels, lambda v: ~v.isin(0.0, 1.0))


def packed(bitmaps: DataFrame, most: int) -> DataFrame:
    """file_id, bits and grey: all pixels of a bitmap that has others than 0 and 1, else null."""
    pixels = F.col("pixels")
    return with_computed(bitmaps, bits=packed_bits(pixels, most), grey=F.when(is_grey(pixels), pixels)).select("file_id", "bits", "grey")


def indexed(bitmaps: DataFrame, most: int) -> DataFrame:
    """A row per different bitmap: its first file, files, bits, grey and grey_keys.

    The latter are null unless the bitmap is grey, and then hold a hash for each block with grey pixels.
    """
    blocks = [pixels_at(F.col("grey"), [p for word in words.values() for p in word]) for words in block_words(most)]
    keys = F.array(*[F.when(is_grey(block), F.hash(block)) for block in blocks])
    return packed(bitmaps, most).groupBy("bits", "grey").agg(F.min("file_id").alias("first"), F.count(F.lit(1)).alias("files")).select(
        "*", F.when(F.col("grey").isNotNull(), keys).alias("grey_keys"))


def near_copies(tests: DataFrame, training: DataFrame, most: int = 14) -> DataFrame:
    """Test bitmaps with training bitmaps that differ in at most ``most`` pixels.

    Both have file_id and pixels. Returns file_id, near_copies (how many training files),
    nearest_file_id (ties: the smallest) and distance. Equal bitmaps are compared once.
    """
    blocks = block_words(most)
    sides = {name: saved(indexed(df, most), f"{name}-bitmaps") for name, df in (("test", tests), ("train", training))}

    # A null leaves a hash as it is, so blocks without grey pixels have the hash of their bits in every bitmap.
    keys = [F.hash(*[F.col(f"bits.{w}") for w in words], F.get("grey_keys", F.lit(b))) for b, words in enumerate(blocks)]
    entry = lambda name: sides[name].select(
        F.posexplode(F.array(*keys)).alias("block", "key"), F.struct("first", "files", "bits", "grey", "grey_keys").alias(name))
    of = lambda field: (F.col(f"test.{field}"), F.col(f"train.{field}"))
    # Where one pixel is 1 and the other is not; greys may differ in more.
    apart = reduce(add, [F.bit_count(a.bitwiseXOR(b)) for a, b in (of(f"bits.{w}") for words in blocks for w in words)])
    shared = [reduce(and_, [a == b for a, b in (of(f"bits.{w}") for w in words)])
              & F.get(F.col("test.grey_keys"), F.lit(i)).eqNullSafe(F.get(F.col("train.grey_keys"), F.lit(i))) for i, words in enumerate(blocks)]
    first_shared = F.coalesce(*[F.when(same, F.lit(i)) for i, same in enumerate(shared)])
    pixels = [F.coalesce(F.col(f"{name}.grey"), unpacked_bits(F.col(f"{name}.bits"), most)) for name in ("test", "train")]
    differing = F.size(F.filter(F.zip_with(*pixels, lambda a, b: a != b), lambda differs: differs))
    pairs = (
        entry("test").join(entry("train").hint("merge"), ["block", "key"])
        .where((apart <= most) & (first_shared == F.col("block")))
        .select(F.col("test.first").alias("test_id"), F.col("train.first").alias("train_id"), F.col("train.files").alias("files"),
                F.when(F.col("test.grey").isNull() & F.col("train.grey").isNull(), apart).otherwise(differing).alias("distance"))
    )
    found = pairs.where(F.col("distance") <= most).groupBy("test_id").agg(
        F.sum("files").alias("near_copies"), F.min(F.struct("distance", "train_id")).alias("nearest"))
    # Every file of equal test bitmaps gets the result of the first.
    firsts = sides["test"].select("bits", F.coalesce("grey", F.array()).alias("grey"), F.col("first").alias("test_id")).join(found, "test_id")
    files = packed(tests, most).select("file_id", "bits", F.coalesce("grey", F.array()).alias("grey"))
    return files.join(firsts, ["bits", "grey"]).select(
        "file_id", "near_copies", F.col("nearest.train_id").alias("nearest_file_id"), F.col("nearest.distance").alias("distance"))
