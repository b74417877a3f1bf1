"""Near copies among bitmaps, against comparing all pairs."""

import random

from quarry.operators import bitmap_copies


def bitmaps(spark, rows):
    return spark.createDataFrame(list(rows.items()), "file_id long, pixels array<double>")


def changed(pixels, count, value=None):
    """``pixels`` with ``count`` of them flipped, or set to ``value``."""
    out = list(pixels)
    for p in random.sample(range(400), count):
        out[p] = 1.0 - out[p] if value is None else value
    return out


def test_near_copies_equal_all_pairs_also_with_grey_pixels(spark):
    random.seed(4)
    base = [[float(random.random() < 0.3) for _ in range(400)] for _ in range(4)]
    train = {i: changed(base[i % 4], i % 9) for i in range(40)}
    train |= {40 + i: changed(base[i % 4], 5, 2.0) for i in range(8)} | {50: [0.5] * 400}
    tests = {100 + i: changed(base[i % 4], i % 11) for i in range(30)}
    tests |= {140 + i: changed(train[40 + i], i, 3.5) for i in range(8)} | {150: train[3], 151: train[3], 152: [0.5] * 399 + [7.0]}
    expected = set()
    for t, a in tests.items():
        near = [(d, r) for r, b in train.items() if (d := sum(x != y for x, y in zip(a, b))) <= 14]
        if near:
            expected.add((t, len(near), min(near)[1], min(near)[0]))
    found = bitmap_copies.near_copies(bitmaps(spark, tests), bitmaps(spark, train))
    assert {tuple(r) for r in found.select("file_id", "near_copies", "nearest_file_id", "distance").collect()} == expected


def test_compared_rows_hold_bits_instead_of_pixel_arrays(spark):
    rows = bitmap_copies.indexed(bitmaps(spark, {1: [0.0, 1.0] * 200, 2: [0.0, 2.0] * 200}), 14)
    assert "pixels" not in rows.columns
    assert {r["first"]: r["grey"] for r in rows.collect()} == {1: None, 2: [0.0, 2.0] * 200}


def test_black_and_white_bitmaps_go_to_the_join_with_their_bits_alone(spark):
    pixels = [0.0, 1.0, 1.0, 0.0] * 100
    row = bitmap_copies.indexed(bitmaps(spark, {1: pixels, 2: pixels}), 14).first().asDict()
    assert len(row.pop("bits")) == 15
    assert row == {"grey": None, "first": 1, "files": 2, "grey_keys": None}


def test_near_copies_with_large_blocks(spark):
    pixels = [0.0, 1.0, 1.0, 0.0] * 100
    train = {1: pixels, 2: [1.0 - pixels[0], *pixels[1:]], 3: [1.0 - p for p in pixels[:3]] + pixels[3:]}
    found = bitmap_copies.near_copies(bitmaps(spark, {9: pixels}), bitmaps(spark, train), most=2)
    assert [tuple(r) for r in found.collect()] == [(9, 2, 1, 0)]
