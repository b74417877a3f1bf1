"""Column functions on small rows built here, including odd ones."""

import duckdb
from pyspark.sql import functions as F

from quarry.functions.codebooks import GENDER, TIME_BAND, UNKNOWN_CODE, encode
from quarry.functions.numbers import finite_double, whole_number
from quarry.functions.text import split_fields, split_words
from quarry.functions.vectors import dense_range, increasing


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_split_drops_trailing_empty_fields_like_java(spark):
    rows = ["a,b,,", ",,,", "", ",a", "a", "x,,y"]
    got = [r[0] for r in one_col(spark, rows).select(split_fields("v", ",")).collect()]
    assert got == [["a", "b"], [], [""], ["", "a"], ["a"], ["x", "", "y"]]


def test_word_tokens_follow_single_space_split(spark):
    rows = [" a  b  ", "", "  ", "a\tb", "Word word"]
    got = [r[0] for r in one_col(spark, rows).select(split_words("v")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a\tb"], ["Word", "word"]]


def test_finite_double_accepts_plain_decimals_only(spark):
    rows = ["75", "75.0", "7.5e1", "-0", "+3", ".5", "1.", " 3", "n/a", "NaN", "Infinity", "inf", "1e999", "", "12\r"]
    got = [r[0] for r in one_col(spark, rows).select(finite_double("v")).collect()]
    assert got[:7] == [75.0, 75.0, 75.0, 0.0, 3.0, 0.5, 1.0]
    assert got[7:] == [None] * 8


def test_zero_is_never_negative(spark):
    got = one_col(spark, ["-0", "-0.0"]).select(finite_double("v").alias("x")).collect()
    assert all(str(r["x"]) == "0.0" for r in got)


def test_whole_number_rejects_signs_points_spaces_and_carriage_returns(spark):
    rows = ["035", "0", "12.5", "-3", " 35", "35\r", "1.5e1", ""]
    got = [r[0] for r in one_col(spark, rows).select(whole_number("v")).collect()]
    assert got == [35, 0, None, None, None, None, None, None]


def test_codebook_match_is_exact(spark):
    rows = ["Male", "male", "Male ", "Male\r", "Ｍale", "Unknown", None]
    got = [r[0] for r in one_col(spark, rows).select(encode(F.col("v"), GENDER)).collect()]
    assert got == [0, 99, 99, 99, 99, 2, UNKNOWN_CODE]
    bands = [r[0] for r in one_col(spark, ["8pm-12pm", "8pm-12am", "8pm–12pm"]).select(encode(F.col("v"), TIME_BAND)).collect()]
    assert bands == [5, 99, 99]


def test_dense_range_fills_zeros_and_slices(spark):
    df = spark.createDataFrame([([1, 3, 6], [0.5, 2.0, 7.0]), ([], [])], "i array<int>, v array<double>")
    full = [r[0] for r in df.select(dense_range(F.col("i"), F.col("v"), 0, 6)).collect()]
    assert full == [[0.5, 0.0, 2.0, 0.0, 0.0, 7.0], [0.0] * 6]
    tail = [r[0] for r in df.select(dense_range(F.col("i"), F.col("v"), 2, 4)).collect()]
    assert tail == [[2.0, 0.0, 0.0, 7.0], [0.0] * 4]
    middle = [r[0] for r in df.select(dense_range(F.col("i"), F.col("v"), 3, 2)).collect()]
    assert middle == [[0.0] * 2] * 2


def test_dense_range_keeps_null_points_null_and_filters_entries_once(spark):
    df = spark.createDataFrame([(None, None), ([2], [-1.0])], "i array<int>, v array<double>")
    dense = df.select(dense_range(F.col("i"), F.col("v"), 0, 3).alias("d"))
    assert [r["d"] for r in dense.collect()] == [None, [0.0, -1.0, 0.0]]
    assert dense._jdf.queryExecution().optimizedPlan().toString().count("filter(") == 1


def test_increasing(spark):
    df = spark.createDataFrame([([1, 2, 5],), ([2, 2],), ([3, 1],), ([],), ([7],)], "a array<int>")
    assert [r[0] for r in df.select(increasing(F.col("a"))).collect()] == [True, False, False, True, True]
