"""Word counts, top words and the bounded-memory estimate."""

import collections
import datetime as dt

from quarry.operators import words as W
from quarry.plans import words as jobs


def brute_counts(values):
    c = collections.Counter()
    for v in values:
        toks = [] if v != "" and v.strip(" ") == "" else v.rstrip(" ").split(" ")
        c.update(toks)
    return c


def test_batches_restart_counts(spark):
    t0 = dt.datetime(2026, 3, 2, 8, 0, 1)
    rows = [(1, t0, "a a b"), (2, t0 + dt.timedelta(seconds=10), "a c c")]
    df = spark.createDataFrame(rows, "line_id bigint, received_at timestamp, value string")
    got = {(r["batch_start"].second, r["word"]): r["count"] for r in W.batch_word_counts(df).collect()}
    assert got == {(0, "a"): 2, (0, "b"): 1, (10, "a"): 1, (10, "c"): 2}
    top = {(r["batch_start"].second, r["word"]): r["count"] for r in W.batch_top_words(df, 1).collect()}
    assert top == {(0, "a"): 2, (10, "c"): 2}


def test_top_words_fill_ties_in_word_order(spark):
    df = spark.createDataFrame([("b a c",), ("c",)], "value string")
    got = [tuple(r) for r in W.top_words(df, 2).collect()]
    assert got == [("c", 2), ("a", 1)]


def test_word_counts_match_brute_force_on_whole_table(spark, sf0001):
    values = [r["value"] for r in jobs.lines_of(spark, sf0001).collect()]
    got = {r["word"]: r["count"] for r in jobs.word_counts(spark, sf0001).collect()}
    assert got == dict(brute_counts(values))


def test_approx_top_words_within_error(spark, sf001):
    values = [r["value"] for r in jobs.lines_of(spark, sf001).collect()]
    truth = brute_counts(values)
    total = sum(truth.values())
    est = {r["word"]: r["count"] for r in jobs.approx_top_words(spark, sf001).collect()}
    assert len(est) == min(10, len(truth))
    for w, c in est.items():
        assert abs(c - truth[w]) <= 0.001 * total
    tenth = sorted(truth.values(), reverse=True)[9]
    for w, c in truth.items():
        if c > tenth + 0.002 * total:
            assert w in est


def test_approx_top_words_bound_under_a_hot_word(spark):
    # Made-up skewed input: one word is a third of all tokens.
    rows = [("hot",)] * 3000 + [(f"w{i % 700}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "value string").repartition(4)
    est = {r["word"]: r["count"] for r in W.approx_top_words(df, 3, tracked=100).collect()}
    assert abs(est["hot"] - 3000) <= 0.05 * 9000


def test_approx_top_words_fills_the_list_when_no_word_is_frequent(spark):
    # Made-up input: 20,000 words that occur once each.
    df = spark.range(20_000).selectExpr("concat('w', id) AS value")
    assert W.approx_top_words(df).count() == 10


def test_line_tokens_positions(spark):
    df = spark.createDataFrame([(1, " x  y ")], "line_id bigint, value string")
    got = [(r["pos"], r["word"]) for r in W.line_tokens(df, keep=("line_id",)).collect()]
    assert got == [(0, ""), (1, "x"), (2, ""), (3, "y")]
