"""Streaming top words: batch results, restarts from the checkpoint, and the socket source."""

import datetime as dt
import os
import random

import pytest

from quarry.session import new_path
from quarry.streaming import top_words as st


def write_part(spark, folder, rows, name):
    df = spark.createDataFrame(rows, "line_id bigint, received_at timestamp, value string")
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def test_restart_neither_loses_nor_repeats_batches(spark):
    # Made-up lines in two deliveries; the second arrives after a stop.
    t0 = dt.datetime(2026, 3, 2, 8, 0, 0)
    first = [(1, t0 + dt.timedelta(seconds=1), "a a b"), (2, t0 + dt.timedelta(seconds=12), "c c a")]
    second = [(3, t0 + dt.timedelta(seconds=15), "c"), (4, t0 + dt.timedelta(seconds=31), "z")]
    src = new_path(spark, "test-stream-src")
    sink, ckpt = new_path(spark, "test-stream-sink"), new_path(spark, "test-stream-ckpt")
    write_part(spark, src, first, "p1")
    schema = "line_id bigint, received_at timestamp, value string"
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(src)
    q = st.start_stream_top_words(stream, sink, ckpt, trigger={"availableNow": True})
    q.awaitTermination()
    first_out = {(r["batch_start"].second, r["word"]): r["count"] for r in st.read_top_words(spark, sink).collect()}
    assert first_out == {(0, "a"): 2, (0, "b"): 1, (10, "c"): 2, (10, "a"): 1}
    write_part(spark, src, second, "p2")
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(src)
    q = st.start_stream_top_words(stream, sink, ckpt, trigger={"availableNow": True})
    q.awaitTermination()
    out = {(r["batch_start"].second, r["word"]): r["count"] for r in st.read_top_words(spark, sink).collect()}
    assert out == {(0, "a"): 2, (0, "b"): 1, (10, "c"): 3, (10, "a"): 1, (31 // 10 * 10, "z"): 1}


def test_late_lines_correct_their_batch(spark):
    # Made-up lines; each delivery is one micro-batch and the third is two hours late.
    t0 = dt.datetime(2026, 3, 2, 8, 0, 0)
    src = new_path(spark, "test-late-src")
    sink, ckpt = new_path(spark, "test-late-sink"), new_path(spark, "test-late-ckpt")
    deliveries = [[(1, t0, "a b b")], [(2, t0 + dt.timedelta(hours=2), "x")], [(3, t0 + dt.timedelta(seconds=3), "a a c")]]
    for i, rows in enumerate(deliveries):
        write_part(spark, src, rows, f"p{i}")
        schema = "line_id bigint, received_at timestamp, value string"
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(src)
        st.start_stream_top_words(stream, sink, ckpt, k=2, trigger={"availableNow": True}).awaitTermination()
    got = {(r["batch_start"] - t0, r["word"]): r["count"] for r in st.read_top_words(spark, sink).collect()}
    early, late = dt.timedelta(0), dt.timedelta(hours=2)
    assert got == {(early, "a"): 3, (early, "b"): 2, (late, "x"): 1}


def test_socket_source_declares_lines_without_connecting(spark):
    lines = st.socket_lines(spark, "localhost", 17000)
    assert lines.isStreaming
    assert [f.name for f in lines.schema.fields] == ["value", "received_at"]


def test_running_counts_survive_a_restart(spark):
    # Made-up deliveries: the second arrives after the query is stopped and restarted.
    t0 = dt.datetime(2026, 3, 2, 8, 0, 0)
    src = new_path(spark, "test-running-src")
    sink, ckpt = new_path(spark, "test-running-sink"), new_path(spark, "test-running-ckpt")
    schema = "line_id bigint, received_at timestamp, value string"
    write_part(spark, src, [(1, t0, "a a b")], "p1")
    for part, rows in (("p2", [(2, t0, "b b c")]), ("p3", [(3, t0, "c c c")])):
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(src)
        st.start_stream_running_top_words(stream, sink, ckpt, k=2, trigger={"availableNow": True}).awaitTermination()
        write_part(spark, src, rows, part)
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(src)
    st.start_stream_running_top_words(stream, sink, ckpt, k=2, trigger={"availableNow": True}).awaitTermination()
    out = spark.read.parquet(sink)
    last = out.agg({"batch_id": "max"}).first()[0]
    got = {r["word"]: r["count"] for r in out.where(out.batch_id == last).collect()}
    assert got == {"c": 4, "b": 3}


def test_running_counts_after_a_batch_without_words(spark):
    # Made-up deliveries: the first holds only spaces, so its top list is empty and unwritten.
    t0 = dt.datetime(2026, 3, 2, 8, 0, 0)
    src = new_path(spark, "test-running-empty-src")
    sink, ckpt = new_path(spark, "test-running-empty-sink"), new_path(spark, "test-running-empty-ckpt")
    schema = "line_id bigint, received_at timestamp, value string"
    write_part(spark, src, [(1, t0, "   ")], "p1")
    for part, rows in (("p2", [(2, t0, "x y y")]), ("p3", [(3, t0, "x z")])):
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(src)
        st.start_stream_running_top_words(stream, sink, ckpt, k=2, trigger={"availableNow": True}).awaitTermination()
        write_part(spark, src, rows, part)
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(src)
    st.start_stream_running_top_words(stream, sink, ckpt, k=2, trigger={"availableNow": True}).awaitTermination()
    out = spark.read.parquet(sink)
    assert sorted(r["batch_id"] for r in out.select("batch_id").distinct().collect()) == [1, 2]
    got = {r["word"]: r["count"] for r in out.where(out.batch_id == 2).collect()}
    assert got == {"x": 2, "y": 2}


def test_running_top_words_match_brute_force(spark):
    from quarry.operators.running import running_top_words

    t0 = dt.datetime(2026, 3, 2, 8, 0, 0)
    # Made-up lines over five batches, with ties and a batch holding only spaces.
    texts = ["a b", "b c", "   ", "c c a", "d e f g"]
    rows = [(i, t0 + dt.timedelta(seconds=10 * i), v) for i, v in enumerate(texts)]
    df = spark.createDataFrame(rows, "line_id bigint, received_at timestamp, value string")
    got = {}
    for r in running_top_words(df, k=2, shards=3).collect():
        got.setdefault(r["batch_start"].second // 10 + r["batch_start"].minute * 6, []).append((r["word"], r["count"]))
    assert sorted(got[0]) == [("a", 1), ("b", 1)]
    assert sorted(got[1]) == [("a", 1), ("b", 2)]
    assert sorted(got[2]) == [("a", 1), ("b", 2)]
    assert sorted(got[3]) == [("a", 2), ("c", 3)]
    assert sorted(got[4]) == [("a", 2), ("c", 3)]


@pytest.mark.parametrize("shards,ranges", [(1, 1), (3, 2), (4, 7), (2, 40)])
def test_running_top_words_any_shards_and_ranges(spark, shards, ranges):
    from collections import Counter

    from quarry.operators.running import running_top_words

    rng = random.Random(7 + shards * 10 + ranges)
    t0 = dt.datetime(2026, 3, 2, 8, 0, 0)
    # Made-up lines: 30 batches with gaps, one hot word, few distinct words so ties are common.
    vocab = ["hot", "a", "b", "c", "d", "e", "f", "g"]
    rows, line_id = [], 0
    for b in sorted(rng.sample(range(60), 30)):
        for _ in range(rng.randint(1, 4)):
            words = ["hot"] * rng.randint(0, 3) + rng.choices(vocab[1:], k=rng.randint(0, 4))
            rng.shuffle(words)
            rows.append((line_id, t0 + dt.timedelta(seconds=10 * b + rng.randint(0, 9)), " ".join(words)))
            line_id += 1
    df = spark.createDataFrame(rows, "line_id bigint, received_at timestamp, value string")
    k = 3
    want, running = {}, Counter()
    for b in sorted({int((ts - t0).total_seconds()) // 10 for _, ts, _ in rows}):
        for _, ts, text in rows:
            if int((ts - t0).total_seconds()) // 10 == b:
                running.update([w for w in text.split(" ")] if text else [""])
        want[b] = sorted(sorted(running.items(), key=lambda wc: (-wc[1], wc[0]))[:k])
    got = {}
    for r in running_top_words(df, k=k, shards=shards, ranges=ranges).collect():
        got.setdefault(int((r["batch_start"] - t0).total_seconds()) // 10, []).append((r["word"], r["count"]))
    assert {b: sorted(v) for b, v in got.items()} == want


def test_running_lists_follow_late_lines_and_restarts(spark):
    from collections import Counter

    # Made-up lines over four hours in five deliveries, the last of them for the first hours.
    rng = random.Random(9)
    t0 = dt.datetime(2026, 3, 2, 8, 0, 0)
    at = lambda hours: t0 + dt.timedelta(seconds=rng.uniform(0, 90) + 3600 * hours)
    parts = [[(rng.randrange(9**9), at(h), " ".join(rng.choices("abcde", k=3))) for _ in range(8)] for h in (1, 1, 3, 4, 0)]
    parts[1].append((1, t0 + dt.timedelta(hours=2), "  "))
    src, sink, ckpt = (new_path(spark, f"test-running-lists-{n}") for n in ("src", "sink", "ckpt"))
    schema = "line_id bigint, received_at timestamp, value string"
    for i, rows in enumerate(parts):
        write_part(spark, src, rows, f"p{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(src)
        st.start_batch_running_top_words(stream, sink, ckpt, k=3, trigger={"availableNow": True}).awaitTermination()
    got = {}
    for r in st.read_top_words(spark, sink).collect():
        got.setdefault(int((r["batch_start"] - t0).total_seconds()) // 10, []).append((r["word"], r["count"]))
    want, running = {}, Counter()
    lines = sorted((int((ts - t0).total_seconds()) // 10, text) for rows in parts for _, ts, text in rows)
    for b, text in lines:
        running.update(text.split() or [])
        want[b] = sorted(sorted(running.items(), key=lambda wc: (-wc[1], wc[0]))[:3])
    assert {b: sorted(v) for b, v in got.items()} == want
