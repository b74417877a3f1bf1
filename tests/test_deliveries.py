"""Streams of late, repeated and reordered lines: any order and any restart give the batch result."""

import datetime as dt
import random

import pytest

from quarry.plans import reference_sql
from quarry.session import new_path
from quarry.streaming import deliveries, reason_scores
from tests.compare import duck, rows_of, same_rows

SCHEMA = "line_id bigint, source string, sent_at timestamp, received_at timestamp, value string"
START = dt.datetime(2026, 3, 2, 8, 0, 0)


def made_up_lines(seed: int) -> list[tuple]:
    """Made-up lines over half an hour: redelivered, stored twice, late, or without a sending time."""
    rng = random.Random(seed)
    rows = []
    for i in range(300):
        sent = START + dt.timedelta(seconds=rng.choice([rng.uniform(0, 1800), rng.uniform(590, 612)]))
        received = sent + dt.timedelta(seconds=rng.choice([0, 1, 700]))
        text = " ".join(rng.choices(["a", "b", "c", "é", ""], k=rng.randrange(5)))
        row = (i, f"s{rng.randrange(3)}", rng.choice([sent, sent, None]), received, text)
        rows += [row] * rng.choice([1, 1, 2])
        if i % 3 == 0:
            rows.append((*row[:3], received + dt.timedelta(seconds=rng.choice([5, 900])), text))
    return rows


def run_in_parts(spark, rows, start, parts=3):
    """Feed ``rows`` in several deliveries, stopping the stream after each; returns the sink."""
    source, sink, checkpoint = (new_path(spark, f"test-deliveries-{n}") for n in ("source", "sink", "checkpoint"))
    for part in range(parts):
        spark.createDataFrame(rows[part::parts], SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMA).parquet(source)
        start(stream, sink, checkpoint, trigger={"availableNow": True}).awaitTermination()
    return sink


@pytest.mark.parametrize("name,start,read", [
    ("stream_trending_words", deliveries.start_trending_words, deliveries.read_trending_words),
    ("stream_feeder_sessions", deliveries.start_feeder_sessions, deliveries.read_feeder_sessions),
])
def test_any_order_and_restarts_give_the_batch_result(spark, tmp_path, name, start, read):
    rows = made_up_lines(1)
    spark.createDataFrame(rows, SCHEMA).toPandas().to_parquet(tmp_path / "word_stream.parquet")
    random.Random(2).shuffle(rows)
    got = rows_of(read(spark, run_in_parts(spark, rows, start)))
    ok, message = same_rows(got, duck(str(tmp_path), reference_sql.load(name)))
    assert ok and got, message


def test_an_earlier_delivery_moves_its_line(spark):
    # Made-up lines without a sending time; the later delivery arrives first, 20 minutes on.
    late, early = START + dt.timedelta(minutes=20), START
    rows = [(1, "s", None, late, "x x"), (1, "s", None, early, "x x")]
    sink = run_in_parts(spark, rows, deliveries.start_trending_words, parts=2)
    assert [tuple(r) for r in deliveries.read_trending_words(spark, sink).collect()] == [(START, "x", 2, 2)]
    sink = run_in_parts(spark, rows, deliveries.start_feeder_sessions, parts=2)
    assert [tuple(r) for r in deliveries.read_feeder_sessions(spark, sink).collect()] == [("s", START, START, 1, None)]


def test_sixty_seconds_of_silence_are_one_session(spark):
    times = [0, 60, 120.000001, 180.000002, 599, 601]
    rows = [(i, "s", START + dt.timedelta(seconds=t), START, "") for i, t in enumerate(times)]
    sink = run_in_parts(spark, rows, deliveries.start_feeder_sessions, parts=1)
    got = sorted((r["lines"], r["silence"]) for r in deliveries.read_feeder_sessions(spark, sink).collect() if r["silence"])
    assert got == [(1, 60.000001), (1, 60.000001), (2, 418.999998)]


def test_distinct_words_of_any_time_range(spark):
    # Made-up lines: the empty word counts, a line of spaces has no word but makes its batch appear.
    rng = random.Random(3)
    rows = [(i, "s", None, START + dt.timedelta(seconds=rng.uniform(0, 1500)), " ".join(f"w{rng.randrange(3000)}" for _ in range(20))) for i in range(600)]
    rows += [(900, "s", None, START + dt.timedelta(seconds=2000), ""), (901, "s", None, START + dt.timedelta(seconds=3000), "  ")]
    sink = run_in_parts(spark, rows + rows[:100], deliveries.start_word_sketches)
    slot = lambda r: int((r[3] - START).total_seconds()) // 10
    words = {}
    for r in rows:
        words.setdefault(slot(r), set()).update(r[4].split(" ") if r[4].strip() or not r[4] else [])
    got = {int((r["batch_start"] - START).total_seconds()) // 10: r["distinct_words"] for r in deliveries.recent_distinct_words(spark, sink).collect()}
    assert set(got) == set(words) and got[300] == 0
    for b, n in got.items():
        exact = len(set().union(*[words.get(b - i, set()) for i in range(60)]))
        assert abs(n - exact) <= max(1, 0.05 * exact)
    exact = len(set().union(*[words.get(b, set()) for b in range(6, 30)]))
    assert abs(deliveries.distinct_words_between(spark, sink, "2026-03-02 08:01:00", "2026-03-02 08:05:00") - exact) <= 0.05 * exact


def test_reason_scores_survive_a_restart(spark):
    # Made-up breath-test lines: reason, month, year, day type, time band, reading, age band, gender.
    line = "{},Jan,2020,{},12am-4am,35,16-19,Male"
    known = [line.format("Other", "Weekday")] * 3 + [line.format("Suspicion of Alcohol", "Weekend")] * 2
    asked = [line.format("other", "Weekday"), line.format("?", "Weekend"), line.format("reason", "Weekday"), "too,short"]
    model, source, sink, checkpoint = (new_path(spark, f"test-reasons-{n}") for n in ("model", "source", "sink", "checkpoint"))
    schema = "line_id bigint, value string"
    reason_scores.save_reason_model(spark.createDataFrame(list(enumerate(known)), schema), model)
    for part in (asked[:1], asked[1:]):
        rows = [(10 + asked.index(v), v) for v in part]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        reason_scores.start_reason_scores(stream, model, sink, checkpoint, {"availableNow": True}).awaitTermination()
    got = {r["line_id"]: (r["reason"], r["probability"]) for r in spark.read.parquet(sink).collect()}
    # Five lines, two reasons; three features always match and the day type does for one reason only.
    other = 4 / 7 * (4 / 36) ** 3
    alcohol = 3 / 7 * (3 / 32) ** 3
    weights = {10: (other * 4 / 36, alcohol * 1 / 32), 11: (other * 1 / 36, alcohol * 3 / 32)}
    assert {i: r for i, (r, _) in got.items()} == {10: 1, 11: 3}
    for i, (a, b) in weights.items():
        assert got[i][1] == pytest.approx([0, a / (a + b), 0, b / (a + b)])
