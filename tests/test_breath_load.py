"""The incremental load of breath-test lines."""

from quarry.session import new_path
from quarry.streaming import breath_load

# Made-up breath-test lines: reason, month, year, day type, time band, reading, age band, gender.
GOOD = "Other,Jan,2020,Weekday,12am-4am,35,16-19,Male"
ODD = "other,Jan,2020,Weekday,12am-4am,35,16-19,Male"
SCHEMA = "line_id bigint, force_code string, source_file string, line_no int, value string"


def test_pieces_in_any_order_with_late_copies_and_a_restart(spark):
    rows = [(1, "F", "a", 1, GOOD), (2, "F", "a", 2, ODD), (3, "F", "a", 5, "too,short"), (4, "F", "b", 3, GOOD), (5, "F", "b", 1, "")]
    source, sink, checkpoint = (new_path(spark, f"test-load-{n}") for n in ("source", "sink", "checkpoint"))
    # Each part ends a run; the last two bring only copies, and nothing.
    for part in (rows[3:], [rows[0], rows[2], rows[4], rows[0]], rows[1:3], rows[:2], []):
        if part:
            spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMA).parquet(source)
        breath_load.start_breath_load(stream, sink, checkpoint, {"availableNow": True}).awaitTermination()
    assert sorted(map(tuple, breath_load.load_ledger(spark, sink).collect())) == [("a", 2, 1, 1, 2), ("b", 1, 1, 0, 1)]
    codes = {r["line_id"]: (r["source_file"], r["reason"], r["reading"]) for r in breath_load.loaded_codes(spark, sink).collect()}
    assert codes == {1: ("a", 1, "35"), 2: ("a", 99, "35"), 4: ("b", 1, "35")}
    rejected = sorted((r["source_file"], r["line_no"], r["value"]) for r in breath_load.rejected_lines(spark, sink).collect())
    assert rejected == [("a", 5, "too,short"), ("b", 1, "")]
