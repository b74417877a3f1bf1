"""Breath-test encoding on made-up lines covering the codebooks' edge cases."""

from pyspark.sql import functions as F

from quarry.operators import breath
from quarry.plans.breath import write_encoded
from quarry.session import new_path
from quarry.sources.text import read_lines

# Made-up breath-test lines: ordinary, last codes, near misses, extra field, empty first
# field, empty last field, a header, a carriage return and a blank line.
LINES = [
    "Suspicion of Alcohol,a,b,Weekend,12am-4am,75,30-39,Male",
    "Other,a,b,Weekday,8pm-12pm,0,Other,Unknown",
    "other,a,b,Holiday,8pm-12am,7,15-19,male",
    "Other,a,b,Weekday,4am-8am,n/a,16-19,Female,x",
    ",a,b,Weekday,4am-8am,1,16-19,Female",
    "Other,a,b,Weekday,4am-8am,1,16-19,",
    "reason,month,year,week_type,time_band,breath_alcohol,age_band,gender",
    "Other,a,b,Weekday,4am-8am, 35,16-19,Female\r",
    "",
]


def lines_df(spark):
    rows = [(i, "F01", "f.csv", i + 1, v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id bigint, force_code string, source_file string, line_no int, value string")


def test_encoded_lines(spark):
    got = {r["line_id"]: r["line"] for r in breath.encode_records(lines_df(spark)).collect()}
    assert got == {
        0: "0,3,1,0,75,3",
        1: "2,1,0,5,0,8",
        2: "99,99,99,99,7,99",
        3: "1,1,0,1,n/a,0",
        4: "1,99,0,1,1,0",
        6: "99,99,99,99,breath_alcohol,99",
        7: "99,1,0,1, 35,0",
    }


def test_malformed_lines_and_field_counts(spark):
    got = {r["line_id"]: r["field_count"] for r in breath.malformed_lines(lines_df(spark)).collect()}
    assert got == {5: 7, 8: 1}


def test_scan_report(spark):
    r = breath.scan_report(lines_df(spark)).first().asDict()
    assert r == {"lines": 9, "encodable": 7, "rejected": 2, "with_unknown": 4, "empty_reading": 0}


def test_write_encoded_counts_and_round_trip(spark):
    path = new_path(spark, "test-encoded")
    report = write_encoded(lines_df(spark), path)
    assert (report["read"], report["rejected"], report["written"]) == (9, 2, 7)
    back = sorted(r["value"] for r in read_lines(spark, path).collect())
    want = sorted(r["line"] for r in breath.encode_records(lines_df(spark)).collect())
    assert back == want


def test_write_fails_if_folder_exists(spark):
    path = new_path(spark, "test-exists")
    write_encoded(lines_df(spark), path)
    try:
        write_encoded(lines_df(spark), path)
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "PATH_ALREADY_EXISTS" in str(exc)
    else:
        raise AssertionError("second write should fail")


def test_unmatched_values_keep_raw_text(spark):
    got = {(r["column"], r["value"]): r["lines"] for r in breath.unmatched_values(lines_df(spark)).collect()}
    assert got[("gender", "Female\r")] == 1
    assert got[("reason", "")] == 1
    assert got[("time_band", "8pm-12am")] == 1


def test_reading_summary_counts_only_plain_digits(spark):
    got = {r["reason"]: r.asDict() for r in breath.reading_summary(lines_df(spark)).collect()}
    assert got[3]["readings"] == 1 and got[3]["max_reading"] == 75
    assert got[1]["lines"] == 3 and got[1]["readings"] == 1


def test_reading_scores_keep_known_reasons_only(spark):
    got = sorted(tuple(r) for r in breath.reading_scores(lines_df(spark)).collect())
    assert got == [(0.0, 0.0), (1.0, 75.0)]
    assert breath.reading_scores(lines_df(spark)).where(F.col("score") < 0).count() == 0


def test_force_comparison_by_hand(spark):
    # Made-up lines of two forces: weekday stops read 10, 10 and 40, weekend stops 80; one line is stored twice.
    line = "Other,Jan,2020,{},12am-4am,{},16-19,Male"
    rows = [(1, "A", line.format("Weekday", 10)), (2, "A", line.format("Weekday", 10)), (2, "A", line.format("Weekday", 10)),
            (3, "B", line.format("Weekday", 40)), (4, "B", line.format("Weekend", 80)), (5, "C", line.format("Weekend", "n/a"))]
    lines = spark.createDataFrame(rows, "line_id bigint, force_code string, value string")
    got = {r["force_code"]: tuple(r)[1:] for r in breath.force_comparison(lines).collect()}
    assert got == {"A": (2, 10.0, 20.0, 0.5), "B": (2, 60.0, 50.0, 1.2)}
    zero = spark.createDataFrame([(1, "A", line.format("Weekday", 0))], lines.schema)
    assert tuple(breath.force_comparison(zero).first()) == ("A", 1, 0.0, 0.0, None)
