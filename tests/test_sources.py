"""Raw-line parsers (LibSVM, numeric CSV, bitmaps) on made-up lines, odd ones included."""

from quarry.sources import libsvm as svm
from quarry.sources.numeric_csv import labelled_points, parse_numeric


def lines(spark, values):
    return spark.createDataFrame([(i, "f", v) for i, v in enumerate(values)], "line_id bigint, source_file string, value string")


def test_libsvm_statuses_and_values(spark):
    rows = [
        "1 1:0.5 3:2",          # valid
        "0 2:-1 4:1",           # valid, negative value
        "+1 2:2.0e+00  5:1.0",  # valid: sign, exponent, double space
        "  7 3:1  ",            # valid after trimming
        "",                     # skipped
        "# comment",            # skipped
        "1 0:1",                # index 0
        "1 3:1 2:1",            # out of order
        "1 2:1 2:1",            # repeated
        "1 2:nan",              # nan value
        "2:1 3:1",              # missing label
        "1\t2:1",               # tab separator
        "1 2:x",                # non-numeric value
        "1 2:1e999",            # infinite value
    ]
    parsed = svm.parse_libsvm(lines(spark, rows)).orderBy("line_id").collect()
    status = [r["status"] for r in parsed]
    assert status == ["valid"] * 4 + ["skipped"] * 2 + ["invalid"] * 8
    assert parsed[2]["label"] == 1.0 and parsed[2]["indices"] == [2, 5] and parsed[2]["values"] == [2.0, 1.0]
    pts = svm.valid_points(svm.parse_libsvm(lines(spark, rows)))
    assert svm.data_width(pts) == 5
    dense = {r["line_id"]: r["d"] for r in pts.select("line_id", svm.dense_features(5).alias("d")).collect()}
    assert dense[0] == [0.5, 0.0, 2.0, 0.0, 0.0]
    assert dense[1] == [0.0, -1.0, 0.0, 1.0, 0.0]
    tail = {r["line_id"]: r["d"] for r in pts.select("line_id", svm.tail_features(5, 2).alias("d")).collect()}
    assert tail[0] == [0.0, 0.0] and tail[2] == [0.0, 1.0]
    short = {r["line_id"]: r["d"] for r in pts.select("line_id", svm.tail_features(5, 150).alias("d")).collect()}
    assert short[0] == dense[0]


def test_libsvm_width_is_null_without_indices(spark):
    pts = svm.valid_points(svm.parse_libsvm(lines(spark, ["1", "0"])))
    assert svm.data_width(pts) is None


def test_numeric_lines(spark):
    rows = ["0,1,0,3,75.0,2", "1,1,1,0,14,99,", "1,1,0,5,n/a,4", "1,1,0,5", ",,,", "", "1, 3,0,1e2,-0,0", "0,0,0,0,Infinity,0"]
    got = {r["line_id"]: (r["field_count"], r["valid"], r["numbers"]) for r in parse_numeric(lines(spark, rows)).collect()}
    assert got[0] == (6, True, [0.0, 1.0, 0.0, 3.0, 75.0, 2.0])
    assert got[1][:2] == (6, True)
    assert got[2][:2] == (6, False)
    assert got[3][:2] == (4, False)
    assert got[4][:2] == (0, False)
    assert got[5][:2] == (1, False)
    assert got[6] == (6, True, [1.0, 3.0, 0.0, 100.0, 0.0, 0.0])
    assert got[7][:2] == (6, False)
    pts = {r["line_id"]: (r["label"], r["features"]) for r in labelled_points(lines(spark, rows)).collect()}
    assert pts[0] == (0.0, [1.0, 0.0, 3.0, 75.0, 2.0])
