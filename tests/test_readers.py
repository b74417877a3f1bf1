"""File readers: whole-file bitmaps from a folder, Spark's LibSVM reader, text folders."""

import os

from pyspark.sql import functions as F

from quarry.session import new_path
from quarry.sources import libsvm as svm
from quarry.sources.text import read_text_lines


def test_spark_libsvm_reader_agrees_with_the_line_parser(spark):
    folder = new_path(spark, "test-libsvm")
    os.makedirs(folder)
    # Made-up clean LibSVM lines.
    lines = ["1 1:0.5 3:2", "0 2:1 4:1", "2 4:3"]
    with open(os.path.join(folder, "part-0.txt"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    read = svm.read_libsvm(spark, folder, num_features=4).orderBy("label").collect()
    parsed = svm.valid_points(svm.parse_libsvm(read_text_lines(spark, folder)))
    dense = parsed.select("label", svm.dense_features(4).alias("d")).orderBy("label").collect()
    assert [r["label"] for r in read] == [r["label"] for r in dense]
    assert [list(r["features"].toArray()) for r in read] == [r["d"] for r in dense]
    assert parsed.where(F.col("status") != "valid").count() == 0
