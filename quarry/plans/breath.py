"""Breath-test jobs over the ``breath_test_lines`` table (one row per raw line)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.functions.codebooks import MIN_FIELDS
from quarry.operators import breath
from quarry.operators.metrics import roc_auc
from quarry.session import new_path
from quarry.sources.tables import read_table
from quarry.sources.text import LINE_SEP, read_lines, write_quarantine

log = logging.getLogger(__name__)

TABLE = "breath_test_lines"


def lines_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def write_encoded(lines: DataFrame, path: str) -> dict:
    """Encode ``lines`` and write them as a new text folder in one pass.

    Returns the lines read, the lines rejected for having fewer than eight fields and the
    lines written, all observed during the single write job. Fails if ``path`` exists.
    """
    seen = Observation("breath_lines_read")
    written = Observation("breath_lines_written")
    split = breath.with_fields(lines).observe(
        seen,
        F.count(F.lit(1)).alias("read"),
        breath.count_if(F.col("field_count") < MIN_FIELDS).alias("rejected"),
    )
    coded = breath.with_codes(breath.encodable(split))
    out = coded.select(F.concat_ws(",", *[F.col(c).cast("string") for c in breath.ENCODED_ORDER]).alias("value"))
    out.observe(written, F.count(F.lit(1)).alias("written")).write.mode("errorifexists").option(
        "lineSep", LINE_SEP
    ).text(path)
    report = {"read": int(seen.get["read"]), "rejected": int(seen.get["rejected"] or 0),
              "written": int(written.get["written"]), "path": path}
    log.info("encoded breath lines: %s", report)
    return report


def encode_breath_records(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every line to six comma-joined codes, write them as a new text folder, and
    return the encoded lines with their ``line_id``."""
    lines = lines_of(spark, folder)
    write_encoded(lines, new_path(spark, "encoded-breath"))
    return breath.encode_records(lines)


def breath_record_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Typed codes of every encodable line: gender, reason, day type, time band, the reading as text, age band."""
    return breath.record_codes(lines_of(spark, folder))


def breath_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file: its force, lines (headers and blank lines included), empty lines and the largest line number."""
    return breath.line_counts(lines_of(spark, folder))


def breath_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many encodable lines carry each code of each coded column."""
    return breath.code_counts(lines_of(spark, folder))


def breath_unmatched_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw category values that encode to 99, per column, with their line counts."""
    return breath.unmatched_values(lines_of(spark, folder))


def breath_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine lines with fewer than eight fields into their own Parquet folder."""
    bad = breath.malformed_lines(lines_of(spark, folder)).select(
        "line_id", "source_file", "line_no", "value", "field_count"
    )
    return write_quarantine(bad, new_path(spark, "breath-quarantine"))


def breath_reading_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per reason code: encodable lines, whole-number readings, their mean and maximum."""
    return breath.reading_summary(lines_of(spark, folder))


def breath_records_by_force(spark: SparkSession, folder: str) -> DataFrame:
    """Encodable lines per reporting force and reason code."""
    return breath.records_by(lines_of(spark, folder), "force_code")


def breath_scan_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row validating a load: lines, encodable, rejected, with an unknown code, with an empty reading."""
    return breath.scan_report(lines_of(spark, folder))


def encoded_text_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the encoded lines as a text folder and return the lines read back from it."""
    path = new_path(spark, "encoded-roundtrip")
    write_encoded(lines_of(spark, folder), path)
    return read_lines(spark, path).select(F.col("value").alias("line"))


def reading_auc_exact(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area of the reading for suspicion-of-alcohol stops, every distinct reading a threshold."""
    return roc_auc(spark, breath.reading_scores(lines_of(spark, folder)), bins=0)


def reading_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area of the reading from at most 1000 thresholds."""
    return roc_auc(spark, breath.reading_scores(lines_of(spark, folder)), bins=1000)


def breath_monthly_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Each force's lines, mean reading and change month by month, empty months included, to
    spot missing deliveries. Encodable lines without a month or year are counted in the log."""
    counts = breath.month_counts(lines_of(spark, folder)).checkpoint()
    undated = counts.where("month IS NULL").agg(F.sum("lines")).first()[0] or 0
    log.info("encodable breath lines left out for their month or year: %d", undated)
    return breath.monthly_returns(counts).select("force_code", "year", "month", "lines", "mean_reading", "change")


def breath_reason_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Combinations of day type, time band, age band and gender, and the reasons they go with."""
    return breath.reason_rules(lines_of(spark, folder))


def breath_force_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each force's mean reading, and the mean expected from its own mix of reasons, day types and time bands."""
    return breath.force_comparison(lines_of(spark, folder))


def breath_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line ids stored more than once, so a load can be deduplicated before it is counted."""
    return breath.duplicate_lines(lines_of(spark, folder))
