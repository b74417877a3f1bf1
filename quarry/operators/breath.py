"""Breath-test record encoding and profiling.

A raw record is a comma-separated line with no quoting. It is *encodable* when it splits into
at least eight fields (trailing empty fields dropped); header lines are encoded like any other
line. Five fields are coded by the fixed codebooks and the reading (field 5) is copied
unchanged. Every function takes a DataFrame with a ``value`` line column and keeps repeated
rows, so counts include each copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.codebooks import (
    CODED_FIELDS,
    MIN_FIELDS,
    READING_FIELD,
    REASON,
    UNKNOWN_CODE,
    encode,
)
from quarry.functions.columns import with_computed
from quarry.functions.numbers import finite_double, is_whole_number, whole_number
from quarry.functions.text import split_fields

CODE_COLUMNS = tuple(name for name, _, _ in CODED_FIELDS)
ENCODED_ORDER = ("gender", "reason", "day_type", "time_band", "reading", "age_band")
CONDITIONS = ("day_type", "time_band", "age_band", "gender")
STOP = ("reason", "day_type", "time_band")
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def with_fields(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``fields`` (the split line) and ``field_count``, computed once per line."""
    split = with_computed(lines, fields=split_fields(F.col(value_col), ","))
    return split.withColumn("field_count", F.size("fields").cast("int"))


def encodable(split: DataFrame) -> DataFrame:
    return split.where(F.col("field_count") >= MIN_FIELDS)


def raw_field(i: int):
    return F.get(F.col("fields"), i)


def with_codes(split: DataFrame) -> DataFrame:
    """Add the five code columns and ``reading`` (field 5 as text) to encodable rows."""
    out = split
    for name, pos, book in CODED_FIELDS:
        out = out.withColumn(name, encode(raw_field(pos), book))
    return out.withColumn("reading", raw_field(READING_FIELD))


def record_codes(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed codes of every encodable line: ``keep`` columns, then the six encoded values."""
    coded = with_codes(encodable(with_fields(lines)))
    return coded.select(*keep, *ENCODED_ORDER)


def encode_records(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Each encodable line as one ``line`` of six comma-joined values, in encoder order."""
    coded = record_codes(lines, keep)
    return coded.select(
        *keep, F.concat_ws(",", *[F.col(c).cast("string") for c in ENCODED_ORDER]).alias("line")
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines with too few fields to encode, with ``field_count``."""
    split = with_fields(lines)
    return split.where(F.col("field_count") < MIN_FIELDS).drop("fields")


def _unpivot_codes(coded: DataFrame) -> DataFrame:
    """One row per encodable line and coded column: ``column``, ``value`` (raw) and ``code``."""
    items = [
        F.struct(
            F.lit(name).alias("column"),
            raw_field(pos).alias("value"),
            F.col(name).alias("code"),
        )
        for name, pos, _ in CODED_FIELDS
    ]
    return coded.select(F.inline(F.array(*items)))


def code_counts(lines: DataFrame) -> DataFrame:
    """How many encodable lines carry each code of each coded column."""
    coded = with_codes(encodable(with_fields(lines)))
    return _unpivot_codes(coded).groupBy("column", "code").agg(F.count(F.lit(1)).alias("lines"))


def unmatched_values(lines: DataFrame) -> DataFrame:
    """Raw category values outside the codebooks, per column, with their line counts."""
    coded = with_codes(encodable(with_fields(lines)))
    return (
        _unpivot_codes(coded)
        .where(F.col("code") == UNKNOWN_CODE)
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def reading_summary(lines: DataFrame) -> DataFrame:
    """Per reason code: encodable lines, whole-number readings, their mean and maximum.

    Readings of any length count and enter the mean; the maximum is over those that fit a bigint.
    """
    coded = with_codes(encodable(with_fields(lines))).withColumn("_r", whole_number("reading"))
    digits = F.when(is_whole_number(F.col("reading")), F.col("reading").cast("double"))
    return coded.groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(digits).alias("readings"),
        F.avg(digits).alias("mean_reading"),
        F.max("_r").alias("max_reading"),
    )


def records_by(lines: DataFrame, key: str = "force_code") -> DataFrame:
    """Encodable lines per ``key`` and reason code."""
    coded = with_codes(encodable(with_fields(lines)))
    return coded.groupBy(key, "reason").agg(F.count(F.lit(1)).alias("lines"))


def scan_report(lines: DataFrame) -> DataFrame:
    """One row validating a load: lines, encodable, rejected, with_unknown, empty_reading."""
    split = with_fields(lines)
    ok = F.col("field_count") >= MIN_FIELDS
    unknown = F.lit(False)
    for name, pos, book in CODED_FIELDS:
        unknown = unknown | (encode(raw_field(pos), book) == UNKNOWN_CODE)
    return split.agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(ok).alias("encodable"),
        count_if(~ok).alias("rejected"),
        count_if(ok & unknown).alias("with_unknown"),
        count_if(ok & (raw_field(READING_FIELD) == F.lit(""))).alias("empty_reading"),
    )


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` holds, as a bigint."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def line_counts(lines: DataFrame) -> DataFrame:
    """Per source file: its force, lines, empty lines and the largest line number.

    The force comes from the file's folder, so it is grouped with the file name; that keeps
    the aggregation hash-based instead of sorting every line by file.
    """
    return lines.groupBy("source_file", "force_code").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(F.col("value") == F.lit("")).alias("empty_lines"),
        F.max("line_no").alias("max_line_no"),
    )


def reading_scores(lines: DataFrame) -> DataFrame:
    """Lines with a known reason and a whole-number reading: ``label`` (1 for suspicion of
    alcohol, else 0) and ``score`` (the reading), for ROC analysis."""
    split = encodable(with_fields(lines))
    reason = raw_field(0)
    reading = raw_field(READING_FIELD)
    return split.where(reason.isin(*REASON) & is_whole_number(reading)).select(
        F.when(reason == F.lit("Suspicion of Alcohol"), 1.0).otherwise(0.0).alias("label"),
        reading.cast("double").alias("score"),
    )


def numeric_records(coded: DataFrame, non_negative: bool = False) -> DataFrame:
    """Encoded rows whose reading, trimmed, is a finite number (non-negative if asked):
    adds ``reading_value`` as a double."""
    r = finite_double(F.trim(F.col("reading")))
    out = coded.withColumn("reading_value", r).where(F.col("reading_value").isNotNull())
    return out.where(F.col("reading_value") >= 0) if non_negative else out


def line_date() -> tuple[Column, Column]:
    """``year`` and ``month`` of a split line, both null unless it is encodable and both are well formed."""
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), raw_field(1))
    dated = (F.col("field_count") >= MIN_FIELDS) & (month > 0) & raw_field(2).rlike(r"\A[0-9]{4}\z")
    return F.when(dated, raw_field(2).try_cast("int")).alias("year"), F.when(dated, month.cast("int")).alias("month")


def dated_records(lines: DataFrame) -> DataFrame:
    """year, month and the six encoded values (``features``) of every line whose reading is a number,
    each line id once."""
    coded = with_codes(encodable(with_fields(lines))).select("line_id", *line_date(), *ENCODED_ORDER)
    values = [F.col("reading_value" if c == "reading" else c).cast("double") for c in ENCODED_ORDER]
    records = numeric_records(coded).select("line_id", "year", "month", F.array(*values).alias("features"))
    return records.dropDuplicates(["line_id"]).drop("line_id")


def dated_lines(lines: DataFrame) -> DataFrame:
    """One row per line id: force_code, whether the line is encodable, its year and month
    (both null unless both are well formed) and its whole-number reading."""
    ok = F.col("field_count") >= MIN_FIELDS
    reading = raw_field(READING_FIELD)
    return with_fields(lines).select(
        "line_id",
        "force_code",
        ok.alias("encodable"),
        *line_date(),
        F.when(is_whole_number(reading), reading.cast("double")).alias("reading"),
    ).dropDuplicates(["line_id"])


def month_counts(lines: DataFrame) -> DataFrame:
    """Per force, year and month (null for lines without a date): encodable lines and their mean reading."""
    return dated_lines(lines).groupBy("force_code", "year", "month").agg(
        count_if(F.col("encodable")).alias("lines"), F.avg("reading").alias("mean_reading")
    )


def monthly_returns(counts: DataFrame) -> DataFrame:
    """``month_counts`` with every force in every month that any force has, and the change in
    lines since the calendar month before (null if that month is missing for all forces)."""
    months = counts.where("month IS NOT NULL").select("year", "month").distinct()
    # The calendar bounds the months, and the result is this very grid.
    grid = counts.select("force_code").distinct().crossJoin(F.broadcast(months))
    filled = grid.join(counts, ["force_code", "year", "month"], "left").fillna(0, ["lines"])
    number = F.col("year") * 12 + F.col("month")
    by_force = Window.partitionBy("force_code").orderBy("year", "month")
    change = F.when(F.lag(number).over(by_force) == number - 1, F.col("lines") - F.lag("lines").over(by_force))
    return filled.withColumn("change", change)


def reason_rules(lines: DataFrame, min_percent: int = 1) -> DataFrame:
    """Conditions on one to four coded columns and the reasons that go with them.

    A condition's open columns are null. A rule is reported if its condition and reason hold
    together in at least ``min_percent`` of all lines, each line id counted once. ``lift``
    compares its ``confidence`` with the reason's share of all lines.
    """
    coded = record_codes(lines).select("line_id", *CONDITIONS, "reason").dropDuplicates(["line_id"])
    # At most one row per combination of codes is left for the cube.
    combined = coded.groupBy(*CONDITIONS, "reason").agg(F.count(F.lit(1)).alias("n"))
    by_reason = [
        F.struct(F.lit(r).alias("reason"), F.sum(F.when(F.col("reason") == r, F.col("n")).otherwise(0)).alias("lines"))
        for r in range(len(REASON))
    ]
    cube = combined.cube(*CONDITIONS).agg(
        F.grouping_id().alias("open"), F.sum("n").alias("met"), F.array(*by_reason).alias("by_reason")
    )
    rules = cube.select(*CONDITIONS, "open", "met", F.inline("by_reason"))
    unconditional = F.col("open") == 2 ** len(CONDITIONS) - 1
    same_reason = Window.partitionBy("reason")
    rules = rules.withColumn("all_lines", F.max(F.when(unconditional, F.col("met"))).over(same_reason)).withColumn(
        "reason_lines", F.max(F.when(unconditional, F.col("lines"))).over(same_reason)
    )
    for c in CONDITIONS:
        rules = rules.where(F.col(c).isNull() | (F.col(c) != UNKNOWN_CODE))
    confidence = F.col("lines") / F.col("met")
    return rules.where(~unconditional & (F.col("lines") * 100 >= F.col("all_lines") * min_percent)).select(
        *CONDITIONS, "reason", "lines", confidence.alias("confidence"),
        (confidence / (F.col("reason_lines") / F.col("all_lines"))).alias("lift"),
    )


def force_comparison(lines: DataFrame) -> DataFrame:
    """Each force's mean reading against the mean that its own mix of stops leads one to expect.

    Stops with the same reason, day type and time band are alike; a line's expected reading is the
    mean over all forces' stops like it. Each line id counts once.
    """
    coded = with_codes(encodable(with_fields(lines))).where(is_whole_number(F.col("reading")))
    readings = coded.select("line_id", "force_code", *STOP, F.col("reading").cast("double").alias("reading"))
    # At most one row per force and combination of codes is left to compare.
    sums = readings.dropDuplicates(["line_id"]).groupBy("force_code", *STOP).agg(
        F.count(F.lit(1)).alias("n"), F.sum("reading").alias("total"))
    alike = Window.partitionBy(*STOP)
    expected = F.col("n") * F.sum("total").over(alike) / F.sum("n").over(alike)
    forces = sums.withColumn("expected", expected).groupBy("force_code").agg(
        F.sum("n").alias("readings"), F.sum("total").alias("total"), F.sum("expected").alias("expected"))
    return forces.select(
        "force_code", "readings", (F.col("total") / F.col("readings")).alias("mean_reading"),
        (F.col("expected") / F.col("readings")).alias("expected_reading"),
        F.when(F.col("expected") != 0, F.col("total") / F.col("expected")).alias("ratio"),
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line ids stored more than once, with how many copies and whether all copies agree."""
    return (
        lines.groupBy("line_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("value").alias("_values"),
             F.max("source_file").alias("source_file"))
        .where(F.col("copies") > 1)
        .select("line_id", "source_file", "copies", (F.col("_values") == 1).alias("identical"))
    )
