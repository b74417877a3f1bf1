"""Text folders: one line per row, written once and read back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LINE_SEP = "\n"


def write_lines(df: DataFrame, path: str, column: str = "line") -> int:
    """Write ``column`` of ``df`` as a new text folder at ``path`` and return the lines written.

    The write fails if ``path`` exists. Lines are separated by ``\\n`` only, so a carriage
    return inside a line survives a round trip. The count is observed during the write, so
    the data is read once.
    """
    obs = Observation("lines_written")
    (
        df.select(F.col(column).alias("value"))
        .observe(obs, F.count(F.lit(1)).alias("lines"))
        .write.mode("errorifexists")
        .option("lineSep", LINE_SEP)
        .text(path)
    )
    return int(obs.get["lines"])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text folder as one ``value`` row per line, splitting at ``\\n`` only."""
    return spark.read.option("lineSep", LINE_SEP).text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text scan: one ``value`` row per line, header lines included."""
    return spark.read.text(path)


def write_quarantine(df: DataFrame, path: str) -> DataFrame:
    """Write rejected rows as a new Parquet folder and return them as read back from it."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
