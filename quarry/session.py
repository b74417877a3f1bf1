"""Where jobs write their outputs.

Jobs that must write (text folders, quarantines, stream sinks and checkpoints) write under
the shared folder named by ``spark.checkpoint.dir``, in a new sub-folder per run. On a
cluster that setting must name a shared file system.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared working folder of this session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the working folder, for one run's output."""
    return f"{work_root(spark)}/quarry/{name}-{uuid.uuid4().hex}"


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Cache ``df`` while a block of work reads it several times (model fits, reports)."""
    cached = df.persist(level)
    try:
        yield cached
    finally:
        cached.unpersist()


def spread(df: DataFrame, rows_per_task: int) -> DataFrame:
    """``df`` in parts of about ``rows_per_task`` rows, if it has more than that.

    Compact files give few tasks, whose rows may grow a lot once they are parsed and cached.
    """
    rows = df.count()
    if rows <= rows_per_task:
        return df
    return df.repartition(max(rows // rows_per_task + 1, df.sparkSession.sparkContext.defaultParallelism))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder and read back, so that later jobs don't compute it again."""
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
