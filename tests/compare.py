"""Compare a Spark DataFrame with a DuckDB query as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "breath_test_lines", "breath_numeric_lines", "libsvm_lines", "bitmap_files", "word_stream",
)


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _coarse(v):
    if isinstance(v, float):
        return f"{v:.4g}"
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return str(v)


def _key(row):
    return tuple((x is None, _coarse(x)) for x in row)


def _close(x, y, rel):
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None or isinstance(x, str) or isinstance(y, str):
            return x == y
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def same_rows(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Equal as multisets of rows; floats (also inside arrays) within ``rel`` of each other."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y, rel):
            return False, f"first differing row: spark {x!r} vs duckdb {y!r}"
    return True, ""
