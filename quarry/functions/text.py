"""Splitting text the way Java's ``String.split`` does.

Java drops trailing empty strings after a split, while ``F.split`` keeps them. So
``"a,b,,"`` gives two fields, ``""`` gives one empty field and ``",,,"`` gives none.
Leading and doubled separators still give empty fields.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(col: Column | str, sep: str = ",") -> Column:
    """Split ``col`` at every ``sep`` (a literal string), dropping trailing empty fields."""
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.rtrim(c, F.lit(sep)) if len(sep) == 1 else F.regexp_replace(c, f"(?:{re.escape(sep)})+\\z", "")
    empty = F.array().cast("array<string>")
    return F.when(c.isNull(), F.lit(None).cast("array<string>")).when(
        (c != F.lit("")) & (stripped == F.lit("")), empty
    ).otherwise(F.split(stripped, re.escape(sep), -1))


def split_words(col: Column | str) -> Column:
    """Tokens of a line: split at every U+0020 space only, trailing empty tokens dropped.

    Case, punctuation and Unicode form are kept, and empty tokens from leading or doubled
    spaces count as words, as in a plain ``line.split(" ")``.
    """
    return split_fields(col, " ")
