"""Fixed codebooks of the breath-test record encoder.

Each category maps its accepted spellings to codes 0, 1, 2, ... in list order. Matching is
exact: case, spaces, carriage returns and Unicode form all count. Any other value is coded
``UNKNOWN_CODE``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_CODE = 99

# Codebook values, coded 0, 1, 2, ... in the order written.
GENDER = ("Male", "Female", "Unknown")
REASON = ("Moving Traffic Violation", "Other", "Road Traffic Collision", "Suspicion of Alcohol")
DAY_TYPE = ("Weekday", "Weekend")
TIME_BAND = ("12am-4am", "4am-8am", "8am-12pm", "12pm-4pm", "4pm-8pm", "8pm-12pm")
AGE_BAND = ("16-19", "20-24", "25-29", "30-39", "40-49", "50-59", "60-69", "70-98", "Other")

# Encoded columns as (name, 0-based input field, codebook), in output order. The reading
# (input field 5) sits between time_band and age_band and is copied unchanged.
CODED_FIELDS = (
    ("gender", 7, GENDER),
    ("reason", 0, REASON),
    ("day_type", 3, DAY_TYPE),
    ("time_band", 4, TIME_BAND),
    ("age_band", 6, AGE_BAND),
)
READING_FIELD = 5
MIN_FIELDS = 8

SUSPICION_OF_ALCOHOL = REASON.index("Suspicion of Alcohol")


def encode(col: Column, values: Sequence[str], default: int = UNKNOWN_CODE) -> Column:
    """Code of ``col`` in ``values`` (its position), or ``default`` when absent."""
    expr = None
    for code, value in enumerate(values):
        cond = col == F.lit(value)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(default)).cast("int")
