"""Time-of-day features derived from seconds since the first transaction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period names and the hour ranges [start, end) they cover; anything else,
# negative and missing hours included, is 'Evening'.
PERIODS = [("Night", 0, 6), ("Morning", 6, 12), ("Afternoon", 12, 18)]
FALLBACK_PERIOD = "Evening"
PERIOD_NAMES = [p for p, _, _ in PERIODS] + [FALLBACK_PERIOD]


def hour_of_day(time: str | Column) -> Column:
    """(Time mod 86400) / 3600 truncated toward zero; the sign of Time is kept."""
    t = F.col(time) if isinstance(time, str) else time
    # Spark's % on doubles keeps the sign of the dividend.
    h = (t % F.lit(86400.0)) / F.lit(3600.0)
    return F.when(h >= 0, F.floor(h)).otherwise(F.ceil(h)).cast("int")


def day_period(hour: str | Column) -> Column:
    h = F.col(hour) if isinstance(hour, str) else hour
    expr = None
    for name, lo, hi in PERIODS:
        cond = (h >= lo) & (h < hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(FALLBACK_PERIOD))
