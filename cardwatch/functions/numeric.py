"""Null/NaN handling and strict number parsing as Spark column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII decimal number: optional sign, digits with an optional point (or a
# point and digits), optional exponent. Full-width digits, thousands
# separators, 'NaN' and any other text do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An integer literal without point or exponent.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# 'NaN' in any letter case.
NAN_PATTERN = r"^(?i)nan$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """The value, with NaN read as missing."""
    x = col_of(c)
    return F.when(~F.isnan(x), x)


def is_present(c: str | Column) -> Column:
    """True when the value is neither null nor NaN (never null itself)."""
    x = col_of(c)
    return x.isNotNull() & ~F.isnan(F.coalesce(x.cast("double"), F.lit(0.0)))


def all_present(cols: list[str]) -> Column:
    """True when none of ``cols`` is null or NaN."""
    return reduce(lambda a, b: a & b, [is_present(c) for c in cols])


def all_not_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def trim_space(c: str | Column) -> Column:
    """Trim leading and trailing white space (spaces, tabs, line ends)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def parse_decimal(c: str | Column) -> Column:
    """Trimmed cell to DOUBLE when it is an ASCII decimal number, else null; -0.0 becomes 0."""
    x = col_of(c)
    # The cast ignores white space around the number, so no trimmed copy is made.
    return F.when(x.rlike(rf"^\s*{DECIMAL_PATTERN[1:-1]}\s*$"), x.cast("double") + F.lit(0.0))


def label_from_number(x: Column) -> Column:
    """A parsed label: 0 or 1 when the number equals one of them, else null."""
    return F.when(x == 0.0, F.lit(0)).when(x == 1.0, F.lit(1)).cast("int")
