"""Seeded, partitioning-independent pseudo-random numbers from row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(seed: int | Column, *keys: str | Column) -> Column:
    """A value in [0, 1) that depends only on the seed and the key columns.

    Unlike ``rand(seed)`` it does not change with partitioning, row order or
    reruns, so splits and samples built on it are reproducible anywhere.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(seed if isinstance(seed, Column) else F.lit(int(seed)), *cols)
    return (F.shiftright(h, 11).bitwiseAND(F.lit(_MANTISSA))).cast("double") / float(1 << 53)


def bucket(seed: int, n: int, *keys: str | Column) -> Column:
    """An integer in [0, n) that depends only on the seed and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.pmod(F.xxhash64(F.lit(int(seed)), *cols), F.lit(int(n))).cast("int")
