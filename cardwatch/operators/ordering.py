"""Distributed ordering: global row positions and running totals.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) runs on a
single task. Instead, rows are cut into key ranges at approximate quantiles of
the ordering key, each range is totalled, the (few) range totals are turned
into offsets on the driver, and rows are numbered within their range. Every
range is a bounded share of the data, so the work stays spread out.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANGE = "__range"
_KEY = "__range_key"


def _default_ranges(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def assign_ranges(df: DataFrame, key: str, n_ranges: int | None = None) -> DataFrame:
    """Adds ``__range``: an integer that never decreases as ``key`` grows.

    Cut points are approximate quantiles of ``key``; equal keys share a range.
    """
    n_ranges = n_ranges or _default_ranges(df)
    keyed = df.withColumn(_KEY, F.col(key).cast("double"))
    if n_ranges <= 1:
        return keyed.withColumn(_RANGE, F.lit(0.0)).drop(_KEY)
    probs = [i / n_ranges for i in range(1, n_ranges)]
    row = keyed.agg(F.percentile_approx(_KEY, probs, 10 * n_ranges).alias("q")).collect()[0]
    cuts = sorted({float(v) for v in (row["q"] or []) if v is not None})
    splits = [float("-inf"), *cuts, float("inf")]
    if len(splits) < 3:
        return keyed.withColumn(_RANGE, F.lit(0.0)).drop(_KEY)
    out = Bucketizer(splits=splits, inputCol=_KEY, outputCol=_RANGE, handleInvalid="keep").transform(
        keyed
    )
    return out.drop(_KEY)


def _offsets(totals: list, n_cols: int) -> dict[float, list[int]]:
    running = [0] * n_cols
    out = {}
    for r in sorted(totals, key=lambda r: r[0]):
        out[r[0]] = list(running)
        running = [running[i] + int(r[i + 1] or 0) for i in range(n_cols)]
    return out


def _lookup(offsets: dict[float, list[int]], i: int) -> F.Column:
    if not offsets:
        return F.lit(0).cast("long")
    m = F.create_map(*[x for k, v in offsets.items() for x in (F.lit(k), F.lit(v[i]))])
    return F.coalesce(m[F.col(_RANGE)], F.lit(0)).cast("long")


def with_position(
    df: DataFrame, order_by: list[str], out: str = "position", n_ranges: int | None = None
) -> DataFrame:
    """Adds ``out``: the 0-based position of each row in ``order_by`` order.

    The first ordering column drives the ranges; ties are broken by the rest.
    """
    ranged = assign_ranges(df, order_by[0], n_ranges)
    totals = ranged.groupBy(_RANGE).count().collect()
    offs = _offsets([(r[_RANGE], r["count"]) for r in totals], 1)
    w = Window.partitionBy(_RANGE).orderBy(*[F.col(c) for c in order_by])
    return ranged.withColumn(out, _lookup(offs, 0) + F.row_number().over(w) - 1).drop(_RANGE)


def with_running_totals(
    df: DataFrame, order_col: str, sum_cols: list[str], n_ranges: int | None = None
) -> DataFrame:
    """Adds ``before_<c>`` for each of ``sum_cols``: the sum of ``c`` over all rows
    whose ``order_col`` is strictly smaller. Meant for one row per distinct key."""
    ranged = assign_ranges(df, order_col, n_ranges)
    totals = ranged.groupBy(_RANGE).agg(*[F.sum(c).alias(c) for c in sum_cols]).collect()
    offs = _offsets([(r[_RANGE], *[r[c] for c in sum_cols]) for r in totals], len(sum_cols))
    w = Window.partitionBy(_RANGE).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    for i, c in enumerate(sum_cols):
        ranged = ranged.withColumn(
            f"before_{c}", _lookup(offs, i) + F.coalesce(F.sum(c).over(w), F.lit(0)).cast("long")
        )
    return ranged.drop(_RANGE)
