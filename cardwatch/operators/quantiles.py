"""Exact and approximate quantiles without holding a column in one task.

Exact selection (``ranked_values``) narrows each requested rank to a bracket of
values with an approximate sketch (``percentile_approx``), counts the rows
below the bracket, and repeats until the bracket is small; only then are the
bracketed values sorted to pick the exact rank. Memory per task is bounded by
``max_exact`` rows no matter how large the column is. A value repeated by a
third of all rows becomes an end of the bracket, which leaves it out.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.numeric import nan_to_null
from cardwatch.session import broadcast_few, cut_lineage
from cardwatch.session import cut_lineage

def to_long(df: DataFrame, cols: list[str], key_cols: list[str] | None = None) -> DataFrame:
    """Unpivots ``cols`` to (``key``, ``value``) rows, dropping null and NaN values.

    With ``key_cols`` the key is the column name prefixed by those columns' values.
    """
    stacked = df.select(
        *(key_cols or []),
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("col"), nan_to_null(F.col(c).cast("double")).alias("value")) for c in cols]
            )
        ).alias("kv"),
    )
    key = F.col("kv.col")
    if key_cols:
        key = F.concat_ws("\u0001", *[F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in key_cols], key)
    return stacked.select(key.alias("key"), F.col("kv.value").alias("value")).where(F.col("value").isNotNull())


def _narrow(values: DataFrame, state: DataFrame, grid: int) -> DataFrame:
    """One step of ``ranked_values``: two values of a sketch on either side of the rank cut
    the bracket; the part that holds the rank is the next one, or the cut value itself."""
    target = ["key", "asked"]
    inside = values.join(state, "key").where(_INSIDE)
    sketch = inside.groupBy(*target).agg(F.percentile_approx("value", [i / grid for i in range(grid + 1)], 20 * grid).alias("cuts"))
    at = F.col("rank") / F.col("size") * grid
    cuts = state.join(sketch, target).select(
        *state.columns,
        F.get("cuts", F.greatest(F.floor(at) - 2, F.lit(0)).cast("int")).alias("a"),
        F.get("cuts", F.least(F.ceil(at) + 2, F.lit(grid)).cast("int")).alias("b"),
    )
    tests = {"below": "value < a", "at_a": "value = a", "between": "value > a and value < b", "at_b": "value = b and b > a"}
    counted = values.join(cuts, "key").where(_INSIDE).groupBy(*target).agg(*(F.count_if(F.expr(t)).alias(c) for c, t in tests.items()))
    none, zero = F.lit(None).cast("double"), F.lit(0).cast("long")
    past_a = F.col("below") + F.col("at_a")
    past_b = past_a + F.col("between") + F.col("at_b")

    def bracket(rank, size, lo, hi, found=none):
        return F.struct(*(c.alias(name) for c, name in zip((rank, size, lo, hi, found), ("rank", "size", "lo", "hi", "found"))))

    rank, lo, hi, a, b = (F.col(c) for c in ("rank", "lo", "hi", "a", "b"))
    part = (
        F.when(rank <= F.col("below"), bracket(rank, F.col("below"), lo, a))
        .when(rank <= past_a, bracket(rank, zero, lo, hi, a))
        .when(rank <= past_a + F.col("between"), bracket(rank - past_a, F.col("between"), a, b))
        .when(rank <= past_b, bracket(rank, zero, lo, hi, b))
        .otherwise(bracket(rank - past_b, F.col("size") - past_b, b, hi))
    )
    return cuts.join(counted, target).select(*target, part.alias("part")).select(*target, "part.*")


_INSIDE = "(lo is null or value > lo) and (hi is null or value < hi)"
#: Most ranks asked for at once whose brackets are broadcast, at about 60 bytes each.
BROADCAST_RANKS = 200_000


def ranked_values(values: DataFrame, ranks: DataFrame, largest: int | None = None, max_exact: int = 1_000_000, grid: int = 1000) -> DataFrame:
    """The exact ``value`` at each 1-based ``asked`` rank among the sorted values of ``key``.

    ``values`` has ``key`` and ``value`` (no nulls or NaN); ``ranks`` has ``key``, ``asked``
    and ``size``, the number of the key's values. A bracket of over ``max_exact`` rows is cut
    again until it is smaller or has closed on one value; each cut leaves at most about a
    hundredth of its rows. ``largest`` saves a pass when the greatest size is known."""
    none = F.lit(None).cast("double")
    state = ranks.select("key", "asked", F.col("asked").alias("rank"), "size", none.alias("lo"), none.alias("hi"), none.alias("found"))
    settled = None
    while (largest if largest is not None else state.agg(F.max("size")).first()[0] or 0) > max_exact:
        large = F.col("size") > max_exact
        done = state.where(~large)
        settled = done if settled is None else settled.unionByName(done)
        state, largest = broadcast_few(_narrow(values, broadcast_few(state.where(large), BROADCAST_RANKS), grid), BROADCAST_RANKS), None
    if settled is not None:
        state = broadcast_few(settled.unionByName(state), BROADCAST_RANKS)
    elif largest is not None:
        state = F.broadcast(state)
    counted = values.join(state.where("found is null"), "key").where(_INSIDE).groupBy("key", "asked", "value").agg(F.count("value").alias("same"), F.first("rank").alias("rank"))
    up_to = F.sum("same").over(Window.partitionBy("key", "asked").orderBy("value"))
    picked = counted.withColumn("up_to", up_to).where("up_to >= rank and up_to - same < rank").select("key", "asked", "value")
    if settled is None:
        return picked
    return picked.unionByName(state.where("found is not null").select("key", "asked", F.col("found").alias("value")))


def select_ranks(
    long_df: DataFrame, targets: list[tuple[str, int]], counts: dict[str, int] | None = None, max_exact: int = 1_000_000, grid: int = 1000
) -> dict[tuple[str, int], float]:
    """Exact values at 1-based ranks of a few keys: {(key, rank): value}.

    ``long_df`` has columns ``key`` (string) and ``value`` (double, no nulls). Ranks outside
    1..n are left out."""
    if not targets:
        return {}
    counts = counts if counts is not None else key_counts(long_df)
    asked = sorted({(k, int(r), counts[k]) for k, r in targets if 1 <= r <= counts.get(k, 0)})
    if not asked:
        return {}
    ranks = long_df.sparkSession.createDataFrame(asked, "key string, asked long, size long")
    found = ranked_values(long_df, ranks, max(size for _, _, size in asked), max_exact, grid)
    return {(r["key"], r["asked"]): float(r["value"]) for r in found.collect()}


def key_counts(long_df: DataFrame) -> dict[str, int]:
    return {r["key"]: r["n"] for r in long_df.groupBy("key").agg(F.count("*").alias("n")).collect()}


def discrete_quantiles(long_df: DataFrame, probs: list[float], **kw) -> dict[tuple[str, float], float | None]:
    """Observed value at 1-based rank ceil(p n) for each key and p."""
    counts = key_counts(long_df)
    targets = {(k, p): max(1, math.ceil(p * n)) for k, n in counts.items() for p in probs}
    got = select_ranks(long_df, [(k, r) for (k, _), r in targets.items()], counts, **kw)
    return {(k, p): got.get((k, r)) for (k, p), r in targets.items()}


def key_at_rank(df: DataFrame, key: str, rank: int, total: int) -> int:
    """The whole-number key at a 1-based rank among distinct keys, exact for 64 bits.

    Ranks are selected on doubles; of the few keys that share one double, the right one
    is then picked as a whole number."""
    value = F.col(key).cast("double")
    near = select_ranks(df.select(F.lit("k").alias("key"), value.alias("value")), [("k", rank)], {"k": total})[("k", rank)]
    below = df.where(value < F.lit(near)).count()
    return df.where(value == F.lit(near)).select(key).orderBy(key).limit(rank - below).agg(F.max(key)).first()[0]


def interpolated_quantiles(
    long_df: DataFrame, probs: list[float], counts: dict[str, int] | None = None, **kw
) -> dict[tuple[str, float], float | None]:
    """Linear interpolation at 0-based position p (n - 1) for each key and p.

    Ranks are selected exactly with bounded memory (``select_ranks``). ``counts``
    saves a pass when the caller knows the number of values per key.
    """
    counts = counts if counts is not None else key_counts(long_df)
    plan = {}
    for k, n in counts.items():
        for p in probs:
            pos = p * (n - 1)
            lo = math.floor(pos)
            plan[(k, p)] = (lo + 1, min(lo + 2, n), pos - lo)
    ranks = sorted({(k, r) for (k, _), (a, b, _) in plan.items() for r in (a, b)})
    got = select_ranks(long_df, ranks, counts, **kw)
    out = {}
    for (k, p), (a, b, frac) in plan.items():
        va, vb = got.get((k, a)), got.get((k, b))
        out[(k, p)] = None if va is None else va + frac * (vb - va)
    return out


def approx_quantiles(long_df: DataFrame, probs: list[float], relative_error: float) -> dict[tuple[str, float], float | None]:
    """Sketch quantiles with the stated rank error; exact (discrete) when it is 0."""
    if relative_error <= 0:
        return discrete_quantiles(long_df, probs)
    accuracy = max(1, math.ceil(1.0 / relative_error))
    rows = long_df.groupBy("key").agg(F.percentile_approx("value", probs, accuracy).alias("q")).collect()
    return {(r["key"], p): (float(r["q"][i]) if r["q"] else None) for r in rows for i, p in enumerate(probs)}



def quantile_by_key(df: DataFrame, key: str, value: str, p: float, **kw) -> DataFrame:
    """``key`` and ``quantile``: the interpolated ``p``-quantile of each key's values.

    The same numbers as ``interpolated_quantiles``, for any number of keys; none is gathered
    on the driver. Null values are left out."""
    values = df.select(F.col(key).alias("key"), F.col(value).cast("double").alias("value")).where("value is not null")
    place = F.lit(p) * (F.col("size") - 1)
    sizes = cut_lineage(values.groupBy("key").agg(F.count("value").alias("size")).withColumn("share", place - F.floor(place)))
    low = F.floor(place) + 1
    asked = F.explode(F.array_distinct(F.array(low, F.least(low + 1, F.col("size")))))
    found = ranked_values(values, broadcast_few(sizes.select("key", asked.alias("asked"), "size"), BROADCAST_RANKS), **kw)
    ends = found.groupBy("key").agg(F.min("value").alias("a"), F.max("value").alias("b"))
    return sizes.join(ends, "key").select(F.col("key").alias(key), (F.col("a") + F.col("share") * (F.col("b") - F.col("a"))).alias("quantile"))
