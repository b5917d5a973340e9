"""How far groups of rows lie from a reference table, column by column."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.numeric import nan_to_null
from cardwatch.session import cut_lineage

RANGES = 64


def _numbers(df: DataFrame, cols: list[str], keys: list[str]) -> DataFrame:
    """``cols`` as doubles, with null for NaN and 0.0 for -0.0."""
    return df.select(*keys, *[(nan_to_null(F.col(c).cast("double")) + F.lit(0.0)).alias(c) for c in cols])


def _ranges(reference: DataFrame, cols: list[str]) -> Bucketizer:
    """Cuts each column at quantiles of the reference; equal values share a range."""
    quantiles = [i / RANGES for i in range(1, RANGES)]
    # One row, so small at any size.
    cuts = reference.agg(*[F.percentile_approx(c, quantiles, 20 * RANGES).alias(c) for c in cols]).first()
    inner = [sorted({v for v in cuts[c] or [] if math.isfinite(v)}) or [0.0] for c in cols]
    return Bucketizer(inputCols=cols, outputCols=[f"{c}__part" for c in cols], splitsArray=[[-math.inf, *i, math.inf] for i in inner], handleInvalid="keep")


def _value_counts(df: DataFrame, ranges: Bucketizer, cols: list[str], keys: list[str]) -> DataFrame:
    """One row per key, column and distinct value, with its count and range; null and NaN are left out."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__part").cast("int").alias("part"), F.col(c).alias("value")) for c in cols
    ]))
    long = ranges.transform(df).select(*keys, cells.alias("cell")).select(*keys, "cell.*").where(F.col("value").isNotNull())
    return long.groupBy(*keys, "column_name", "part", "value").agg(F.count("*").alias("n"))


def _running(n: Column, keys: list[str], order: str) -> Column:
    return F.sum(n).over(Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow))


def ks_distances(df: DataFrame, reference: DataFrame, cols: list[str], group: str) -> DataFrame:
    """The exact two-sample Kolmogorov-Smirnov statistic of each group's values in ``df``
    against all values in ``reference``: one row per ``group`` and column of ``cols``.

    Equal values are counted first. Each column is then cut into ranges at its reference
    quantiles, and running counts are taken within a range and shifted by the ranges below,
    so neither a column nor a large group is sorted in one task. Columns: the group,
    ``column_name``, ``n_batch``, ``n_history`` and ``distance`` (null without reference values)."""
    reference = _numbers(reference, cols, [])
    ranges = _ranges(reference, cols)
    known = _value_counts(reference, ranges, cols, [])
    own = _value_counts(_numbers(df, cols, [group]), ranges, cols, [group])
    place, none = ["column_name", "part", "value"], F.lit(0).cast("long")
    both = cut_lineage(own.select(group, *place, "n", none.alias("h")).unionByName(
        known.select(F.lit(None).cast(own.schema[group].dataType).alias(group), *place, none.alias("n"), F.col("n").alias("h"))
    ))

    below = both.groupBy("column_name", "part").agg(F.sum("h").alias("in_part"))
    below = below.select(
        "column_name", "part", (_running(F.col("in_part"), ["column_name"], "part") - F.col("in_part")).alias("h_below"),
        F.sum("in_part").over(Window.partitionBy("column_name")).alias("n_history"),
    )
    own_below = both.where(F.col(group).isNotNull()).groupBy(group, "column_name", "part").agg(F.sum("n").alias("in_part"))
    own_below = own_below.select(
        group, "column_name", "part", (_running(F.col("in_part"), [group, "column_name"], "part") - F.col("in_part")).alias("n_below"),
        F.sum("in_part").over(Window.partitionBy(group, "column_name")).alias("n_batch"),
    )
    at_value = Window.partitionBy("column_name", "part", "value")
    ranked = both.withColumn("h_to", _running(F.col("h"), ["column_name", "part"], "value")).withColumn("h_at", F.sum("h").over(at_value))
    ranked = ranked.where(F.col(group).isNotNull()).join(F.broadcast(below), ["column_name", "part"]).join(own_below, [group, "column_name", "part"])
    ranked = ranked.withColumn("n_to", _running(F.col("n"), [group, "column_name", "part"], "value") + F.col("n_below"))
    share = lambda count, whole: F.try_divide(count.cast("double"), F.col(whole))
    h_to = F.col("h_to") + F.col("h_below")
    # The shares lie furthest apart at one of the group's values or just below it.
    gap = F.greatest(
        F.abs(share(F.col("n_to"), "n_batch") - share(h_to, "n_history")),
        F.abs(share(F.col("n_to") - F.col("n"), "n_batch") - share(h_to - F.col("h_at"), "n_history")),
    )
    return ranked.groupBy(group, "column_name").agg(
        F.max("n_batch").alias("n_batch"), F.max("n_history").alias("n_history"), F.max(gap).alias("distance")
    )
