"""Feature scalers as fitted models that transform with column expressions."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.numeric import nan_to_null
from cardwatch.session import broadcast_few


@dataclass(frozen=True)
class MinMaxModel:
    """(x - min) / (max - min) per feature; 0.5 for a constant feature; no clipping."""

    features: list[str]
    mins: list[float | None]
    maxs: list[float | None]
    n_rows: int | None = None

    def scaled(self) -> Column:
        parts = []
        for c, lo, hi in zip(self.features, self.mins, self.maxs):
            x = F.col(c).cast("double")
            if lo is None or hi is None:
                parts.append(F.lit(None).cast("double"))
            elif hi == lo:
                parts.append(F.when(x.isNotNull(), F.lit(0.5)))
            else:
                parts.append((x - F.lit(lo)) / F.lit(hi - lo))
        return F.array(*parts)

    def transform(self, df: DataFrame, out: str = "scaled") -> DataFrame:
        return df.withColumn(out, self.scaled())

    def to_json(self) -> str:
        return json.dumps({"features": self.features, "mins": self.mins, "maxs": self.maxs})

    @staticmethod
    def from_json(text: str) -> MinMaxModel:
        d = json.loads(text)
        return MinMaxModel(d["features"], d["mins"], d["maxs"])

    def save(self, path: str, spark: SparkSession) -> None:
        spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1).write.mode("overwrite").json(path)

    @staticmethod
    def load(path: str, spark: SparkSession) -> MinMaxModel:
        return MinMaxModel.from_json(spark.read.json(path).collect()[0]["model"])


def fit_minmax(df: DataFrame, features: list[str], with_count: bool = False) -> MinMaxModel:
    """Per-feature min and max in one aggregation (null and NaN ignored); with
    ``with_count`` the same pass also counts the rows."""
    aggs = [F.count("*").alias("__n")]
    for c in features:
        x = nan_to_null(F.col(c).cast("double"))
        aggs += [F.min(x).alias(f"lo_{c}"), F.max(x).alias(f"hi_{c}")]
    row = df.agg(*aggs).collect()[0]
    return MinMaxModel(
        list(features), [row[f"lo_{c}"] for c in features], [row[f"hi_{c}"] for c in features],
        int(row["__n"]) if with_count else None,
    )


#: Most groups whose ranges are broadcast, at about 500 bytes each.
BROADCAST_GROUPS = 20_000


def minmax_by_group(df: DataFrame, features: list[str], group: str, out: str = "scaled", count_as: str | None = None) -> DataFrame:
    """Min-max scaling fitted separately within each group (e.g. each micro-batch).

    Group ranges come from one aggregation. They are broadcast while they are few, so the
    rows are not shuffled by group; more are joined. ``count_as`` adds the group's size."""
    aggs = [F.count("*").alias("__n")]
    for c in features:
        aggs += [F.min(c).alias(f"__lo_{c}"), F.max(c).alias(f"__hi_{c}")]
    ranges = df.groupBy(group).agg(*aggs)
    joined = df.join(broadcast_few(ranges, BROADCAST_GROUPS), group)
    parts = []
    for c in features:
        lo, hi = F.col(f"__lo_{c}"), F.col(f"__hi_{c}")
        parts.append(F.when(hi == lo, F.when(F.col(c).isNotNull(), F.lit(0.5))).otherwise((F.col(c) - lo) / (hi - lo)))
    counted = [F.col("__n").alias(count_as)] if count_as else []
    return joined.select(*df.columns, F.array(*parts).alias(out), *counted)


@dataclass(frozen=True)
class StdScaleModel:
    """x / sample stddev per feature, not centred; 0 for a zero deviation."""

    features: list[str]
    stds: list[float | None]

    def scaled(self) -> Column:
        parts = []
        for c, s in zip(self.features, self.stds):
            x = F.col(c).cast("double")
            parts.append(F.when(x.isNotNull(), F.lit(0.0)) if not s else x / F.lit(s))
        return F.array(*parts)

    def transform(self, df: DataFrame, out: str = "scaled") -> DataFrame:
        return df.withColumn(out, self.scaled())


def fit_std(df: DataFrame, features: list[str]) -> StdScaleModel:
    row = df.agg(*[F.stddev_samp(nan_to_null(F.col(c))).alias(c) for c in features]).collect()[0]
    return StdScaleModel(list(features), [row[c] for c in features])
