"""The IQR detector: quartile fences per watched column, flag outside them."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import columns as C
from cardwatch.functions.numeric import nan_to_null
from cardwatch.operators.quantiles import approx_quantiles, discrete_quantiles, to_long

FENCE_SCHEMA = "feature string, q1 double, q3 double, iqr double, lower double, upper double"


@dataclass(frozen=True)
class IqrFences:
    """Fitted fences: feature -> (q1, q3). lower = q1 - 1.5 iqr, upper = q3 + 1.5 iqr."""

    quartiles: dict[str, tuple[float | None, float | None]]
    whisker: float = 1.5

    def bounds(self, feature: str) -> tuple[float | None, float | None]:
        q1, q3 = self.quartiles[feature]
        if q1 is None or q3 is None:
            return None, None
        iqr = q3 - q1
        return q1 - self.whisker * iqr, q3 + self.whisker * iqr

    def rows(self) -> list[tuple]:
        out = []
        for f, (q1, q3) in self.quartiles.items():
            lo, hi = self.bounds(f)
            out.append((f, q1, q3, None if q1 is None else q3 - q1, lo, hi))
        return out

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(), FENCE_SCHEMA)

    def verdict(self) -> Column:
        """1 when any watched value is strictly outside its fences; null when none
        fires but one is missing (NaN counts as missing); otherwise 0."""
        tests = []
        for f in self.quartiles:
            lo, hi = self.bounds(f)
            x = nan_to_null(F.col(f))
            lo_c = F.lit(lo).cast("double")
            hi_c = F.lit(hi).cast("double")
            tests.append((x < lo_c) | (x > hi_c))
        return reduce(lambda a, b: a | b, tests).cast("int")

    def flag(self, df: DataFrame, out: str = "is_anomaly") -> DataFrame:
        return df.withColumn(out, self.verdict())

    def outliers(self, df: DataFrame) -> DataFrame:
        return df.where(self.verdict() == 1)

    def save(self, path: str, spark: SparkSession) -> None:
        spark.createDataFrame([(json.dumps({"quartiles": self.quartiles, "whisker": self.whisker}),)], "model string") \
            .coalesce(1).write.mode("overwrite").json(path)

    @staticmethod
    def load(path: str, spark: SparkSession) -> IqrFences:
        d = json.loads(spark.read.json(path).collect()[0]["model"])
        return IqrFences({k: tuple(v) for k, v in d["quartiles"].items()}, d["whisker"])


def fit_iqr_fences(
    df: DataFrame, features: list[str] = C.WATCHED, relative_error: float = 0.0
) -> IqrFences:
    """Quartiles of each feature, ignoring null and NaN.

    Exact by default: q1 and q3 are the observed values at 1-based ranks
    ceil(0.25 n) and ceil(0.75 n). A positive ``relative_error`` uses a sketch
    whose ranks are within ``relative_error * n`` of those, in one pass.
    """
    long_df = to_long(df.select(*features), features)
    if relative_error > 0:
        q = approx_quantiles(long_df, [0.25, 0.75], relative_error)
    else:
        q = discrete_quantiles(long_df, [0.25, 0.75])
    return IqrFences({f: (q.get((f, 0.25)), q.get((f, 0.75))) for f in features})
