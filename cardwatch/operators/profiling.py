"""Column profiles, correlations, histograms and time-of-day counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.clock import PERIOD_NAMES, day_period, hour_of_day
from cardwatch.functions.numeric import nan_to_null

PROFILE_STATS = ["n", "mean", "stddev", "min", "max"]


def profile_aggregates(cols: list[str]) -> list:
    """count, mean, sample stddev, min and max of each column (NaN as null)."""
    aggs = []
    for c in cols:
        x = nan_to_null(F.col(c).cast("double"))
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    return aggs


def unpivot_profile(wide: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """One row per (kept columns..., column) from a wide profile row."""
    packed = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__n").cast("long").alias("n"),
                    F.col(f"{c}__mean").alias("mean"),
                    F.col(f"{c}__stddev").alias("stddev"),
                    F.col(f"{c}__min").alias("min"),
                    F.col(f"{c}__max").alias("max"),
                )
                for c in cols
            ]
        )
    ).alias("p")
    return wide.select(*keep, packed).select(*keep, "p.*")


def profile(df: DataFrame, cols: list[str], group_cols: list[str] | None = None) -> DataFrame:
    """Long-form profile: one row per (group..., column) with n, mean, sample
    stddev (null when n < 2), min and max, null and NaN ignored.

    One aggregation pass computes every statistic of every column (partial
    aggregation on the map side), then the wide row is unpivoted.
    """
    group_cols = group_cols or []
    aggs = profile_aggregates(cols)
    wide = df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)
    return unpivot_profile(wide, cols, group_cols)


_CO_MOMENT_SCHEMA = (
    "i int, j int, n long, sa double, sb double, saa double, sbb double, sab double, "
    "mina double, maxa double, minb double, maxb double"
)


def _co_moments(cols: list[str], shift: list[float]):
    """Per-partition pairwise-complete sums for every column pair, in NumPy."""
    import numpy as np
    import pandas as pd

    k = len(cols)
    shift_v = np.asarray(shift, dtype="float64")

    def run(batches):
        n = np.zeros((k, k), dtype="int64")
        sa = np.zeros((k, k))
        saa = np.zeros((k, k))
        sab = np.zeros((k, k))
        mina = np.full((k, k), np.inf)
        maxa = np.full((k, k), -np.inf)
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype="float64", na_value=np.nan) - shift_v
            m = ~np.isnan(x)
            mf = m.astype("float64")
            z = np.where(m, x, 0.0)
            n += (mf.T @ mf).astype("int64")
            sa += z.T @ mf  # sum of a over rows where b is present
            saa += (z * z).T @ mf
            sab += z.T @ z
            for jj in range(k):
                rows = m[:, jj]
                if rows.any():
                    sub = np.where(m[rows], x[rows], np.nan)
                    with np.errstate(all="ignore"):
                        lo = np.nanmin(np.where(np.isnan(sub), np.inf, sub), axis=0)
                        hi = np.nanmax(np.where(np.isnan(sub), -np.inf, sub), axis=0)
                    mina[:, jj] = np.minimum(mina[:, jj], lo)
                    maxa[:, jj] = np.maximum(maxa[:, jj], hi)
        ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        ii, jj = ii.ravel(), jj.ravel()
        yield pd.DataFrame(
            {
                "i": ii.astype("int32"), "j": jj.astype("int32"), "n": n[ii, jj],
                "sa": sa[ii, jj], "sb": sa[jj, ii], "saa": saa[ii, jj], "sbb": saa[jj, ii],
                "sab": sab[ii, jj],
                "mina": mina[ii, jj], "maxa": maxa[ii, jj], "minb": mina[jj, ii], "maxb": maxa[jj, ii],
            }
        )

    return run


def correlations(df: DataFrame, cols: list[str], pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Pairwise-complete Pearson correlation in long form (col_a, col_b, n, corr).

    Each pair uses the rows where both values are present; corr is null when
    n < 2 or either column is constant there. Every partition computes the
    co-moment sums of all pairs at once with a matrix product (values shifted
    by the column means for numerical stability); Spark then adds the
    partition sums per pair, so the work is one pass plus a tiny shuffle.
    """
    masked = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    means = masked.agg(*[F.avg(c).alias(c) for c in cols]).collect()[0]
    shift = [float(means[c]) if means[c] is not None else 0.0 for c in cols]
    sums = (
        masked.mapInPandas(_co_moments(cols, shift), _CO_MOMENT_SCHEMA)
        .groupBy("i", "j")
        .agg(
            F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in ["sa", "sb", "saa", "sbb", "sab"]],
            F.min("mina").alias("mina"), F.max("maxa").alias("maxa"),
            F.min("minb").alias("minb"), F.max("maxb").alias("maxb"),
        )
    )
    n = F.col("n").cast("double")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    defined = (F.col("n") >= 2) & (F.col("maxa") > F.col("mina")) & (F.col("maxb") > F.col("minb"))
    corr = F.when(defined, F.try_divide(cov, F.sqrt(F.greatest(va, F.lit(0.0)) * F.greatest(vb, F.lit(0.0)))))
    corr = F.when(F.col("i") == F.col("j"), F.when(defined, F.lit(1.0))).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), corr))
    )
    names = F.array(*[F.lit(c) for c in cols])
    out = sums.select(
        F.element_at(names, F.col("i") + 1).alias("col_a"),
        F.element_at(names, F.col("j") + 1).alias("col_b"),
        F.col("n").cast("long").alias("n"),
        corr.alias("corr"),
    )
    if pairs is not None:
        wanted = df.sparkSession.createDataFrame(
            list({p for a, b in pairs for p in ((a, b), (b, a))}), "col_a string, col_b string"
        )
        out = out.join(F.broadcast(wanted), ["col_a", "col_b"])
    return out


def histogram(df: DataFrame, score: str, group: str, bins: int = 50) -> DataFrame:
    """Per group, ``bins`` equal-width bins over the group's own [min, max];
    the last bin is closed; every bin is present, empty ones with n 0."""
    x = nan_to_null(F.col(score).cast("double"))
    vals = df.select(F.col(group).cast("int").alias("grp"), x.alias("x")).where(F.col("x").isNotNull())
    ranges = vals.groupBy("grp").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = F.col("hi") - F.col("lo")
    b = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo")) / width * bins), F.lit(bins - 1))
    )
    counts = vals.join(ranges, "grp").groupBy("grp", b.cast("int").alias("bin")).agg(F.count("*").alias("n"))
    frame = ranges.select("grp", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return frame.join(counts, ["grp", "bin"], "left").select(
        "grp",
        "bin",
        (F.col("lo") + F.col("bin") * width / bins).alias("bin_lo"),
        (F.col("lo") + (F.col("bin") + 1) * width / bins).alias("bin_hi"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def fraud_by_period(df: DataFrame, time: str = "Time", label: str = "Class") -> DataFrame:
    """Transactions and fraud per period of the day; all four periods present."""
    counts = df.groupBy(day_period(hour_of_day(time)).alias("TimePeriod")).agg(
        F.count("*").alias("n_txn"), F.count_if(F.col(label) == 1).alias("n_fraud")
    )
    frame = df.sparkSession.createDataFrame([(p,) for p in PERIOD_NAMES], "TimePeriod string")
    return frame.join(counts, "TimePeriod", "left").select(
        "TimePeriod",
        F.coalesce("n_txn", F.lit(0)).cast("long").alias("n_txn"),
        F.coalesce("n_fraud", F.lit(0)).cast("long").alias("n_fraud"),
    )


def fraud_by_hour(df: DataFrame, time: str = "Time", label: str = "Class") -> DataFrame:
    """Transactions and fraud per hour 0..23 (all present) and per other hour seen."""
    counts = df.groupBy(hour_of_day(time).alias("Hour")).agg(
        F.count("*").alias("n_txn"), F.count_if(F.col(label) == 1).alias("n_fraud")
    )
    frame = df.sparkSession.range(24).select(F.col("id").cast("int").alias("Hour"))
    return frame.join(counts, "Hour", "full").select(
        "Hour",
        F.coalesce("n_txn", F.lit(0)).cast("long").alias("n_txn"),
        F.coalesce("n_fraud", F.lit(0)).cast("long").alias("n_fraud"),
    )


def rank_by_abs(df: DataFrame, value: str, name: str, out: str) -> DataFrame:
    """Ranks a small, column-sized table by |value| descending, ties by name,
    nulls last."""
    w = Window.orderBy(F.abs(F.col(value)).desc_nulls_last(), F.col(name).asc())
    return df.withColumn(out, F.row_number().over(w).cast("int"))
