"""SMOTE oversampling (after Chawla, Bowyer, Hall and Kegelmeyer, JAIR 2002)
with an exact, pruned k-nearest-neighbour search among minority rows."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.arrays import pack, squared_distance
from cardwatch.functions.hashing import bucket, uniform
from cardwatch.operators.quantiles import key_at_rank

SMOTE_SEED = 3445


def _bucketize(df: DataFrame, col: str, out: str, splits: list[float]) -> DataFrame:
    if len(splits) < 3:
        return df.withColumn(out, F.lit(0))
    return Bucketizer(splits=splits, inputCol=col, outputCol=out, handleInvalid="keep").transform(df).withColumn(
        out, F.col(out).cast("int")
    )


def nearest_neighbours(points: DataFrame, key: str, vec_col: str, k: int, per_bucket: int = 16) -> DataFrame:
    """(key, nbrs): each point's k nearest other points by Euclidean distance,
    ties by key, as a sorted array of struct(d2, nbr, vec).

    Exact without forming all pairs. Points are cut into ranges of the widest
    coordinate holding about ``per_bucket`` points each. A first pass over the
    own and adjacent ranges bounds each point's k-th distance r; the exact pass
    then compares a point only with points whose widest coordinate lies within
    r of its own (any closer point must), found through the ranges that overlap
    that window.
    """
    n = points.count()
    spans = points.select(F.posexplode(vec_col).alias("d", "x")).groupBy("d").agg(F.stddev_pop("x").alias("s")).collect()
    axis = max(spans, key=lambda r: (r["s"] or 0.0, -r["d"]))["d"]
    pts = points.select(key, vec_col, F.col(vec_col)[axis].alias("p"))
    n_ranges = max(1, n // per_bucket)
    probs = [i / n_ranges for i in range(1, n_ranges)]
    cuts = pts.agg(F.percentile_approx("p", probs, 10 * n_ranges).alias("q")).collect()[0]["q"] if probs else []
    splits = [float("-inf"), *sorted({float(c) for c in (cuts or [])}), float("inf")]
    pts = _bucketize(pts, "p", "b", splits).persist()
    other = pts.select(F.col(key).alias("nbr"), F.col(vec_col).alias("nvec"), F.col("p").alias("np"), F.col("b").alias("nb"))

    # Pass 1: bound each point's k-th neighbour distance from nearby ranges.
    near = pts.withColumn("nb", F.explode(F.array(F.col("b") - 1, F.col("b"), F.col("b") + 1)))
    cand = near.join(other, "nb").where(F.col("nbr") != F.col(key))
    cand = cand.withColumn("d2", squared_distance(F.col(vec_col), F.col("nvec")))
    w = Window.partitionBy(key).orderBy("d2", "nbr")
    bound = cand.withColumn("rk", F.row_number().over(w)).where(F.col("rk") == k).select(key, F.sqrt("d2").alias("r"))
    with_r = pts.join(bound, key, "left").withColumn("r", F.coalesce("r", F.lit(float("inf"))))

    # Pass 2: exact search inside the window |p - p'| <= r.
    lo = _bucketize(with_r.withColumn("plo", F.col("p") - F.col("r")), "plo", "blo", splits)
    hi = _bucketize(lo.withColumn("phi", F.col("p") + F.col("r")), "phi", "bhi", splits)
    probe = hi.withColumn("nb", F.explode(F.sequence(F.col("blo"), F.col("bhi"))))
    cand = probe.join(other, "nb").where((F.col("nbr") != F.col(key)) & (F.abs(F.col("np") - F.col("p")) <= F.col("r")))
    cand = cand.withColumn("d2", squared_distance(F.col(vec_col), F.col("nvec")))
    best = cand.withColumn("rk", F.row_number().over(w)).where(F.col("rk") <= k)
    out = best.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("d2", "nbr", "nvec"))).alias("nbrs"))
    pts.unpersist()
    return out


def smote(
    df: DataFrame, columns: list[str], key: str = "txn_id", label: str = "Class", k: int = 5, seed: int = SMOTE_SEED
) -> DataFrame:
    """Every input row plus exactly N - F synthetic minority rows, each at a
    hashed gap in [0, 1) between a minority row and one of its k nearest
    minority neighbours. Adds src_txn_id, nbr_txn_id, gap and is_synthetic."""
    counts = df.agg(F.count_if(F.col(label) == 0).alias("n"), F.count_if(F.col(label) == 1).alias("f")).collect()[0]
    n, f = int(counts["n"]), int(counts["f"])
    if f < 2:
        raise ValueError("SMOTE needs at least two minority rows")
    k = min(k, f - 1)
    originals = df.select(
        F.col(key), F.col(key).alias("src_txn_id"), F.lit(None).cast("long").alias("nbr_txn_id"),
        F.lit(None).cast("double").alias("gap"), F.lit(0).alias("is_synthetic"), *columns, label,
    )
    if n <= f:
        return originals
    minority = df.where(F.col(label) == 1).select(key, pack(columns).alias("vec"))
    nbrs = nearest_neighbours(minority, key, "vec", k)
    reps, extra = divmod(n - f, f)
    copies = F.lit(reps)
    if extra:
        copies = copies + (F.col(key) <= F.lit(key_at_rank(minority, key, extra, f))).cast("int")
    src = minority.join(nbrs, key).withColumn("n_copies", copies.cast("int")).where(F.col("n_copies") > 0)
    syn = src.withColumn("c", F.explode(F.sequence(F.lit(1), F.col("n_copies"))))
    pick = F.element_at(F.col("nbrs"), bucket(seed, k, key, "c") + 1)
    syn = syn.withColumn("pick", pick).withColumn("gap", uniform(seed + 1, key, "c"))
    values = [
        (F.col("vec")[i] + F.col("gap") * (F.col("pick.nvec")[i] - F.col("vec")[i])).alias(c) for i, c in enumerate(columns)
    ]
    synthetic = syn.select(
        F.lit(None).cast("long").alias(key), F.col(key).alias("src_txn_id"), F.col("pick.nbr").alias("nbr_txn_id"),
        "gap", F.lit(1).alias("is_synthetic"), *values, F.lit(1).cast(df.schema[label].dataType).alias(label),
    )
    return originals.unionByName(synthetic)
