"""Class balancing and reproducible splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.hashing import bucket, uniform
from cardwatch.operators.ordering import with_position
from cardwatch.operators.quantiles import key_at_rank

SPLIT_SEED = 3445


def class_counts(df: DataFrame, label: str = "Class") -> tuple[int, int]:
    row = df.agg(F.count_if(F.col(label) == 0).alias("n"), F.count_if(F.col(label) == 1).alias("f")).collect()[0]
    return int(row["n"]), int(row["f"])


#: Copies of a row are numbered in two steps of this size, so no array grows with them.
_COPIES = 4096


def repeat_rows(df: DataFrame, copies: Column) -> DataFrame:
    """Repeats each row ``copies`` times (not at all for 0), numbered from 0 in ``copy_no``."""
    rows = df.withColumn("__last", copies.cast("long") - 1).where("__last >= 0")
    rows = rows.withColumn("__from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__last"), F.lit(_COPIES).cast("long"))))
    numbers = F.sequence(F.col("__from"), F.least(F.col("__last"), F.col("__from") + (_COPIES - 1)))
    return rows.withColumn("copy_no", F.explode(numbers.cast("array<int>"))).drop("__last", "__from")


def random_oversample(
    df: DataFrame, label: str = "Class", key: str = "txn_id", counts: tuple[int, int] | None = None
) -> DataFrame:
    """Exact random oversampling with originals kept; adds ``copy_no``.

    With N legitimate and F fraud rows, every fraud row appears floor(N / F)
    times and the first N mod F of them (by ``key``) once more, so exactly N
    fraud rows come out. The cut-off key is found by exact rank selection, not
    by a global sort. F = 0 is an error; F >= N returns the input unchanged.
    """
    n, f = counts if counts is not None else class_counts(df, label)
    if f == 0:
        raise ValueError("cannot oversample: there is no minority (Class 1) row")
    if f >= n:
        return df.withColumn("copy_no", F.lit(0))
    reps, extra = divmod(n, f)
    copies = F.lit(reps)
    if extra:
        copies = copies + (F.col(key) <= F.lit(key_at_rank(df.where(F.col(label) == 1), key, extra, f))).cast("int")
    return repeat_rows(df, F.when(F.col(label) == 1, copies).otherwise(F.lit(1)))


def bootstrap_oversample(df: DataFrame, label: str = "Class", key: str = "txn_id", seed: int = SPLIT_SEED) -> DataFrame:
    """Random oversampling with replacement: the fraud rows are replaced by N - F draws
    from them (N legitimate, F fraud rows); adds ``copy_no``.

    Every draw picks the fraud row at a hashed place in ``key`` order, so a row comes out
    once, many times or never. Draws depend on the seed and the keys only, not on how the
    table is stored. F = 0 is an error; F >= N returns the input unchanged."""
    n, f = class_counts(df, label)
    if f == 0:
        raise ValueError("cannot oversample: there is no minority (Class 1) row")
    if f >= n:
        return df.withColumn("copy_no", F.lit(0))
    place = F.floor(uniform(seed, "id") * f).alias("__place")
    drawn = df.sparkSession.range(n - f).select(place).groupBy("__place").agg(F.count("*").alias("__copies"))
    fraud = with_position(df.where(F.col(label) == 1), [key], "__place")
    resampled = repeat_rows(fraud.join(drawn, "__place"), F.col("__copies")).select(*df.columns, "copy_no")
    return df.where(F.col(label) == 0).withColumn("copy_no", F.lit(0)).unionByName(resampled)


def split_side(key_cols: list[str], seed: int = SPLIT_SEED, test_share: float = 0.2):
    """'test' for a hashed share of keys, 'train' otherwise; independent of
    partitioning, order and reruns."""
    return F.when(uniform(seed, *key_cols) < test_share, F.lit("test")).otherwise(F.lit("train"))


def fold_of(key_cols: list[str], n_folds: int = 3, seed: int = SPLIT_SEED):
    return bucket(seed + 1, n_folds, *key_cols)
