"""Profiling and statistical-detector jobs over the labelled history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import columns as C
from cardwatch.functions.clock import day_period, hour_of_day
from cardwatch.functions.numeric import all_present
from cardwatch.operators import profiling
from cardwatch.operators.evaluation import dense_confusion, exact_auc
from cardwatch.operators.iqr import IqrFences, fit_iqr_fences
from cardwatch.operators.quantiles import approx_quantiles, interpolated_quantiles, to_long
from cardwatch.operators.zscore import fit_zscore
from cardwatch.sources.tables import read_history


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_history(spark, data_dir)


def fitted_fences(spark: SparkSession, data_dir: str, relative_error: float = 0.0) -> IqrFences:
    return fit_iqr_fences(history(spark, data_dir), C.WATCHED, relative_error)


def iqr_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with the IQR verdict ``is_anomaly`` (fences fitted on the history)."""
    h = history(spark, data_dir)
    return fitted_fences(spark, data_dir).flag(h)


# ---- cleaning and projection ------------------------------------------------

def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with no null or NaN in any of the 31 columns."""
    return history(spark, data_dir).where(all_present(C.TRANSACTION_COLUMNS))


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """txn_id, the 29 model features in file order, then the label."""
    return history(spark, data_dir).select(C.TXN_ID, *C.MODEL_FEATURES, C.LABEL)


def class_filter(spark: SparkSession, data_dir: str, cls: int = 1) -> DataFrame:
    return history(spark, data_dir).where(F.col(C.LABEL) == cls)


def hour_of_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history(spark, data_dir).select(C.TXN_ID, C.TIME, hour_of_day(C.TIME).alias("Hour"))


def day_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    h = history(spark, data_dir).select(C.TXN_ID, hour_of_day(C.TIME).alias("Hour"))
    return h.withColumn("TimePeriod", day_period("Hour"))


def fraud_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.fraud_by_period(history(spark, data_dir))


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.fraud_by_hour(history(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n first and n last rows in txn_id order (a top-k on each end)."""
    h = history(spark, data_dir)
    first = h.orderBy(F.col(C.TXN_ID).asc()).limit(n).withColumn("end_name", F.lit("first"))
    last = h.orderBy(F.col(C.TXN_ID).desc()).limit(n).withColumn("end_name", F.lit("last"))
    return first.unionByName(last).select("end_name", C.TXN_ID, *C.TRANSACTION_COLUMNS)


# ---- profiles -----------------------------------------------------------------

def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    p = profiling.profile(history(spark, data_dir), C.MODEL_FEATURES)
    return p.select("column_name", "n", "mean", "stddev")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile(history(spark, data_dir), C.TRANSACTION_COLUMNS)


def profile_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles within each Class and within each IQR verdict (null its own
    segment), both segmentations in one pass with grouping sets."""
    flagged = iqr_verdicts(spark, data_dir)
    wide = flagged.groupingSets([[C.LABEL], ["is_anomaly"]], C.LABEL, "is_anomaly").agg(
        F.grouping_id().alias("gid"), *profiling.profile_aggregates(C.TRANSACTION_COLUMNS)
    )
    # grouping_id is 1 for the Class sets (is_anomaly rolled up), 2 for the verdict sets.
    wide = wide.select(
        F.when(F.col("gid") == 1, F.lit("Class")).otherwise(F.lit("is_anomaly")).alias("segment_name"),
        F.when(F.col("gid") == 1, F.col(C.LABEL)).otherwise(F.col("is_anomaly")).cast("int").alias("segment_value"),
        *[c for c in wide.columns if "__" in c],
    )
    return profiling.unpivot_profile(wide, C.TRANSACTION_COLUMNS, ["segment_name", "segment_value"])


def profile_flagged(spark: SparkSession, data_dir: str, flagged: DataFrame | None = None) -> DataFrame:
    """Profile of flagged rows (default: the IQR verdict) with interpolated quartiles."""
    rows = flagged if flagged is not None else iqr_verdicts(spark, data_dir).where(F.col("is_anomaly") == 1)
    rows = rows.select(*C.TRANSACTION_COLUMNS).persist()
    base = profiling.profile(rows, C.TRANSACTION_COLUMNS)
    q = interpolated_quantiles(to_long(rows, C.TRANSACTION_COLUMNS), [0.25, 0.5, 0.75])
    rows.unpersist()
    qtab = spark.createDataFrame(
        [(c, q.get((c, 0.25)), q.get((c, 0.5)), q.get((c, 0.75))) for c in C.TRANSACTION_COLUMNS],
        "column_name string, q25 double, q50 double, q75 double",
    )
    return base.join(F.broadcast(qtab), "column_name", "left")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlations(history(spark, data_dir), C.TRANSACTION_COLUMNS)


def class_correlation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = [(c, C.LABEL) for c in C.KMEANS_COLUMNS]
    corr = profiling.correlations(history(spark, data_dir), C.TRANSACTION_COLUMNS, pairs)
    with_class = corr.where(F.col("col_b") == C.LABEL).select(F.col("col_a").alias("column_name"), "corr")
    return profiling.rank_by_abs(with_class, "corr", "column_name", "corr_rank")


def score_histogram(
    spark: SparkSession, data_dir: str, score: str = C.AMOUNT, group: str = C.LABEL, bins: int = 50
) -> DataFrame:
    return profiling.histogram(history(spark, data_dir), score, group, bins)


def score_quantile(
    spark: SparkSession, data_dir: str, column: str = C.AMOUNT, p: float = 0.99, rank_error: float = 0.01
) -> DataFrame:
    """A sketch quantile of one column, within the stated rank error."""
    q = approx_quantiles(to_long(history(spark, data_dir), [column]), [p], rank_error)
    return spark.createDataFrame([(column, float(p), q.get((column, p)))], "column_name string, p double, value double")


# ---- IQR detector -------------------------------------------------------------

def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted_fences(spark, data_dir).to_frame(spark)


def approx_iqr_fences(spark: SparkSession, data_dir: str, relative_error: float = 0.001) -> DataFrame:
    return fitted_fences(spark, data_dir, relative_error).to_frame(spark)


def iqr_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return iqr_verdicts(spark, data_dir).select(C.TXN_ID, "is_anomaly")


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    h = history(spark, data_dir)
    return fitted_fences(spark, data_dir).outliers(h)


def iqr_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much fraud does the IQR rule catch: rows by label and verdict."""
    return iqr_verdicts(spark, data_dir).groupBy(C.LABEL, "is_anomaly").agg(F.count("*").alias("n"))


def confusion_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    return dense_confusion(iqr_verdicts(spark, data_dir), C.LABEL, "is_anomaly")


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = iqr_verdicts(spark, data_dir).groupBy("is_anomaly").agg(F.count("*").alias("n"))
    return counts.orderBy(F.col("is_anomaly").asc_nulls_first())


def fraud_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    v = iqr_verdicts(spark, data_dir).where(F.col(C.LABEL) == 1)
    return v.select(
        C.TXN_ID, *C.WATCHED, F.coalesce((F.col("is_anomaly") == 1).cast("int"), F.lit(0)).alias("caught")
    )


# ---- z-score and combinations ---------------------------------------------------

def zscore_flag(spark: SparkSession, data_dir: str, column: str = C.AMOUNT, threshold: float = 3.0) -> DataFrame:
    h = history(spark, data_dir)
    out = fit_zscore(h, column).flag(h, threshold)
    return out.select(C.TXN_ID, f"zscore_{column}", "is_fraud")


def cascade_confusion(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """IQR first; the z-score rule (statistics of the passed rows only) second."""
    v = iqr_verdicts(spark, data_dir)
    passed = v.where(F.col("is_anomaly") == 1)
    second = fit_zscore(passed, C.AMOUNT).verdict(threshold)
    staged = v.withColumn("is_fraud", F.when(F.col("is_anomaly") == 1, second))
    return staged.groupBy(C.LABEL, "is_fraud", "is_anomaly").agg(F.count("*").alias("n"))


def detector_hits(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    v = iqr_verdicts(spark, data_dir)
    v = v.withColumn("zs", fit_zscore(v, C.AMOUNT).verdict(threshold))
    y = F.col(C.LABEL) == 1
    row = v.agg(
        F.count_if(F.col("is_anomaly") == 1).alias("iqr_flagged"),
        F.count_if((F.col("is_anomaly") == 1) & y).alias("iqr_hit"),
        F.count_if(F.col("zs") == 1).alias("z_flagged"),
        F.count_if((F.col("zs") == 1) & y).alias("z_hit"),
        F.count_if(y).alias("n_fraud"),
    )
    parts = [
        row.select(F.lit("IQR").alias("approach"), F.col("iqr_flagged").alias("n_flagged"), F.col("iqr_hit").alias("n_hit"), "n_fraud"),
        row.select(F.lit("ZScore").alias("approach"), F.col("z_flagged").alias("n_flagged"), F.col("z_hit").alias("n_hit"), "n_fraud"),
    ]
    out = parts[0].unionByName(parts[1])
    return out.select(
        "approach", "n_flagged", "n_hit", "n_fraud",
        F.try_divide(F.col("n_hit").cast("double"), F.col("n_flagged")).alias("precision"),
        F.try_divide(F.col("n_hit").cast("double"), F.col("n_fraud")).alias("recall"),
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the IQR verdict and of |z-score of Amount| against Class."""
    v = iqr_verdicts(spark, data_dir)
    z = fit_zscore(v, C.AMOUNT)
    v = v.withColumn("abs_z", F.abs(z.zscore())).persist()
    rows = []
    for name, col in [("iqr_flag", "is_anomaly"), ("abs_zscore_Amount", "abs_z")]:
        n_pos, n_neg, auc = exact_auc(v, col, C.LABEL)
        rows.append((name, n_pos, n_neg, auc))
    v.unpersist()
    return spark.createDataFrame(rows, "scorer string, n_pos long, n_neg long, auc double")
