"""Feature preparation, balancing, splitting and drift jobs over the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import columns as C
from cardwatch.functions.arrays import pack
from cardwatch.functions.numeric import all_present
from cardwatch.operators import sampling
from cardwatch.operators.drift import rescale_from_batch as rescale
from cardwatch.operators.ordering import with_position
from cardwatch.operators.sampling import class_counts, random_oversample as oversample, split_side
from cardwatch.operators.scaling import fit_minmax, fit_std
from cardwatch.session import scratch_path
from cardwatch.sources.export import write_chunks
from cardwatch.sources.tables import drift_rule, read_history


def complete_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_history(spark, data_dir).where(all_present(C.TRANSACTION_COLUMNS))


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows whose 29 model features are all present."""
    return read_history(spark, data_dir).where(all_present(C.MODEL_FEATURES))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_rows(spark, data_dir).select(C.TXN_ID, pack(C.MODEL_FEATURES).alias("features"), C.LABEL)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = model_rows(spark, data_dir)
    return fit_minmax(rows, C.MODEL_FEATURES).transform(rows).select(C.TXN_ID, "scaled")


def standard_scale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows complete in the 30 clustering columns, with ``scaled``."""
    rows = read_history(spark, data_dir).where(all_present(C.KMEANS_COLUMNS))
    return fit_std(rows, C.KMEANS_COLUMNS).transform(rows)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return standard_scale_rows(spark, data_dir).select(C.TXN_ID, "scaled")


def random_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    h = read_history(spark, data_dir)
    return oversample(h).select(C.TXN_ID, "copy_no", *C.TRANSACTION_COLUMNS)


def bootstrap_oversample(spark: SparkSession, data_dir: str, seed: int = 3445) -> DataFrame:
    """The history balanced by a random resample of its fraud rows, drawn with replacement."""
    rows = sampling.bootstrap_oversample(read_history(spark, data_dir), seed=seed)
    return rows.select(C.TXN_ID, "copy_no", *C.TRANSACTION_COLUMNS)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    h = read_history(spark, data_dir)
    before = class_counts(h)
    after = class_counts(oversample(h, counts=before))
    rows = []
    for stage, (n, f) in [("before", before), ("after", after)]:
        rows.append((stage, n, f, n - f, None if f == 0 else (n - f) / f))
    return spark.createDataFrame(rows, "stage string, n_legit long, n_fraud long, deficit long, deficit_ratio double")


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 3445) -> DataFrame:
    return read_history(spark, data_dir).select(C.TXN_ID, split_side([C.TXN_ID], seed).alias("split"))


def prepare_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample, pack the 29 features, min-max scale on the balanced rows."""
    rows = model_rows(spark, data_dir)
    balanced = oversample(rows).select(C.TXN_ID, "copy_no", C.LABEL, pack(C.MODEL_FEATURES).alias("features"), *C.MODEL_FEATURES)
    scaler = fit_minmax(balanced, C.MODEL_FEATURES)
    return scaler.transform(balanced).select(C.TXN_ID, "copy_no", C.LABEL, "features", "scaled")


def batched_history(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Complete history rows in txn_id order, cut into batches of ``size`` rows."""
    rows = with_position(complete_history(spark, data_dir), [C.TXN_ID])
    return rows.withColumn("batch_id", F.floor(F.col("position") / size).cast("long"))


def rescale_from_batch(spark: SparkSession, data_dir: str, rule_name: str = "feed_replay") -> DataFrame:
    start, factor, cols = drift_rule(spark, data_dir, rule_name)
    rows = batched_history(spark, data_dir)
    return rescale(rows, start, factor, cols).select(C.TXN_ID, "batch_id", *C.TRANSACTION_COLUMNS)


def chunked_export(spark: SparkSession, data_dir: str, chunk_size: int = 1000, out_dir: str | None = None) -> DataFrame:
    """Cut the complete history into ordered chunks and write one CSV per chunk."""
    rows = with_position(complete_history(spark, data_dir), [C.TXN_ID])
    rows = rows.withColumn("chunk_id", F.floor(F.col("position") / chunk_size).cast("long")).persist()
    write_chunks(rows, out_dir or scratch_path(spark, "chunks"), C.TRANSACTION_COLUMNS)
    return rows.select(C.TXN_ID, "position", "chunk_id")
