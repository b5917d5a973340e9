"""Per-micro-batch views of the feed (batch form of what the stream does) and
the time-series point jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import columns as C
from cardwatch.functions.arrays import pack
from cardwatch.operators.distribution_distance import ks_distances
from cardwatch.operators.drift import rescale_from_batch
from cardwatch.operators.keyed_iforest import flag_by_group
from cardwatch.operators.profiling import profile
from cardwatch.operators.scaling import fit_minmax, minmax_by_group
from cardwatch.plans.feed import clean_feed_rows
from cardwatch.plans.statistics import fitted_fences
from cardwatch.session import scratch_path
from cardwatch.sources import feed, points
from cardwatch.sources.tables import drift_rule, read_feed_lines, read_history, read_point_store
from cardwatch.functions.numeric import all_present
from cardwatch.streaming.detectors import batch_seed


def stream_batch_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = clean_feed_rows(spark, data_dir)
    return minmax_by_group(rows, C.MODEL_FEATURES, "batch_id").select("file_name", "line_no", "batch_id", "scaled")


def keyed_adaptive_iforest(spark: SparkSession, data_dir: str, n_trees: int = 100) -> DataFrame:
    """Backfill of the adaptive detector: each batch's own isolation forest flags its most
    isolated one percent, all batches in one pass. The stream gives every line the same score."""
    scaled = minmax_by_group(clean_feed_rows(spark, data_dir), C.MODEL_FEATURES, "batch_id").select("file_name", "line_no", "batch_id", "scaled")
    flagged = flag_by_group(scaled, "batch_id", "scaled", ["file_name", "line_no"], batch_seed(F.col("batch_id")), n_trees)
    return flagged.select("file_name", "line_no", "batch_id", "score", "is_anomaly")


def stream_frozen_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = read_history(spark, data_dir).where(all_present(C.MODEL_FEATURES))
    scaler = fit_minmax(hist, C.MODEL_FEATURES)
    return scaler.transform(clean_feed_rows(spark, data_dir)).select("file_name", "line_no", "batch_id", "scaled")


def stream_drift_rescale(spark: SparkSession, data_dir: str, rule_name: str = "stream_test") -> DataFrame:
    start, factor, cols = drift_rule(spark, data_dir, rule_name)
    rows = rescale_from_batch(clean_feed_rows(spark, data_dir), start, factor, cols)
    return rows.select("file_name", "line_no", "batch_id", *C.WATCHED)


def feed_iqr_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean feed rows flagged against fences fitted on the history."""
    return fitted_fences(spark, data_dir).flag(clean_feed_rows(spark, data_dir))


def batch_flag_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted file (batch): rows kept, rows flagged and the flagged share."""
    files = feed.accepted_files(read_feed_lines(spark, data_dir))
    per = feed_iqr_verdicts(spark, data_dir).groupBy("batch_id").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("is_anomaly") == 1).alias("n_flagged")
    )
    out = files.join(per, "batch_id", "left")
    n = F.coalesce("n_rows", F.lit(0)).cast("long")
    return out.select(
        F.col("batch_id").cast("long"), "file_name", "landed_at", n.alias("n_rows"),
        F.coalesce("n_flagged", F.lit(0)).cast("long").alias("n_flagged"),
        F.try_divide(F.col("n_flagged").cast("double"), F.col("n_rows")).alias("flagged_share"),
    )


def batch_drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    p = profile(clean_feed_rows(spark, data_dir), C.WATCHED, ["batch_id"])
    return p.select("batch_id", "column_name", "n", "mean", "stddev", "min", "max")


def batch_drift_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and model feature, how far the batch's values lie from those of the history."""
    return ks_distances(clean_feed_rows(spark, data_dir), read_history(spark, data_dir), C.MODEL_FEATURES, "batch_id")


def metric_points(spark: SparkSession, data_dir: str, anchor: dt.datetime = points.DEFAULT_ANCHOR) -> DataFrame:
    v = feed_iqr_verdicts(spark, data_dir)
    return points.to_points(v, C.APPROACH_IQR, anchor, keep=["file_name", "line_no"])


def batch_points(spark: SparkSession, data_dir: str, anchor: dt.datetime = points.DEFAULT_ANCHOR) -> DataFrame:
    v = feed_iqr_verdicts(spark, data_dir)
    return points.to_points(v, C.APPROACH_IQR, anchor, keep=["batch_id", "file_name", "line_no"])


def metric_sink(spark: SparkSession, data_dir: str, sink_dir: str | None = None, replays: int = 2) -> DataFrame:
    """Writes each batch's points (partitioned by batch and approach), replays
    some batches, and reads the table back."""
    path = sink_dir or scratch_path(spark, "points")
    pts = batch_points(spark, data_dir).persist()
    points.write_batches(pts, path)
    for _ in range(replays - 1):
        # A replay of the first batches, as after a restart, replaces only them.
        points.write_batches(pts.where(F.col("batch_id") < 3), path)
    pts.unpersist()
    back = spark.read.parquet(path)
    return back.select(
        F.col("batch_id").cast("long"), "file_name", "line_no", "measurement", "approach", "point_time",
        "Amount", "Class", "is_anomaly",
    )


def point_store_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    return points.compact(read_point_store(spark, data_dir))


def approach_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour and detector, what was flagged, what was fraud and what was caught, from
    the latest version of every stored point."""
    return points.scoreboard(point_store_compact(spark, data_dir))
