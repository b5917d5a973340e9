"""Batch jobs over the landed feed lines: typed rows, rejections, cells,
column inference, and the per-batch views built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import columns as C
from cardwatch.session import scratch_path
from cardwatch.sources import feed
from cardwatch.sources.tables import read_feed_lines


def feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per valid data line, with its batch_id (the batch view of
    what the streaming reader produces)."""
    return feed.typed_rows(read_feed_lines(spark, data_dir))


def clean_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows with complete features (Class may be null)."""
    return feed.complete_features(feed_rows(spark, data_dir))


def feed_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the quarantine table (every rejected file and line, with its raw text) to a new
    folder ``out_dir``, by default in the shared scratch folder, and reads it back."""
    path = out_dir or scratch_path(spark, "quarantine")
    feed.rejections(read_feed_lines(spark, data_dir)).write.parquet(path)
    return spark.read.schema(feed.REJECTION_SCHEMA).parquet(path)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.cells(read_feed_lines(spark, data_dir))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per header column, the type inference would give; the inferred schema is
    printed as a DDL string."""
    result = feed.column_inference(read_feed_lines(spark, data_dir)).persist()
    rows = result.orderBy("position").collect()
    ddl = ", ".join(f"{r['column_name']} {r['inferred_type']}" for r in rows)
    print(f"inferred feed schema: {ddl}")
    return result
