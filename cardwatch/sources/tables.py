"""Loading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import columns as C


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled transaction history, columns in file order after txn_id."""
    df = read_table(spark, data_dir, "card_history")
    return df.select(C.TXN_ID, *C.KMEANS_COLUMNS, F.col(C.LABEL).cast("int").alias(C.LABEL))


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def read_point_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "point_store")


def drift_rule(spark: SparkSession, data_dir: str, rule_name: str) -> tuple[int, float, list[str]]:
    """(start_batch, factor, columns) of a named rescaling rule; unknown names are an error."""
    rows = (
        read_table(spark, data_dir, "drift_rules")
        .where(F.col("rule_name") == rule_name)
        .select("start_batch", "factor", "columns")
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise ValueError(f"unknown drift rule {rule_name!r}")
    r = rows[0]
    return int(r["start_batch"]), float(r["factor"]), list(r["columns"])


def read_transactions_csv(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """Transactions from CSV files with a header.

    By default the 31-column schema is declared (no inference pass) and the
    header is checked against it, so columns bind by name, not position; bad
    numbers become null. ``infer_schema=True`` lets Spark infer the types
    with an extra pass over the files instead.
    """
    reader = spark.read.option("header", True)
    if infer_schema:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(C.transaction_schema(with_id=False)).option("enforceSchema", False).csv(path)
