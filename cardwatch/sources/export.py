"""Writing ordered chunks of a table as CSV files that imitate the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_chunks(df: DataFrame, out_dir: str, columns: list[str], chunk: str = "chunk_id", order: str = "position") -> None:
    """One CSV file with a header per chunk, rows in ``order``.

    Rows are hash-partitioned on the chunk id, so each chunk is written by one
    task as one file (``chunk_id=K/part-*.csv``); chunks stay bounded in size.
    """
    n_chunks = max(1, df.select(chunk).distinct().count())
    n_parts = min(n_chunks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")) * 4)
    (
        df.select(chunk, order, *columns)
        .repartition(n_parts, chunk)
        .sortWithinPartitions(chunk, order)
        .drop(order)
        .write.mode("overwrite")
        .option("header", True)
        .partitionBy(chunk)
        .csv(out_dir)
    )
