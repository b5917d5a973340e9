"""Session helpers: where the library may write intermediate state.

Intermediate tables and lineage cuts go to the shared folder that the cluster
names in ``spark.checkpoint.dir``. Nothing is ever written to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error when it is not set."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (survives executor loss) and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_few(df: DataFrame, most_rows: int) -> DataFrame:
    """``df``, computed once, and marked for broadcast if it has at most ``most_rows`` rows.

    Larger tables are left to an ordinary join."""
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= most_rows else df
