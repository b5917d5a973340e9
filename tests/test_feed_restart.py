import datetime as dt
import os

from pyspark.sql import functions as F

from cardwatch.operators.sampling import random_oversample
from cardwatch.sources import feed

COLUMNS = ["Time", *[f"V{i}" for i in range(1, 29)], "Amount", "Class"]


def landed(spark, name, minute, amount):
    line = ",".join(["1.0"] * 29 + [str(amount), "0"])
    at = dt.datetime(2024, 1, 1, 0, minute)
    return spark.createDataFrame([(name, at, ",".join(COLUMNS) + f"\n{line}\n{line}")], "file_name string, landed_at timestamp, value string")


def test_oversampling_is_exact_for_large_ids(spark):
    ids = spark.range(40).select((F.lit(1 << 60) + F.col("id")).alias("txn_id"), (F.col("id") < 7).cast("int").alias("Class"))
    counts = {r["Class"]: r["count"] for r in random_oversample(ids).groupBy("Class").count().collect()}
    assert counts == {0: 33, 1: 33}


def test_quotes_around_fields_do_not_change_their_number(spark):
    lines = spark.createDataFrame([('1,"2,5",3',), ("1,2,3\r",), ('"a"b,",c',), ("",)], "line string")
    plain = feed.split_fields(F.col("line"), unquote=False)
    rows = lines.select(feed.split_fields(F.col("line")).alias("fields"), F.size(plain).alias("n")).collect()
    assert rows[0].fields == ["1", "2,5", "3"] and rows[1].fields == ["1", "2", "3"]
    assert [r.n for r in rows] == [len(r.fields) for r in rows]
