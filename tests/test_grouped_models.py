"""Quantiles, forests and resamples of many groups against the same work done one by one."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cardwatch.operators.quantiles import quantile_by_key, select_ranks
from cardwatch.operators.sampling import bootstrap_oversample, repeat_rows
from cardwatch.plans import features


def test_quantiles_by_key(spark):
    rng = np.random.default_rng(11)
    groups = {
        1: rng.normal(size=3000),
        2: np.repeat([0.25, 0.75], [2970, 30]),
        3: np.array([7.0]),
        4: np.append(np.full(2500, 5.0), rng.uniform(0, 4.9, 400)),
    }
    rows = pd.DataFrame([(k, float(v)) for k, values in groups.items() for v in values], columns=["g", "x"])
    df = spark.createDataFrame(rows).unionByName(spark.createDataFrame([(5, None)], "g long, x double"))
    for p in (0.1, 0.5, 0.99):
        got = {r.g: r.quantile for r in quantile_by_key(df, "g", "x", p, max_exact=50, grid=20).collect()}
        assert got == {k: pytest.approx(np.quantile(v, p), abs=1e-12) for k, v in groups.items()}


def test_ranks_beside_a_value_that_most_rows_hold(spark):
    values = np.append(np.full(5000, 1.0), np.arange(300) / 1000)
    long_df = spark.createDataFrame([("x", float(v)) for v in values], "key string, value double")
    got = select_ranks(long_df, [("x", r) for r in (1, 150, 300, 301, 5300, 5301)], max_exact=20, grid=10)
    assert got == {("x", r): float(np.sort(values)[r - 1]) for r in (1, 150, 300, 301, 5300)}


def test_bootstrap_draws_with_replacement(spark, data_dir):
    history = features.read_history(spark, data_dir)
    n, f = history.where("Class = 0").count(), history.where("Class = 1").count()
    out = features.bootstrap_oversample(spark, data_dir).toPandas()
    fraud = out[out.Class == 1]
    assert len(fraud) == n - f and (out.Class == 0).sum() == n
    assert not out.duplicated(["txn_id", "copy_no"]).any()
    again = bootstrap_oversample(history.repartition(5)).select("txn_id", "copy_no").toPandas()
    key = ["txn_id", "copy_no"]
    assert again.sort_values(key).to_numpy().tolist() == out[key].sort_values(key).to_numpy().tolist()
    other = features.bootstrap_oversample(spark, data_dir, seed=1).where("Class = 1").toPandas()
    assert other.groupby("txn_id").size().to_dict() != fraud.groupby("txn_id").size().to_dict()


def test_bootstrap_copies_vary_as_random_draws_do(spark):
    rows = spark.range(10_000).select(F.col("id").alias("txn_id"), (F.col("id") < 400).cast("int").alias("Class"))
    out = bootstrap_oversample(rows).where("Class = 1").groupBy("txn_id").count().toPandas()
    copies = np.append(out["count"].to_numpy(), np.zeros(400 - len(out)))
    assert copies.sum() == 9600 - 400
    assert copies.mean() / 2 < copies.var() < copies.mean() * 2
    with pytest.raises(ValueError):
        bootstrap_oversample(rows.where("Class = 0"))
    few = rows.where("txn_id >= 398 and txn_id < 401")
    assert sorted(map(tuple, bootstrap_oversample(few).collect())) == [(398, 1, 0), (399, 1, 0), (400, 0, 0)]


def test_rows_repeat_many_times(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 9000)], "id long, n int")
    got = repeat_rows(df, F.col("n")).groupBy("id").agg(F.count("*").alias("n"), F.countDistinct("copy_no").alias("d"), F.max("copy_no").alias("m")).collect()
    assert sorted(map(tuple, got)) == [(2, 1, 1, 0), (3, 9000, 9000, 8999)]
