"""Hand fixtures, brute-force comparisons and laws for the operators."""

import math

import numpy as np
import pandas as pd
import pytest
from cardwatch.functions.clock import day_period, hour_of_day
from cardwatch.operators.iqr import fit_iqr_fences
from cardwatch.operators.ordering import with_position
from cardwatch.operators.quantiles import discrete_quantiles, interpolated_quantiles, select_ranks, to_long
from cardwatch.operators.sampling import random_oversample
from cardwatch.operators.scaling import fit_minmax, fit_std
from cardwatch.operators.smote import nearest_neighbours, smote


def test_quartiles_of_one_to_eight(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 9)], "x double")
    fences = fit_iqr_fences(df, ["x"])
    assert fences.quartiles["x"] == (2.0, 6.0)
    assert fences.bounds("x") == (-4.0, 12.0)


def test_quartiles_skip_nan_and_null(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (float("nan"),), (float("nan"),), (None,)], "x double")
    assert fit_iqr_fences(df, ["x"]).quartiles["x"] == (1.0, 3.0)


def test_verdict_is_strict_and_null_aware(spark):
    df = spark.createDataFrame([(1.0, 1.0)] * 8 + [(8.0, 8.0)], "a double, b double")
    fences = fit_iqr_fences(df, ["a", "b"])
    lo, hi = fences.bounds("a")
    probe = spark.createDataFrame(
        [(lo, 1.0), (hi, 1.0), (hi + 0.01, 1.0), (None, 1.0), (None, hi + 1), (float("nan"), 1.0)], "a double, b double"
    )
    got = [r["is_anomaly"] for r in fences.flag(probe).collect()]
    assert got == [0, 0, 1, None, 1, None]


def test_bracketed_selection_matches_sorting(spark):
    rng = np.random.default_rng(5)
    vals = np.round(rng.normal(size=3000), 2)
    vals[:1000] = 0.5  # a hot value held by a third of the rows
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    long_df = to_long(df, ["x"])
    ranks = [1, 17, 999, 1500, 2400, 3000]
    got = select_ranks(long_df, [("x", r) for r in ranks], max_exact=100, grid=20)
    srt = np.sort(vals)
    assert [got[("x", r)] for r in ranks] == [float(srt[r - 1]) for r in ranks]


def test_interpolated_quantiles_match_numpy(spark):
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    q = interpolated_quantiles(to_long(df, ["x"]), [0.25, 0.5, 0.75, 0.99])
    for p in [0.25, 0.5, 0.75, 0.99]:
        assert math.isclose(q[("x", p)], float(np.quantile(vals, p)))


def test_approximate_fences_stay_within_rank_error(spark, data_dir):
    from cardwatch.plans.statistics import approx_iqr_fences, history

    e = 0.01
    got = {r["feature"]: r for r in approx_iqr_fences(spark, data_dir, e).collect()}
    pdf = history(spark, data_dir).toPandas()
    for f, r in got.items():
        v = np.sort(pdf[f].dropna().to_numpy())
        n = len(v)
        for p, q in [(0.25, r["q1"]), (0.75, r["q3"])]:
            positions = np.flatnonzero(v == q) + 1
            assert len(positions) and min(abs(positions - math.ceil(p * n))) <= e * n + 1


def test_hours_and_periods(spark):
    times = [0, 21599, 21600, 43200, 64800, 86400, -3601, None]
    df = spark.createDataFrame([(None if t is None else float(t),) for t in times], "Time double")
    rows = df.select(hour_of_day("Time").alias("h")).withColumn("p", day_period("h")).collect()
    assert [r["h"] for r in rows] == [0, 5, 6, 12, 18, 0, -1, None]
    assert [r["p"] for r in rows] == ["Night", "Night", "Morning", "Afternoon", "Evening", "Night", "Evening", "Evening"]


def test_minmax_and_std_scalers(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    mm = fit_minmax(df, ["a", "b"])
    probe = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (5.0, 9.0)], "a double, b double")
    assert [r["scaled"] for r in mm.transform(probe).collect()] == [[0, 0.5], [0.5, 0.5], [1, 0.5], [2, 0.5]]
    st = fit_std(df, ["a", "b"])
    assert [r["scaled"] for r in st.transform(df).collect()] == [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]]


def test_exact_oversampling(spark):
    rows = [(i, 0) for i in range(90)] + [(100 + i, 1) for i in range(7)]
    df = spark.createDataFrame(rows, "txn_id long, Class int")
    out = random_oversample(df).toPandas()
    fraud = out[out.Class == 1]
    assert len(fraud) == 90 and (out.Class == 0).sum() == 90
    per = fraud.groupby("txn_id").size()
    assert per.loc[100:105].eq(13).all() and per.loc[106] == 12  # 90 = 7 * 12 + 6


def test_positions_follow_key_order(spark):
    rng = np.random.default_rng(1)
    ids = rng.choice(10_000, size=500, replace=False)
    df = spark.createDataFrame([(int(i),) for i in ids], "k long").repartition(5)
    got = with_position(df, ["k"], n_ranges=7).toPandas().sort_values("k")
    assert got.position.tolist() == list(range(500))


def _brute_dbscan(x, eps, min_samples):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    near = d <= eps
    core = near.sum(1) >= min_samples
    noise = ~core & ~(near & core[None, :]).any(1)
    return core.astype(int), noise.astype(int)


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(120, 3)) * [50, 1, 1], 2)
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "id long, v array<double>")
    got = {r["id"]: [n["nbr"] for n in r["nbrs"]] for r in nearest_neighbours(df, "id", "v", 5, per_bucket=8).collect()}
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    for i in range(len(x)):
        order = sorted((d[i, j], j) for j in range(len(x)) if j != i)[:5]
        assert got[i] == [j for _, j in order]


def test_smote_counts_and_interpolation(spark):
    rng = np.random.default_rng(6)
    rows = [(i, *rng.normal(size=2).tolist(), 0) for i in range(90)]
    rows += [(100 + i, *(rng.normal(size=2) + 4).tolist(), 1) for i in range(10)]
    df = spark.createDataFrame(rows, "txn_id long, a double, b double, Class int")
    out = smote(df, ["a", "b"]).toPandas()
    assert (out.Class == 1).sum() == 90 and (out.Class == 0).sum() == 90
    syn = out[out.is_synthetic == 1]
    assert len(syn) == 80 and syn.txn_id.isna().all() and ((syn.gap >= 0) & (syn.gap < 1)).all()
    base = df.toPandas().set_index("txn_id")
    for _, r in syn.iterrows():
        s, n = base.loc[int(r.src_txn_id)], base.loc[int(r.nbr_txn_id)]
        assert r.a == pytest.approx(s.a + r.gap * (n.a - s.a))
