"""Laws of the model jobs (no fixed expected output)."""

import math
import os

import pytest

from cardwatch.plans import models, statistics


def test_split_has_no_leak_and_reload_scores_identically(spark, data_dir):
    out = models.model_roundtrip(spark, data_dir).toPandas()
    assert set(out.approach) == {"IQR", "RandomForest", "IsolationForest"}
    for col in ["score", "flag"]:
        a, b = out[f"{col}_before"], out[f"{col}_after"]
        assert ((a == b) | (a.isna() & b.isna())).all()
    iqr = out[out.approach == "IQR"].set_index("txn_id").flag_before
    want = statistics.iqr_flag(spark, data_dir).toPandas().set_index("txn_id").is_anomaly
    assert ((iqr == want.loc[iqr.index]) | (iqr.isna() & want.loc[iqr.index].isna())).all()


def test_startup_report_counts_add_up(spark, data_dir):
    rep = models.startup_fit(spark, data_dir).toPandas()
    assert list(rep.approach) == ["IQR", "RandomForest", "IsolationForest"]
    assert (rep.tn + rep.fp + rep.fn + rep.tp == rep.n_test).all()
    assert rep.n_test.nunique() == 1


def test_threshold_curve_agrees_with_the_startup_report(spark, scratch):
    # The smaller tables have no fraud on the test side, so no area to compare.
    big = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    report = models.startup_fit(spark, big, scratch).toPandas().set_index("approach").loc["RandomForest"]
    assert report.fn + report.tp > 0
    curve = models.forest_threshold_curve(spark, big, scratch).toPandas().sort_values("threshold", ascending=False)
    assert curve.n_flagged.is_monotonic_increasing and curve.n_flagged.is_unique and curve.n_hit.is_monotonic_increasing
    assert curve.n_flagged.iloc[-1] == report.n_test
    above = curve[curve.threshold > 0.5]
    assert (above.n_flagged.iloc[-1] if len(above) else 0) == report.fp + report.tp
    x, y = [0.0, *curve.false_alarm_rate], [0.0, *curve.recall]
    area = sum((x[i + 1] - x[i]) * (y[i + 1] + y[i]) / 2 for i in range(len(curve)))
    assert area == pytest.approx(report.auc)


def test_cascade_rows_are_the_iqr_survivors(spark, data_dir):
    out = models.iqr_forest_cascade(spark, data_dir).toPandas()
    flagged = statistics.iqr_flag(spark, data_dir).where("is_anomaly = 1")
    complete = statistics.drop_incomplete(spark, data_dir).select("txn_id")
    assert (out.iqr_flag == 1).all()
    assert ((out.probability > 0.5).astype(int) == out.is_anomaly).all()
    ids = set(out.txn_id)
    survivors = {r[0] for r in flagged.join(complete, "txn_id").select("txn_id").collect()}
    assert survivors <= ids


def test_isolation_forest_flags_at_most_one_percent(spark, data_dir):
    out = models.iforest_flag(spark, data_dir, n_trees=50).toPandas()
    assert out.is_anomaly.sum() <= math.ceil(0.01 * len(out))
    assert ((out.score > 0) & (out.score <= 1)).all()


def test_logistic_prediction_follows_probability(spark, data_dir):
    out = models.logistic_regression(spark, data_dir).toPandas()
    assert ((out.probability > 0.5).astype(int) == out.prediction).all()
    assert set(out.split) <= {"train", "test"}
