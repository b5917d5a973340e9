import pytest

from cardwatch.plans import statistics as S
from cardwatch.plans import statistics_sql as Q
from tests.sql_check import assert_same

CASES = [
    (S.iqr_fences, Q.IQR_FENCES_SQL),
    (S.iqr_flag, Q.IQR_FLAG_SQL),
    (S.iqr_outliers, Q.IQR_OUTLIERS_SQL),
    (S.iqr_confusion, Q.IQR_CONFUSION_SQL),
    (S.confusion_dense, Q.CONFUSION_DENSE_SQL),
    (S.flag_counts, Q.FLAG_COUNTS_SQL),
    (S.fraud_coverage, Q.FRAUD_COVERAGE_SQL),
    (S.zscore_flag, Q.ZSCORE_FLAG_SQL),
    (S.cascade_confusion, Q.CASCADE_CONFUSION_SQL),
    (S.detector_hits, Q.DETECTOR_HITS_SQL),
    (S.roc_auc, Q.ROC_AUC_SQL),
    (S.drop_incomplete, Q.DROP_INCOMPLETE_SQL),
    (S.feature_projection, Q.FEATURE_PROJECTION_SQL),
    (S.class_filter, Q.CLASS_FILTER_SQL),
    (S.hour_of_day_job, Q.HOUR_OF_DAY_SQL),
    (S.day_period_job, Q.DAY_PERIOD_SQL),
    (S.fraud_by_period, Q.FRAUD_BY_PERIOD_SQL),
    (S.fraud_by_hour, Q.FRAUD_BY_HOUR_SQL),
    (S.preview_rows, Q.PREVIEW_ROWS_SQL),
    (S.column_moments, Q.COLUMN_MOMENTS_SQL),
    (S.profile_columns, Q.PROFILE_COLUMNS_SQL),
    (S.profile_by_segment, Q.PROFILE_BY_SEGMENT_SQL),
    (S.correlation_matrix, Q.CORRELATION_MATRIX_SQL),
    (S.class_correlation_rank, Q.CLASS_CORRELATION_RANK_SQL),
    (S.score_histogram, Q.SCORE_HISTOGRAM_SQL),
    (S.profile_flagged, Q.PROFILE_FLAGGED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_score_quantile_within_rank_error(spark, data_dir):
    import math

    import numpy as np

    row = S.score_quantile(spark, data_dir).collect()[0]
    v = np.sort(S.history(spark, data_dir).toPandas().Amount.dropna().to_numpy())
    n = len(v)
    ranks = np.flatnonzero(v == row["value"]) + 1
    assert ranks.size and ranks.max() >= math.floor(0.98 * n) and ranks.min() <= math.ceil(1.0 * n)
