import pytest

from cardwatch.plans import batches as P
from cardwatch.plans import batches_sql as Q
from cardwatch.plans import feed as FP
from tests.sql_check import assert_same

CASES = [
    (P.stream_batch_scale, Q.STREAM_BATCH_SCALE_SQL),
    (P.stream_frozen_scale, Q.STREAM_FROZEN_SCALE_SQL),
    (P.stream_drift_rescale, Q.STREAM_DRIFT_RESCALE_SQL),
    (P.batch_flag_rate, Q.BATCH_FLAG_RATE_SQL),
    (P.batch_drift_profile, Q.BATCH_DRIFT_PROFILE_SQL),
    (P.metric_points, Q.METRIC_POINTS_SQL),
    (P.metric_sink, Q.METRIC_SINK_SQL),
    (P.point_store_compact, Q.POINT_STORE_COMPACT_SQL),
    (P.approach_scoreboard, Q.APPROACH_SCOREBOARD_SQL),
    (P.batch_drift_distance, Q.BATCH_DRIFT_DISTANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_batch_verdicts_match_reference(spark, data_dir):
    v = P.feed_iqr_verdicts(spark, data_dir).select("file_name", "line_no", "batch_id", "is_anomaly")
    assert_same(v, Q.STREAM_IQR_FLAG_SQL, data_dir)
