"""Reference SQL (DuckDB dialect) for the per-batch feed views and point jobs."""

from __future__ import annotations

from cardwatch import columns as C
from cardwatch.plans.feed_sql import FEED_CTE
from cardwatch.plans.statistics_sql import FENCES_CTE, _clean, _is_nan


def _q(c: str) -> str:
    return f'"{c}"'


_FEED_VERDICTS = f"""{FEED_CTE}, {FENCES_CTE},
feed_verdicts AS (
  SELECT r.*, CAST(({" OR ".join(f"({_q(c)} < lo_{c} OR {_q(c)} > hi_{c})" for c in C.WATCHED)}) AS INTEGER) AS is_anomaly
  FROM clean_feed_rows r CROSS JOIN fence_row
)"""

_POINT_TIME = (
    "(TIMESTAMPTZ '2026-03-06 00:00:00+00' - INTERVAL 3 DAY"
    ' + to_microseconds(CAST(round("Time" * 1000000) AS BIGINT)))'
)

_POINT_COLS = f"""'fraud_detection' AS measurement, 'IQR' AS approach, {_POINT_TIME} AS point_time,
       CAST("Amount" AS DOUBLE) AS "Amount", CAST("Class" AS DOUBLE) AS "Class", CAST(is_anomaly AS DOUBLE) AS is_anomaly"""


def _batch_minmax() -> str:
    parts = []
    for c in C.MODEL_FEATURES:
        lo = f"min({_q(c)}) OVER (PARTITION BY batch_id)"
        hi = f"max({_q(c)}) OVER (PARTITION BY batch_id)"
        parts.append(f"CASE WHEN {hi} = {lo} THEN 0.5 ELSE ({_q(c)} - {lo}) / ({hi} - {lo}) END")
    return "[" + ", ".join(parts) + "]"


STREAM_BATCH_SCALE_SQL = f"""WITH {FEED_CTE}
SELECT file_name, line_no, batch_id, {_batch_minmax()} AS scaled FROM clean_feed_rows"""

_HIST_MODEL = " AND ".join(f"{_q(c)} IS NOT NULL AND NOT {_is_nan(_q(c))}" for c in C.MODEL_FEATURES)

STREAM_FROZEN_SCALE_SQL = f"""WITH {FEED_CTE},
st AS (SELECT {", ".join(f"min({_clean(c)}) AS lo_{c}, max({_clean(c)}) AS hi_{c}" for c in C.MODEL_FEATURES)}
       FROM card_history WHERE {_HIST_MODEL})
SELECT file_name, line_no, batch_id,
       [{", ".join(f"CASE WHEN hi_{c} = lo_{c} THEN 0.5 ELSE ({_q(c)} - lo_{c}) / (hi_{c} - lo_{c}) END" for c in C.MODEL_FEATURES)}] AS scaled
FROM clean_feed_rows CROSS JOIN st"""

STREAM_DRIFT_RESCALE_SQL = f"""WITH {FEED_CTE},
rule AS (SELECT start_batch, factor, "columns" AS cols FROM drift_rules WHERE rule_name = 'stream_test')
SELECT file_name, line_no, batch_id,
       {", ".join(f"CASE WHEN batch_id >= start_batch AND list_contains(cols, '{c}') THEN {_q(c)} * factor ELSE {_q(c)} END AS {_q(c)}" for c in C.WATCHED)}
FROM clean_feed_rows CROSS JOIN rule"""

STREAM_IQR_FLAG_SQL = f"""WITH {_FEED_VERDICTS}
SELECT file_name, line_no, batch_id, is_anomaly FROM feed_verdicts"""

BATCH_FLAG_RATE_SQL = f"""WITH {_FEED_VERDICTS},
per AS (SELECT batch_id, count(*) AS n_rows, count(*) FILTER (WHERE is_anomaly = 1) AS n_flagged FROM feed_verdicts GROUP BY batch_id)
SELECT CAST(f.batch_id AS BIGINT) AS batch_id, f.file_name, f.landed_at, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_flagged, 0) AS n_flagged, CASE WHEN coalesce(n_rows, 0) = 0 THEN NULL ELSE n_flagged / n_rows END AS flagged_share
FROM files f LEFT JOIN per USING (batch_id)"""

BATCH_DRIFT_PROFILE_SQL = f"""WITH {FEED_CTE}
{" UNION ALL ".join(f"SELECT batch_id, '{c}' AS column_name, count({_q(c)}) AS n, avg({_q(c)}) AS mean, stddev_samp({_q(c)}) AS stddev, min({_q(c)}) AS min, max({_q(c)}) AS max FROM clean_feed_rows GROUP BY batch_id" for c in C.WATCHED)}"""

METRIC_POINTS_SQL = f"""WITH {_FEED_VERDICTS}
SELECT file_name, line_no, {_POINT_COLS} FROM feed_verdicts"""

METRIC_SINK_SQL = f"""WITH {_FEED_VERDICTS}
SELECT batch_id, file_name, line_no, {_POINT_COLS} FROM feed_verdicts"""

POINT_STORE_COMPACT_SQL = """SELECT measurement, approach, point_time,
       arg_max_null("Amount", (written_at, is_anomaly, "Amount")) AS "Amount",
       arg_max_null("Class", (written_at, is_anomaly, "Amount")) AS "Class",
       arg_max_null(is_anomaly, (written_at, is_anomaly, "Amount")) AS is_anomaly,
       max(written_at) AS written_at
FROM point_store GROUP BY measurement, approach, point_time"""

POINT_STORE_MERGE_SQL = f"""WITH {_FEED_VERDICTS},
new_points AS (
  SELECT measurement, approach, point_time,
         arg_max_null("Amount", (batch_id, line_no)) AS "Amount", arg_max_null("Class", (batch_id, line_no)) AS "Class",
         arg_max_null(is_anomaly, (batch_id, line_no)) AS is_anomaly,
         TIMESTAMPTZ '2026-03-10 00:00:00+00' AS written_at, 'new' AS source
  FROM (SELECT batch_id, line_no, {_POINT_COLS} FROM feed_verdicts)
  GROUP BY measurement, approach, point_time
),
stored AS ({POINT_STORE_COMPACT_SQL})
SELECT * FROM new_points
UNION ALL
SELECT s.*, 'store' AS source FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM new_points n WHERE n.measurement = s.measurement AND n.approach = s.approach AND n.point_time = s.point_time)"""

APPROACH_SCOREBOARD_SQL = f"""WITH compacted AS ({POINT_STORE_COMPACT_SQL}),
tagged AS (
  SELECT *, time_bucket(INTERVAL 1 HOUR, point_time) AS hour, trim(lower(approach), ' ' || chr(9) || chr(10) || chr(13)) AS tag FROM compacted
)
SELECT hour, tag AS approach, count(*) AS n_points, count_if(is_anomaly = 1) AS n_flagged, count_if("Class" = 1) AS n_fraud,
       count_if(is_anomaly = 1 AND "Class" = 1) AS n_hit,
       count_if(is_anomaly = 1 AND "Class" = 1) / nullif(count_if(is_anomaly = 1 AND "Class" IS NOT NULL), 0) AS precision,
       count_if(is_anomaly = 1 AND "Class" = 1) / nullif(count_if("Class" = 1), 0) AS recall
FROM tagged GROUP BY hour, tag"""

_FEATURES = ", ".join(_q(c) for c in C.MODEL_FEATURES)

BATCH_DRIFT_DISTANCE_SQL = f"""WITH {FEED_CTE},
batch_values AS (
  SELECT batch_id, column_name, value, count(*) AS n
  FROM (UNPIVOT (SELECT batch_id, {_FEATURES} FROM clean_feed_rows) ON {_FEATURES} INTO NAME column_name VALUE value)
  GROUP BY ALL
),
history_values AS (
  SELECT column_name, value FROM (UNPIVOT (SELECT {_FEATURES} FROM card_history) ON {_FEATURES} INTO NAME column_name VALUE value)
  WHERE NOT isnan(value)
),
history_shares AS (
  SELECT v.column_name, v.value, count_if(h.value <= v.value) / nullif(count(h.value), 0) AS upto,
         count_if(h.value < v.value) / nullif(count(h.value), 0) AS below, count(h.value) AS n_history
  FROM (SELECT DISTINCT column_name, value FROM batch_values) v LEFT JOIN history_values h USING (column_name)
  GROUP BY v.column_name, v.value
),
batch_shares AS (
  SELECT *, sum(n) OVER (PARTITION BY batch_id, column_name ORDER BY value) AS upto, sum(n) OVER (PARTITION BY batch_id, column_name) AS n_batch
  FROM batch_values
)
SELECT batch_id, b.column_name, CAST(max(n_batch) AS BIGINT) AS n_batch, max(n_history) AS n_history,
       max(greatest(abs(b.upto / n_batch - h.upto), abs((b.upto - n) / n_batch - h.below))) AS distance
FROM batch_shares b JOIN history_shares h USING (column_name, value) GROUP BY batch_id, b.column_name"""
