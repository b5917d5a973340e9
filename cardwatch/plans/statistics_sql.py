"""Reference SQL (DuckDB dialect) stating what the statistics jobs return.

Each constant is a complete query over the tables registered as views under
their own names; the test suite runs them in DuckDB and compares the results
with the Spark jobs in ``cardwatch.plans.statistics``.
"""

from __future__ import annotations

from cardwatch import columns as C


# NaN is tested through its text form: DuckDB may fold isnan() to false from
# Parquet statistics that do not record NaN.
def _is_nan(x: str) -> str:
    return f"lower(CAST({x} AS VARCHAR)) LIKE '%nan'"


def _clean(c: str) -> str:
    return f"CASE WHEN {_is_nan(chr(34) + c + chr(34))} THEN NULL ELSE \"{c}\" END"


_PRESENT_31 = " AND ".join(f'"{c}" IS NOT NULL AND NOT {_is_nan(chr(34) + c + chr(34))}' for c in C.TRANSACTION_COLUMNS)
_HISTORY_COLS = ", ".join(f'"{c}"' for c in [C.TXN_ID, *C.TRANSACTION_COLUMNS])

# Exact 1.5-IQR fences: quartiles are observed values at ranks ceil(p n).
FENCES_CTE = f"""
watched_values AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS feature, {_clean(c)} AS x FROM card_history" for c in C.WATCHED)}
),
ranked_values AS (
  SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) AS rk,
         count(*) OVER (PARTITION BY feature) AS n
  FROM watched_values WHERE x IS NOT NULL
),
quartiles AS (
  SELECT feature,
         max(CASE WHEN rk = ceil(0.25 * n) THEN x END) AS q1,
         max(CASE WHEN rk = ceil(0.75 * n) THEN x END) AS q3
  FROM ranked_values GROUP BY feature
),
fences AS (
  SELECT feature, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
  FROM quartiles
),
fence_row AS (
  SELECT {", ".join(f"max(CASE WHEN feature = '{c}' THEN lower END) AS lo_{c}, max(CASE WHEN feature = '{c}' THEN upper END) AS hi_{c}" for c in C.WATCHED)}
  FROM fences
),
verdicts AS (
  SELECT h.*, CAST(({" OR ".join(f"({_clean(c)} < lo_{c} OR {_clean(c)} > hi_{c})" for c in C.WATCHED)}) AS INTEGER) AS is_anomaly
  FROM card_history h CROSS JOIN fence_row
)"""

IQR_FENCES_SQL = f"WITH {FENCES_CTE} SELECT feature, q1, q3, iqr, lower, upper FROM fences"

IQR_FLAG_SQL = f"WITH {FENCES_CTE} SELECT txn_id, is_anomaly FROM verdicts"

IQR_OUTLIERS_SQL = f"WITH {FENCES_CTE} SELECT {_HISTORY_COLS} FROM verdicts WHERE is_anomaly = 1"

IQR_CONFUSION_SQL = f"""WITH {FENCES_CTE}
SELECT "Class", is_anomaly, count(*) AS n FROM verdicts GROUP BY "Class", is_anomaly"""

CONFUSION_DENSE_SQL = f"""WITH {FENCES_CTE}
SELECT a.actual,
       (SELECT count(*) FROM verdicts v WHERE v."Class" = a.actual AND v.is_anomaly = 0) AS pred_0,
       (SELECT count(*) FROM verdicts v WHERE v."Class" = a.actual AND v.is_anomaly = 1) AS pred_1
FROM (SELECT 0 AS actual UNION ALL SELECT 1) a"""

FLAG_COUNTS_SQL = f"""WITH {FENCES_CTE}
SELECT is_anomaly, count(*) AS n FROM verdicts GROUP BY is_anomaly ORDER BY is_anomaly NULLS FIRST"""

FRAUD_COVERAGE_SQL = f"""WITH {FENCES_CTE}
SELECT txn_id, "Amount", "V11", "V4", "V2", CASE WHEN is_anomaly = 1 THEN 1 ELSE 0 END AS caught
FROM verdicts WHERE "Class" = 1"""

_AMOUNT_STATS = f"""amount_stats AS (
  SELECT avg({_clean('Amount')}) AS m, stddev_samp({_clean('Amount')}) AS s FROM card_history
)"""

ZSCORE_FLAG_SQL = f"""WITH {_AMOUNT_STATS}
SELECT txn_id,
       CASE WHEN s IS NULL OR s = 0 THEN NULL ELSE ({_clean('Amount')} - m) / s END AS zscore_Amount,
       CASE WHEN {_clean('Amount')} IS NULL THEN NULL
            WHEN s IS NULL OR s = 0 THEN 0
            WHEN abs(({_clean('Amount')} - m) / s) > 3 THEN 1 ELSE 0 END AS is_fraud
FROM card_history CROSS JOIN amount_stats"""

CASCADE_CONFUSION_SQL = f"""WITH {FENCES_CTE},
passed_stats AS (
  SELECT avg({_clean('Amount')}) AS m, stddev_samp({_clean('Amount')}) AS s FROM verdicts WHERE is_anomaly = 1
),
staged AS (
  SELECT "Class", is_anomaly,
         CASE WHEN is_anomaly = 1 THEN
           CASE WHEN {_clean('Amount')} IS NULL THEN NULL
                WHEN s IS NULL OR s = 0 THEN 0
                WHEN abs(({_clean('Amount')} - m) / s) > 3 THEN 1 ELSE 0 END
         END AS is_fraud
  FROM verdicts CROSS JOIN passed_stats
)
SELECT "Class", is_fraud, is_anomaly, count(*) AS n FROM staged GROUP BY ALL"""

DETECTOR_HITS_SQL = f"""WITH {FENCES_CTE}, {_AMOUNT_STATS},
both_flags AS (
  SELECT "Class", is_anomaly,
         CASE WHEN {_clean('Amount')} IS NULL THEN NULL WHEN s IS NULL OR s = 0 THEN 0
              WHEN abs(({_clean('Amount')} - m) / s) > 3 THEN 1 ELSE 0 END AS zs
  FROM verdicts CROSS JOIN amount_stats
),
per_approach AS (
  SELECT 'IQR' AS approach, count(*) FILTER (WHERE is_anomaly = 1) AS n_flagged,
         count(*) FILTER (WHERE is_anomaly = 1 AND "Class" = 1) AS n_hit,
         count(*) FILTER (WHERE "Class" = 1) AS n_fraud FROM both_flags
  UNION ALL
  SELECT 'ZScore', count(*) FILTER (WHERE zs = 1), count(*) FILTER (WHERE zs = 1 AND "Class" = 1),
         count(*) FILTER (WHERE "Class" = 1) FROM both_flags
)
SELECT approach, n_flagged, n_hit, n_fraud,
       CASE WHEN n_flagged = 0 THEN NULL ELSE n_hit / n_flagged END AS precision,
       CASE WHEN n_fraud = 0 THEN NULL ELSE n_hit / n_fraud END AS recall
FROM per_approach"""

ROC_AUC_SQL = f"""WITH {FENCES_CTE}, {_AMOUNT_STATS},
scores AS (
  SELECT 'iqr_flag' AS scorer, CAST(is_anomaly AS DOUBLE) AS score, "Class" FROM verdicts
  UNION ALL
  SELECT 'abs_zscore_Amount', CASE WHEN s IS NULL OR s = 0 THEN NULL ELSE abs(({_clean('Amount')} - m) / s) END, "Class"
  FROM card_history CROSS JOIN amount_stats
),
used AS (SELECT * FROM scores WHERE score IS NOT NULL),
per_score AS (
  SELECT scorer, score, count(*) FILTER (WHERE "Class" = 1) AS pos, count(*) FILTER (WHERE "Class" = 0) AS neg
  FROM used GROUP BY scorer, score
),
cum AS (
  SELECT scorer, score, pos, neg,
         coalesce(sum(neg) OVER (PARTITION BY scorer ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_score
)
SELECT scorer, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM cum GROUP BY scorer"""

DROP_INCOMPLETE_SQL = f"SELECT {_HISTORY_COLS} FROM card_history WHERE {_PRESENT_31}"

FEATURE_PROJECTION_SQL = (
    "SELECT txn_id, " + ", ".join(f'"{c}"' for c in C.MODEL_FEATURES) + ', "Class" FROM card_history'
)

CLASS_FILTER_SQL = f'SELECT {_HISTORY_COLS} FROM card_history WHERE "Class" = 1'

_HOUR = (
    'CAST(trunc(fmod("Time", 86400.0) / 3600.0) AS INTEGER)'
)

HOUR_OF_DAY_SQL = f'SELECT txn_id, "Time", {_HOUR} AS "Hour" FROM card_history'

_PERIOD = """CASE WHEN "Hour" >= 0 AND "Hour" < 6 THEN 'Night'
     WHEN "Hour" >= 6 AND "Hour" < 12 THEN 'Morning'
     WHEN "Hour" >= 12 AND "Hour" < 18 THEN 'Afternoon' ELSE 'Evening' END"""

DAY_PERIOD_SQL = f"""SELECT txn_id, "Hour", {_PERIOD} AS "TimePeriod"
FROM (SELECT txn_id, {_HOUR} AS "Hour" FROM card_history)"""

FRAUD_BY_PERIOD_SQL = f"""WITH p AS (
  SELECT {_PERIOD} AS "TimePeriod", "Class" FROM (SELECT {_HOUR} AS "Hour", "Class" FROM card_history)
), names AS (
  SELECT * FROM (VALUES ('Night'), ('Morning'), ('Afternoon'), ('Evening')) t("TimePeriod")
)
SELECT n."TimePeriod", count(p."TimePeriod") AS n_txn, count(*) FILTER (WHERE p."Class" = 1) AS n_fraud
FROM names n LEFT JOIN p ON n."TimePeriod" = p."TimePeriod" GROUP BY n."TimePeriod\""""

FRAUD_BY_HOUR_SQL = f"""WITH c AS (
  SELECT {_HOUR} AS "Hour", count(*) AS n_txn, count(*) FILTER (WHERE "Class" = 1) AS n_fraud
  FROM card_history GROUP BY 1
)
SELECT h."Hour", coalesce(c.n_txn, 0) AS n_txn, coalesce(c.n_fraud, 0) AS n_fraud
FROM (SELECT CAST(range AS INTEGER) AS "Hour" FROM range(24)) h LEFT JOIN c ON h."Hour" = c."Hour"
UNION ALL
SELECT "Hour", n_txn, n_fraud FROM c WHERE "Hour" IS NULL OR "Hour" < 0 OR "Hour" > 23"""

PREVIEW_ROWS_SQL = f"""SELECT * FROM (SELECT 'first' AS end_name, {_HISTORY_COLS} FROM card_history ORDER BY txn_id LIMIT 5)
UNION ALL
SELECT * FROM (SELECT 'last' AS end_name, {_HISTORY_COLS} FROM card_history ORDER BY txn_id DESC LIMIT 5)"""


def _profile_select(cols: list[str], source: str, group: str | None = None) -> str:
    parts = []
    for c in cols:
        x = _clean(c) if c != C.LABEL else f'CAST("{c}" AS DOUBLE)'
        g = f"{group}, " if group else ""
        parts.append(
            f"SELECT {g}'{c}' AS column_name, count({x}) AS n, avg({x}) AS mean, stddev_samp({x}) AS stddev, "
            f"min({x}) AS min, max({x}) AS max FROM {source}" + (f" GROUP BY {group}" if group else "")
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_MOMENTS_SQL = (
    "SELECT column_name, n, mean, stddev FROM (" + _profile_select(C.MODEL_FEATURES, "card_history") + ")"
)

PROFILE_COLUMNS_SQL = _profile_select(C.TRANSACTION_COLUMNS, "card_history")

PROFILE_BY_SEGMENT_SQL = f"""WITH {FENCES_CTE},
seg AS (
  SELECT 'Class' AS segment_name, "Class" AS segment_value, * EXCLUDE (is_anomaly) FROM verdicts
  UNION ALL
  SELECT 'is_anomaly', is_anomaly, * EXCLUDE (is_anomaly) FROM verdicts
)
{_profile_select(C.TRANSACTION_COLUMNS, "seg", "segment_name, segment_value")}"""


_LONG_VALUES = f"""long_values AS (
  SELECT txn_id, col, CASE WHEN {_is_nan("x")} THEN NULL ELSE x END AS x FROM (
    UNPIVOT (SELECT txn_id, {", ".join(f'CAST("{c}" AS DOUBLE) AS "{c}"' for c in C.TRANSACTION_COLUMNS)} FROM card_history)
    ON {", ".join(f'"{c}"' for c in C.TRANSACTION_COLUMNS)} INTO NAME col VALUE x)
),
pair_corr AS (
  SELECT a.col AS col_a, b.col AS col_b, count(*) AS n,
         CASE WHEN var_samp(a.x) > 0 AND var_samp(b.x) > 0 THEN corr(a.x, b.x) END AS corr
  FROM long_values a JOIN long_values b USING (txn_id)
  WHERE a.x IS NOT NULL AND b.x IS NOT NULL GROUP BY a.col, b.col
)"""

CORRELATION_MATRIX_SQL = f"WITH {_LONG_VALUES} SELECT col_a, col_b, n, corr FROM pair_corr"

CLASS_CORRELATION_RANK_SQL = f"""WITH {_LONG_VALUES}
SELECT col_a AS column_name, corr,
       CAST(row_number() OVER (ORDER BY abs(corr) DESC NULLS LAST, col_a) AS INTEGER) AS corr_rank
FROM pair_corr WHERE col_b = 'Class' AND col_a <> 'Class'"""

SCORE_HISTOGRAM_SQL = f"""WITH v AS (
  SELECT CAST("Class" AS INTEGER) AS grp, {_clean('Amount')} AS x FROM card_history
), r AS (
  SELECT grp, min(x) AS lo, max(x) AS hi FROM v WHERE x IS NOT NULL GROUP BY grp
), b AS (
  SELECT v.grp, CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor((x - lo) / (hi - lo) * 50) AS INTEGER), 49) END AS bin
  FROM v JOIN r USING (grp) WHERE x IS NOT NULL
), c AS (SELECT grp, bin, count(*) AS n FROM b GROUP BY grp, bin)
SELECT r.grp, CAST(g.bin AS INTEGER) AS bin, lo + g.bin * (hi - lo) / 50 AS bin_lo,
       lo + (g.bin + 1) * (hi - lo) / 50 AS bin_hi, coalesce(c.n, 0) AS n
FROM r CROSS JOIN (SELECT range AS bin FROM range(50)) g
LEFT JOIN c ON c.grp = r.grp AND c.bin = g.bin"""


def _flagged_profile(c: str) -> str:
    x = _clean(c) if c != C.LABEL else f'CAST("{c}" AS DOUBLE)'
    return (
        f"SELECT '{c}' AS column_name, count({x}) AS n, avg({x}) AS mean, stddev_samp({x}) AS stddev, "
        f"min({x}) AS min, max({x}) AS max, quantile_cont({x}, 0.25) AS q25, quantile_cont({x}, 0.5) AS q50, "
        f"quantile_cont({x}, 0.75) AS q75 FROM flagged"
    )


PROFILE_FLAGGED_SQL = f"""WITH {FENCES_CTE},
flagged AS (SELECT * FROM verdicts WHERE is_anomaly = 1)
{" UNION ALL ".join(_flagged_profile(c) for c in C.TRANSACTION_COLUMNS)}"""
