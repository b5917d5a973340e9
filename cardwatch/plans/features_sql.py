"""Reference SQL (DuckDB dialect) stating what the feature jobs return."""

from __future__ import annotations

from cardwatch import columns as C
from cardwatch.plans.statistics_sql import _clean, _is_nan


def _q(c: str) -> str:
    return f'"{c}"'


def _present(cols: list[str]) -> str:
    return " AND ".join(f"{_q(c)} IS NOT NULL AND NOT {_is_nan(_q(c))}" for c in cols)


_ALL = ", ".join(_q(c) for c in C.TRANSACTION_COLUMNS)
_MODEL_ROWS = f"model_rows AS (SELECT * FROM card_history WHERE {_present(C.MODEL_FEATURES)})"


def _minmax_list(source_stats: str) -> str:
    parts = []
    for c in C.MODEL_FEATURES:
        lo, hi = f"{source_stats}.lo_{c}", f"{source_stats}.hi_{c}"
        parts.append(f"CASE WHEN {hi} = {lo} THEN 0.5 ELSE ({_q(c)} - {lo}) / ({hi} - {lo}) END")
    return "[" + ", ".join(parts) + "]"


def _minmax_stats(source: str) -> str:
    return "SELECT " + ", ".join(f"min({_clean(c)}) AS lo_{c}, max({_clean(c)}) AS hi_{c}" for c in C.MODEL_FEATURES) + f" FROM {source}"


ASSEMBLE_FEATURES_SQL = f"""WITH {_MODEL_ROWS}
SELECT txn_id, [{", ".join(_q(c) for c in C.MODEL_FEATURES)}] AS features, "Class" FROM model_rows"""

MINMAX_SCALE_SQL = f"""WITH {_MODEL_ROWS}, st AS ({_minmax_stats("model_rows")})
SELECT txn_id, {_minmax_list("st")} AS scaled FROM model_rows CROSS JOIN st"""

STANDARD_SCALE_SQL = f"""WITH r AS (SELECT * FROM card_history WHERE {_present(C.KMEANS_COLUMNS)}),
st AS (SELECT {", ".join(f"stddev_samp({_q(c)}) AS s_{c}" for c in C.KMEANS_COLUMNS)} FROM r)
SELECT txn_id, [{", ".join(f"CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN 0.0 ELSE {_q(c)} / s_{c} END" for c in C.KMEANS_COLUMNS)}] AS scaled
FROM r CROSS JOIN st"""

_OVERSAMPLE = """counts AS (
  SELECT count(*) FILTER (WHERE "Class" = 0) AS n, count(*) FILTER (WHERE "Class" = 1) AS f FROM {src}
),
fraud_rank AS (SELECT txn_id, row_number() OVER (ORDER BY txn_id) AS rk FROM {src} WHERE "Class" = 1),
with_copies AS (
  SELECT s.*, CASE WHEN s."Class" = 1 AND counts.f < counts.n
                   THEN counts.n // counts.f + CASE WHEN fraud_rank.rk <= counts.n % counts.f THEN 1 ELSE 0 END
                   ELSE 1 END AS k
  FROM {src} s CROSS JOIN counts LEFT JOIN fraud_rank USING (txn_id)
),
balanced AS (SELECT * EXCLUDE (k, copy_no), CAST(copy_no AS INTEGER) AS copy_no FROM (SELECT *, unnest(range(k)) AS copy_no FROM with_copies))"""

RANDOM_OVERSAMPLE_SQL = f"""WITH {_OVERSAMPLE.format(src="card_history")}
SELECT txn_id, copy_no, {_ALL} FROM balanced"""

CLASS_BALANCE_SQL = f"""WITH {_OVERSAMPLE.format(src="card_history")},
stages AS (
  SELECT 'before' AS stage, count(*) FILTER (WHERE "Class" = 0) AS n_legit, count(*) FILTER (WHERE "Class" = 1) AS n_fraud FROM card_history
  UNION ALL
  SELECT 'after', count(*) FILTER (WHERE "Class" = 0), count(*) FILTER (WHERE "Class" = 1) FROM balanced
)
SELECT stage, n_legit, n_fraud, n_legit - n_fraud AS deficit,
       CASE WHEN n_fraud = 0 THEN NULL ELSE (n_legit - n_fraud) / n_fraud END AS deficit_ratio FROM stages"""

PREPARE_TRAINING_SQL = f"""WITH {_MODEL_ROWS}, {_OVERSAMPLE.format(src="model_rows")},
st AS ({_minmax_stats("balanced")})
SELECT txn_id, copy_no, "Class", [{", ".join(_q(c) for c in C.MODEL_FEATURES)}] AS features, {_minmax_list("st")} AS scaled
FROM balanced CROSS JOIN st"""

_BATCHED = f"""complete AS (SELECT * FROM card_history WHERE {_present(C.TRANSACTION_COLUMNS)}),
positioned AS (SELECT *, row_number() OVER (ORDER BY txn_id) - 1 AS position FROM complete)"""

RESCALE_FROM_BATCH_SQL = f"""WITH {_BATCHED},
rule AS (SELECT start_batch, factor, "columns" AS cols FROM drift_rules WHERE rule_name = 'feed_replay'),
b AS (SELECT *, CAST(position // 1000 AS BIGINT) AS batch_id FROM positioned)
SELECT txn_id, batch_id,
       {", ".join(f"CASE WHEN batch_id >= rule.start_batch AND list_contains(rule.cols, '{c}') THEN {_q(c)} * rule.factor ELSE {_q(c)} END AS {_q(c)}" if c != C.LABEL else f"CASE WHEN batch_id >= rule.start_batch AND list_contains(rule.cols, '{c}') THEN CAST({_q(c)} * rule.factor AS INTEGER) ELSE {_q(c)} END AS {_q(c)}" for c in C.TRANSACTION_COLUMNS)}
FROM b CROSS JOIN rule"""

CHUNKED_EXPORT_SQL = f"""WITH {_BATCHED}
SELECT txn_id, CAST(position AS BIGINT) AS position, CAST(position // 1000 AS BIGINT) AS chunk_id FROM positioned"""
