"""Reference SQL (DuckDB dialect) stating what the feed jobs return."""

from __future__ import annotations

from cardwatch import columns as C

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_HEADER = C.HEADER_LINE


def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _number(x: str) -> str:
    return f"CASE WHEN regexp_full_match({_trim(x)}, '{_NUMBER}') THEN CAST({_trim(x)} AS DOUBLE) END"


def _typed(i: int, c: str) -> str:
    v = _number(f"fields[{i + 1}]")
    if c == C.LABEL:
        return f'CAST(CASE WHEN {v} = 0 THEN 0 WHEN {v} = 1 THEN 1 END AS INTEGER) AS "{c}"'
    return f'{v} AS "{c}"'


# Landings, accepted files with their batch ids, and split data lines.
FEED_CTE = rf"""
landings AS (
  SELECT file_name, landed_at, max(CASE WHEN line_no = 0 THEN line END) AS header
  FROM feed_lines GROUP BY file_name, landed_at
),
landings_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY landed_at) AS landing_no,
         coalesce(regexp_replace(regexp_replace(header, '\r$', ''), '^' || chr(65279), '') = '{_HEADER}', false) AS header_ok
  FROM landings
),
files AS (
  SELECT file_name, landed_at, row_number() OVER (ORDER BY landed_at, file_name) - 1 AS batch_id
  FROM landings_ranked WHERE landing_no = 1 AND header_ok
),
data_lines AS (
  SELECT l.file_name, l.landed_at, l.line_no, l.line, f.batch_id, regexp_replace(l.line, '\r$', '') AS text
  FROM feed_lines l JOIN files f USING (file_name, landed_at)
  WHERE l.line_no > 0 AND regexp_replace(l.line, '\r$', '') <> ''
),
split_lines AS (
  SELECT *, len(fields) AS n_fields FROM (
    SELECT *, list_transform(
             CASE WHEN contains(text, '"') THEN regexp_extract_all(text || ',', '((?:"[^"]*"|[^,"])*),', 1)
                  ELSE string_split(text, ',') END,
             lambda f: regexp_replace(f, '^\s*"(.*)"\s*$', '\1')) AS fields
    FROM data_lines)
),
feed_rows AS (
  SELECT file_name, line_no, CAST(batch_id AS BIGINT) AS batch_id,
         {", ".join(_typed(i, c) for i, c in enumerate(C.TRANSACTION_COLUMNS))}
  FROM split_lines WHERE n_fields = {len(C.TRANSACTION_COLUMNS)}
),
clean_feed_rows AS (
  SELECT * FROM feed_rows WHERE {" AND ".join(f'"{c}" IS NOT NULL' for c in C.KMEANS_COLUMNS)}
)"""

STREAM_CSV_SOURCE_SQL = f"WITH {FEED_CTE} SELECT * FROM feed_rows"

FEED_VALIDATION_SQL = f"""WITH {FEED_CTE}
SELECT file_name, landed_at, CAST(NULL AS INTEGER) AS line_no, 'relanded' AS reason,
       CAST(NULL AS INTEGER) AS n_fields, CAST(NULL AS VARCHAR) AS line
FROM landings_ranked WHERE landing_no > 1
UNION ALL
SELECT file_name, landed_at, 0, 'bad_header', NULL, header FROM landings_ranked WHERE landing_no = 1 AND NOT header_ok
UNION ALL
SELECT file_name, landed_at, line_no, 'field_count', CAST(n_fields AS INTEGER), line FROM split_lines WHERE n_fields <> 31"""

COERCE_NUMERIC_SQL = f"""WITH {FEED_CTE}
SELECT file_name, line_no, CAST(pos AS INTEGER) AS position,
       ['{"', '".join(C.TRANSACTION_COLUMNS)}'][pos] AS column_name, cell, {_number("cell")} AS value
FROM (SELECT file_name, line_no, unnest(fields) AS cell, unnest(range(1, 32)) AS pos FROM split_lines WHERE n_fields = 31)"""

CSV_SCAN_SQL = f"""WITH {FEED_CTE},
cells AS (
  SELECT pos, {_trim("cell")} AS t
  FROM (SELECT unnest(fields) AS cell, unnest(range(1, 32)) AS pos FROM split_lines WHERE n_fields = 31)
),
per_col AS (
  SELECT pos, count(*) AS n_cells, count(*) FILTER (WHERE t = '') AS n_empty,
         count(*) FILTER (WHERE t <> '' AND NOT (regexp_full_match(t, '{_NUMBER}') OR lower(t) = 'nan')) AS n_not_number,
         count(*) FILTER (WHERE t <> '') AS n_non_empty,
         count(*) FILTER (WHERE t <> '' AND regexp_full_match(t, '[+-]?[0-9]+')
                          AND TRY_CAST(t AS BIGINT) BETWEEN -2147483648 AND 2147483647) AS n_int
  FROM cells GROUP BY pos
)
SELECT CAST(p.pos AS INTEGER) AS position, ['{"', '".join(C.TRANSACTION_COLUMNS)}'][p.pos] AS column_name,
       CASE WHEN coalesce(n_non_empty, 0) = 0 THEN 'STRING' WHEN n_int = n_non_empty THEN 'INT'
            WHEN n_not_number = 0 THEN 'DOUBLE' ELSE 'STRING' END AS inferred_type,
       coalesce(n_cells, 0) AS n_cells, coalesce(n_empty, 0) AS n_empty, coalesce(n_not_number, 0) AS n_not_number
FROM (SELECT range AS pos FROM range(1, 32)) p LEFT JOIN per_col USING (pos)"""
