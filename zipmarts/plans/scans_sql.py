"""DuckDB SQL stating what the cursor scans return, used to test them."""

from __future__ import annotations

from zipmarts.plans.models_sql import int_sql, ts_sql
from zipmarts.schemas import REQUEST_RAW_COLUMNS

_COLS = ", ".join(REQUEST_RAW_COLUMNS)

AFTER_CURSOR_SQL = f"""
SELECT {_COLS} FROM service_requests
WHERE updated_at > '2025-01-01T00:00:00.000'
   OR (updated_at = '2025-01-01T00:00:00.000' AND unique_key > '100000700')"""

CREATED_IN_2024_SQL = f"""
SELECT {_COLS} FROM service_requests
WHERE updated_at > '1970-01-01T00:00:00.000'
  AND {ts_sql('created_date')} >= TIMESTAMP '2024-01-01 00:00:00'
  AND {ts_sql('created_date')} < TIMESTAMP '2025-01-01 00:00:00'"""

_RANKED = f"""
WITH d AS (SELECT DISTINCT {_COLS} FROM service_requests),
r AS (SELECT CAST(row_number() OVER (ORDER BY updated_at, unique_key, partition_0) AS BIGINT) AS position, * FROM d)"""

CAPPED_SCAN_SQL = f"{_RANKED} SELECT position, {_COLS} FROM r WHERE position <= 3000"
PAGE_TWO_SQL = f"{_RANKED} SELECT position, {_COLS} FROM r WHERE position BETWEEN 1001 AND 2000"

NEW_ROWS_AFTER_2024_SQL = f"SELECT {_COLS} FROM service_requests WHERE {int_sql('partition_0')} > 2024"
