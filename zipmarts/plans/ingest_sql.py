"""DuckDB SQL stating what the cursor, page and landing jobs return, used to test them."""

from __future__ import annotations

from zipmarts.plans.models_sql import int_sql, ts_sql

OPEN_CURSORS_SQL = f"""
SELECT dataset, year, arg_max(cursor, saved_at) AS cursor, max(saved_at) AS saved_at,
       coalesce(arg_max(cursor, saved_at), '') <> '' AS is_open,
       {ts_sql("nullif(arg_max(cursor, saved_at), '')")} AS cursor_ts
FROM load_cursors GROUP BY dataset, year"""

_EXPECTED = """
WITH y AS (SELECT CAST(range AS VARCHAR) AS year FROM range({lo}, {hi})),
w AS (SELECT name AS dataset, year, 'raw/' || name || '/' || year || '/data.parquet' AS path FROM dataset_specs, y)"""

PENDING_LOADS_SQL = (
    _EXPECTED.format(lo=2021, hi=2027)
    + """,
c AS (SELECT dataset, year, arg_max(cursor, saved_at) AS cursor FROM load_cursors GROUP BY 1, 2)
SELECT w.dataset, w.year,
       CASE WHEN coalesce(c.cursor, '') <> '' THEN 'open_cursor'
            WHEN w.path NOT IN (SELECT path FROM landed_files) THEN 'missing' END AS reason
FROM w LEFT JOIN c USING (dataset, year)
WHERE coalesce(c.cursor, '') <> '' OR w.path NOT IN (SELECT path FROM landed_files)"""
)

SNAPSHOTS_PRESENT_SQL = (
    _EXPECTED.format(lo=2021, hi=2026)
    + """
SELECT w.dataset, w.year, f.size_bytes, f.path IS NOT NULL AS present
FROM w LEFT JOIN (SELECT path, max(size_bytes) AS size_bytes FROM landed_files GROUP BY 1) f USING (path)"""
)

PAGE_AUDIT_SQL = """
WITH k AS (SELECT dataset_id, run_year, page_number, count(*) AS responses,
                  count(*) FILTER (WHERE http_status = 200) AS ok_responses
           FROM api_pages GROUP BY 1, 2, 3),
d AS (SELECT DISTINCT dataset_id, run_year, page_number, cursor_before, body FROM api_pages WHERE http_status = 200),
dd AS (SELECT dataset_id, run_year, page_number, count(*) AS n,
              sum(coalesce(CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) END, 0)) AS records
       FROM d GROUP BY 1, 2, 3)
SELECT k.dataset_id, k.run_year, k.page_number, k.responses, k.ok_responses,
       k.responses - k.ok_responses AS failed_responses, k.ok_responses - coalesce(dd.n, 0) AS replayed,
       CAST(coalesce(dd.records, 0) AS BIGINT) AS records
FROM k LEFT JOIN dd USING (dataset_id, run_year, page_number)"""

_RECORD_TYPE = (
    '[{"unique_key":"VARCHAR","created_date":"VARCHAR","closed_date":"VARCHAR","agency":"VARCHAR",'
    '"agency_name":"VARCHAR","complaint_type":"VARCHAR","descriptor":"VARCHAR","incident_zip":"VARCHAR",'
    '"borough":"VARCHAR","status":"VARCHAR","latitude":"VARCHAR","longitude":"VARCHAR",'
    '"location":{"type":"VARCHAR","coordinates":["DOUBLE"]},"open_data_channel_type":"VARCHAR",'
    '":updated_at":"VARCHAR"}]'
)

REQUEST_RECORDS_CTE = f"""
r AS (SELECT DISTINCT run_year, page_number, cursor_before, body FROM api_pages
      WHERE dataset_id = 'p2vd-9hcz' AND http_status = 200),
e AS (SELECT run_year, page_number, unnest(from_json(body, '{_RECORD_TYPE}')) AS rec FROM r
      WHERE json_type(body) = 'ARRAY'),
recs AS (SELECT run_year, page_number, rec.unique_key, rec.created_date, rec.closed_date, rec.agency, rec.agency_name,
                rec.complaint_type, rec.descriptor, rec.incident_zip, rec.borough, rec.status, rec.latitude,
                rec.longitude, rec.location, rec.open_data_channel_type, rec[':updated_at'] AS updated_at FROM e)"""

READ_API_PAGES_SQL = f"""WITH {REQUEST_RECORDS_CTE}
SELECT page_number, unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor,
       incident_zip, borough, status, latitude, longitude, location, open_data_channel_type, updated_at FROM recs"""

BACKFILL_BY_CREATED_YEAR_SQL = f"""
WITH kept AS (
  SELECT updated_at, {ts_sql('created_date')} AS created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_key
      ORDER BY {int_sql('partition_0')} DESC NULLS LAST, updated_at DESC) AS rn FROM service_requests) WHERE rn = 1),
years AS (SELECT unnest(range(2010, 2027)) AS y)
SELECT CAST(y AS VARCHAR) AS year, count(updated_at) AS records,
       min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
FROM years LEFT JOIN kept ON created_at >= make_timestamp(y, 1, 1, 0, 0, 0) AND created_at < make_timestamp(y + 1, 1, 1, 0, 0, 0)
GROUP BY y"""

# Attempt 1 sees the responses in api_pages, attempt 2 also those in lot_pages.
CHECKED_YEARLY_RUN_SQL = """
WITH r AS (SELECT DISTINCT 1 AS source, dataset_id, page_number, cursor_before, body FROM api_pages
           WHERE http_status = 200 AND run_year = '2026'
           UNION ALL SELECT DISTINCT 2, dataset_id, page_number, cursor_before, body FROM lot_pages
           WHERE http_status = 200 AND run_year = '2026'),
n AS (SELECT name, coalesce(sum(json_array_length(body)) FILTER (WHERE source = 1), 0) AS early,
             coalesce(sum(json_array_length(body)), 0) AS late
      FROM dataset_specs LEFT JOIN r USING (dataset_id) GROUP BY name),
a AS (SELECT 1 AS attempt, sum(early) AS landed, sum(early) AS held,
             string_agg(name, ',' ORDER BY name) FILTER (WHERE early = 0) AS missing FROM n
      UNION ALL SELECT 2, coalesce(sum(late) FILTER (WHERE early = 0), 0), sum(CASE WHEN early > 0 THEN early ELSE late END),
             string_agg(name, ',' ORDER BY name) FILTER (WHERE late = 0) FROM n)
SELECT CAST(attempt AS INTEGER) AS attempt, task,
       CASE WHEN task = 'ingest' OR missing IS NULL THEN 'succeeded' WHEN task = 'check_snapshots' THEN 'failed' ELSE 'not_run' END AS status,
       CAST(CASE WHEN task = 'ingest' THEN landed WHEN task = 'check_row_counts' AND missing IS NULL THEN held END AS BIGINT) AS records,
       CASE WHEN task = 'check_snapshots' THEN missing END AS missing
FROM a, (SELECT unnest(['ingest', 'check_snapshots', 'register', 'check_row_counts']) AS task)"""

_RAW_TABLES = {"service_requests": "p2vd-9hcz", "issued_licenses": "k4mq-7trx", "tax_lots": "w8jn-3sue"}
_LAST_ROWS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, to_json(r) AS rec FROM (SELECT r FROM {t} r WHERE partition_0 = (SELECT max(partition_0) FROM {t}))"
    for t in _RAW_TABLES
)
_DATASET_TABLE = " ".join(f"WHEN '{d}' THEN '{t}'" for t, d in _RAW_TABLES.items())

# Both sides as JSON objects, taken apart into (column, value).
PULL_DRIFT_SQL = f"""
WITH b AS ({_LAST_ROWS}),
p AS (SELECT DISTINCT dataset_id, page_number, cursor_before, body
      FROM (SELECT * FROM api_pages UNION ALL BY NAME SELECT * FROM lot_pages) WHERE http_status = 200 AND run_year = '2026'),
a AS (SELECT CASE dataset_id {_DATASET_TABLE} END AS table_name, unnest(from_json(body, '["JSON"]')) AS rec
      FROM p WHERE json_type(body) = 'ARRAY'),
s AS (SELECT 'before' AS side, * FROM b UNION ALL SELECT 'after', * FROM a),
n AS (SELECT table_name, count(*) FILTER (WHERE side = 'before') AS nb, count(*) FILTER (WHERE side = 'after') AS na FROM s GROUP BY 1),
k AS (SELECT side, table_name, rec, unnest(json_keys(rec)) AS key FROM s),
v AS (SELECT side, table_name, CASE key WHEN ':updated_at' THEN 'updated_at' ELSE key END AS column_name,
             json_extract_string(rec, '$."' || key || '"') AS value FROM k WHERE key <> 'partition_0'),
c AS (SELECT table_name, column_name, count(*) FILTER (WHERE side = 'before') AS rb, count(*) FILTER (WHERE side = 'after') AS ra,
             count(value) FILTER (WHERE side = 'before') AS vb, count(value) FILTER (WHERE side = 'after') AS va FROM v GROUP BY 1, 2),
h AS (SELECT table_name, column_name, value, count(*) FILTER (WHERE side = 'before') AS b, count(*) FILTER (WHERE side = 'after') AS a
      FROM v WHERE value IS NOT NULL GROUP BY 1, 2, 3),
d AS (SELECT table_name, column_name, sum(abs(b / vb - a / va)) / 2 AS shift FROM h JOIN c USING (table_name, column_name)
      WHERE vb > 0 AND va > 0 GROUP BY 1, 2)
SELECT table_name, column_name, CASE WHEN rb = 0 THEN 'new' WHEN ra = 0 THEN 'lost' ELSE 'both' END AS presence,
       CASE WHEN vb > 0 THEN vb / nb ELSE 0.0 END::DOUBLE AS filled_before, CASE WHEN va > 0 THEN va / na ELSE 0.0 END::DOUBLE AS filled_after,
       shift AS value_shift
FROM c JOIN n USING (table_name) LEFT JOIN d USING (table_name, column_name)"""
