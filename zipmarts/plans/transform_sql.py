"""DuckDB SQL stating what the persisted transform and refresh jobs return, used to test them."""

from __future__ import annotations

from zipmarts.plans.models_sql import (
    LOT_TYPED_SELECT,
    REQUEST_COLUMNS_SQL,
    STG_ISSUED_LICENSES_SELECT,
    double_sql,
    int_sql,
    mart_ctes,
    ts_sql,
    zip_sql,
)
from zipmarts.schemas import LICENSE_RAW_COLUMNS, LOT_RAW_COLUMNS

YEAR_BY_YEAR_SQL = f"""
WITH k AS (SELECT DISTINCT unique_key, {int_sql('partition_0')} AS y FROM service_requests
           WHERE {int_sql('partition_0')} IS NOT NULL),
f AS (SELECT unique_key, min(y) AS first FROM k GROUP BY 1),
steps AS (SELECT k.y, count(*) FILTER (WHERE k.y = f.first) AS keys_inserted,
                 count(*) FILTER (WHERE k.y > f.first) AS keys_updated
          FROM k JOIN f USING (unique_key) GROUP BY k.y)
SELECT CAST(y AS INTEGER) AS extract_date, keys_inserted, keys_updated,
       (SELECT count(*) FROM f WHERE f.first <= steps.y) AS rows_after
FROM steps"""

# Records of the next request pull with their page number and position in the array.
_PULL_2026 = """
pr AS (SELECT DISTINCT run_year, page_number, cursor_before, body FROM api_pages
       WHERE dataset_id = '{dataset}' AND http_status = 200 AND run_year = '2026' AND json_type(body) = 'ARRAY'),
pe AS (SELECT page_number, unnest(from_json(body, '{record_type}')) AS rec,
              unnest(range(CAST(json_array_length(body) AS BIGINT))) AS record_index FROM pr)"""

_REQUEST_TYPE = (
    '[{"unique_key":"VARCHAR","created_date":"VARCHAR","closed_date":"VARCHAR","agency":"VARCHAR",'
    '"agency_name":"VARCHAR","complaint_type":"VARCHAR","descriptor":"VARCHAR","incident_zip":"VARCHAR",'
    '"borough":"VARCHAR","status":"VARCHAR","latitude":"VARCHAR","longitude":"VARCHAR",":updated_at":"VARCHAR"}]'
)

_LICENSE_KEYS = [c for c in LICENSE_RAW_COLUMNS if c != "partition_0"]
_LICENSE_TYPE = "[{" + ",".join(f'"{c}":"VARCHAR"' for c in _LICENSE_KEYS) + "}]"


def _requests_with_pull() -> str:
    return f"""
{_PULL_2026.format(dataset='p2vd-9hcz', record_type=_REQUEST_TYPE)},
req_all AS (
  SELECT unique_key AS request_id, {ts_sql('created_date')} AS created_at, {ts_sql('closed_date')} AS closed_at,
         agency, agency_name, complaint_type, descriptor AS complaint_descriptor, {zip_sql('incident_zip')} AS zip_code,
         borough, status AS request_status, {double_sql('latitude')} AS latitude, {double_sql('longitude')} AS longitude,
         {int_sql('partition_0')} AS extract_date, updated_at, NULL::INTEGER AS page_number, NULL::INTEGER AS record_index
  FROM service_requests
  UNION ALL
  SELECT rec.unique_key, {ts_sql('rec.created_date')}, {ts_sql('rec.closed_date')}, rec.agency, rec.agency_name,
         rec.complaint_type, rec.descriptor, {zip_sql('rec.incident_zip')}, rec.borough, rec.status,
         {double_sql('rec.latitude')}, {double_sql('rec.longitude')}, 2026, rec[':updated_at'],
         page_number, CAST(record_index AS INTEGER)
  FROM pe),
stg_311_requests AS (
  SELECT {REQUEST_COLUMNS_SQL} FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY extract_date DESC NULLS LAST,
      updated_at DESC NULLS LAST, page_number DESC NULLS LAST, record_index DESC NULLS LAST) AS rn
    FROM req_all WHERE request_id IS NOT NULL) WHERE rn = 1)"""


REFRESH_WITH_NEW_PULL_SQL = f"""
WITH {_requests_with_pull()}
SELECT zip_code, borough, count(*) AS complaint_count, count(DISTINCT complaint_type) AS distinct_complaint_types
FROM stg_311_requests WHERE zip_code IS NOT NULL GROUP BY 1, 2"""

_LICENSE_PULL = _PULL_2026.replace("pr AS", "lr AS").replace("pe AS", "le AS").replace("FROM pr)", "FROM lr)")

ANNUAL_REFRESH_SQL = f"""
WITH {_requests_with_pull()},
{_LICENSE_PULL.format(dataset='k4mq-7trx', record_type=_LICENSE_TYPE)},
issued_licenses_all AS (
  SELECT {', '.join(LICENSE_RAW_COLUMNS)} FROM issued_licenses
  UNION ALL SELECT {', '.join('rec.' + c for c in _LICENSE_KEYS)}, '2026' FROM le),
stg_issued_licenses AS ({STG_ISSUED_LICENSES_SELECT.replace('FROM issued_licenses', 'FROM issued_licenses_all')}),
lot_typed AS ({LOT_TYPED_SELECT}),
stg_pluto AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY bbl ORDER BY extract_date DESC NULLS LAST) AS rn
    FROM lot_typed WHERE bbl IS NOT NULL) WHERE rn = 1),
active_licenses AS (SELECT * FROM stg_issued_licenses WHERE license_status = 'Active' AND zip_code IS NOT NULL),
{mart_ctes()}
SELECT 'stg_issued_licenses' AS model, count(*) AS row_count FROM stg_issued_licenses
UNION ALL SELECT 'stg_311_requests', count(*) FROM stg_311_requests
UNION ALL SELECT 'stg_pluto', count(*) FROM stg_pluto
UNION ALL SELECT 'mart_business_density_by_zip', count(*) FROM mart_business_density_by_zip
UNION ALL SELECT 'mart_complaints_by_zip', count(*) FROM mart_complaints_by_zip
UNION ALL SELECT 'mart_resident_units', count(*) FROM mart_resident_units
UNION ALL SELECT 'mart_business_complaint_per_zip', count(*) FROM mart_business_complaint_per_zip
UNION ALL SELECT 'mart_complaint_by_land_value', count(*) FROM mart_complaint_by_land_value"""

YEARLY_INGEST_2026_SQL = """
WITH r AS (SELECT DISTINCT dataset_id, page_number, cursor_before, body FROM api_pages
           WHERE http_status = 200 AND run_year = '2026'),
n AS (SELECT dataset_id, CAST(sum(CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) ELSE 0 END) AS BIGINT) AS records
      FROM r GROUP BY 1),
c AS (SELECT dataset, arg_max(cursor, saved_at) AS cursor FROM load_cursors WHERE year = '2026' GROUP BY 1),
s AS (SELECT d.name AS dataset, '2026' AS year,
             ('raw/' || d.name || '/2026/data.parquet') IN (SELECT path FROM landed_files)
               AND coalesce(c.cursor, '') = '' AS skip, coalesce(n.records, 0) AS records
      FROM dataset_specs d LEFT JOIN n USING (dataset_id) LEFT JOIN c ON c.dataset = d.name)
SELECT dataset, year, CASE WHEN skip THEN 0 ELSE records END AS records,
       CASE WHEN skip THEN 'skipped' WHEN records > 0 THEN 'loaded' ELSE 'missing' END AS status
FROM s"""

_LOT_KEYS = [c for c in LOT_RAW_COLUMNS if c != "partition_0"]
_LOT_TYPE = "[{" + ",".join(f'"{c}":"VARCHAR"' for c in _LOT_KEYS) + "}]"


def _zip_measures(when: str, requests: str, licenses: str, lots: str) -> str:
    return f"""
c_{when} AS (SELECT zip_code, count(*) AS complaints_{when} FROM {requests} WHERE zip_code IS NOT NULL GROUP BY 1),
b_{when} AS (SELECT zip_code, count(DISTINCT business_id) AS businesses_{when} FROM {licenses}
             WHERE license_status = 'Active' AND zip_code IS NOT NULL GROUP BY 1),
l_{when} AS (SELECT zip_code, CAST(sum(residential_units) AS BIGINT) AS residential_units_{when},
                    sum(assessed_total_value) AS assessed_value_{when} FROM {lots} WHERE zip_code IS NOT NULL GROUP BY 1)"""


REFRESH_EFFECT_SQL = f"""
WITH {_requests_with_pull()},
{_LICENSE_PULL.format(dataset='k4mq-7trx', record_type=_LICENSE_TYPE)},
issued_licenses_all AS (
  SELECT {', '.join(LICENSE_RAW_COLUMNS)} FROM issued_licenses
  UNION ALL SELECT {', '.join('rec.' + c for c in _LICENSE_KEYS)}, '2026' FROM le),
lic_before AS ({STG_ISSUED_LICENSES_SELECT}),
lic_after AS ({STG_ISSUED_LICENSES_SELECT.replace('FROM issued_licenses', 'FROM issued_licenses_all')}),
req_before AS (SELECT * FROM req_all WHERE page_number IS NULL QUALIFY row_number() OVER (
  PARTITION BY request_id ORDER BY extract_date DESC NULLS LAST, updated_at DESC NULLS LAST) = 1),
tr AS (SELECT max(page_id) AS page_id, body FROM lot_pages WHERE http_status = 200 AND run_year = '2026' AND json_type(body) = 'ARRAY'
       GROUP BY page_number, cursor_before, body),
te AS (SELECT page_id, unnest(from_json(body, '{_LOT_TYPE}')) AS rec, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM tr),
tax_lots_all AS (
  SELECT {', '.join(LOT_RAW_COLUMNS)}, 0 AS page_id, 0 AS i FROM tax_lots
  UNION ALL SELECT {', '.join('rec.' + c for c in _LOT_KEYS)}, '2026', page_id, i FROM te),
lots_before AS ({LOT_TYPED_SELECT} QUALIFY row_number() OVER (PARTITION BY bbl ORDER BY extract_date DESC NULLS LAST) = 1),
lots_after AS ({LOT_TYPED_SELECT.replace('FROM tax_lots', 'FROM tax_lots_all')}
  QUALIFY row_number() OVER (PARTITION BY bbl ORDER BY extract_date DESC NULLS LAST, page_id DESC, i DESC) = 1),
{_zip_measures('before', 'req_before', 'lic_before', 'lots_before')},
{_zip_measures('after', 'stg_311_requests', 'lic_after', 'lots_after')}
SELECT zip_code, coalesce(complaints_before, 0) AS complaints_before, coalesce(complaints_after, 0) AS complaints_after,
       coalesce(businesses_before, 0) AS businesses_before, coalesce(businesses_after, 0) AS businesses_after,
       residential_units_before, residential_units_after, assessed_value_before, assessed_value_after
FROM c_before FULL JOIN b_before USING (zip_code) FULL JOIN l_before USING (zip_code)
  FULL JOIN c_after USING (zip_code) FULL JOIN b_after USING (zip_code) FULL JOIN l_after USING (zip_code)"""
