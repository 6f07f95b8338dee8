"""DuckDB SQL stating what the history jobs return, used to test them."""

from __future__ import annotations

from zipmarts.plans.models_sql import LOT_TYPED_SELECT, int_sql, staging_ctes, ts_sql


def _q(body: str) -> str:
    return f"WITH {staging_ctes()}, {body}"


STATUS_CHANGES_SQL = _q(
    """py AS (SELECT license_number, extract_date, max(license_status) AS status
           FROM stg_issued_licenses WHERE extract_date IS NOT NULL GROUP BY 1, 2),
w AS (SELECT license_number, extract_date,
             lag(extract_date) OVER (PARTITION BY license_number ORDER BY extract_date) AS previous_year,
             lag(status) OVER (PARTITION BY license_number ORDER BY extract_date) AS previous_status,
             status AS new_status FROM py)
SELECT * FROM w WHERE previous_year IS NOT NULL
  AND lower(trim(previous_status)) IS DISTINCT FROM lower(trim(new_status))"""
)

VERSION_HISTORY_SQL = f"""
WITH r AS (
  SELECT unique_key AS request_id, updated_at, {int_sql('partition_0')} AS y, status, closed_date FROM service_requests),
v AS (
  SELECT request_id, updated_at, y AS first_seen, status AS request_status, closed_date FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, updated_at
      ORDER BY y NULLS LAST, status NULLS FIRST, closed_date NULLS FIRST) AS rn FROM r) WHERE rn = 1)
SELECT request_id, updated_at, first_seen, request_status, {ts_sql('closed_date')} AS closed_at,
       lead(updated_at) OVER (PARTITION BY request_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY request_id ORDER BY updated_at) IS NULL AS is_current
FROM v"""

LOT_CHANGES_SQL = f"""
WITH t AS ({LOT_TYPED_SELECT}),
ys AS (SELECT DISTINCT extract_date AS y FROM t WHERE extract_date IS NOT NULL ORDER BY y DESC LIMIT 2),
y2 AS (SELECT max(y) AS y FROM ys), y1 AS (SELECT min(y) AS y FROM ys),
o AS (SELECT DISTINCT * FROM t WHERE extract_date = (SELECT y FROM y1)),
n AS (SELECT DISTINCT * FROM t WHERE extract_date = (SELECT y FROM y2)),
j AS (SELECT o.bbl AS obbl, n.bbl AS nbbl, o.assessed_total_value AS ov, n.assessed_total_value AS nv,
             (o.zip_code IS NOT DISTINCT FROM n.zip_code AND o.borough IS NOT DISTINCT FROM n.borough
              AND o.year_built IS NOT DISTINCT FROM n.year_built AND o.land_use_code IS NOT DISTINCT FROM n.land_use_code
              AND o.building_class IS NOT DISTINCT FROM n.building_class AND o.floor_count IS NOT DISTINCT FROM n.floor_count
              AND o.total_units IS NOT DISTINCT FROM n.total_units
              AND o.residential_units IS NOT DISTINCT FROM n.residential_units
              AND o.assessed_land_value IS NOT DISTINCT FROM n.assessed_land_value
              AND o.assessed_total_value IS NOT DISTINCT FROM n.assessed_total_value
              AND o.latitude IS NOT DISTINCT FROM n.latitude AND o.longitude IS NOT DISTINCT FROM n.longitude) AS same
      FROM o FULL OUTER JOIN n ON o.bbl = n.bbl AND (SELECT y FROM y1) < (SELECT y FROM y2))
SELECT coalesce(nbbl, obbl) AS bbl,
       CASE WHEN obbl IS NULL THEN 'added' WHEN nbbl IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       ov AS old_assessed_total_value, nv AS new_assessed_total_value
FROM j WHERE obbl IS NULL OR nbbl IS NULL OR NOT same"""

NEW_BUSINESSES_SQL = _q(
    """b AS (SELECT * FROM stg_issued_licenses WHERE business_id IS NOT NULL),
f AS (SELECT business_id, min(extract_date) AS first_year FROM b GROUP BY 1)
SELECT b.extract_date, b.zip_code, count(DISTINCT b.business_id) AS new_businesses
FROM b JOIN f ON b.business_id = f.business_id AND b.extract_date = f.first_year
WHERE b.zip_code IS NOT NULL GROUP BY 1, 2"""
)

CHAIN_FOOTPRINT_SQL = _q(
    """top AS (SELECT max(extract_date) AS y FROM stg_issued_licenses),
act AS (SELECT DISTINCT business_id FROM stg_issued_licenses
        WHERE license_status = 'Active' AND extract_date = (SELECT y FROM top)),
a AS (SELECT business_id, count(DISTINCT license_number) AS license_count, count(DISTINCT zip_code) AS zip_count,
             count(DISTINCT extract_date) AS snapshot_years
      FROM stg_issued_licenses WHERE business_id IS NOT NULL GROUP BY 1)
SELECT a.*, act.business_id IS NOT NULL AS active_latest
FROM a LEFT JOIN act USING (business_id) WHERE zip_count >= 2"""
)

LATE_REPORTS_SQL = f"""
WITH r AS (
  SELECT unique_key, {int_sql('partition_0')} AS y, updated_at, {ts_sql('updated_at')} AS u_ts,
         {ts_sql('created_date')} AS created_at FROM service_requests),
latest AS (SELECT unique_key, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY y DESC NULLS LAST, updated_at DESC) AS rn FROM r)
  WHERE rn = 1),
agg AS (SELECT unique_key, min(y) AS first_seen, min(u_ts) AS first_update FROM r GROUP BY 1)
SELECT first_seen, count(*) AS requests,
       count(*) FILTER (WHERE epoch_us(first_update) - epoch_us(l.created_at) > CAST(365 AS BIGINT) * 86400 * 1000000) AS late_requests
FROM agg JOIN latest l USING (unique_key) GROUP BY first_seen"""

EXPIRED_BUT_ACTIVE_SQL = _q(
    """x AS (SELECT 1)
SELECT DISTINCT license_number, business_id, license_status, license_expiration_date, extract_date
FROM stg_issued_licenses
WHERE extract_date = (SELECT max(extract_date) FROM stg_issued_licenses)
  AND lower(trim(license_status)) = 'active' AND license_expiration_date IS NOT NULL
  AND license_expiration_date < make_date(extract_date, 1, 1)"""
)
