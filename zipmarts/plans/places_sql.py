"""DuckDB SQL stating what the jobs by place and the row reconciliation return, used to test them."""

from __future__ import annotations

from zipmarts.plans.models_sql import borough_sql, double_sql, int_sql, staging_ctes, ts_sql, zip_sql

_VALID = "abs(latitude) <= 90 AND abs(longitude) <= 180"

RECOVERED_REQUEST_ZIPS_SQL = f"""
WITH {staging_ctes()},
q AS (SELECT * FROM stg_311_requests WHERE zip_code IS NULL),
l AS (SELECT * FROM stg_pluto WHERE regexp_full_match(zip_code, '[0-9]{{5}}') AND {_VALID}),
d AS (SELECT request_id, l.zip_code, bbl, 2 * 6371000 * asin(sqrt(
        sin(radians(l.latitude - q.latitude) / 2) ** 2
        + cos(radians(q.latitude)) * cos(radians(l.latitude)) * sin(radians(l.longitude - q.longitude) / 2) ** 2)) AS distance_m
      FROM (SELECT * FROM q WHERE {_VALID}) q JOIN l ON abs(l.latitude - q.latitude) < 0.01),
b AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance_m, bbl) AS rn FROM d WHERE distance_m <= 100)
SELECT q.request_id, b.zip_code, b.bbl, b.distance_m FROM q LEFT JOIN b ON q.request_id = b.request_id AND rn = 1"""

_CELL = f"CAST(floor(latitude * 100) AS INTEGER) AS cell_lat, CAST(floor(longitude * 100) AS INTEGER) AS cell_lon"

HOTSPOT_CELLS_SQL = f"""
WITH {staging_ctes()},
c AS (SELECT {_CELL}, count(*) AS requests FROM stg_311_requests WHERE {_VALID} GROUP BY 1, 2),
b AS (SELECT {_CELL}, count(DISTINCT business_id) AS businesses FROM active_licenses WHERE {_VALID} GROUP BY 1, 2),
t AS (SELECT count(*) AS n, avg(requests) AS m, stddev_pop(requests) AS s FROM c),
g AS (SELECT c.cell_lat, c.cell_lon, any_value(c.requests) AS requests, CAST(sum(o.requests) AS BIGINT) AS nearby_requests, count(*) AS k
      FROM c JOIN c o ON abs(c.cell_lat - o.cell_lat) <= 1 AND abs(c.cell_lon - o.cell_lon) <= 1 GROUP BY 1, 2),
x AS (SELECT g.*, CASE WHEN k < n AND s > 0 THEN (nearby_requests - m * k) / (s * sqrt((n * k - k * k) / (n - 1))) END AS gi_star FROM g, t)
SELECT cell_lat, cell_lon, requests, coalesce(businesses, 0) AS businesses, nearby_requests, gi_star,
       coalesce(gi_star > 1.96, false) AS is_hotspot
FROM x LEFT JOIN b USING (cell_lat, cell_lon)"""


def _fates(table: str, key: str, zip_column: str, order: str) -> str:
    return f"""
SELECT '{table}' AS table_name, year, fate, count(*) AS row_count FROM (
  SELECT partition_0 AS year, CASE WHEN copy > 1 THEN 'repeated' WHEN version > 1 THEN 'superseded'
         WHEN zip IS NULL THEN 'no_zip' ELSE 'in_mart' END AS fate
  FROM (SELECT *, {zip_sql(zip_column)} AS zip,
          row_number() OVER (PARTITION BY {key}, partition_0{order}) AS copy,
          dense_rank() OVER (PARTITION BY {key} ORDER BY {int_sql('partition_0')} DESC NULLS LAST{order and order + ' DESC'}) AS version
        FROM {table})) GROUP BY ALL"""


ROW_RECONCILIATION_SQL = f"""
{_fates('service_requests', 'unique_key', 'incident_zip', ', updated_at')}
UNION ALL {_fates('tax_lots', 'bbl', 'zipcode', '')}
UNION ALL
SELECT 'issued_licenses', partition_0, CASE WHEN license_status IS DISTINCT FROM 'Active' THEN 'not_active'
  WHEN {zip_sql('address_zip')} IS NULL THEN 'no_zip' WHEN business_unique_id IS NULL THEN 'no_business' ELSE 'in_mart' END, count(*)
FROM issued_licenses GROUP BY ALL"""


def _address(c: str) -> str:
    return f"nullif(trim(regexp_replace(upper({c}), '\\s+', ' ', 'g')), '')"


_BOROUGH = f"CASE WHEN trim(borough) <> '' THEN {borough_sql('borough')} END"

BUSINESS_ADDRESSES_SQL = f"""
WITH {staging_ctes()},
a AS (SELECT {_address('address_building')} || ' ' || {_address('address_street')} AS address, {_BOROUGH} AS borough, business_id
      FROM active_licenses),
l AS (SELECT address, borough, count(DISTINCT business_id) AS businesses FROM a
      WHERE address IS NOT NULL AND borough IS NOT NULL GROUP BY 1, 2),
r AS (SELECT {_address('incident_address')} AS address, {_BOROUGH} AS borough FROM (
        SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY {int_sql('partition_0')} DESC NULLS LAST, updated_at DESC) AS rn
        FROM service_requests) WHERE rn = 1),
rc AS (SELECT address, borough, count(*) AS complaints FROM r GROUP BY 1, 2),
t AS (SELECT {_address('address')} AS address, {_BOROUGH} AS borough, {int_sql('yearbuilt')} AS y, {double_sql('assesstot')} AS v FROM (
        SELECT *, row_number() OVER (PARTITION BY bbl ORDER BY {int_sql('partition_0')} DESC NULLS LAST) AS rn FROM tax_lots) WHERE rn = 1),
tc AS (SELECT address, borough, count(*) AS tax_lots, min(y) FILTER (WHERE y > 0) AS oldest_year_built, sum(v) AS assessed_value FROM t GROUP BY 1, 2)
SELECT l.address, l.borough, businesses, coalesce(complaints, 0) AS complaints, coalesce(tax_lots, 0) AS tax_lots, oldest_year_built,
       assessed_value, coalesce(complaints, 0) / nullif(businesses, 0) AS complaints_per_business
FROM l LEFT JOIN rc USING (address, borough) LEFT JOIN tc USING (address, borough)"""


_DISTANCE = """2 * 6371000 * asin(sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2
  + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))"""

BUILDING_PROFILE_SQL = f"""
WITH {staging_ctes()},
l AS (SELECT * FROM stg_pluto WHERE {_VALID}),
q AS (SELECT latitude, longitude, count(*) AS n FROM stg_311_requests WHERE {_VALID} GROUP BY 1, 2),
d AS (SELECT a.latitude, a.longitude, n, bbl, {_DISTANCE} AS m
      FROM q a JOIN l b ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001),
o AS (SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY m, bbl) AS rn FROM d WHERE m <= 100),
c AS (SELECT bbl, sum(n) AS n FROM o WHERE rn = 1 GROUP BY 1)
SELECT land_use_code, CASE WHEN year_built >= 1 THEN CAST(year_built // 10 * 10 AS INTEGER) END AS built_decade, count(*) AS lots,
       CAST(sum(residential_units) AS BIGINT) AS residential_units, avg(assessed_total_value) AS mean_assessed_value,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS complaints, coalesce(sum(n), 0) / count(*) AS complaints_per_lot
FROM l LEFT JOIN c USING (bbl) GROUP BY 1, 2"""

RECURRING_PROBLEMS_SQL = f"""
WITH r AS (SELECT {_address('incident_address')} AS address, {_address('borough')} AS borough, {_address('complaint_type')} AS complaint_type,
             {ts_sql('created_date')} AS created_at, {ts_sql('closed_date')} AS closed_at FROM (
        SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY {int_sql('partition_0')} DESC NULLS LAST, updated_at DESC) AS rn
        FROM service_requests) WHERE rn = 1),
s AS (SELECT *, coalesce(created_at - lag(created_at) OVER p > INTERVAL 30 DAY, true) AS begins FROM r
      WHERE address IS NOT NULL AND borough IS NOT NULL AND complaint_type IS NOT NULL AND created_at IS NOT NULL
      WINDOW p AS (PARTITION BY address, borough, complaint_type ORDER BY created_at)),
e AS (SELECT *, sum(begins::INT) OVER (PARTITION BY address, borough, complaint_type ORDER BY created_at) AS episode FROM s),
g AS (SELECT address, borough, complaint_type, episode, count(*) AS n, min(created_at) AS a, max(created_at) AS b,
             max(coalesce(closed_at, TIMESTAMP 'infinity')) AS closed FROM e GROUP BY ALL),
h AS (SELECT *, max(closed) OVER (PARTITION BY address, borough, complaint_type ORDER BY episode
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) <= a AS returned FROM g)
SELECT address, borough, complaint_type, CAST(sum(n) AS BIGINT) AS requests, count(*) AS episodes, min(a) AS first_created_at,
       max(b) AS last_created_at, count(*) FILTER (WHERE returned) AS returned_after_closing
FROM h GROUP BY ALL HAVING count(*) >= 2"""

AFTER_OPENING_SQL = f"""
WITH {staging_ctes()},
b AS (SELECT latitude, longitude, created_at FROM stg_311_requests WHERE {_VALID} AND created_at IS NOT NULL),
t AS (SELECT min(created_at) AS lo, max(created_at) AS hi FROM b),
l AS (SELECT *, row_number() OVER (PARTITION BY license_number ORDER BY extract_date DESC NULLS LAST) AS rn FROM stg_issued_licenses),
a AS (SELECT row_number() OVER () AS id, license_category, latitude, longitude, license_created_date::TIMESTAMP AS d FROM l, t
      WHERE rn = 1 AND {_VALID} AND license_created_date - INTERVAL 365 DAY >= lo AND license_created_date + INTERVAL 365 DAY <= hi),
n AS (SELECT id, count(*) FILTER (WHERE created_at < d) AS nb, count(*) FILTER (WHERE created_at >= d) AS na
      FROM a JOIN b ON b.latitude BETWEEN a.latitude - 0.002 AND a.latitude + 0.002
      WHERE created_at >= d - INTERVAL 365 DAY AND created_at < d + INTERVAL 365 DAY AND {_DISTANCE} <= 200 GROUP BY 1),
c AS (SELECT d, count(*) FILTER (WHERE created_at < d) AS cb, count(*) FILTER (WHERE created_at >= d) AS ca
      FROM (SELECT DISTINCT d FROM a) JOIN b ON created_at >= d - INTERVAL 365 DAY AND created_at < d + INTERVAL 365 DAY GROUP BY 1),
s AS (SELECT license_category, count(*) AS openings, CAST(coalesce(sum(nb), 0) AS BIGINT) AS near_before,
             CAST(coalesce(sum(na), 0) AS BIGINT) AS near_after, CAST(coalesce(sum(cb), 0) AS BIGINT) AS city_before,
             CAST(coalesce(sum(ca), 0) AS BIGINT) AS city_after
      FROM a LEFT JOIN n USING (id) LEFT JOIN c USING (d) GROUP BY 1)
SELECT *, (near_after / nullif(near_before, 0)) / nullif(city_after / nullif(city_before, 0), 0) AS relative_change FROM s"""
