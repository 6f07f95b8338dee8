"""DuckDB SQL stating what the staged models and marts return, used to test them.

The raw tables are views named ``service_requests``, ``issued_licenses`` and
``tax_lots``. The expressions mirror Spark's casts: integers only from
whole-number text, dates also from date-time text, ZIPs cut to five digits.
"""

from __future__ import annotations


def zip_sql(c: str) -> str:
    return f"substr(nullif(regexp_replace({c}, '[^0-9]', '', 'g'), ''), 1, 5)"


def int_sql(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN try_cast(trim({c}) AS INTEGER) END)"


def date_sql(c: str) -> str:
    return f"coalesce(try_cast({c} AS DATE), CAST(try_cast({c} AS TIMESTAMP) AS DATE))"


def ts_sql(c: str) -> str:
    return f"try_cast({c} AS TIMESTAMP)"


def double_sql(c: str) -> str:
    return f"try_cast({c} AS DOUBLE)"


def borough_sql(c: str) -> str:
    return (
        f"CASE upper({c}) WHEN 'MN' THEN 'MANHATTAN' WHEN 'BX' THEN 'BRONX' WHEN 'BK' THEN 'BROOKLYN' "
        f"WHEN 'QN' THEN 'QUEENS' WHEN 'SI' THEN 'STATEN ISLAND' ELSE upper({c}) END"
    )


STG_ISSUED_LICENSES_SELECT = f"""
SELECT license_nbr AS license_number, business_unique_id AS business_id, business_name,
       nullif(dba_trade_name, '') AS dba_name, business_category AS license_category, license_type,
       license_status, {date_sql('license_creation_date')} AS license_created_date,
       {date_sql('lic_expir_dd')} AS license_expiration_date, address_building,
       address_street_name AS address_street, address_city, address_state,
       {zip_sql('address_zip')} AS zip_code, address_borough AS borough,
       {double_sql('latitude')} AS latitude, {double_sql('longitude')} AS longitude,
       {int_sql('partition_0')} AS extract_date
FROM issued_licenses
"""

REQUEST_TYPED_SELECT = f"""
SELECT unique_key AS request_id, {ts_sql('created_date')} AS created_at, {ts_sql('closed_date')} AS closed_at,
       agency, agency_name, complaint_type, descriptor AS complaint_descriptor,
       {zip_sql('incident_zip')} AS zip_code, borough, status AS request_status,
       {double_sql('latitude')} AS latitude, {double_sql('longitude')} AS longitude,
       {int_sql('partition_0')} AS extract_date, updated_at
FROM service_requests
"""

REQUEST_COLUMNS_SQL = (
    "request_id, created_at, closed_at, agency, agency_name, complaint_type, complaint_descriptor, "
    "zip_code, borough, request_status, latitude, longitude, extract_date"
)

LOT_TYPED_SELECT = f"""
SELECT bbl, {zip_sql('zipcode')} AS zip_code, {borough_sql('borough')} AS borough,
       {int_sql('yearbuilt')} AS year_built, landuse AS land_use_code, bldgclass AS building_class,
       {double_sql('numfloors')} AS floor_count, {int_sql('unitstotal')} AS total_units,
       {int_sql('unitsres')} AS residential_units, {double_sql('assessland')} AS assessed_land_value,
       {double_sql('assesstot')} AS assessed_total_value, {double_sql('latitude')} AS latitude,
       {double_sql('longitude')} AS longitude, {int_sql('partition_0')} AS extract_date
FROM tax_lots
"""


def staging_ctes(request_filter: str = "", license_filter: str = "", lot_filter: str = "") -> str:
    """CTEs stg_issued_licenses, stg_311_requests, stg_pluto and active_licenses."""
    return f"""
stg_issued_licenses AS ({STG_ISSUED_LICENSES_SELECT} {license_filter}),
req_typed AS ({REQUEST_TYPED_SELECT} {request_filter}),
stg_311_requests AS (
  SELECT {REQUEST_COLUMNS_SQL} FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id
      ORDER BY extract_date DESC NULLS LAST, updated_at DESC) AS rn
    FROM req_typed WHERE request_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT {REQUEST_COLUMNS_SQL} FROM req_typed WHERE request_id IS NULL
),
lot_typed AS ({LOT_TYPED_SELECT} {lot_filter}),
stg_pluto AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY bbl ORDER BY extract_date DESC NULLS LAST) AS rn
    FROM lot_typed WHERE bbl IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT * FROM lot_typed WHERE bbl IS NULL
),
active_licenses AS (
  SELECT * FROM stg_issued_licenses WHERE license_status = 'Active' AND zip_code IS NOT NULL
)"""


def mart_ctes(norm: bool = False) -> str:
    """CTEs of the five marts over the staging CTEs; ``norm`` normalises boroughs and matches on both keys."""
    b = borough_sql("borough") if norm else "borough"
    on = "l.zip_code = r.zip_code AND l.borough IS NOT DISTINCT FROM r.borough" if norm else "l.zip_code = r.zip_code"
    return f"""
mart_business_density_by_zip AS (
  SELECT zip_code, {b} AS borough, count(DISTINCT business_id) AS active_license_count
  FROM active_licenses GROUP BY 1, 2
),
mart_complaints_by_zip AS (
  SELECT zip_code, {b} AS borough, count(*) AS complaint_count,
         count(DISTINCT complaint_type) AS distinct_complaint_types
  FROM stg_311_requests WHERE zip_code IS NOT NULL GROUP BY 1, 2
),
mart_resident_units AS (
  SELECT zip_code, {b} AS borough, count(*) AS tax_lot_count,
         CAST(sum(year_built) // nullif(count(year_built), 0) AS BIGINT) AS avg_year_built,
         avg(assessed_total_value) AS avg_assessed_total_value,
         CAST(sum(residential_units) AS BIGINT) AS total_residential_units
  FROM stg_pluto WHERE zip_code IS NOT NULL GROUP BY 1, 2
),
mart_business_complaint_per_zip AS (
  SELECT coalesce(l.zip_code, r.zip_code) AS zip_code, coalesce(l.borough, r.borough) AS borough,
         coalesce(l.active_license_count, 0) AS active_license_count,
         coalesce(r.complaint_count, 0) AS complaint_count,
         CAST(r.complaint_count // nullif(l.active_license_count, 0) AS DOUBLE) AS complaints_per_business
  FROM mart_business_density_by_zip l FULL OUTER JOIN mart_complaints_by_zip r ON {on}
),
mart_complaint_by_land_value AS (
  SELECT coalesce(l.zip_code, r.zip_code) AS zip_code, coalesce(l.borough, r.borough) AS borough,
         l.active_license_count, l.complaint_count, l.complaints_per_business,
         r.tax_lot_count, r.avg_year_built, r.avg_assessed_total_value, r.total_residential_units
  FROM mart_business_complaint_per_zip l FULL OUTER JOIN mart_resident_units r ON {on}
)"""


def _q(body: str, **kw) -> str:
    return f"WITH {staging_ctes(**kw)},{mart_ctes()} {body}"


STG_ISSUED_LICENSES_SQL = STG_ISSUED_LICENSES_SELECT
STG_311_REQUESTS_SQL = _q("SELECT * FROM stg_311_requests")
STG_PLUTO_SQL = _q("SELECT * FROM stg_pluto")
ACTIVE_LICENSES_SQL = _q("SELECT * FROM active_licenses")
BUSINESS_DENSITY_SQL = _q("SELECT * FROM mart_business_density_by_zip")
COMPLAINTS_BY_ZIP_SQL = _q("SELECT * FROM mart_complaints_by_zip")
RESIDENT_UNITS_SQL = _q("SELECT * FROM mart_resident_units")
COMPLAINTS_PER_BUSINESS_SQL = _q("SELECT * FROM mart_business_complaint_per_zip")
COMPLAINTS_BY_LAND_VALUE_SQL = _q("SELECT * FROM mart_complaint_by_land_value")
TOP_COMPLAINT_ZIPS_SQL = _q(
    "SELECT * FROM mart_complaints_by_zip ORDER BY complaint_count DESC, zip_code ASC, borough ASC NULLS FIRST LIMIT 10"
)
COMPLAINTS_PER_BUSINESS_EXACT_SQL = _q(
    """SELECT zip_code, borough, active_license_count, complaint_count,
       CASE WHEN complaints_per_business IS NULL THEN NULL ELSE
         CAST((200 * complaint_count + active_license_count) // (2 * active_license_count) AS DOUBLE) / 100 END
         AS complaints_per_business
       FROM mart_business_complaint_per_zip"""
)
RESIDENT_UNITS_EXACT_AVG_SQL = _q(
    """SELECT zip_code, borough, count(*) AS tax_lot_count, avg(year_built) AS avg_year_built,
       avg(assessed_total_value) AS avg_assessed_total_value,
       CAST(sum(residential_units) AS BIGINT) AS total_residential_units
       FROM stg_pluto WHERE zip_code IS NOT NULL GROUP BY 1, 2"""
)
COMPLAINTS_BY_LAND_VALUE_BY_BOROUGH_SQL = f"WITH {staging_ctes()},{mart_ctes(norm=True)} SELECT * FROM mart_complaint_by_land_value"
BUSINESS_DENSITY_LATEST_YEAR_SQL = _q(
    """SELECT zip_code, borough, count(DISTINCT business_id) AS active_license_count FROM active_licenses
       WHERE extract_date = (SELECT max(extract_date) FROM stg_issued_licenses) GROUP BY 1, 2"""
)
COMPLAINTS_BY_LAND_VALUE_AS_OF_2024_SQL = _q(
    "SELECT * FROM mart_complaint_by_land_value",
    request_filter=f"WHERE {int_sql('partition_0')} <= 2024",
    license_filter=f"WHERE {int_sql('partition_0')} <= 2024",
    lot_filter=f"WHERE {int_sql('partition_0')} <= 2024",
)
BOROUGH_SUMMARY_SQL = f"""WITH {staging_ctes()},{mart_ctes(norm=True)}
SELECT borough, count(*) AS zip_count, CAST(sum(active_license_count) AS BIGINT) AS active_license_count,
       CAST(sum(complaint_count) AS BIGINT) AS complaint_count, CAST(sum(tax_lot_count) AS BIGINT) AS tax_lot_count,
       CAST(sum(total_residential_units) AS BIGINT) AS total_residential_units,
       CAST(sum(complaint_count) AS DOUBLE) / nullif(sum(active_license_count), 0) AS complaints_per_business
FROM mart_complaint_by_land_value GROUP BY borough"""
LATEST_EXTRACT_YEAR_SQL = f"""
SELECT 'stg_311_requests' AS table_name, max({int_sql('partition_0')}) AS max_extract_date FROM service_requests
UNION ALL
SELECT 'stg_pluto', max({int_sql('partition_0')}) FROM tax_lots"""
TRANSFORM_RUN_SQL = _q(
    """SELECT 'stg_issued_licenses' AS model, count(*) AS row_count FROM stg_issued_licenses
UNION ALL SELECT 'stg_311_requests', count(*) FROM stg_311_requests
UNION ALL SELECT 'stg_pluto', count(*) FROM stg_pluto
UNION ALL SELECT 'mart_business_density_by_zip', count(*) FROM mart_business_density_by_zip
UNION ALL SELECT 'mart_complaints_by_zip', count(*) FROM mart_complaints_by_zip
UNION ALL SELECT 'mart_resident_units', count(*) FROM mart_resident_units
UNION ALL SELECT 'mart_business_complaint_per_zip', count(*) FROM mart_business_complaint_per_zip
UNION ALL SELECT 'mart_complaint_by_land_value', count(*) FROM mart_complaint_by_land_value"""
)
