"""DuckDB SQL stating what the quality checks return, used to test them."""

from __future__ import annotations

from zipmarts.plans.models_sql import borough_sql, double_sql, mart_ctes, staging_ctes, ts_sql, zip_sql
from zipmarts.schemas import (
    LICENSE_RAW_COLUMNS,
    LICENSE_STAGING,
    LOT_RAW_COLUMNS,
    LOT_STAGING,
    REQUEST_RAW_COLUMNS,
    REQUEST_STAGING,
    staged_columns,
)


def _q(body: str) -> str:
    return f"WITH {staging_ctes()},{mart_ctes()} {body}"


def _nulls(model: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{model}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {model}"
        for c in cols
    )


NOT_NULL_SQL = _q(
    " UNION ALL ".join(
        [
            _nulls("stg_issued_licenses", staged_columns(LICENSE_STAGING)),
            _nulls("stg_311_requests", staged_columns(REQUEST_STAGING)),
            _nulls("stg_pluto", staged_columns(LOT_STAGING)),
        ]
    )
)


def _dups(model: str, col: str) -> str:
    return (
        f"SELECT '{model}' AS table_name, '{col}' AS column_name, CAST({col} AS VARCHAR) AS key_value, "
        f"count(*) AS occurrences FROM {model} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"
    )


UNIQUE_SQL = _q(
    " UNION ALL ".join(
        [
            _dups("stg_issued_licenses", "license_number"),
            _dups("stg_issued_licenses", "business_id"),
            _dups("stg_311_requests", "request_id"),
            _dups("stg_pluto", "bbl"),
        ]
    )
)

ROW_COUNTS_SQL = """
SELECT 'service_requests' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM service_requests
UNION ALL SELECT 'issued_licenses', count(*), count(*) > 0 FROM issued_licenses
UNION ALL SELECT 'tax_lots', count(*), count(*) > 0 FROM tax_lots"""


def _nn(model: str, col: str) -> str:
    return f"SELECT '{model}' AS model, '{col}' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE {col} IS NULL) AS failures FROM {model}"


MODEL_TESTS_SQL = _q(
    " UNION ALL ".join(
        [
            _nn("stg_issued_licenses", "business_id"),
            _nn("stg_issued_licenses", "license_number"),
            "SELECT 'stg_311_requests', 'request_id', 'unique', count(*) FROM "
            "(SELECT request_id FROM stg_311_requests WHERE request_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)",
            _nn("stg_311_requests", "request_id"),
            _nn("stg_pluto", "bbl"),
            _nn("mart_business_density_by_zip", "zip_code"),
            _nn("mart_complaints_by_zip", "zip_code"),
            _nn("mart_business_complaint_per_zip", "zip_code"),
            _nn("mart_resident_units", "zip_code"),
            _nn("mart_complaint_by_land_value", "zip_code"),
        ]
    )
)

_digits = "length(regexp_replace(incident_zip, '[^0-9]', '', 'g'))"
QUARANTINE_SQL = f"""
SELECT {', '.join(REQUEST_RAW_COLUMNS)}, reason FROM (
  SELECT *, CASE
    WHEN created_date IS NULL OR {ts_sql('created_date')} IS NULL THEN 'bad_created'
    WHEN closed_date IS NOT NULL AND {ts_sql('closed_date')} IS NULL THEN 'bad_closed'
    WHEN {ts_sql('closed_date')} < {ts_sql('created_date')} THEN 'closed_before_created'
    WHEN incident_zip IS NOT NULL AND {_digits} < 5 THEN 'bad_zip'
    WHEN (latitude IS NOT NULL AND {double_sql('latitude')} IS NULL)
      OR (longitude IS NOT NULL AND {double_sql('longitude')} IS NULL) THEN 'bad_coordinates'
  END AS reason FROM service_requests) WHERE reason IS NOT NULL"""


def _dup_profile(table: str, cols: list[str]) -> str:
    return f"""SELECT '{table}' AS table_name, partition_0, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
  CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM (SELECT {', '.join(cols)}, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY partition_0"""


RAW_DUPLICATES_SQL = " UNION ALL ".join(
    [
        _dup_profile("service_requests", REQUEST_RAW_COLUMNS),
        _dup_profile("issued_licenses", LICENSE_RAW_COLUMNS),
        _dup_profile("tax_lots", LOT_RAW_COLUMNS),
    ]
)


def _zip_profile(table: str, col: str) -> str:
    n = f"length(regexp_replace({col}, '[^0-9]', '', 'g'))"
    return f"""SELECT '{table}' AS table_name, count(*) FILTER (WHERE {col} IS NULL) AS raw_null,
  count(*) FILTER (WHERE {col} IS NOT NULL AND {n} = 0) AS to_null,
  count(*) FILTER (WHERE {n} > 5) AS truncated, count(*) FILTER (WHERE {n} BETWEEN 1 AND 4) AS short,
  count(*) FILTER (WHERE {n} = 5) AS five_digits, count(DISTINCT {zip_sql(col)}) AS distinct_clean FROM {table}"""


ZIP_CLEANING_SQL = " UNION ALL ".join(
    [
        _zip_profile("service_requests", "incident_zip"),
        _zip_profile("issued_licenses", "address_zip"),
        _zip_profile("tax_lots", "zipcode"),
    ]
)

ZIP_BOROUGH_CONFLICTS_SQL = _q(
    f""", p AS (
  SELECT zip_code, {borough_sql('borough')} AS b FROM stg_issued_licenses WHERE zip_code IS NOT NULL AND borough IS NOT NULL
  UNION SELECT zip_code, {borough_sql('borough')} FROM stg_311_requests WHERE zip_code IS NOT NULL AND borough IS NOT NULL
  UNION SELECT zip_code, {borough_sql('borough')} FROM stg_pluto WHERE zip_code IS NOT NULL AND borough IS NOT NULL)
SELECT zip_code, count(*) AS borough_count, list_sort(list(b)) AS boroughs FROM p GROUP BY 1 HAVING count(*) >= 2"""
)
