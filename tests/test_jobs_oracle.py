"""Analysis, history, quality, scan and ingest jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches, duck
from zipmarts.plans import (
    analytics,
    analytics_sql,
    drivers,
    history,
    history_sql,
    ingest,
    ingest_sql,
    models_sql,
    quality,
    quality_sql,
    refresh,
    scans,
    scans_sql,
    transform,
)

CASES = [
    (analytics.monthly_complaints_by_zip, analytics_sql.MONTHLY_COMPLAINTS_SQL),
    (analytics.complaint_type_rank_per_zip, analytics_sql.TYPE_RANK_PER_ZIP_SQL),
    (analytics.agency_resolution_times, analytics_sql.RESOLUTION_TIMES_SQL),
    (analytics.open_backlog_by_agency, analytics_sql.BACKLOG_SQL),
    (analytics.land_use_complaint_mix, analytics_sql.LAND_USE_MIX_SQL),
    (analytics.complaints_per_residential_unit, analytics_sql.COMPLAINTS_PER_RESIDENTIAL_UNIT_SQL),
    (analytics.zip_scorecard, analytics_sql.ZIP_SCORECARD_SQL),
    (analytics.approx_top_complaint_types, analytics_sql.TOP_COMPLAINT_TYPES_SQL),
    (analytics.business_density_by_category, analytics_sql.DENSITY_BY_CATEGORY_SQL),
    (analytics.complaint_volume_forecast, analytics_sql.VOLUME_FORECAST_SQL),
    (analytics.open_request_age_by_zip, analytics_sql.OPEN_REQUEST_AGE_SQL),
    (analytics.descriptor_term_frequency, analytics_sql.DESCRIPTOR_TERMS_SQL),
    (analytics.license_category_complaint_mix, analytics_sql.CATEGORY_COMPLAINT_MIX_SQL),
    (analytics.category_type_lift, analytics_sql.CATEGORY_TYPE_LIFT_SQL),
    (drivers.complaint_driver_correlation, analytics_sql.DRIVER_CORRELATION_SQL),
    (drivers.complaint_outlier_zips, analytics_sql.OUTLIER_ZIPS_SQL),
    (history.license_status_changes, history_sql.STATUS_CHANGES_SQL),
    (history.request_version_history, history_sql.VERSION_HISTORY_SQL),
    (history.tax_lot_changes, history_sql.LOT_CHANGES_SQL),
    (history.new_businesses_by_year, history_sql.NEW_BUSINESSES_SQL),
    (history.business_chain_footprint, history_sql.CHAIN_FOOTPRINT_SQL),
    (history.late_reports_by_year, history_sql.LATE_REPORTS_SQL),
    (history.expired_but_active_licenses, history_sql.EXPIRED_BUT_ACTIVE_SQL),
    (quality.check_not_null, quality_sql.NOT_NULL_SQL),
    (quality.check_unique, quality_sql.UNIQUE_SQL),
    (quality.check_row_counts, quality_sql.ROW_COUNTS_SQL),
    (quality.model_tests_run, quality_sql.MODEL_TESTS_SQL),
    (quality.quarantine_bad_rows, quality_sql.QUARANTINE_SQL),
    (quality.raw_duplicate_rows, quality_sql.RAW_DUPLICATES_SQL),
    (quality.zip_cleaning_report, quality_sql.ZIP_CLEANING_SQL),
    (quality.zip_borough_conflicts, quality_sql.ZIP_BOROUGH_CONFLICTS_SQL),
    (scans.requests_after_cursor, scans_sql.AFTER_CURSOR_SQL),
    (scans.requests_created_in_year, scans_sql.CREATED_IN_2024_SQL),
    (scans.capped_request_scan, scans_sql.CAPPED_SCAN_SQL),
    (scans.request_page, scans_sql.PAGE_TWO_SQL),
    (scans.incremental_new_rows, scans_sql.NEW_ROWS_AFTER_2024_SQL),
    (ingest.open_cursors, ingest_sql.OPEN_CURSORS_SQL),
    (ingest.pending_loads, ingest_sql.PENDING_LOADS_SQL),
    (ingest.check_snapshots_present, ingest_sql.SNAPSHOTS_PRESENT_SQL),
    (ingest.api_page_audit, ingest_sql.PAGE_AUDIT_SQL),
    (ingest.read_api_pages, ingest_sql.READ_API_PAGES_SQL),
    (transform.transform_run, models_sql.TRANSFORM_RUN_SQL),
    (transform.upsert_requests_by_key, models_sql.STG_311_REQUESTS_SQL),
    (transform.upsert_tax_lots_by_bbl, models_sql.STG_PLUTO_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), duck(folder), sql)


PERSISTED = [
    (transform.year_by_year_rebuild, "YEAR_BY_YEAR_SQL"),
    (transform.refresh_with_new_pull, "REFRESH_WITH_NEW_PULL_SQL"),
    (transform.annual_refresh, "ANNUAL_REFRESH_SQL"),
    (transform.yearly_ingest_run, "YEARLY_INGEST_2026_SQL"),
    (refresh.refresh_effect_by_zip, "REFRESH_EFFECT_SQL"),
]


@pytest.mark.parametrize("job,name", PERSISTED, ids=[c[0].__name__ for c in PERSISTED])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_persisted_job_matches_sql(spark, request, which, job, name):
    from zipmarts.plans import transform_sql

    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), duck(folder), getattr(transform_sql, name))
