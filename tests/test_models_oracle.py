"""Staged models and marts against their DuckDB statements, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches, duck
from zipmarts.plans import models, models_sql

CASES = [
    (models.stg_issued_licenses, models_sql.STG_ISSUED_LICENSES_SQL),
    (models.stg_311_requests, models_sql.STG_311_REQUESTS_SQL),
    (models.stg_pluto, models_sql.STG_PLUTO_SQL),
    (models.active_licenses, models_sql.ACTIVE_LICENSES_SQL),
    (models.mart_business_density_by_zip, models_sql.BUSINESS_DENSITY_SQL),
    (models.mart_complaints_by_zip, models_sql.COMPLAINTS_BY_ZIP_SQL),
    (models.mart_resident_units, models_sql.RESIDENT_UNITS_SQL),
    (models.mart_business_complaint_per_zip, models_sql.COMPLAINTS_PER_BUSINESS_SQL),
    (models.mart_complaint_by_land_value, models_sql.COMPLAINTS_BY_LAND_VALUE_SQL),
    (models.top_complaint_zips, models_sql.TOP_COMPLAINT_ZIPS_SQL),
    (models.complaints_per_business_exact, models_sql.COMPLAINTS_PER_BUSINESS_EXACT_SQL),
    (models.resident_units_exact_avg, models_sql.RESIDENT_UNITS_EXACT_AVG_SQL),
    (models.complaint_land_value_by_borough, models_sql.COMPLAINTS_BY_LAND_VALUE_BY_BOROUGH_SQL),
    (models.business_density_latest_year, models_sql.BUSINESS_DENSITY_LATEST_YEAR_SQL),
    (models.complaint_land_value_as_of, models_sql.COMPLAINTS_BY_LAND_VALUE_AS_OF_2024_SQL),
    (models.borough_summary, models_sql.BOROUGH_SUMMARY_SQL),
    (models.latest_extract_year, models_sql.LATEST_EXTRACT_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_model_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), duck(folder), sql)
