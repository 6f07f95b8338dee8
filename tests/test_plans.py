"""Plan checks: no Python on the row path, filters and pruning reach the scan."""

from __future__ import annotations

import pytest

from zipmarts.plans import analytics, history, models, quality, scans


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    models.mart_complaint_by_land_value,
    models.top_complaint_zips,
    models.complaint_land_value_by_borough,
    models.stg_311_requests,
    analytics.agency_resolution_times,
    analytics.open_backlog_by_agency,
    analytics.zip_scorecard,
    history.request_version_history,
    quality.raw_duplicate_rows,
    scans.requests_after_cursor,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert op not in plan


def test_complaint_mart_reads_only_needed_columns(spark, sf001):
    plan = _plan(models.Models.from_folder(spark, sf001).mart_complaints_by_zip)
    schemas = [part.split("\n")[0] for part in plan.split("ReadSchema")[1:]]
    assert schemas and all("descriptor" not in s and "agency" not in s for s in schemas)


def test_cursor_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(scans.requests_after_cursor(spark, sf001))
    assert "PushedFilters" in plan and "updated_at" in plan.split("PushedFilters")[1].split("]")[0]


def test_year_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(models.complaint_land_value_as_of(spark, sf001))
    assert "partition_0" in plan.split("PushedFilters")[1].split("]")[0]


def test_command_line_lists_every_job():
    from zipmarts.__main__ import jobs

    found = jobs()
    assert {"mart_complaint_by_land_value", "transform_run", "annual_refresh", "descriptor_term_frequency"} <= set(found)
    assert "base_raw" not in found
