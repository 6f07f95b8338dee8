"""Limited, resumed and checked loads: what lands never depends on how often a load stops."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest

from tests.oracle import assert_matches, duck, rows_of
from zipmarts.plans import backfill, ingest_sql
from zipmarts.plans.ingest import CursorLog, DatasetSpec, land_run, resume_ingest

SPEC = DatasetSpec("ds", "requests", "batch-keyset", ":updated_at", "created_date", page_size=10, key_column="unique_key")


def _records(spark, n):
    """Made-up records: cursors tie, some are NULL, and rows repeat."""
    rows = [(f"k{i % 97:03d}", None if i % 50 == 0 else f"2024-01-{i % 9 + 1:02d}", f"{2020 + i % 3}-05-05T00:00:00", 1, i) for i in range(n)]
    return spark.createDataFrame(rows, "unique_key string, updated_at string, created_date string, page_number int, record_index int")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_backfill_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(backfill.backfill_by_created_year(spark, folder), duck(folder), ingest_sql.BACKFILL_BY_CREATED_YEAR_SQL)


def test_limit_and_page_size_change_the_runs_but_not_the_rows(spark, sf0001):
    whole = sorted(rows_of(backfill.backfill_by_created_year(spark, sf0001)))
    assert whole == sorted(rows_of(backfill.backfill_by_created_year(spark, sf0001, limit=70, page_size=25)))


def test_the_number_of_jobs_does_not_grow_with_the_records(spark, tmp_path):
    tracker = spark.sparkContext.statusTracker()
    jobs = []
    for n in (400, 4000):
        spark.sparkContext.setJobGroup(f"load {n}", "")
        resume_ingest(_records(spark, n), str(tmp_path / str(n)), SPEC, "2026", CursorLog(spark, str(tmp_path / f"c{n}")))
        jobs.append(len(tracker.getJobIdsForGroup(f"load {n}")))
    spark.sparkContext.setJobGroup("other", "")
    assert jobs[1] <= jobs[0] + 5, jobs
