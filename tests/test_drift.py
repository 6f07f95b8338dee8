"""The drift report of a pull: SQL and made-up rows with lost, new and recoded columns."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches, duck
from zipmarts.plans.drift import drift, pull_drift_report
from zipmarts.plans.ingest_sql import PULL_DRIFT_SQL


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(pull_drift_report(spark, folder), duck(folder), PULL_DRIFT_SQL)


def test_lost_new_recoded_and_empty_columns(spark):
    # Made-up rows.
    old = [{"kept": "x", "gone": "1", "code": "A", "bare": None}, {"kept": "y", "gone": None, "code": "B", "bare": None}]
    new = [{"kept": "x", "code": "a", ":updated_at": "t", "bare": "1"}, {"kept": "y", "code": "b"}, {"kept": "y", "code": "b"}, {}]
    schema = "table_name string, pairs map<string, string>"
    rows = drift(*[spark.createDataFrame([("t", r) for r in side], schema) for side in (old, new)]).collect()
    found = {r["column_name"]: tuple(r)[2:] for r in rows}
    assert found == {
        "kept": ("both", 1.0, 0.75, pytest.approx(1 / 6)),
        "gone": ("lost", 0.5, 0.0, None),
        "code": ("both", 1.0, 0.75, 1.0),
        "updated_at": ("new", 0.0, 0.25, None),
        "bare": ("both", 0.0, 0.25, None),
    }


def test_an_empty_pull_loses_every_column(spark):
    schema = "table_name string, pairs map<string, string>"
    rows = drift(spark.createDataFrame([("t", {"a": "1"})], schema), spark.createDataFrame([], schema)).collect()
    assert [tuple(r) for r in rows] == [("t", "a", "lost", 1.0, 0.0, None)]
