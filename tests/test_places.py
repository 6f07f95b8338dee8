"""Jobs by place and the row reconciliation: SQL, brute-force searches and laws."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, duck
from zipmarts.operators.nearest import EARTH_RADIUS_M, nearest_within
from zipmarts.plans import openings, places, places_sql, reconciliation
from zipmarts.plans.models import Models

CASES = [
    (places.recovered_request_zips, places_sql.RECOVERED_REQUEST_ZIPS_SQL),
    (places.complaint_hotspot_cells, places_sql.HOTSPOT_CELLS_SQL),
    (places.complaints_at_business_addresses, places_sql.BUSINESS_ADDRESSES_SQL),
    (places.complaints_by_building_profile, places_sql.BUILDING_PROFILE_SQL),
    (places.recurring_address_problems, places_sql.RECURRING_PROBLEMS_SQL),
    (openings.complaints_after_opening, places_sql.AFTER_OPENING_SQL),
    (reconciliation.mart_row_reconciliation, places_sql.ROW_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), duck(folder), sql)


def _distance(a, b):
    (la, lo), (ma, mo) = (map(math.radians, p) for p in (a, b))
    h = math.sin((ma - la) / 2) ** 2 + math.cos(la) * math.cos(ma) * math.sin((mo - lo) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


@pytest.mark.parametrize("radius", [100.0, 50_000.0, 2_000_000.0])
def test_nearest_place_at_every_latitude(spark, radius):
    # Made-up places around points at the equator, the poles and the 180th meridian.
    rng = random.Random(3)
    reach = math.degrees(radius / EARTH_RADIUS_M)
    corners = [(0.0, 0.0), (40.7, -73.9), (89.9999, 10.0), (-90.0, 0.0), (0.0, 180.0), (60.0, -180.0), (-75.0, 179.9999)]

    def near(lat, lon):
        lat = max(-90.0, min(90.0, lat + rng.uniform(-2, 2) * reach))
        lon += rng.uniform(-2, 2) * reach / max(0.01, math.cos(math.radians(lat)))
        return lat, (lon + 180) % 360 - 180

    points = [near(*c) for c in corners for _ in range(20)] + corners
    spots = [near(*c) for c in corners for _ in range(30)] + corners
    spots += spots[:40]  # two places at one spot: the smaller name counts
    named = [(*p, f"p{i:04d}") for i, p in enumerate(spots)]
    asked = spark.createDataFrame([*points, points[0], (None, 1.0), (91.0, 0.0)], "lat double, lon double")
    known = spark.createDataFrame([*named, (None, None, "a"), (0.0, 200.0, "b")], "lat double, lon double, name string")
    found = {(r["lat"], r["lon"]): (r["place"]["name"], r["distance_m"]) for r in nearest_within(asked, known, radius, "name").collect()}
    for p in set(points):
        best = min((_distance(p, s[:2]), s[2]) for s in named)
        if best[0] > radius * (1 + 1e-9):
            assert p not in found
        elif best[0] < radius * (1 - 1e-9):
            assert found[p][0] == best[1] or abs(found[p][1] - best[0]) < 1e-6
            assert found[p][1] == pytest.approx(best[0], abs=1e-6)


def _most_rows(spark):
    """The most rows that any operator of the last execution returned."""
    store = spark._jsparkSession.sharedState().statusStore()
    execution = store.executionsList().last().executionId()
    values, nodes = store.executionMetrics(execution), store.planGraph(execution).allNodes()
    metrics = [m for i in range(nodes.size()) for m in map(nodes.apply(i).metrics().apply, range(nodes.apply(i).metrics().size()))]
    found = [values.get(m.accumulatorId()) for m in metrics if m.name() == "number of output rows"]
    return max(int(v.get().replace(",", "")) for v in found if v.isDefined())


def test_dense_places_are_not_paired_with_every_point(spark):
    rng = random.Random(4)
    spots = [(40 + rng.random() / 2000, 10 + rng.random() / 2000, f"p{i:04d}") for i in range(2000)]  # made-up, within some 50 metres
    places_ = spark.createDataFrame(spots, "lat double, lon double, name string")
    points = spark.createDataFrame([(lat + 1e-7, lon) for lat, lon, _ in spots], "lat double, lon double")
    found = nearest_within(points, places_, 100.0, "name").collect()
    assert len(found) == 2000 and max(r["distance_m"] for r in found) < 0.02
    assert _most_rows(spark) <= 9 * 2000  # a row for each cell around a place


def test_cells_that_can_not_be_compared_have_no_score(spark):
    def scores(points):
        requests = spark.createDataFrame(points, "latitude double, longitude double")
        licenses = spark.createDataFrame([], "latitude double, longitude double, business_id string")
        return {r["gi_star"] for r in places.hotspots(requests, licenses).collect()}

    assert scores([(0.001, 0.001), (0.001, 0.001), (0.011, -0.001)]) == {None}  # all are neighbours
    assert scores([(0.001, 0.001), (5.0, 5.0), (9.0, 9.0)]) == {None}  # all hold equally many
    assert None not in scores([(0.001, 0.001), (0.001, 0.001), (5.0, 5.0)])


def test_every_raw_row_has_one_fate(spark, sf001):
    found = reconciliation.mart_row_reconciliation(spark, sf001)
    m = Models.from_folder(spark, sf001)
    total = {r[0]: r[1] for r in found.groupBy("table_name").agg(F.sum("row_count")).collect()}
    assert total == {"service_requests": m.raw_requests.count(), "issued_licenses": m.raw_licenses.count(), "tax_lots": m.raw_lots.count()}
    in_mart = {r[0]: r[1] for r in found.where("fate = 'in_mart'").groupBy("table_name").agg(F.sum("row_count")).collect()}
    assert in_mart["service_requests"] == m.mart_complaints_by_zip.agg(F.sum("complaint_count")).first()[0]
    assert in_mart["tax_lots"] == m.mart_resident_units.agg(F.sum("tax_lot_count")).first()[0]


def test_case_and_blanks_of_an_address_do_not_matter(spark):
    # Made-up rows.
    licenses = spark.createDataFrame([("12 ", " Elm  st", "mn", "b1"), ("12", "ELM ST", "Manhattan", "b2"), ("12", " ", "MN", "b3")], "address_building string, address_street string, borough string, business_id string")
    requests = spark.createDataFrame([(" 12 elm ST", "MANHATTAN"), ("12 Elm St", None), ("12 Elm St", "Bronx")], "incident_address string, borough string")
    lots = spark.createDataFrame([("12  ELM ST ", "MN", 0, 5.0), ("12 ELM ST", "MN", 1931, None)], "address string, borough string, year_built int, assessed_total_value double")
    assert [tuple(r) for r in places.by_business_address(licenses, requests, lots).collect()] == [("12 ELM ST", "MANHATTAN", 2, 1, 2, 1931, 5.0, 0.5)]


def test_a_problem_returns_after_more_than_thirty_days(spark):
    # Made-up requests: exactly 30 days of silence don't end an episode, a second more does.
    rows = [
        ("1 Elm St", "2024-01-01 00:00:00", "2024-01-02 00:00:00"),
        (" 1  ELM st ", "2024-01-31 00:00:00", "2024-03-01 00:00:01"),
        ("1 Elm St", "2024-03-01 00:00:01", None),
        ("1 Elm St", "2024-06-01 00:00:00", "2024-06-02 00:00:00"),
        ("2 Elm St", "2024-01-01 00:00:00", None),
        ("2 Elm St", "2024-01-20 00:00:00", None),
        (None, "2024-01-01 00:00:00", None),
    ]
    requests = spark.createDataFrame(rows, "incident_address string, created string, closed string").select(
        "incident_address", F.lit("Bronx").alias("borough"), F.lit("Noise").alias("complaint_type"),
        F.col("created").cast("timestamp_ntz").alias("created_at"), F.col("closed").cast("timestamp_ntz").alias("closed_at"),
    )
    found = places.recurring_problems(requests).select("address", "requests", "episodes", "returned_after_closing").collect()
    assert [tuple(r) for r in found] == [("1 ELM ST", 4, 3, 1)]


def test_requests_on_the_edges_of_the_years_around_an_opening(spark):
    # Made-up rows: one license opened on 2022-01-01, another too early to have a whole year before it.
    at = lambda lat, *times: [(lat, 10.0, t) for t in times]
    times = ["2021-01-01 00:00:00", "2021-12-31 23:59:59", "2022-01-01 00:00:00", "2022-12-31 23:59:59", "2023-01-01 00:00:00"]
    requests = spark.createDataFrame([*at(50.0, *times), *at(50.1, times[2])], "latitude double, longitude double, created string")
    requests = requests.withColumn("created_at", F.col("created").cast("timestamp_ntz"))
    licenses = spark.createDataFrame([("x", 50.001, 10.0, "2022-01-01"), ("x", 50.001, 10.0, "2021-12-31")], "license_category string, latitude double, longitude double, opened string")
    found = openings.after_opening(requests, licenses.withColumn("license_created_date", F.col("opened").cast("date"))).collect()
    assert [tuple(r) for r in found] == [("x", 1, 2, 2, 2, 3, pytest.approx(2 / 3))]
