"""A hand-worked golden set for the eight models, built from small invented rows.

The rows are made up for the test. ZIP 10001 covers ZIP+4 cutting, the
truncated ratio, the integer mean, licenses counted across snapshots and
the latest request version; 10463 covers borough fan-out; 11201 a ZIP with
businesses and no complaints (NULL ratio); mixed-case boroughs show that
only tax lots are normalised.
"""

from __future__ import annotations

from collections import Counter

from zipmarts.plans.models import Models
from zipmarts.schemas import LICENSE_RAW_COLUMNS, LOT_RAW_COLUMNS, REQUEST_RAW_COLUMNS, raw_schema

LICENSES = [
    # license_nbr, business_unique_id, license_status, address_zip, address_borough, partition_0
    ("L1", "B1", "Active", "10001", "Manhattan", "2024"),
    ("L1", "B1", "Expired", "10001", "Manhattan", "2025"),
    ("L2", "B2", "Active", "10001-1234", "Manhattan", "2025"),
    ("L3", "B2", "Active", "10001", "Manhattan", "2025"),
    ("L4", "B3", "Active", "10463", "Bronx", "2025"),
    ("L5", "B4", "Active", "10463", "Manhattan", "2025"),
    ("L6", "B5", "Active", "11201", "Brooklyn", "2025"),
    ("L7", "B6", "active", "11201", "Brooklyn", "2025"),
    ("L8", "B7", "Active", "N/A", "Queens", "2025"),
]

REQUESTS = [
    # unique_key, complaint_type, incident_zip, borough, status, partition_0
    ("R1", "Noise", "10001", "MANHATTAN", "Open", "2024"),
    ("R1", "Noise", "10001", "MANHATTAN", "Closed", "2025"),
    ("R2", "Noise", "10001", "MANHATTAN", "Open", "2025"),
    ("R3", None, "10001", "MANHATTAN", "Open", "2025"),
    ("R4", "Heat", "10463", "BRONX", "Open", "2025"),
    ("R5", "Noise", "10463", "BRONX", "Open", "2025"),
    ("R6", "Heat", "10463", "MANHATTAN", "Open", "2025"),
    ("R7", "Parking", "11368", "QUEENS", "Open", "2025"),
    ("R8", "Noise", None, "QUEENS", "Open", "2025"),
]

LOTS = [
    # bbl, zipcode, borough, yearbuilt, unitsres, assesstot, partition_0
    ("1", "10001", "MN", "1900", "10", "100", "2025"),
    ("2", "10001", "mn", "1903", "5", "201", "2025"),
    ("3", "10463", "BX", "0", None, "50", "2025"),
    ("4", "10463", "BX", "2000", None, "abc", "2025"),
    ("5", "10301", "SI", None, "2", "80", "2025"),
    ("6", None, "QN", "1950", "1", "10", "2025"),
]

EXPECTED = [
    ("10001", "Manhattan", 2, 3, 1.0, 2, 1901, 150.5, 15),
    ("10463", "Bronx", 1, 2, 2.0, 2, 1000, 50.0, None),
    ("10463", "Bronx", 1, 1, 1.0, 2, 1000, 50.0, None),
    ("10463", "Manhattan", 1, 2, 2.0, 2, 1000, 50.0, None),
    ("10463", "Manhattan", 1, 1, 1.0, 2, 1000, 50.0, None),
    ("11201", "Brooklyn", 1, 0, None, None, None, None, None),
    ("11368", "QUEENS", 0, 1, None, None, None, None, None),
    ("10301", "STATEN ISLAND", None, None, None, 1, None, 80.0, 2),
]


def _frame(spark, columns, given, rows):
    index = {c: i for i, c in enumerate(given)}
    full = [tuple(r[index[c]] if c in index else None for c in columns) for r in rows]
    return spark.createDataFrame(full, raw_schema(columns))


def golden_models(spark, by_borough=False):
    lic = _frame(
        spark,
        LICENSE_RAW_COLUMNS,
        ["license_nbr", "business_unique_id", "license_status", "address_zip", "address_borough", "partition_0"],
        LICENSES,
    )
    req = _frame(
        spark,
        REQUEST_RAW_COLUMNS,
        ["unique_key", "complaint_type", "incident_zip", "borough", "status", "partition_0"],
        REQUESTS,
    )
    req = req.withColumn("updated_at", req["partition_0"])
    lots = _frame(
        spark, LOT_RAW_COLUMNS, ["bbl", "zipcode", "borough", "yearbuilt", "unitsres", "assesstot", "partition_0"], LOTS
    )
    raw = {"issued_licenses": lic, "service_requests": req, "tax_lots": lots}
    return Models(raw.__getitem__, by_borough=by_borough)


def test_flagship_matches_hand_worked_rows(spark):
    got = Counter(tuple(r) for r in golden_models(spark).mart_complaint_by_land_value.collect())
    assert got == Counter(EXPECTED)


def test_ratio_mart_is_first_columns(spark):
    got = Counter(tuple(r) for r in golden_models(spark).mart_business_complaint_per_zip.collect())
    assert got == Counter(
        [
            ("10001", "Manhattan", 2, 3, 1.0),
            ("10463", "Bronx", 1, 2, 2.0),
            ("10463", "Bronx", 1, 1, 1.0),
            ("10463", "Manhattan", 1, 2, 2.0),
            ("10463", "Manhattan", 1, 1, 1.0),
            ("11201", "Brooklyn", 1, 0, None),
            ("11368", "QUEENS", 0, 1, None),
        ]
    )


def test_latest_request_version_is_kept(spark):
    rows = {r["request_id"]: r for r in golden_models(spark).stg_311_requests.collect()}
    assert len(rows) == 8
    assert rows["R1"]["request_status"] == "Closed" and rows["R1"]["extract_date"] == 2025


def test_borough_fix_has_one_row_per_group(spark):
    rows = golden_models(spark, by_borough=True).mart_complaint_by_land_value.collect()
    keys = [(r["zip_code"], r["borough"]) for r in rows]
    assert len(keys) == len(set(keys))
    by_key = {(r["zip_code"], r["borough"]): r for r in rows}
    assert by_key[("10463", "BRONX")]["complaint_count"] == 2
    assert by_key[("10463", "MANHATTAN")]["active_license_count"] == 1
