"""Approximate and statistical jobs against exact or brute-force answers."""

from __future__ import annotations

import math

import numpy as np

from tests.oracle import duck
from zipmarts.plans import analytics, analytics_sql, drivers
from zipmarts.plans.analytics import zip_features
from zipmarts.plans.models import Models


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r["zip_code"]: r["approx_requests"] for r in analytics.approx_distinct_requests_by_zip(spark, sf001).collect()}
    exact = dict(duck(sf001).sql(analytics_sql.DISTINCT_REQUESTS_BY_ZIP_EXACT_SQL).fetchall())
    assert set(got) == set(exact)
    for z, n in exact.items():
        assert got[z] >= 1 and abs(got[z] - n) <= 0.05 * n, (z, got[z], n)


def test_approx_percentiles_rank_error(spark, sf001):
    got = {r["agency"]: r for r in analytics.approx_resolution_percentiles(spark, sf001).collect()}
    con = duck(sf001)
    sql = analytics_sql.RESOLUTION_TIMES_SQL.split("SELECT agency, count(*)")[0] + "SELECT agency, hours FROM d"
    hours: dict[str, list[float]] = {}
    for agency, h in con.sql(sql).fetchall():
        hours.setdefault(agency, []).append(h)
    assert set(got) == set(hours)
    for agency, values in hours.items():
        values.sort()
        n = len(values)
        assert got[agency]["closed_requests"] == n
        for q, col in [(0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")]:
            v = got[agency][col]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks, (agency, col, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def _features(spark, folder):
    rows = zip_features(Models.from_folder(spark, folder)).collect()
    return [r for r in rows if all(r[c] is not None for c in ["complaints", "businesses", "residential_units", "mean_value"])]


def test_regression_matches_numpy(spark, sf001):
    got = {r["term"]: r for r in drivers.complaint_rate_regression(spark, sf001).collect()}
    rows = _features(spark, sf001)
    x = np.array([[1.0, r["businesses"], r["residential_units"], r["mean_value"]] for r in rows])
    y = np.array([float(r["complaints"]) for r in rows])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    for term, b in zip(["intercept", "businesses", "residential_units", "mean_value"], beta):
        assert got[term]["zip_count"] == len(rows)
        assert math.isclose(got[term]["coefficient"], b, rel_tol=1e-6, abs_tol=1e-6), (term, got[term], b)


def _kmeans_brute_force(points: np.ndarray, order: list[int], k: int = 4) -> tuple[np.ndarray, np.ndarray]:
    n = len(points)
    centers = np.array([points[order[math.ceil((2 * i + 1) * n / (2 * k)) - 1]] for i in range(k)])
    assign = None
    for _ in range(100):
        d = np.sqrt(((points[:, None, :] - centers[None, :, :]) ** 2).sum(-1))
        new = d.argmin(1)
        for i in range(k):
            if (new == i).any():
                centers[i] = points[new == i].mean(0)
        if assign is not None and (new == assign).all():
            break
        assign = new
    d = np.sqrt(((points[:, None, :] - centers[None, :, :]) ** 2).sum(-1))
    return d.argmin(1), d.min(1)


def test_clusters_match_brute_force(spark, sf001):
    got = {r["zip_code"]: r for r in drivers.zip_profile_clusters(spark, sf001).collect()}
    rows = _features(spark, sf001)
    cols = ["complaints", "businesses", "residential_units", "mean_value"]
    raw = np.array([[float(r[c]) for c in cols] for r in rows])
    logged = np.log1p(raw)
    sd = logged.std(0)
    scaled = np.where(sd > 0, (logged - logged.mean(0)) / np.where(sd > 0, sd, 1), 0.0)
    order = sorted(range(len(rows)), key=lambda i: (rows[i]["complaints"], rows[i]["zip_code"]))
    assign, dist = _kmeans_brute_force(scaled, order)
    for i, r in enumerate(rows):
        g = got[r["zip_code"]]
        assert g["cluster"] == assign[i]
        assert math.isclose(g["distance"], dist[i], rel_tol=1e-6, abs_tol=1e-9)


def test_cause_analysis_covers_every_driver(spark, sf001):
    rows = drivers.complaint_cause_analysis(spark, sf001).collect()
    assert {r["feature"] for r in rows} == set(drivers.CAUSE_FEATURES)
    for r in rows:
        assert r["pearson_r"] is None or -1.0 - 1e-9 <= r["pearson_r"] <= 1.0 + 1e-9


def test_cause_analysis_joint_fit_matches_numpy(spark, sf001):
    got = {r["feature"]: r for r in drivers.complaint_cause_analysis(spark, sf001).collect()}
    rows = [
        r
        for r in drivers.cause_features(Models.from_folder(spark, sf001)).collect()
        if r["ratio"] is not None and all(r[f] is not None for f in drivers.CAUSE_FEATURES)
    ]
    cols = ["ratio", *drivers.CAUSE_FEATURES]
    data = np.array([[float(r[c]) for c in cols] for r in rows])
    sd = data.std(0)
    z = np.where(sd > 0, (data - data.mean(0)) / np.where(sd > 0, sd, 1), 0.0)
    x = np.column_stack([np.ones(len(z)), z[:, 1:]])
    beta = np.linalg.lstsq(x, z[:, 0], rcond=None)[0]
    for f, b in zip(drivers.CAUSE_FEATURES, beta[1:]):
        assert got[f]["joint_zip_count"] == len(rows)
        assert math.isclose(got[f]["joint_coefficient"], b, rel_tol=1e-6, abs_tol=1e-9), (f, got[f], b)
