"""Scalar cases for the column functions, on small invented values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from zipmarts.functions import (
    blank_to_null,
    clean_zip,
    decode_borough,
    first_present,
    guarded_ratio,
    try_date,
    try_double,
    try_int,
    try_timestamp,
)


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_clean_zip(spark):
    got = _one(spark, clean_zip("v"), ["10001-1234", "NY 07030", "123", "N/A", "", None, "10433.0", "104331234"])
    assert got == ["10001", "07030", "123", None, None, None, "10433", "10433"]


def test_blank_to_null(spark):
    assert _one(spark, blank_to_null("v"), ["", "Acme", " "]) == [None, "Acme", " "]


def test_try_timestamp_and_date(spark):
    vals = ["2024-03-05T10:11:12.000", "soon", "2024-02-30T00:00:00.000", "", "2019-02-29T00:00:00.000"]
    assert _one(spark, try_timestamp("v"), vals) == [dt.datetime(2024, 3, 5, 10, 11, 12), None, None, None, None]
    assert _one(spark, try_date("v"), vals) == [dt.date(2024, 3, 5), None, None, None, None]


def test_try_double_and_int(spark):
    assert _one(spark, try_double("v"), ["-73.99", "abc", ""]) == [-73.99, None, None]
    assert _one(spark, try_int("v"), ["1931", "0", "12.7", "3000000000", "1931.0", ""]) == [1931, 0, None, None, None, None]


def test_decode_borough(spark):
    got = _one(spark, decode_borough("v"), ["mn", "Queens", "xx", None, "SI", "bk"])
    assert got == ["MANHATTAN", "QUEENS", "XX", None, "STATEN ISLAND", "BROOKLYN"]


def test_first_present(spark):
    df = spark.createDataFrame([(None, 0), (4, 0)], "a int, b int")
    assert [r[0] for r in df.select(first_present("a", "b")).collect()] == [0, 4]


@pytest.mark.parametrize(
    "n,d,exact,want",
    [(7, 2, False, 3.0), (7, 2, True, 3.5), (23, 40, True, 0.58), (7, 0, False, None), (7, None, False, None), (None, 2, True, None)],
)
def test_guarded_ratio(spark, n, d, exact, want):
    df = spark.createDataFrame([(n, d)], "n bigint, d bigint")
    assert df.select(guarded_ratio(F.col("n"), F.col("d"), exact=exact)).first()[0] == want
