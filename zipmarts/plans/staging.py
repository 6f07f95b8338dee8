"""Staged models: typed, renamed views of the three raw datasets.

* ``stage_licenses``: every raw license row of every snapshot, typed, no
  filter and no dedup.
* ``stage_requests``: one row per request, the latest landed version.
* ``stage_lots``: one row per tax lot, the row of its latest snapshot.

Each takes raw DataFrames (all text) and returns a DataFrame; persistence and
incremental merging live in ``zipmarts.plans.transform``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipmarts.functions import (
    blank_to_null,
    clean_zip,
    decode_borough,
    try_date,
    try_double,
    try_int,
    try_timestamp,
)
from zipmarts.functions.columns import DECIMAL_NUMBER
from zipmarts.operators.incremental import latest_per_key, upsert
from zipmarts.schemas import LICENSE_STAGING, LOT_STAGING, REQUEST_STAGING, staged_columns

_RULES = {
    "text": lambda c: c.cast("string"),
    "zip": clean_zip,
    "blank": blank_to_null,
    "timestamp": try_timestamp,
    "date": try_date,
    "double": try_double,
    "int": try_int,
    "borough": decode_borough,
}

# Hidden column kept beside the staged request columns so that versions of a
# request can be ordered when they are merged later.
VERSION_COLUMN = "updated_at"

LICENSE_COLUMNS = staged_columns(LICENSE_STAGING)
REQUEST_COLUMNS = staged_columns(REQUEST_STAGING)
LOT_COLUMNS = staged_columns(LOT_STAGING)


def project(df: DataFrame, layout: list[tuple[str, str, str]], extra: list[Column] | None = None) -> DataFrame:
    """Pick raw columns, apply each column's rule and rename."""
    cols = [_RULES[rule](F.col(raw)).alias(name) for raw, name, rule in layout]
    return df.select(*cols, *(extra or []))


def stage_licenses(raw: DataFrame) -> DataFrame:
    """The 18-column staged licenses table: one row per raw row, repeats kept."""
    return project(raw, LICENSE_STAGING)


# The rules that the staged licenses use, as SQL.
_SQL_RULES = {
    "text": "CAST({c} AS STRING)",
    "zip": "substring(nullif(regexp_replace({c}, '[^0-9]', ''), ''), 1, 5)",
    "blank": "nullif({c}, '')",
    "date": "CASE WHEN length(trim({c})) >= 8 THEN try_cast({c} AS DATE) END",
    "double": f"CASE WHEN {{c}} RLIKE r'{DECIMAL_NUMBER}' THEN try_cast({{c}} AS DOUBLE) END",
    "int": "try_cast({c} AS INT)",
}


def create_license_view(spark: SparkSession, *paths: str, name: str = "stg_issued_licenses") -> DataFrame:
    """The staged licenses as a view in SQL over all rows below ``paths``.

    Each use lists the files again, so snapshots that land later show up. A
    column that the files lack now is NULL.
    """
    parts = []
    for path in paths:
        present = set(spark.read.parquet(path).columns)
        columns = [
            f"{_SQL_RULES[rule].replace('{c}', f'CAST({raw} AS STRING)' if raw in present else 'CAST(NULL AS STRING)')} AS {staged}"
            for raw, staged, rule in LICENSE_STAGING
        ]
        parts.append(f"SELECT {', '.join(columns)} FROM parquet.`{path}`")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {' UNION ALL '.join(parts)}")
    return spark.table(name)


def typed_requests(raw: DataFrame) -> DataFrame:
    """Raw request rows typed to the staged columns plus the version text."""
    return project(raw, REQUEST_STAGING, [F.col("updated_at").cast("string").alias(VERSION_COLUMN)])


REQUEST_ORDER = ["extract_date", VERSION_COLUMN]
LOT_ORDER = ["extract_date"]


def latest_requests(typed: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Merge typed request versions into ``target`` (or build from scratch).

    The surviving version of a request has the highest extract_date (NULL
    lowest), then the greatest updated_at text. Keeps the version column.
    """
    if target is None:
        return latest_per_key(typed, "request_id", REQUEST_ORDER)
    return upsert(target, typed, "request_id", REQUEST_ORDER)


def stage_requests(raw: DataFrame) -> DataFrame:
    """The 13-column keyed staged request table built over all raw rows."""
    return latest_requests(typed_requests(raw)).select(*REQUEST_COLUMNS)


def typed_lots(raw: DataFrame) -> DataFrame:
    return project(raw, LOT_STAGING)


def latest_lots(typed: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Merge typed lot rows into ``target``: highest extract_date wins per bbl."""
    if target is None:
        return latest_per_key(typed, "bbl", LOT_ORDER)
    return upsert(target, typed, "bbl", LOT_ORDER)


def stage_lots(raw: DataFrame) -> DataFrame:
    """The 14-column keyed staged tax-lot table built over all raw rows."""
    return latest_lots(typed_lots(raw)).select(*LOT_COLUMNS)


def active_licenses(licenses: DataFrame) -> DataFrame:
    """Staged license rows that count toward density: status exactly 'Active', ZIP present.

    Case and blanks count; the expiration date is not consulted.
    """
    return licenses.where((F.col("license_status") == "Active") & F.col("zip_code").isNotNull())


def with_zip(df: DataFrame) -> DataFrame:
    """Rows with a cleaned ZIP; a NULL borough stays and forms its own group."""
    return df.where(F.col("zip_code").isNotNull())


def latest_year_only(licenses: DataFrame) -> DataFrame:
    """Rows of the highest extract_date in the table (an uncorrelated scalar subquery)."""
    top = licenses.agg(F.max("extract_date").alias("__top"))
    return licenses.join(F.broadcast(top), F.col("extract_date") == F.col("__top"), "left_semi")
