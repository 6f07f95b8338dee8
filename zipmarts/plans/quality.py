"""Checks over the raw tables and the models: nulls, keys, row counts, dirt and conflicts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipmarts.functions import clean_zip, decode_borough, try_double, try_timestamp
from zipmarts.operators.quality import (
    duplicate_keys,
    not_null_failures,
    null_counts,
    require,
    row_counts,
    union_all,
    unique_failures,
)
from zipmarts.plans import staging
from zipmarts.plans.models import MODEL_NAMES, Models
from zipmarts.schemas import REQUEST_RAW_COLUMNS
from zipmarts.session import fresh_work_dir
from zipmarts.sources import tables

STAGED_MODELS = ["stg_issued_licenses", "stg_311_requests", "stg_pluto"]


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every column of the three staged models (45 rows)."""
    m = Models.from_folder(spark, folder)
    return union_all([null_counts(m.model(name), name) for name in STAGED_MODELS])


UNIQUE_CHECKED = [
    ("stg_issued_licenses", "license_number"),
    ("stg_issued_licenses", "business_id"),
    ("stg_311_requests", "request_id"),
    ("stg_pluto", "bbl"),
]


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Key values found in more than one row of the staged models."""
    m = Models.from_folder(spark, folder)
    keyed = {"stg_311_requests": m.requests(), "stg_pluto": m.lots()}
    return union_all([duplicate_keys(keyed[t] if t in keyed else m.model(t), t, c) for t, c in UNIQUE_CHECKED])


def raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        "service_requests": tables.service_requests(spark, folder),
        "issued_licenses": tables.issued_licenses(spark, folder),
        "tax_lots": tables.tax_lots(spark, folder),
    }


def check_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per raw table; fails when a table is empty or none exists."""
    report = row_counts(raw_tables(spark, folder))
    return require(report, "passed", ["table_name"])


# The declared model tests: (model, column, check).
MODEL_TESTS = [
    ("stg_issued_licenses", "business_id", "not_null"),
    ("stg_issued_licenses", "license_number", "not_null"),
    ("stg_311_requests", "request_id", "unique"),
    ("stg_311_requests", "request_id", "not_null"),
    ("stg_pluto", "bbl", "not_null"),
    ("mart_business_density_by_zip", "zip_code", "not_null"),
    ("mart_complaints_by_zip", "zip_code", "not_null"),
    ("mart_business_complaint_per_zip", "zip_code", "not_null"),
    ("mart_resident_units", "zip_code", "not_null"),
    ("mart_complaint_by_land_value", "zip_code", "not_null"),
]


def run_model_tests(models: dict[str, DataFrame] | Models) -> DataFrame:
    """One row per declared test: (model, column_name, check_name, failures)."""
    get = models.model if isinstance(models, Models) else models.__getitem__
    parts = [
        (unique_failures if check == "unique" else not_null_failures)(get(model), model, column)
        for model, column, check in MODEL_TESTS
    ]
    return union_all(parts)


def require_model_tests(report: DataFrame) -> DataFrame:
    """Fail, listing the failing tests, when any test has failures."""
    flagged = report.withColumn("__ok", F.col("failures") == 0)
    require(flagged, "__ok", ["model", "column_name", "check_name", "failures"])
    return report


def model_tests_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the declared tests over the models and report failures per test.

    The keyed models are tested on their key projection (same rows, only the
    key shuffled). The report is returned; ``require_model_tests`` is the
    gate that fails a run; a strict annual refresh uses it.
    """
    m = Models.from_folder(spark, folder)
    frames = {name: m.model(name) for name in MODEL_NAMES}
    frames["stg_311_requests"] = m.requests()
    frames["stg_pluto"] = m.lots()
    return run_model_tests(frames)


QUARANTINE_RULES = ["bad_created", "bad_closed", "closed_before_created", "bad_zip", "bad_coordinates"]


def _not_a_number(c: str):
    return F.col(c).isNotNull() & try_double(c).isNull()


def quarantine_reason(df: DataFrame):
    """The first failing rule of a raw request row, NULL when it is clean."""
    created, closed = try_timestamp("created_date"), try_timestamp("closed_date")
    digits = F.regexp_replace(F.col("incident_zip"), "[^0-9]", "")
    return (
        F.when(F.col("created_date").isNull() | created.isNull(), F.lit("bad_created"))
        .when(F.col("closed_date").isNotNull() & closed.isNull(), F.lit("bad_closed"))
        .when(closed < created, F.lit("closed_before_created"))
        .when(F.col("incident_zip").isNotNull() & (F.length(digits) < 5), F.lit("bad_zip"))
        .when(_not_a_number("latitude") | _not_a_number("longitude"), F.lit("bad_coordinates"))
    )


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``) of raw request rows."""
    tagged = raw.withColumn("reason", quarantine_reason(raw))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def quarantine(raw: DataFrame, path: str) -> DataFrame:
    """Write rows that fail typing to ``path`` by reason; return the clean rows for staging."""
    clean, bad = split_quarantine(raw)
    bad.write.partitionBy("reason").parquet(path)
    return clean


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the raw request rows that cannot be typed cleanly and read them back.

    The clean rows are staged into the table ``stg_311_requests`` beside them.
    """
    root = fresh_work_dir(spark, "quarantine")
    path = os.path.join(root, "service_requests")
    clean = quarantine(tables.service_requests(spark, folder), path)
    staging.stage_requests(clean).write.parquet(os.path.join(root, "stg_311_requests"))
    return spark.read.parquet(path).select(*REQUEST_RAW_COLUMNS, "reason")


# Columns that identify a raw row: rows equal on them are exact copies, so
# distinct rows are distinct identifying tuples and only these are shuffled.
IDENTIFYING_COLUMNS = {
    "service_requests": ["partition_0", "unique_key", "updated_at"],
    "issued_licenses": ["license_nbr", "partition_0"],
    "tax_lots": ["bbl", "partition_0"],
}


def duplicate_profile(df: DataFrame, table_name: str, identifying: list[str] | None = None) -> DataFrame:
    """Rows, distinct rows and repeated rows per snapshot year; NULL equals NULL.

    ``identifying`` names columns on which equal rows are known copies; the
    rows are then compared on those alone. Without it every column counts.
    """
    cols = identifying or df.columns
    if "partition_0" not in cols:
        cols = ["partition_0", *cols]
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.groupBy("partition_0").agg(
        F.sum("__n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        F.lit(table_name).alias("table_name"),
        "partition_0",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )


def raw_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows and repeated rows per raw table and snapshot year."""
    return union_all(
        [duplicate_profile(df, name, IDENTIFYING_COLUMNS[name]) for name, df in raw_tables(spark, folder).items()]
    )


ZIP_COLUMNS = {"service_requests": "incident_zip", "issued_licenses": "address_zip", "tax_lots": "zipcode"}


def zip_cleaning_profile(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """How ZIP cleaning treats a column: NULL, emptied, cut, short, five digits, distinct results."""
    z = F.col(column)
    n = F.length(F.regexp_replace(z, "[^0-9]", ""))
    return df.agg(
        F.count_if(z.isNull()).alias("raw_null"),
        F.count_if(z.isNotNull() & (n == 0)).alias("to_null"),
        F.count_if(n > 5).alias("truncated"),
        F.count_if((n >= 1) & (n <= 4)).alias("short"),
        F.count_if(n == 5).alias("five_digits"),
        F.count_distinct(clean_zip(z)).alias("distinct_clean"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def zip_cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """What ZIP cleaning does to each raw table's ZIP column."""
    raws = raw_tables(spark, folder)
    return union_all([zip_cleaning_profile(raws[t], t, c) for t, c in ZIP_COLUMNS.items()])


def zip_borough_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """ZIPs found under two or more normalised boroughs across the staged models."""
    m = Models.from_folder(spark, folder)
    staged = [m.stg_issued_licenses, m.requests("zip_code", "borough"), m.lots("zip_code", "borough")]
    pairs = union_all(
        [
            df.select("zip_code", decode_borough("borough").alias("borough"))
            .where(F.col("zip_code").isNotNull() & F.col("borough").isNotNull())
            .distinct()
            for df in staged
        ]
    ).distinct()
    return (
        pairs.groupBy("zip_code")
        .agg(F.count(F.lit(1)).alias("borough_count"), F.sort_array(F.collect_list("borough")).alias("boroughs"))
        .where(F.col("borough_count") >= 2)
    )
