"""Ingest-side scans of the raw request table, as the loader asks the source for rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zipmarts.functions import try_int, try_timestamp
from zipmarts.operators.incremental import newer_than
from zipmarts.operators.scans import page, scan_after, scan_capped, scan_year
from zipmarts.schemas import REQUEST_RAW_COLUMNS
from zipmarts.sources import tables

# The default cursor: before any record of the source.
EPOCH_CURSOR = "1970-01-01T00:00:00.000"
# Total scan order of raw request rows: cursor, key, then snapshot year.
REQUEST_SCAN_ORDER = ["updated_at", "unique_key", "partition_0"]


def requests_after_cursor(
    spark: SparkSession,
    folder: str,
    cursor_value: str = "2025-01-01T00:00:00.000",
    cursor_key: str | None = "100000700",
) -> DataFrame:
    """Raw request rows strictly after a (updated_at, unique_key) position, compared as text."""
    raw = tables.service_requests(spark, folder)
    return scan_after(raw, ["updated_at", "unique_key"], (cursor_value, cursor_key))


def requests_created_in_year(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Raw rows after the default cursor whose creation time falls in ``year``."""
    raw = scan_after(tables.service_requests(spark, folder), ["updated_at", "unique_key"], (EPOCH_CURSOR, None))
    return scan_year(raw, try_timestamp("created_date"), year).select(*REQUEST_RAW_COLUMNS)


def capped_request_scan(
    spark: SparkSession,
    folder: str,
    cap: int = 2500,
    page_size: int = 1000,
    start: tuple | None = None,
) -> DataFrame:
    """The next distinct rows up to the first page boundary at or past ``cap``, with positions."""
    rows, _ = scan_capped(tables.service_requests(spark, folder), REQUEST_SCAN_ORDER, cap, page_size, start)
    return rows.select("position", *REQUEST_RAW_COLUMNS)


def request_page(spark: SparkSession, folder: str, page_size: int = 1000, page_number: int = 2) -> DataFrame:
    """One page of distinct raw requests in cursor order, with positions."""
    rows = page(tables.service_requests(spark, folder), REQUEST_SCAN_ORDER, page_size, page_number)
    return rows.select("position", *REQUEST_RAW_COLUMNS)


def incremental_new_rows(
    spark: SparkSession,
    folder: str,
    target_max: int | None = 2024,
    inclusive: bool = False,
) -> DataFrame:
    """Raw request rows an incremental run reads: snapshot years above ``target_max``."""
    raw = tables.service_requests(spark, folder)
    return newer_than(raw, try_int("partition_0"), target_max, inclusive)
