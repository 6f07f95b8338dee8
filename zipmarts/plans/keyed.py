"""Keyed staged tables kept current by merging new snapshot years.

``stg_311_requests`` and ``stg_pluto`` are keyed tables. A merge reads only raw
snapshot years above the table's highest ``extract_date`` (a missing or empty
table gets a full build) and keeps the newest row per key across table and new
rows; keys are never deleted. The request table carries hidden ordering columns
(the version text and, for records of a landed pull, their page and position)
so the newest version wins whatever order the years arrive in.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipmarts.functions import try_int
from zipmarts.operators.incremental import newer_than, target_high_water
from zipmarts.plans import staging
from zipmarts.plans.ingest import LINEAGE_COLUMNS
from zipmarts.sources.keyed import KeyedTable

REQUEST_MERGE_ORDER = ["extract_date", staging.VERSION_COLUMN, "page_number", "record_index"]
LOT_MERGE_ORDER = ["extract_date", "page_id", "record_index"]


def request_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, os.path.join(root, "stg_311_requests"), "request_id", REQUEST_MERGE_ORDER)


def lot_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, os.path.join(root, "stg_pluto"), "bbl", LOT_MERGE_ORDER)


def _lineage(raw: DataFrame) -> list:
    """Page and position of landed records as numbers, NULL for other rows."""
    return [(F.col(c).cast("long") if c in raw.columns else F.lit(None).cast("long")).alias(c) for c in LINEAGE_COLUMNS]


def typed_request_versions(raw: DataFrame) -> DataFrame:
    """Typed request rows with the hidden ordering columns."""
    version = F.col("updated_at").cast("string").alias(staging.VERSION_COLUMN)
    return staging.project(raw, staging.REQUEST_STAGING, [version, *_lineage(raw)])


def typed_lot_versions(raw: DataFrame) -> DataFrame:
    """Typed lot rows with the hidden ordering columns."""
    return staging.project(raw, staging.LOT_STAGING, _lineage(raw))


def incremental_merge(table: KeyedTable, raw: DataFrame, typer: Callable[[DataFrame], DataFrame], inclusive: bool = False) -> bool:
    """Merge raw snapshot years above the table's high-water mark; True when a version was written."""
    high = target_high_water(table.read())
    delta = typer(newer_than(raw, try_int("partition_0"), high, inclusive))
    if high is not None and delta.isEmpty():
        return False
    table.merge(delta)
    return True
