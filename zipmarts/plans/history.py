"""Change history across yearly snapshots: statuses, versions, lot diffs and first appearances.

Windows here run per license or per request over rows already reduced to
one per (key, snapshot) or (key, version), so a window partition holds a
key's few snapshots or versions, not its raw copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zipmarts.functions import try_int, try_timestamp
from zipmarts.plans import staging
from zipmarts.plans.models import Models
from zipmarts.sources import tables


def status_changes(licenses: DataFrame) -> DataFrame:
    """Status changes of each license between consecutive snapshots it appears in.

    Statuses compare trimmed and case-folded, NULL equal to NULL.
    """
    per_year = licenses.where(F.col("extract_date").isNotNull()).groupBy("license_number", "extract_date").agg(
        F.max("license_status").alias("status")
    )
    w = Window.partitionBy("license_number").orderBy("extract_date")
    with_prev = per_year.select(
        "license_number",
        "extract_date",
        F.lag("extract_date").over(w).alias("previous_year"),
        F.lag("status").over(w).alias("previous_status"),
        F.col("status").alias("new_status"),
    )
    prev_norm = F.lower(F.trim(F.col("previous_status")))
    new_norm = F.lower(F.trim(F.col("new_status")))
    return with_prev.where(F.col("previous_year").isNotNull() & ~prev_norm.eqNullSafe(new_norm))


def license_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Status changes of each license between consecutive snapshots."""
    return status_changes(Models.from_folder(spark, folder).stg_issued_licenses)


def version_history(raw_requests: DataFrame) -> DataFrame:
    """Each distinct (request, updated_at) version with when it was replaced.

    A version's values come from its earliest snapshot; ``valid_to`` is the
    next greater updated_at text of the same request.
    """
    year = try_int("partition_0")
    versions = raw_requests.groupBy(F.col("unique_key").alias("request_id"), "updated_at").agg(
        F.min(F.struct(year.isNull().alias("missing"), year.alias("year"), F.col("status"), F.col("closed_date"))).alias("v")
    )
    w = Window.partitionBy("request_id").orderBy("updated_at")
    return versions.select(
        "request_id",
        "updated_at",
        F.col("v.year").alias("first_seen"),
        F.col("v.status").alias("request_status"),
        try_timestamp(F.col("v.closed_date")).alias("closed_at"),
        F.lead("updated_at").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def request_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every request version as a validity interval, with the version that replaced it."""
    return version_history(tables.service_requests(spark, folder))


def lot_changes(raw_lots: DataFrame) -> DataFrame:
    """Lots added, removed or changed between the two highest snapshot years."""
    year = try_int("partition_0")
    years = [r["y"] for r in raw_lots.select(year.alias("y")).where(F.col("y").isNotNull()).distinct().orderBy(F.col("y").desc()).limit(2).collect()]
    if len(years) < 2:
        years = years + [None] * (2 - len(years))
    newer, older = years[0], years[1]
    typed = staging.typed_lots(raw_lots)

    def snapshot(y):
        if y is None:
            return typed.limit(0)
        return staging.latest_lots(typed.where(F.col("extract_date") == y))

    compare = [c for c in staging.LOT_COLUMNS if c not in ("bbl", "extract_date")]
    o, n = snapshot(older).alias("o"), snapshot(newer).alias("n")
    joined = o.join(n, F.col("o.bbl") == F.col("n.bbl"), "full")
    same = None
    for c in compare:
        eq = F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
        same = eq if same is None else (same & eq)
    change = (
        F.when(F.col("o.bbl").isNull(), F.lit("added"))
        .when(F.col("n.bbl").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return joined.select(
        F.coalesce(F.col("n.bbl"), F.col("o.bbl")).alias("bbl"),
        change.alias("change_type"),
        F.col("o.assessed_total_value").alias("old_assessed_total_value"),
        F.col("n.assessed_total_value").alias("new_assessed_total_value"),
    ).where(F.col("change_type").isNotNull())


def tax_lot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Lots added, removed or changed between the two latest tax-lot snapshots."""
    return lot_changes(tables.tax_lots(spark, folder))


def first_year_businesses(licenses: DataFrame) -> DataFrame:
    """Businesses counted in the ZIPs where they appear in their first snapshot year.

    License rows are first reduced to distinct (business, year, ZIP), so a
    chain with many licenses contributes one row per year and ZIP; the window
    for its first year then spans only those rows.
    """
    rows = licenses.where(F.col("business_id").isNotNull()).select("business_id", "extract_date", "zip_code").distinct()
    w = Window.partitionBy("business_id")
    firsts = rows.withColumn("__first", F.min("extract_date").over(w)).where(
        (F.col("extract_date") == F.col("__first")) & F.col("zip_code").isNotNull()
    )
    return firsts.groupBy("extract_date", "zip_code").agg(F.count_distinct("business_id").alias("new_businesses"))


def new_businesses_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses seen for the first time in each license snapshot, per ZIP."""
    return first_year_businesses(Models.from_folder(spark, folder).stg_issued_licenses)


def chain_footprint(licenses: DataFrame) -> DataFrame:
    """Businesses with licenses in two or more ZIPs: licenses, ZIPs, snapshots, still active."""
    rows = licenses.where(F.col("business_id").isNotNull())
    latest_active = staging.latest_year_only(licenses).where(F.col("license_status") == "Active").select("business_id").distinct()
    agg = rows.groupBy("business_id").agg(
        F.count_distinct("license_number").alias("license_count"),
        F.count_distinct("zip_code").alias("zip_count"),
        F.count_distinct("extract_date").alias("snapshot_years"),
    ).where(F.col("zip_count") >= 2)
    flagged = latest_active.withColumn("active_latest", F.lit(True))
    return agg.join(flagged, "business_id", "left").select(
        "business_id",
        "license_count",
        "zip_count",
        "snapshot_years",
        F.coalesce(F.col("active_latest"), F.lit(False)).alias("active_latest"),
    )


def business_chain_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses licensed in two or more ZIPs: licenses, ZIPs, snapshots, still active."""
    return chain_footprint(Models.from_folder(spark, folder).stg_issued_licenses)


def late_reports(raw_requests: DataFrame) -> DataFrame:
    """Requests per first snapshot year and how many first surfaced over a year after creation."""
    year = try_int("partition_0")
    per_request = raw_requests.groupBy("unique_key").agg(
        F.min(year).alias("first_seen"),
        F.min(try_timestamp("updated_at")).alias("first_update"),
        F.max(
            F.struct(year.alias("y"), F.col("updated_at").alias("u"), try_timestamp("created_date").alias("created_at"))
        ).alias("latest"),
    )
    gap = F.timestamp_diff("MICROSECOND", F.col("latest.created_at"), F.col("first_update"))
    late = F.coalesce(gap > F.lit(365 * 86400 * 1_000_000), F.lit(False))
    return per_request.groupBy("first_seen").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(late).alias("late_requests"),
    )


def late_reports_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per first snapshot year and how many first surfaced over a year after creation."""
    return late_reports(tables.service_requests(spark, folder))


def expired_but_active(licenses: DataFrame) -> DataFrame:
    """Licenses marked active in the latest snapshot whose expiry fell before that year began."""
    latest = staging.latest_year_only(licenses)
    year_start = F.make_date(F.col("extract_date"), F.lit(1), F.lit(1))
    rows = latest.where(
        (F.lower(F.trim(F.col("license_status"))) == "active")
        & F.col("license_expiration_date").isNotNull()
        & (F.col("license_expiration_date") < year_start)
    )
    return rows.select("license_number", "business_id", "license_status", "license_expiration_date", "extract_date").distinct()


def expired_but_active_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses active in the latest snapshot whose expiry fell before that year began."""
    return expired_but_active(Models.from_folder(spark, folder).stg_issued_licenses)
