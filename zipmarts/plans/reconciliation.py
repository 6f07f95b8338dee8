"""What becomes of every raw row on its way from snapshot to mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipmarts.functions import clean_zip, try_int
from zipmarts.sources import tables


def keyed_fates(raw: DataFrame, key: str, zip_column: str, order: list[str]) -> DataFrame:
    """Rows per year and fate of a raw table of which one version per ``key`` is kept.

    Rows that are equal in key, year and ``order`` are copies. Each version counts
    once as superseded; the kept one is then taken off again and counted by
    whether it has a ZIP. So nothing has to be joined back to the raw rows.
    """
    versions = raw.groupBy(key, "partition_0", *order).agg(F.count("*").alias("n"), F.min(clean_zip(zip_column)).alias("zip_code"))
    newest = F.max(F.struct(try_int("partition_0").alias("year"), *order, "partition_0", "zip_code")).alias("kept")
    kept = versions.groupBy(key).agg(newest).select("kept.partition_0", "kept.zip_code")

    def part(rows: DataFrame, fate: str | Column, n: Column | int) -> DataFrame:
        return rows.select(F.col("partition_0").alias("year"), (F.lit(fate) if isinstance(fate, str) else fate).alias("fate"), F.lit(n).cast("long").alias("n"))

    counted = part(versions, "repeated", F.col("n") - 1).unionAll(part(versions, "superseded", 1)).unionAll(part(kept, "superseded", -1))
    return counted.unionAll(part(kept, F.when(F.col("zip_code").isNull(), "no_zip").otherwise("in_mart"), 1))


def license_fates(raw: DataFrame) -> DataFrame:
    """Every license row with the first reason for which it isn't counted in the density mart."""
    fate = (
        F.when(~F.col("license_status").eqNullSafe("Active"), "not_active")
        .when(clean_zip("address_zip").isNull(), "no_zip")
        .when(F.col("business_unique_id").isNull(), "no_business")
        .otherwise("in_mart")
    )
    return raw.select(F.col("partition_0").alias("year"), fate.alias("fate"), F.lit(1).cast("long").alias("n"))


def mart_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per table, year and fate: in a mart, repeated, superseded or dropped, and why."""
    fates = {
        "service_requests": keyed_fates(tables.service_requests(spark, folder), "unique_key", "incident_zip", ["updated_at"]),
        "issued_licenses": license_fates(tables.issued_licenses(spark, folder)),
        "tax_lots": keyed_fates(tables.tax_lots(spark, folder), "bbl", "zipcode", []),
    }
    every = None
    for name, rows in fates.items():
        rows = rows.select(F.lit(name).alias("table_name"), "year", "fate", "n")
        every = rows if every is None else every.unionAll(rows)
    return every.groupBy("table_name", "year", "fate").agg(F.sum("n").alias("row_count")).where("row_count <> 0")
