"""The model graph: three staged models and five ZIP marts, built in dependency order.

``Models`` wires the raw DataFrames through staging and the marts lazily;
every attribute is a DataFrame and nothing runs until an action. The
functions at the bottom are the runnable jobs: each takes a Spark session and
the folder that holds the raw tables and returns one model.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipmarts.functions import try_int
from zipmarts.operators.incremental import latest_per_key
from zipmarts.plans import marts, staging
from zipmarts.plans.keyed import incremental_merge, lot_table, request_table, typed_lot_versions, typed_request_versions
from zipmarts.session import fresh_work_dir
from zipmarts.sources import tables
from zipmarts.sources.versioned import VersionedTable


class Models:
    """Staged models and marts over one set of raw tables.

    ``by_borough`` switches on the fan-out fix: boroughs are normalised in all
    three datasets and the marts are matched on ZIP and borough.
    """

    def __init__(self, raw: Callable[[str], DataFrame], by_borough: bool = False):
        self.raw = raw
        self.by_borough = by_borough

    # Each raw table is opened when a model first needs it.
    @cached_property
    def raw_licenses(self) -> DataFrame:
        return self.raw("issued_licenses")

    @cached_property
    def raw_requests(self) -> DataFrame:
        return self.raw("service_requests")

    @cached_property
    def raw_lots(self) -> DataFrame:
        return self.raw("tax_lots")

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        up_to_year: int | None = None,
        by_borough: bool = False,
    ) -> "Models":
        """Models over the raw tables of ``folder``; ``up_to_year`` keeps snapshots at or below it."""
        readers = {"issued_licenses": tables.issued_licenses, "service_requests": tables.service_requests, "tax_lots": tables.tax_lots}

        def raw(name: str) -> DataFrame:
            rows = readers[name](spark, folder)
            return rows if up_to_year is None else rows.where(try_int("partition_0") <= F.lit(up_to_year))

        return cls(raw, by_borough=by_borough)

    # staged models
    @cached_property
    def stg_issued_licenses(self) -> DataFrame:
        return staging.stage_licenses(self.raw_licenses)

    @cached_property
    def stg_311_requests(self) -> DataFrame:
        return staging.stage_requests(self.raw_requests)

    @cached_property
    def stg_pluto(self) -> DataFrame:
        return staging.stage_lots(self.raw_lots)

    def requests(self, *columns: str) -> DataFrame:
        """The latest version of each request, restricted to ``columns`` (plus request_id).

        Same rows as ``stg_311_requests``: versions still tied on the order
        are identical rows, so dedup on a projection picks the same values.
        Only the key, the order and the wanted columns are shuffled, which
        keeps long text such as descriptors out of the exchange.
        """
        cols = [c for c in columns if c != "request_id"]
        order = [c for c in staging.REQUEST_ORDER if c not in cols]
        typed = staging.typed_requests(self.raw_requests).select("request_id", *cols, *order)
        return latest_per_key(typed, "request_id", staging.REQUEST_ORDER).select("request_id", *cols)

    def lots(self, *columns: str) -> DataFrame:
        """The latest row of each tax lot, restricted to ``columns`` (plus bbl)."""
        cols = [c for c in columns if c != "bbl"]
        order = [c for c in staging.LOT_ORDER if c not in cols]
        typed = staging.typed_lots(self.raw_lots).select("bbl", *cols, *order)
        return latest_per_key(typed, "bbl", staging.LOT_ORDER).select("bbl", *cols)

    @cached_property
    def active_licenses(self) -> DataFrame:
        return staging.active_licenses(self.stg_issued_licenses)

    def _grouped(self, df: DataFrame) -> DataFrame:
        return marts.normalise_boroughs(df) if self.by_borough else df

    # marts
    @cached_property
    def mart_business_density_by_zip(self) -> DataFrame:
        return marts.business_density(self._grouped(self.stg_issued_licenses))

    @cached_property
    def mart_complaints_by_zip(self) -> DataFrame:
        return marts.complaints_by_zip(self._grouped(self.requests("zip_code", "borough", "complaint_type")))

    @cached_property
    def mart_resident_units(self) -> DataFrame:
        return marts.resident_units(self._grouped(self.lots(*marts.UNIT_COLUMNS)))

    @cached_property
    def mart_business_complaint_per_zip(self) -> DataFrame:
        return marts.complaints_per_business(
            self.mart_business_density_by_zip, self.mart_complaints_by_zip, by_borough=self.by_borough
        )

    @cached_property
    def mart_complaint_by_land_value(self) -> DataFrame:
        return marts.complaints_by_land_value(
            self.mart_business_complaint_per_zip, self.mart_resident_units, by_borough=self.by_borough
        )

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)


MODEL_NAMES = [
    "stg_issued_licenses",
    "stg_311_requests",
    "stg_pluto",
    "mart_business_density_by_zip",
    "mart_complaints_by_zip",
    "mart_resident_units",
    "mart_business_complaint_per_zip",
    "mart_complaint_by_land_value",
]


# Jobs: (spark, folder) -> DataFrame. Each model is materialized as its
# pipeline keeps it (a view, a keyed table merged by year, or a table
# replaced in full) in a fresh folder under the checkpoint root, and read back.


def _replace_in_full(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    table = VersionedTable(spark, os.path.join(fresh_work_dir(spark, name), name))
    return table.read(table.write(df))


def stg_issued_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Staged licenses, exposed as a view over every landed snapshot."""
    return staging.create_license_view(spark, tables.table_path(folder, "issued_licenses"))


def stg_311_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed request table, built in a fresh folder and read back."""
    table = request_table(spark, fresh_work_dir(spark, "models"))
    incremental_merge(table, tables.service_requests(spark, folder), typed_request_versions)
    return table.read().select(*staging.REQUEST_COLUMNS)


def stg_pluto(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed tax-lot table, built in a fresh folder and read back."""
    table = lot_table(spark, fresh_work_dir(spark, "models"))
    incremental_merge(table, tables.tax_lots(spark, folder), typed_lot_versions)
    return table.read().select(*staging.LOT_COLUMNS)


def active_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Staged license rows that count toward density: status exactly 'Active' and a ZIP present."""
    return Models.from_folder(spark, folder).active_licenses


def mart_business_density_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct businesses with an active license per ZIP and borough, over every snapshot."""
    m = Models.from_folder(spark, folder)
    return _replace_in_full(spark, "mart_business_density_by_zip", m.mart_business_density_by_zip)


def mart_complaints_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and distinct complaint types per ZIP and borough, over every request version kept."""
    m = Models.from_folder(spark, folder)
    return _replace_in_full(spark, "mart_complaints_by_zip", m.mart_complaints_by_zip)


def mart_resident_units(spark: SparkSession, folder: str) -> DataFrame:
    """Lot count, mean year built, mean assessed value and residential units per ZIP and borough."""
    m = Models.from_folder(spark, folder)
    return _replace_in_full(spark, "mart_resident_units", m.mart_resident_units)


def mart_business_complaint_per_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Density beside complaints per ZIP (matched on ZIP alone) with complaints per business."""
    m = Models.from_folder(spark, folder)
    return _replace_in_full(spark, "mart_business_complaint_per_zip", m.mart_business_complaint_per_zip)


def mart_complaint_by_land_value(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship: complaints per business beside the built environment of each ZIP."""
    m = Models.from_folder(spark, folder)
    return _replace_in_full(spark, "mart_complaint_by_land_value", m.mart_complaint_by_land_value)


def top_complaint_zips(spark: SparkSession, folder: str) -> DataFrame:
    """The ten ZIP and borough groups with the most service requests."""
    return marts.top_complaint_zips(Models.from_folder(spark, folder).mart_complaints_by_zip)


def complaints_per_business_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints per business as the true quotient rounded to two decimals."""
    m = Models.from_folder(spark, folder)
    return marts.complaints_per_business(m.mart_business_density_by_zip, m.mart_complaints_by_zip, exact=True)


def resident_units_exact_avg(spark: SparkSession, folder: str) -> DataFrame:
    """The built-environment mart with a fractional mean year built."""
    return marts.resident_units(Models.from_folder(spark, folder).lots(*marts.UNIT_COLUMNS), exact=True)


def complaint_land_value_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship with boroughs normalised and marts matched on ZIP and borough."""
    return Models.from_folder(spark, folder, by_borough=True).mart_complaint_by_land_value


def business_density_latest_year(spark: SparkSession, folder: str) -> DataFrame:
    """Business density over the latest license snapshot only."""
    return marts.business_density(Models.from_folder(spark, folder).stg_issued_licenses, latest_only=True)


def complaint_land_value_as_of(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """The flagship rebuilt from snapshots up to and including ``year``."""
    return Models.from_folder(spark, folder, up_to_year=year).mart_complaint_by_land_value


def borough_summary(spark: SparkSession, folder: str) -> DataFrame:
    """City-level totals per normalised borough from the fan-out-free flagship."""
    flagship = Models.from_folder(spark, folder, by_borough=True).mart_complaint_by_land_value
    totals = flagship.groupBy("borough").agg(
        F.count(F.lit(1)).alias("zip_count"),
        F.sum("active_license_count").alias("active_license_count"),
        F.sum("complaint_count").alias("complaint_count"),
        F.sum("tax_lot_count").alias("tax_lot_count"),
        F.sum("total_residential_units").alias("total_residential_units"),
    )
    ratio = F.col("complaint_count").cast("double") / F.nullif(F.col("active_license_count"), F.lit(0)).cast("double")
    return totals.withColumn("complaints_per_business", ratio)


def latest_extract_year(spark: SparkSession, folder: str) -> DataFrame:
    """High-water mark of each keyed staged table, read from the raw partition column.

    The greatest extract_date of a keyed table equals the greatest valid
    partition year of its raw table, so this aggregates one column of the raw
    scan instead of building the keyed tables.
    """
    def top(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.max(try_int("partition_0")).alias("max_extract_date")).select(
            F.lit(name).alias("table_name"), "max_extract_date"
        )

    return top(tables.service_requests(spark, folder), "stg_311_requests").unionByName(
        top(tables.tax_lots(spark, folder), "stg_pluto")
    )
