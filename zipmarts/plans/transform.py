"""The persisted transform: keyed staged tables, marts, and the yearly refresh cycle.

A ``Warehouse`` lives under one root folder:

* ``stg_issued_licenses`` is a view over every landed license snapshot, so
  snapshots landed later show up without a rebuild;
* ``stg_311_requests`` and ``stg_pluto`` are keyed tables. A run reads only raw
  snapshot years above the table's highest ``extract_date`` (a missing or empty
  table gets a full build) and merges them by key into the partitions that
  hold those keys; keys are never deleted;
* the five marts are rebuilt in full from the staged models on every run
  and written as new versions; all eight models are registered for SQL.

The keyed request table keeps hidden ordering columns (the version text and,
for records of a landed pull, their page and array position) so that a merge
always keeps the newest version whatever order the years arrive in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipmarts.functions import try_int
from zipmarts.plans import marts, staging
from zipmarts.plans.keyed import incremental_merge, lot_table, request_table, typed_lot_versions, typed_request_versions
from zipmarts.plans.ingest import (
    LINEAGE_COLUMNS,
    CursorLog,
    land_dataset,
    read_specs,
    yearly_ingest,
)
from zipmarts.plans.models import MODEL_NAMES
from zipmarts.plans.quality import require_model_tests, run_model_tests
from zipmarts.schemas import LICENSE_RAW_COLUMNS, LOT_RAW_COLUMNS, REQUEST_RAW_COLUMNS
from zipmarts.session import fresh_work_dir
from zipmarts.sources import fs, lake, tables
from zipmarts.sources.versioned import VersionedTable

REQUESTS_DATASET = "311-service-request"
LICENSES_DATASET = "issued-licenses"
LOTS_DATASET = "pluto"


class Warehouse:
    """Staged tables and marts persisted under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.requests = request_table(spark, root)
        self.lots = lot_table(spark, root)
        self.mart_tables = {n: VersionedTable(spark, os.path.join(root, n)) for n in MODEL_NAMES[3:]}
        self.licenses: DataFrame | None = None

    def stage(self, raw_licenses: DataFrame, raw_requests: DataFrame, raw_lots: DataFrame) -> dict[str, bool]:
        """Expose licenses as a view and merge the two keyed tables."""
        self.licenses = staging.stage_licenses(raw_licenses)
        self.licenses.createOrReplaceTempView("stg_issued_licenses")
        return {
            "stg_311_requests": incremental_merge(self.requests, raw_requests, typed_request_versions),
            "stg_pluto": incremental_merge(self.lots, raw_lots, typed_lot_versions),
        }

    def staged(self) -> dict[str, DataFrame]:
        # The warehouse's own reference, not the session-wide view name, which
        # another job in the same session may replace.
        out = {"stg_issued_licenses": self.licenses}
        req, lots = self.requests.read(), self.lots.read()
        out["stg_311_requests"] = req.select(*staging.REQUEST_COLUMNS) if req is not None else None
        out["stg_pluto"] = lots.select(*staging.LOT_COLUMNS) if lots is not None else None
        return out

    def build_marts(self) -> None:
        """Rebuild the five marts in dependency order, each written in full."""
        s = self.staged()
        density = marts.business_density(s["stg_issued_licenses"])
        complaints = marts.complaints_by_zip(s["stg_311_requests"])
        units = marts.resident_units(s["stg_pluto"])
        built = {
            "mart_business_density_by_zip": density,
            "mart_complaints_by_zip": complaints,
            "mart_resident_units": units,
        }
        for name, df in built.items():
            self.mart_tables[name].write(df)
        ratio = marts.complaints_per_business(
            self.mart("mart_business_density_by_zip"), self.mart("mart_complaints_by_zip")
        )
        self.mart_tables["mart_business_complaint_per_zip"].write(ratio)
        flagship = marts.complaints_by_land_value(
            self.mart("mart_business_complaint_per_zip"), self.mart("mart_resident_units")
        )
        self.mart_tables["mart_complaint_by_land_value"].write(flagship)

    def mart(self, name: str) -> DataFrame:
        return self.mart_tables[name].read()

    def models(self) -> dict[str, DataFrame]:
        out = self.staged()
        out.update({n: self.mart(n) for n in self.mart_tables})
        return out

    def register(self) -> None:
        for name, df in self.models().items():
            if df is not None:
                df.createOrReplaceTempView(name)

    def report(self) -> DataFrame:
        """Rows held by each model after the run, in dependency order."""
        parts = [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model"), "row_count")
            for name, df in self.models().items()
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def run(self, raw_licenses: DataFrame, raw_requests: DataFrame, raw_lots: DataFrame) -> DataFrame:
        """Stage the raw tables and rebuild every mart; a new license year alone changes them too."""
        self.stage(raw_licenses, raw_requests, raw_lots)
        self.build_marts()
        self.register()
        return self.report()


def base_raw(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tables.issued_licenses(spark, folder), tables.service_requests(spark, folder), tables.tax_lots(spark, folder)


def transform_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the three raw datasets, rebuild the five marts and report each model's size."""
    wh = Warehouse(spark, fresh_work_dir(spark, "transform"))
    report = wh.run(*base_raw(spark, folder))
    staging.create_license_view(spark, tables.table_path(folder, "issued_licenses"))
    return report


def upsert_requests_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the 2025 request versions into the table built from 2023 and 2024."""
    table = request_table(spark, fresh_work_dir(spark, "upsert"))
    raw = tables.service_requests(spark, folder)
    table.merge(typed_request_versions(raw.where(F.col("partition_0").isin("2023", "2024"))))
    table.merge(typed_request_versions(raw.where(F.col("partition_0") == "2025")), delta_wins=True)
    return table.read().select(*staging.REQUEST_COLUMNS)


def upsert_tax_lots_by_bbl(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the 2025 lot snapshot into the table built from 2024; lots absent in 2025 stay."""
    table = lot_table(spark, fresh_work_dir(spark, "upsert"))
    raw = tables.tax_lots(spark, folder)
    table.merge(typed_lot_versions(raw.where(F.col("partition_0") == "2024")))
    table.merge(typed_lot_versions(raw.where(F.col("partition_0") == "2025")), delta_wins=True)
    return table.read().select(*staging.LOT_COLUMNS)


_STEP_SCHEMA = T.StructType(
    [
        T.StructField("extract_date", T.IntegerType()),
        T.StructField("keys_inserted", T.LongType()),
        T.StructField("keys_updated", T.LongType()),
        T.StructField("rows_after", T.LongType()),
    ]
)


def year_by_year_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the keyed request table one snapshot year at a time and report each merge.

    Each step reads the previous version and writes a new one; the report
    carries per step the keys inserted, the keys replaced and the rows after.
    """
    table = request_table(spark, fresh_work_dir(spark, "rebuild"))
    raw = tables.service_requests(spark, folder)
    year = try_int("partition_0")
    years = [r["y"] for r in raw.select(year.alias("y")).where(F.col("y").isNotNull()).distinct().orderBy("y").collect()]
    steps = []
    for y in years:
        delta = typed_request_versions(raw.where(year == y))
        target = table.read()
        keys = delta.select("request_id").where(F.col("request_id").isNotNull()).distinct()
        if target is None:
            inserted, updated = keys.count(), 0
        else:
            known = target.select("request_id")
            counts = keys.join(known.withColumn("__known", F.lit(True)), "request_id", "left").agg(
                F.count_if(F.col("__known").isNull()).alias("ins"), F.count_if(F.col("__known")).alias("upd")
            ).first()
            inserted, updated = counts["ins"], counts["upd"]
        v = table.merge(delta, delta_wins=True)
        steps.append((int(y), int(inserted), int(updated), table.read(v).count()))
    return spark.createDataFrame(steps, _STEP_SCHEMA)


REQUESTS_DATASET_ID = "p2vd-9hcz"
LICENSES_DATASET_ID = "k4mq-7trx"


def land_pull(spark: SparkSession, api: DataFrame, specs: DataFrame, root: str, dataset_id: str, year: str) -> None:
    """Land one dataset's pull for ``year`` into the snapshot store under ``root``."""
    spec = next(s for s in read_specs(specs) if s.dataset_id == dataset_id)
    land_dataset(api, root, spec, year, CursorLog(spark, os.path.join(root, "_cursors")))


def landed_raw(spark: SparkSession, root: str, dataset: str, columns: list[str]) -> DataFrame | None:
    """Landed snapshots of a dataset aligned to its raw columns plus lineage, None when absent."""
    if not fs.has_files(spark, lake.dataset_path(root, dataset)):
        return None
    return lake.read_snapshots(spark, root, dataset, columns=[*columns, *LINEAGE_COLUMNS])


def with_landed(base: DataFrame, landed: DataFrame | None) -> DataFrame:
    return base if landed is None else base.unionByName(landed, allowMissingColumns=True)


def refresh_with_new_pull(spark: SparkSession, folder: str, run_year: str = "2026") -> DataFrame:
    """Land the next request pull, merge it into the keyed table, rebuild the complaint mart."""
    root = fresh_work_dir(spark, "refresh")
    store = os.path.join(root, "raw")
    table = request_table(spark, root)
    base = tables.service_requests(spark, folder)
    incremental_merge(table, base, typed_request_versions)
    land_pull(spark, tables.api_pages(spark, folder), tables.dataset_specs(spark, folder), store, REQUESTS_DATASET_ID, run_year)
    landed = landed_raw(spark, store, REQUESTS_DATASET, REQUEST_RAW_COLUMNS)
    if landed is not None:
        incremental_merge(table, landed, typed_request_versions)
    mart = VersionedTable(spark, os.path.join(root, "mart_complaints_by_zip"))
    v = mart.write(marts.complaints_by_zip(table.read().select(*staging.REQUEST_COLUMNS)))
    return mart.read(v)


def annual_refresh(spark: SparkSession, folder: str, run_date: str = "2026-01-02", strict: bool = False) -> DataFrame:
    """The yearly cycle: land the pull, verify it, merge the new year, rebuild marts, run tests.

    The warehouse already holds the models built from the earlier snapshots;
    this run lands the new year's pull, so the keyed tables merge only that
    year. The results of the data tests are written and exposed as the view
    ``model_test_results``; with ``strict`` a missing snapshot, an empty raw
    table or a failed test stops the run. Returns each model's size after it.
    """
    root = fresh_work_dir(spark, "annual")
    store = os.path.join(root, "raw")
    wh = Warehouse(spark, os.path.join(root, "warehouse"))
    lic, req, lots = base_raw(spark, folder)
    wh.run(lic, req, lots)
    yearly_ingest(
        spark,
        tables.api_pages(spark, folder),
        read_specs(tables.dataset_specs(spark, folder)),
        store,
        run_date=run_date,
        landed=tables.landed_files(spark, folder),
        saved_cursors=tables.load_cursors(spark, folder),
        strict=strict,
    )
    report = wh.run(
        with_landed(lic, landed_raw(spark, store, LICENSES_DATASET, LICENSE_RAW_COLUMNS)).select(*LICENSE_RAW_COLUMNS),
        with_landed(req, landed_raw(spark, store, REQUESTS_DATASET, REQUEST_RAW_COLUMNS)),
        with_landed(lots, landed_raw(spark, store, LOTS_DATASET, LOT_RAW_COLUMNS)),
    )
    snapshots = lake.dataset_path(store, LICENSES_DATASET)
    landed = [snapshots] if fs.has_files(spark, snapshots) else []
    staging.create_license_view(spark, tables.table_path(folder, "issued_licenses"), *landed)
    results = os.path.join(root, "model_test_results")
    run_model_tests(wh.models()).write.parquet(results)
    tests = spark.read.parquet(results)
    tests.createOrReplaceTempView("model_test_results")
    if strict:
        require_model_tests(tests)
    return report


def yearly_ingest_run(spark: SparkSession, folder: str, run_date: str = "2026-01-02") -> DataFrame:
    """Land every configured dataset's pull for the run year, register and verify."""
    return yearly_ingest(
        spark,
        tables.api_pages(spark, folder),
        read_specs(tables.dataset_specs(spark, folder)),
        os.path.join(fresh_work_dir(spark, "ingest"), "raw"),
        run_date=run_date,
        landed=tables.landed_files(spark, folder),
        saved_cursors=tables.load_cursors(spark, folder),
    )
