"""What a full yearly refresh changes: each ZIP before and after the next pull of all three datasets."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipmarts.plans import staging
from zipmarts.plans.ingest import CursorLog, land_dataset, read_specs
from zipmarts.plans.keyed import incremental_merge, lot_table, request_table, typed_lot_versions, typed_request_versions
from zipmarts.schemas import LICENSE_RAW_COLUMNS, LOT_RAW_COLUMNS, REQUEST_RAW_COLUMNS
from zipmarts.plans.transform import LICENSES_DATASET, LOTS_DATASET, REQUESTS_DATASET, landed_raw, with_landed
from zipmarts.session import fresh_work_dir
from zipmarts.sources import tables


def land_all(spark: SparkSession, folder: str, store: str, run_year: str) -> None:
    """Land the pull of every dataset that isn't finished; the lots' responses come in a table of their own."""
    responses = tables.api_pages(spark, folder).unionByName(tables.read_table(spark, folder, "lot_pages"))
    log = CursorLog(spark, os.path.join(store, "_cursors"))
    for spec in read_specs(tables.dataset_specs(spark, folder)):
        if log.latest(spec.name, run_year) != "":
            land_dataset(responses, store, spec, run_year, log)


def by_zip(requests: DataFrame, licenses: DataFrame, lots: DataFrame, suffix: str) -> list[DataFrame]:
    """Complaints, businesses, housing and value of each ZIP, one frame per dataset."""

    def grouped(rows: DataFrame, **measures: Column) -> DataFrame:
        return rows.where(F.col("zip_code").isNotNull()).groupBy("zip_code").agg(*[m.alias(f"{name}_{suffix}") for name, m in measures.items()])

    return [
        grouped(requests, complaints=F.count("*")),
        grouped(staging.active_licenses(licenses), businesses=F.count_distinct("business_id")),
        grouped(lots, residential_units=F.sum(F.col("residential_units").cast("long")), assessed_value=F.sum("assessed_total_value")),
    ]


def refresh_and_compare(spark: SparkSession, folder: str, root: str, run_year: str) -> DataFrame:
    """Refresh the tables under ``root`` with the pull of ``run_year`` and compare their first state with the last.

    The keyed tables are built from the raw tables once and then merge only the
    new year. Calling this again changes nothing.
    """
    store = os.path.join(root, "raw")
    requests, lots = request_table(spark, root), lot_table(spark, root)
    incremental_merge(requests, tables.service_requests(spark, folder), typed_request_versions)
    incremental_merge(lots, tables.tax_lots(spark, folder), typed_lot_versions)
    land_all(spark, folder, store, run_year)
    for table, dataset, columns, typer in (
        (requests, REQUESTS_DATASET, REQUEST_RAW_COLUMNS, typed_request_versions),
        (lots, LOTS_DATASET, LOT_RAW_COLUMNS, typed_lot_versions),
    ):
        landed = landed_raw(spark, store, dataset, columns)
        if landed is not None:
            incremental_merge(table, landed, typer)
    raw = tables.issued_licenses(spark, folder)
    licenses = with_landed(raw, landed_raw(spark, store, LICENSES_DATASET, LICENSE_RAW_COLUMNS))
    frames = by_zip(requests.read(1), staging.stage_licenses(raw), lots.read(1), "before")
    frames += by_zip(requests.read(), staging.stage_licenses(licenses), lots.read(), "after")
    every = frames[0]
    for frame in frames[1:]:
        every = every.unionByName(frame, allowMissingColumns=True)
    measures = [f"{m}_{when}" for m in ("complaints", "businesses", "residential_units", "assessed_value") for when in ("before", "after")]
    effect = every.groupBy("zip_code").agg(*[F.sum(m).alias(m) for m in measures])  # one value per ZIP and measure
    return effect.fillna(0, measures[:4])


def refresh_effect_by_zip(spark: SparkSession, folder: str, run_year: str = "2026") -> DataFrame:
    """Complaints, businesses, housing and value of each ZIP before and after the next pull."""
    return refresh_and_compare(spark, folder, fresh_work_dir(spark, "refresh-effect"), run_year)
