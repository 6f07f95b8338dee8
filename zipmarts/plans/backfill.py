"""Backfill of request history: one snapshot per year of creation, landed in limited runs.

The source is staged once, numbered by year and cursor. Each run lands the next
stretch of every unfinished year, up to the load limit, and leaves the cursors
open; the next run goes on behind them. Limit and page size decide how many runs
a year takes, never its rows.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipmarts.functions import try_int, try_timestamp
from zipmarts.operators.incremental import latest_per_key
from zipmarts.plans.ingest import CursorLog, DatasetSpec, cursor_order, land_run, read_specs, stage_pull
from zipmarts.session import fresh_work_dir
from zipmarts.sources import fs, lake, tables

REQUESTS_DATASET_ID = "p2vd-9hcz"


def by_created_year(source: DataFrame, spec: DatasetSpec, years: list[str]) -> DataFrame:
    """The source rows with the year they were created in as ``partition_0``; others are left out.

    Without ``has_year_limit`` the source isn't divided: all rows belong to the only year.
    """
    if not spec.has_year_limit:
        if len(years) != 1:
            raise ValueError("without the year window each year would hold every row")
        return source.withColumn(lake.YEAR_COLUMN, F.lit(years[0]))
    created = F.year(try_timestamp(spec.created_column)).cast("string")
    return source.withColumn(lake.YEAR_COLUMN, created).where(F.col(lake.YEAR_COLUMN).isin(years))


def backfill(source: DataFrame, root: str, spec: DatasetSpec, years: list[str], runs: int | None = None) -> bool:
    """Land ``source`` in the store under ``root``; True when every year is finished.

    ``runs`` is the number of limited runs to make now; by default they go on to
    the end. A later call continues from the saved cursors.
    """
    log = CursorLog(source.sparkSession, os.path.join(root, "_cursors"))
    keyed, order = cursor_order(by_created_year(source, spec, years), spec)
    pull = stage_pull(keyed, os.path.join(root, "_pull", spec.name, "created"), order)
    finished = False
    while not finished and runs != 0:
        finished = land_run(pull, root, spec, years, log)
        runs = None if runs is None else runs - 1
    return finished


def snapshot_summary(spark: SparkSession, root: str, dataset: str, years: list[str]) -> DataFrame:
    """For each year the records of its snapshot and their least and greatest ``updated_at``; empty years too."""
    wanted = spark.createDataFrame([(y,) for y in years], "year string")
    if not fs.has_files(spark, lake.dataset_path(root, dataset)):
        return wanted.select("year", F.lit(0).cast("long").alias("records"), *[F.lit(None).cast("string").alias(f"{x}_updated_at") for x in ("first", "last")])
    held = lake.read_snapshots(spark, root, dataset).groupBy(F.col(lake.YEAR_COLUMN).alias("year")).agg(
        F.count("*").alias("records"), F.min("updated_at").alias("first_updated_at"), F.max("updated_at").alias("last_updated_at")
    )
    return wanted.join(held, "year", "left").fillna(0, ["records"])


def backfill_by_created_year(
    spark: SparkSession,
    folder: str,
    years: list[str] | None = None,
    limit: int | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Land the kept version of every request by the year of its creation and describe the snapshots.

    Load limit and page size are those of the dataset's configuration unless given.
    """
    years = years or [str(y) for y in range(2010, 2027)]
    spec = next(s for s in read_specs(tables.dataset_specs(spark, folder)) if s.dataset_id == REQUESTS_DATASET_ID)
    spec = replace(spec, has_limit=True, has_year_limit=True, max_ingested=limit or spec.max_ingested, page_size=page_size or spec.page_size)
    kept = latest_per_key(tables.service_requests(spark, folder), "unique_key", [try_int(lake.YEAR_COLUMN), "updated_at"])
    root = fresh_work_dir(spark, "backfill")
    backfill(kept, root, spec, years)
    return snapshot_summary(spark, root, spec.name, years)
