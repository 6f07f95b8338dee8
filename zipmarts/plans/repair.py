"""Repairing a landed history that a pull left with holes.

The source is staged once, sorted and numbered. Rows that the snapshot lacks
are found by a join on key and version; missing rows that follow each other in
the source form a gap. Only the gaps, not their rows, are ever brought together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipmarts.plans.ingest import ROW, DatasetSpec, StagedPull, cursor_order, stage_pull
from zipmarts.sources import lake

POSITION = "__position"
_PART = "__part"


def stage_source(source: DataFrame, root: str, spec: DatasetSpec, year: str) -> StagedPull:
    """The source as the pull of ``year``, written once in cursor order; a later call reads the same copy."""
    keyed, order = cursor_order(source.withColumn(lake.YEAR_COLUMN, F.lit(year)), spec)
    return stage_pull(keyed, os.path.join(root, "_pull", spec.name, f"{year}-source"), order)


def positions(pull: StagedPull) -> DataFrame:
    """The rows of a staged pull of one year with their place in the source, from 1, and the task that wrote them."""
    starts, before = [], 0
    for _, first, n in pull.spans:
        starts.append((first >> 33, first, before))
        before += n
    spark = pull.rows.sparkSession
    known = spark.createDataFrame(starts, f"{_PART} long, first long, before long")  # a row per file
    placed = pull.rows.withColumn(_PART, F.shiftright(ROW, 33)).join(known, _PART)
    return placed.withColumn(POSITION, F.col(ROW) - F.col("first") + F.col("before") + 1).drop("first", "before")


def gaps(missing: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Unbroken runs of missing source rows, numbered in source order.

    Runs are first formed within each sorted file, then joined where one ends
    right before the next begins. That last step holds one row per run.
    """
    ends = F.struct(POSITION, F.col(spec.order_field).alias("version"), F.col(spec.key_column).alias("key"))
    run = F.col(POSITION) - F.row_number().over(Window.partitionBy(_PART).orderBy(POSITION))
    pieces = missing.withColumn("run", run).groupBy(_PART, "run").agg(F.min(ends).alias("first"), F.max(ends).alias("last"))
    in_order = Window.orderBy(F.col(f"first.{POSITION}"))
    opens = F.coalesce(F.lag(F.col(f"last.{POSITION}")).over(in_order) + 1 < F.col(f"first.{POSITION}"), F.lit(True))
    numbered = pieces.withColumn("opens", opens.cast("int")).withColumn("gap", F.sum("opens").over(in_order).cast("int"))
    first, last = F.min("first"), F.max("last")
    return numbered.groupBy("gap").agg(first.alias("first"), last.alias("last")).select(
        "gap",
        F.col(f"first.{POSITION}").alias("first_position"),
        (F.col(f"last.{POSITION}") - F.col(f"first.{POSITION}") + 1).alias("missing_rows"),
        *[F.col(f"{end}.{part}").alias(f"{end}_{name}") for end in ("first", "last") for part, name in (("version", spec.order_field), ("key", spec.key_column))],
    )


def repair_snapshot(pull: StagedPull, root: str, spec: DatasetSpec, year: str) -> DataFrame:
    """Add the source rows that the snapshot of ``year`` lacks and return the gaps they filled.

    The rows land as a batch named by the first of them. A repair that was cut
    off is made whole by the next one; a complete snapshot isn't written to.
    """
    landed = lake.read_snapshots(pull.rows.sparkSession, root, spec.name).where(F.col(lake.YEAR_COLUMN) == year)
    held, order = cursor_order(landed, spec)
    missing = positions(pull).join(held.select(*order[:2]).distinct(), order[:2], "left_anti").checkpoint()
    first = missing.agg(F.min(POSITION)).first()[0]
    if first is not None:
        rows = missing.drop(ROW, _PART, POSITION, "__cursor", "__key")
        lake.append_snapshot(rows, root, spec.name, year, f"repair-{first:012d}")
    return gaps(missing, spec)
