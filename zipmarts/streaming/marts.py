"""Streaming marts: complaints by ZIP kept current, daily windows and landed pages.

``complaints_by_zip_stream`` keeps three versioned tables in step, one
version per micro-batch:

* the latest version of every request (only the columns the mart needs), as
  a keyed table of which a batch rewrites the partitions it touches;
* a count per (ZIP, borough, complaint type) of requests whose latest
  version sits in that group;
* the mart itself, derived from those counts.

A batch only touches the requests it carries: for each request whose winning
version changed, its old group loses one and its new group gains one, so a
request that moved ZIP leaves its old group. The work per batch is the
batch plus a keyed lookup, and the counts table is bounded by the number of
(ZIP, borough, type) groups, not by the number of requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipmarts.functions import clean_zip, try_int, try_timestamp
from zipmarts.operators.incremental import latest_per_key
from zipmarts.sources import lake
from zipmarts.sources.pages import PAGE_KEY, explode_records
from zipmarts.sources.keyed import KeyedTable
from zipmarts.sources.versioned import VersionedTable
from zipmarts.streaming.ingest import file_stream

GROUP = ["zip_code", "borough", "complaint_type"]
ORDER = ["extract_date", "updated_at"]


def request_versions(raw: DataFrame) -> DataFrame:
    """The columns the complaint mart needs from raw request rows, plus version order."""
    return raw.select(
        F.col("unique_key").alias("request_id"),
        try_int("partition_0").alias("extract_date"),
        F.col("updated_at").cast("string").alias("updated_at"),
        clean_zip("incident_zip").alias("zip_code"),
        F.col("borough").cast("string").alias("borough"),
        F.col("complaint_type").cast("string").alias("complaint_type"),
    ).where(F.col("request_id").isNotNull())


def mart_from_counts(counts: DataFrame) -> DataFrame:
    """Complaints-by-ZIP mart from per-type counts; groups with no requests are gone."""
    return (
        counts.where(F.col("zip_code").isNotNull() & (F.col("n") > 0))
        .groupBy("zip_code", "borough")
        .agg(
            F.sum("n").cast("long").alias("complaint_count"),
            F.count_if(F.col("complaint_type").isNotNull()).alias("distinct_complaint_types"),
        )
    )


class ComplaintsByZip:
    """The three tables behind the streaming complaint mart."""

    def __init__(self, spark: SparkSession, root: str):
        self.latest = KeyedTable(spark, f"{root}/latest_requests", "request_id", ORDER)
        self.counts = VersionedTable(spark, f"{root}/group_counts")
        self.mart = VersionedTable(spark, f"{root}/mart_complaints_by_zip")

    def fold(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if self.mart.has_version(version):
            return
        prev_c = [v for v in self.counts.versions() if v < version]
        counts = self.counts.read(prev_c[-1]) if prev_c else None

        incoming = latest_per_key(request_versions(batch), "request_id", ORDER)
        old = self.latest.matching(incoming, batch_id)  # as it was before this batch
        if old is None:
            old = incoming.limit(0)
        winners = latest_per_key(old.unionByName(incoming), "request_id", ORDER)
        changed = winners.join(old, [*winners.columns], "left_anti")
        leaving = old.join(changed.select("request_id"), "request_id", "left_semi")
        deltas = changed.select(*GROUP, F.lit(1).alias("n")).unionByName(leaving.select(*GROUP, F.lit(-1).alias("n")))
        base = counts if counts is not None else deltas.limit(0)
        new_counts = (
            base.unionByName(deltas)
            .groupBy(*GROUP)
            .agg(F.sum("n").cast("long").alias("n"))
            .where(F.col("n") != 0)
        )
        if not self.counts.has_version(version):
            self.counts.write(new_counts, version=version)
        self.latest.merge(incoming, version)
        self.mart.write(mart_from_counts(self.counts.read(version)), version=version)

    def result(self) -> DataFrame | None:
        return self.mart.read()


def complaints_by_zip_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> ComplaintsByZip:
    """Run the streaming complaint mart over everything landed so far, then stop."""
    state = ComplaintsByZip(spark, root)
    query = (
        file_stream(spark, source, schema, max_files_per_trigger)
        .writeStream.foreachBatch(state.fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state


def daily_windows(stream: DataFrame) -> DataFrame:
    """Distinct requests per ZIP and creation day, with every late row counted.

    Each (ZIP, day, request) is kept once by streaming deduplication, then
    counted per window. No watermark is set, because every row counts however
    late it arrives; the state therefore grows with the distinct requests per
    day, which the state store keeps on disk.
    """
    rows = stream.select(
        clean_zip("incident_zip").alias("zip_code"),
        try_timestamp("created_date").alias("created_at"),
        F.col("unique_key"),
    ).where(F.col("zip_code").isNotNull() & F.col("created_at").isNotNull())
    windowed = rows.select("zip_code", F.window("created_at", "1 day").alias("w"), "unique_key")
    return (
        windowed.dropDuplicates(["zip_code", "w", "unique_key"])
        .groupBy("zip_code", "w")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(
            "zip_code",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "requests",
        )
    )


def windowed_counts_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> KeyedTable:
    """Maintain daily counts per ZIP; each batch adds the windows it changed.

    In update mode a micro-batch emits the full new count of every window it
    touched, so the newest batch's row wins per (ZIP, window start). The
    counts live in a keyed table, ranked by batch id.
    """
    table = KeyedTable(spark, table_path, "__window_key", ["__seen_in"])

    def fold(batch: DataFrame, batch_id: int) -> None:
        key = F.concat_ws("|", F.col("zip_code"), F.col("window_start").cast("string"))
        table.merge(batch.withColumn("__window_key", key).withColumn("__seen_in", F.lit(batch_id)), batch_id + 1)

    query = (
        daily_windows(file_stream(spark, source, schema, max_files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def windowed_counts(table: KeyedTable) -> DataFrame | None:
    """The current daily counts of a windowed-counts table."""
    merged = table.read()
    return None if merged is None else merged.select("zip_code", "window_start", "window_end", "requests")


PAGE_RECORD_COLUMNS = [
    "unique_key", "created_date", "closed_date", "agency", "agency_name", "complaint_type",
    "descriptor", "incident_zip", "borough", "status", "latitude", "longitude",
    "open_data_channel_type", "updated_at",
]


def landed_pages_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    store: str,
    dataset_folders: dict[str, str],
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> str:
    """Turn streamed API responses into raw snapshot rows as they land.

    Successful responses repeated in (dataset, year, page, cursor, body) are
    dropped by streaming deduplication on a digest of the body; failed ones are
    all counted. Each micro-batch writes
    its records under ``batch=<batch id>`` of the pull year, so a replayed
    batch overwrites itself; failed responses are counted per batch into
    ``<store>/_failed_responses``.
    """
    keyed = file_stream(spark, source, schema, max_files_per_trigger).withColumn("__body_key", F.sha2("body", 256))
    good = keyed.where(F.col("http_status") == 200).dropDuplicates([c for c in PAGE_KEY if c != "body"] + ["__body_key"])
    bad = file_stream(spark, source, schema, max_files_per_trigger).where(~F.col("http_status").eqNullSafe(200))

    def count_failures(batch: DataFrame, batch_id: int) -> None:
        failed = batch.groupBy("dataset_id", "run_year").agg(F.count(F.lit(1)).alias("failed_responses"))
        failed.withColumn("batch", F.lit(str(batch_id))).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch").parquet(f"{store}/_failed_responses")

    def land(batch: DataFrame, batch_id: int) -> None:
        for dataset_id, folder in dataset_folders.items():
            recs = explode_records(batch.where(F.col("dataset_id") == dataset_id), PAGE_RECORD_COLUMNS, keep=["run_year"])
            rows = recs.select(*PAGE_RECORD_COLUMNS, F.col("run_year").alias("partition_0"))
            lake.write_snapshots(rows, store, folder, batch_id=f"stream{batch_id:08d}")  # no rows, no folder

    for rows, write, part in ((bad, count_failures, "failures"), (good, land, "records")):
        query = rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/{part}").trigger(availableNow=True).start()
        query.awaitTermination()
    return store
