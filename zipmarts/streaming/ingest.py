"""File-stream ingest: take in newly landed raw files, then stop once caught up.

The source is a folder that receives Parquet files; the sink is the raw
snapshot store, partitioned by ``partition_0``. Progress lives in the
checkpoint folder, so each run reads only files not taken before, and the
file sink commits each micro-batch exactly once: a run stopped at any point
and restarted neither loses nor repeats a row. ``availableNow`` processes
everything landed so far in bounded micro-batches and then ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def stream_ingest(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    sink: str,
    checkpoint: str,
    partition_by: tuple[str, ...] = ("partition_0",),
    max_files_per_trigger: int | None = None,
) -> dict | None:
    """Copy every file landed in ``source`` since the last run into ``sink``; returns the last progress."""
    stream = file_stream(spark, source, schema, max_files_per_trigger)
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(*partition_by)
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()
    return query.lastProgress
