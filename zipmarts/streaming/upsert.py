"""Streaming upserts: fold each micro-batch into a keyed table.

``foreachBatch`` receives each micro-batch as a plain DataFrame; it is typed and
merged as version ``batch_id + 1``. The newest row per key wins across table
and batch, so arrival order does not matter, and only the partitions that hold
keys of the batch are rewritten. A replayed batch finds its version already
committed and changes nothing; the stream's checkpoint lets a restart resume
where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from zipmarts.sources.keyed import KeyedTable
from zipmarts.streaming.ingest import file_stream


def stream_upsert(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    table: KeyedTable,
    checkpoint: str,
    typer: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
) -> KeyedTable:
    """Run the upsert stream over everything landed so far, then stop; returns the table."""
    query = (
        file_stream(spark, source, schema, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: table.merge(typer(batch), version=batch_id + 1) and None)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table
