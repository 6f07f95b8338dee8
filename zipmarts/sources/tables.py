"""Reading the project's tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table (file or directory). Raw
snapshot tables are read with an explicit all-text schema for the columns the
models need, so a file that lacks a column (schema drift) reads it as NULL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipmarts.schemas import LICENSE_RAW_COLUMNS, LOT_RAW_COLUMNS, REQUEST_RAW_COLUMNS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder as stored."""
    return spark.read.parquet(table_path(folder, name))


def align_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` as text in that order; a missing column becomes NULL text."""
    present = set(df.columns)
    return df.select(
        *[(F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c) for c in columns]
    )


def read_raw(spark: SparkSession, folder: str, name: str, columns: list[str]) -> DataFrame:
    return align_text(read_table(spark, folder, name), columns)


def service_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "service_requests", REQUEST_RAW_COLUMNS)


def issued_licenses(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "issued_licenses", LICENSE_RAW_COLUMNS)


def tax_lots(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "tax_lots", LOT_RAW_COLUMNS)


def api_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_pages")


def dataset_specs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dataset_specs")


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")


def load_cursors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_cursors")
