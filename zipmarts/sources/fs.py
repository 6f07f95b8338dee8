"""Small file-system helpers over Hadoop's FileSystem, so paths work on any cluster store."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def has_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one data file (recursively), ignoring markers."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (used to commit a table version)."""
    fs, p = _fs_and_path(spark, path)
    fs.create(p, True).close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()] if fs.exists(p) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small ASCII file that appears under its name only when it is complete."""
    folder, name = os.path.split(path)
    fs, draft = _fs_and_path(spark, os.path.join(folder, f".{name}-{uuid.uuid4().hex[:8]}"))
    out = fs.create(draft, False)
    out.writeBytes(text)
    out.close()
    if not fs.rename(draft, _fs_and_path(spark, path)[1]):
        raise OSError(f"{path} exists already")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
