"""Versioned Parquet tables: each write is a new version folder, never an overwrite.

A path must never be overwritten while it is being read (Spark would delete the
files it is reading). A table that is replaced in full is therefore a folder of
versions; every write goes to its own new folder
``v=<n>-<attempt>`` and counts only once its ``_COMMITTED`` marker exists,
written after the data. Readers take the highest committed version, so a
crash mid-write leaves the previous version current, and a retried write
goes to a fresh attempt folder instead of deleting what the crash left.
One writer per table is assumed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from zipmarts.sources import fs

_MARKER = "_COMMITTED"


def _number(name: str) -> int | None:
    if not name.startswith("v="):
        return None
    head = name[2:].split("-", 1)[0]
    return int(head) if head.isdigit() else None


class VersionedTable:
    """A table stored as committed version folders under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _committed(self) -> dict[int, str]:
        """Committed version number -> folder (the first committed attempt of each)."""
        out: dict[int, str] = {}
        for name in sorted(fs.list_dirs(self.spark, self.path)):
            n = _number(name)
            if n is not None and n not in out and fs.exists(self.spark, os.path.join(self.path, name, _MARKER)):
                out[n] = os.path.join(self.path, name)
        return out

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        return sorted(self._committed())

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given or the current version, None when nothing is committed."""
        committed = self._committed()
        if not committed:
            return None
        version = max(committed) if version is None else version
        return self.spark.read.parquet(committed[version])

    def has_version(self, version: int) -> bool:
        return version in self._committed()

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a new committed version and return its number.

        ``version`` pins the number (for example a streaming batch id); writing
        a version that is already committed is a no-op, so a replayed batch
        changes nothing.
        """
        if version is None:
            seen = [n for n in (_number(d) for d in fs.list_dirs(self.spark, self.path)) if n is not None]
            version = (max(seen) + 1) if seen else 1
        elif self.has_version(version):
            return version
        target = os.path.join(self.path, f"v={version:08d}-{uuid.uuid4().hex[:8]}")
        df.write.parquet(target)
        fs.write_marker(self.spark, os.path.join(target, _MARKER))
        return version
