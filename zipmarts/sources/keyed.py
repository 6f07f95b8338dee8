"""Keyed tables in Parquet that are merged partition by partition.

Rows are divided into folders by a hash of their key. A merge reads and
rewrites only the partitions that hold keys of the new rows; a version is a
small file that names the folder of each partition, so all others keep their
files. The file appears only when its data is complete. Readers and failed or
repeated writes therefore never disturb each other. One writer is assumed.
"""

from __future__ import annotations

import json
import math
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipmarts.operators.incremental import latest_per_key
from zipmarts.sources import fs

PART = "__part"
_DELTA = "__from_delta"
ROWS_PER_PART = 1_000_000  # a partition is merged by one task


class KeyedTable:
    """One row per ``key`` under ``path``: the greatest by ``order``, NULLs lowest.

    ``parts`` is the number of partitions of a new table. It doubles whenever
    they would hold more than ROWS_PER_PART rows on average.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, order: list[str], parts: int = 16):
        self.spark, self.path, self.key, self.order, self.parts = spark, path, key, order, parts

    def _version_file(self, version: int) -> str:
        return os.path.join(self.path, "versions", f"{version:08d}.json")

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        return sorted(int(n[:8]) for n in fs.list_files(self.spark, os.path.join(self.path, "versions")) if n.endswith(".json") and n[0] != ".")

    def _state(self, upto: int | None) -> dict:
        """Schema, number of partitions and their folders in the newest version up to ``upto``."""
        found = [v for v in self.versions() if upto is None or v <= upto]
        return json.loads(fs.read_text(self.spark, self._version_file(found[-1]))) if found else {}

    def _rows(self, state: dict, parts: list[int] | None = None) -> DataFrame | None:
        if not state:
            return None
        folders = [os.path.join(self.path, "rows", f, f"{PART}={p}") for p, f in state["folders"].items() if parts is None or int(p) in parts]
        schema = T.StructType.fromJson(state["schema"])
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self, version: int | None = None) -> DataFrame | None:
        """The newest version, or the newest up to ``version``; None when nothing is committed."""
        return self._rows(self._state(version))

    def _part(self, parts: int):
        return F.pmod(F.xxhash64(self.key), F.lit(parts)).cast("int")

    def matching(self, keys: DataFrame, version: int | None = None) -> DataFrame | None:
        """Rows whose key occurs in ``keys``, from the partitions that can hold them."""
        state = self._state(version)
        if not state:
            return None
        parts = [r[0] for r in keys.select(self._part(state["parts"])).distinct().collect()]
        return self._rows(state, parts).join(keys.select(self.key), self.key, "left_semi")

    def _more_parts(self, state: dict, arriving: int) -> int | None:
        """The number of partitions that the table needs with ``arriving`` more rows; None if it has as many."""
        # An upper bound, as new rows may replace others; rows are counted only when it is passed.
        state["most_rows"] = state.get("most_rows", 0 if not state["folders"] else math.inf) + arriving
        if state["most_rows"] <= state["parts"] * ROWS_PER_PART:
            return None
        state["most_rows"] = arriving + (self._rows(state).count() if state["folders"] else 0)
        parts = state["parts"]
        while state["most_rows"] > parts * ROWS_PER_PART:
            parts *= 2
        return parts if parts > state["parts"] else None

    def merge(self, delta: DataFrame, version: int | None = None, delta_wins: bool = False) -> int:
        """Merge ``delta`` as a new version and return its number; no key is deleted.

        A version that exists already is left as it is, so a batch can be sent
        again under its number. With ``delta_wins`` the new rows replace those
        with the same key whatever their order.
        """
        versions = self.versions()
        if version is None:
            version = versions[-1] + 1 if versions else 1
        elif version in versions:
            return version
        state = self._state(version - 1) or {"schema": delta.schema.jsonValue(), "parts": self.parts, "folders": {}}
        part = self._part(state["parts"])
        arriving = dict(delta.groupBy(part).count().collect())  # at most a row per partition
        touched = list(arriving)
        if touched:
            rows = delta.withColumn(_DELTA, F.lit(delta_wins))
            held = [p for p in touched if str(p) in state["folders"]]
            if parts := self._more_parts(state, sum(arriving.values())):
                part, held = self._part(parts), [int(p) for p in state["folders"]]
            if held:
                rows = self._rows(state, held).withColumn(_DELTA, F.lit(False)).unionByName(rows)
            if parts:
                touched = [r[0] for r in rows.select(part).distinct().collect()]
                state |= {"parts": parts, "folders": {}}
            # Dealt out by partition, so each is merged and written by one task without another shuffle.
            dealt = rows.withColumn(PART, part).repartition(PART)
            merged = latest_per_key(dealt, [PART, self.key], [_DELTA, *self.order]).drop(_DELTA)
            folder = f"{version:08d}-{uuid.uuid4().hex[:8]}"
            merged.write.partitionBy(PART).parquet(os.path.join(self.path, "rows", folder))
            state["folders"] |= {str(p): folder for p in touched}
        fs.write_text(self.spark, self._version_file(version), json.dumps(state))
        return version
