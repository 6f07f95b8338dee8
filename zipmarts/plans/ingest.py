"""Landing the yearly pulls: dataset specs, cursors, pending loads and resumable ingest.

The pull arrives as landed API responses (``api_pages``); ingest turns them
into raw yearly snapshots in the snapshot store. Datasets pulled whole
(``single``) land in one write. The keyset dataset lands in a few batches in
cursor order, and a cursor log records progress: the cursor is opened before
the first write, advanced after each batch and closed (empty text) only at the
end. Each batch is named by the place it started at, so a batch replayed after
a crash overwrites itself instead of adding rows.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipmarts.functions import try_timestamp
from zipmarts.operators.quality import DataCheckError, row_counts
from zipmarts.operators.scans import after, scan_year
from zipmarts.sources import fs, lake, pages, tables
from zipmarts.sources.pages import LOCATION_TYPE, record_count

# Record columns of the keyset request pull, in raw-column order.
REQUEST_RECORD_COLUMNS = [
    "unique_key", "created_date", "closed_date", "agency", "agency_name", "complaint_type",
    "descriptor", "incident_zip", "borough", "status", "latitude", "longitude", "location",
    "open_data_channel_type", "updated_at",
]
# Where a landed record came from: page of the pull, response and place in its array.
LINEAGE_COLUMNS = ["page_number", "page_id", "record_index"]


@dataclass(frozen=True)
class DatasetSpec:
    """One configured dataset: API id, folder name and load strategy."""

    dataset_id: str
    name: str
    strategy: str
    order_column: str | None = None
    created_column: str | None = None
    page_size: int = 1000
    max_ingested: int | None = None
    has_limit: bool = False
    has_year_limit: bool = False
    key_column: str | None = None

    @property
    def resumable(self) -> bool:
        return self.strategy == "batch-keyset"

    @property
    def order_field(self) -> str | None:
        """The cursor column as landed (a leading ':' is dropped from the key)."""
        return None if self.order_column is None else self.order_column.lstrip(":")


def read_specs(specs: DataFrame) -> list[DatasetSpec]:
    """The dataset configuration; a handful of rows, read on the driver."""
    out = []
    for r in specs.orderBy("dataset_id").collect():
        d = r.asDict()
        out.append(
            DatasetSpec(
                dataset_id=d["dataset_id"],
                name=d["name"],
                strategy=d["strategy"],
                order_column=d.get("order_column"),
                created_column=d.get("created_column"),
                page_size=int(d.get("page_size") or 1000),
                max_ingested=d.get("max_ingested"),
                has_limit=bool(d.get("has_limit") or False),
                has_year_limit=bool(d.get("has_year_limit") or False),
                key_column="unique_key" if d["strategy"] == "batch-keyset" else None,
            )
        )
    return out


def run_year_of(run_date: str | None) -> str:
    """The run year: the first four characters of the run date, default today."""
    return (run_date or date.today().isoformat())[:4]


# Saved cursors


def latest_cursors(cursors: DataFrame) -> DataFrame:
    """The latest save per (dataset, year): cursor text, save time and whether a load is open."""
    latest = cursors.groupBy("dataset", "year").agg(F.max(F.struct("saved_at", "cursor")).alias("l"))
    return latest.select(
        "dataset",
        "year",
        F.col("l.cursor").alias("cursor"),
        F.col("l.saved_at").alias("saved_at"),
        (F.coalesce(F.col("l.cursor"), F.lit("")) != "").alias("is_open"),
        try_timestamp(F.nullif(F.col("l.cursor"), F.lit(""))).alias("cursor_ts"),
    )


def open_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Current resume cursor of each dataset and year, and whether its load is still open."""
    return latest_cursors(tables.load_cursors(spark, folder))


CURSOR_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("cursor", T.StringType()),
        T.StructField("saved_at", T.TimestampNTZType()),
        T.StructField("seq", T.LongType()),
    ]
)


class CursorLog:
    """Append-only log of ingest cursors in the store; the latest save per dataset-year counts.

    Saves are appended as tiny files and never rewritten, so a crash can
    never lose an earlier save. The empty text closes a load.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def save(self, dataset: str, year: str, cursor: str) -> None:
        self.save_all(dataset, {year: cursor})

    def save_all(self, dataset: str, cursors: dict[str, str]) -> None:
        """Save the cursor of several years at once."""
        if cursors:
            rows = [(dataset, year, cursor, datetime.now(), time.time_ns()) for year, cursor in cursors.items()]
            self.spark.createDataFrame(rows, CURSOR_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def frame(self) -> DataFrame | None:
        if not fs.has_files(self.spark, self.path):
            return None
        return self.spark.read.schema(CURSOR_SCHEMA).parquet(self.path)

    def current(self, dataset: str) -> dict[str, str]:
        """The latest cursor text of each year of a dataset."""
        df = self.frame()
        if df is None:
            return {}
        latest = df.where(F.col("dataset") == dataset).groupBy("year").agg(F.max(F.struct("seq", "cursor")).alias("m"))
        return {r["year"]: r["m"]["cursor"] for r in latest.collect()}

    def latest(self, dataset: str, year: str) -> str | None:
        """Latest cursor text, None when nothing was saved."""
        return self.current(dataset).get(year)


OPEN_MARK = "open"


def encode_position(position: tuple | None) -> str:
    return OPEN_MARK if position is None else json.dumps(list(position))


def decode_position(cursor: str | None) -> tuple | None:
    """Resume position of a saved cursor; a plain timestamp cursor resumes after that time."""
    if cursor in (None, "", OPEN_MARK):
        return None
    try:
        value = json.loads(cursor)
        if isinstance(value, list):
            return tuple(value)
    except ValueError:
        pass
    return (cursor,)


# Pending loads


def expected_snapshots(specs: DataFrame, years: list[str]) -> DataFrame:
    """One row per configured dataset and run year, with its expected snapshot path."""
    rows = specs.select(F.col("name").alias("dataset"), F.explode(F.array(*[F.lit(str(y)) for y in years])).alias("year"))
    return rows.withColumn("path", F.concat(F.lit("raw/"), "dataset", F.lit("/"), "year", F.lit("/data.parquet")))


def pending(specs: DataFrame, landed: DataFrame, cursors: DataFrame, years: list[str]) -> DataFrame:
    """Dataset-years a run must load: snapshot missing, or a load left open."""
    wanted = expected_snapshots(specs, years)
    have = landed.select(F.col("path"), F.lit(True).alias("__landed")).dropDuplicates(["path"])
    opened = latest_cursors(cursors).where("is_open").select("dataset", "year", F.lit(True).alias("__open"))
    state = wanted.join(have, "path", "left").join(opened, ["dataset", "year"], "left")
    reason = F.when(F.col("__open").isNotNull(), F.lit("open_cursor")).when(F.col("__landed").isNull(), F.lit("missing"))
    return state.select("dataset", "year", reason.alias("reason")).where(F.col("reason").isNotNull())


def pending_loads(spark: SparkSession, folder: str, years: list[str] | None = None) -> DataFrame:
    """Dataset-years a run must load: snapshot missing, or a load left open."""
    years = years or [str(y) for y in range(2021, 2027)]
    return pending(tables.dataset_specs(spark, folder), tables.landed_files(spark, folder), tables.load_cursors(spark, folder), years)


def snapshot_presence(specs: DataFrame, landed: DataFrame, years: list[str]) -> DataFrame:
    """Size and presence of each expected snapshot file; temporary and stray files never count."""
    wanted = expected_snapshots(specs, years)
    files = landed.groupBy("path").agg(F.max("size_bytes").alias("size_bytes"))
    return wanted.join(files, "path", "left").select(
        "dataset", "year", "size_bytes", F.col("size_bytes").isNotNull().alias("present")
    )


def require_snapshots(report: DataFrame) -> DataFrame:
    """Fail naming every missing dataset-year of a presence report."""
    missing = report.where(~F.col("present")).select("dataset", "year").orderBy("dataset", "year").collect()
    if missing:
        raise DataCheckError("missing snapshots: " + ", ".join(f"{r['dataset']}/{r['year']}" for r in missing))
    return report


def check_snapshots_present(spark: SparkSession, folder: str, years: list[str] | None = None) -> DataFrame:
    """Presence report of every configured dataset's snapshot for the run years.

    ``require_snapshots`` is the gate that fails a run naming what is missing.
    """
    years = years or [str(y) for y in range(2021, 2026)]
    return snapshot_presence(tables.dataset_specs(spark, folder), tables.landed_files(spark, folder), years)


# Reading and auditing landed pages


def read_api_pages(spark: SparkSession, folder: str, dataset_id: str = "p2vd-9hcz") -> DataFrame:
    """Records of a dataset's landed 200 responses as one table, with their page number."""
    recs = pages.read_records(
        tables.api_pages(spark, folder), dataset_id, REQUEST_RECORD_COLUMNS, struct_columns={"location": LOCATION_TYPE}
    )
    return recs.select("page_number", *REQUEST_RECORD_COLUMNS)


def page_audit(api: DataFrame) -> DataFrame:
    """Per pull page: responses, successes, failures, replays and records of distinct bodies."""
    api = api.withColumn("__body_key", F.sha2("body", 256))
    key = ["dataset_id", "run_year", "page_number"]
    counts = api.groupBy(*key).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("http_status") == 200).alias("ok_responses"),
    )
    distinct_ok = (
        api.where(F.col("http_status") == 200)
        .dropDuplicates([*key, "cursor_before", "__body_key"])
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("__distinct"), F.sum(record_count(F.col("body"))).alias("records"))
    )
    return counts.join(distinct_ok, key, "left").select(
        *key,
        "responses",
        "ok_responses",
        (F.col("responses") - F.col("ok_responses")).alias("failed_responses"),
        (F.col("ok_responses") - F.coalesce(F.col("__distinct"), F.lit(0))).alias("replayed"),
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
    )


def api_page_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per pull page: responses, failures, replays and records of distinct bodies."""
    return page_audit(tables.api_pages(spark, folder))


# Landing


def pulled_records(api: DataFrame, dataset_id: str, run_year: str) -> DataFrame | None:
    """Every record of a pull with every record key as a text column; None if there is none.

    The key set is the union over all records: each array element is first
    taken as JSON text, its keys are listed on the executors, and only the
    distinct key names reach the driver. Nested values (such as a location
    object) stay as their JSON text. Adds the lineage columns; responses
    without a page_id count as page 0.
    """
    responses = pages.ok_responses(api, dataset_id, run_year)
    if "page_id" not in responses.columns:
        responses = responses.withColumn("page_id", F.lit(0).cast("long"))
    is_array = F.json_array_length("body").isNotNull()
    elems = responses.select(
        "page_number",
        "page_id",
        F.posexplode(F.when(is_array, F.from_json(pages.number_text(F.col("body")), T.ArrayType(T.StringType())))).alias("record_index", "rec"),
    )
    keys = [r["k"] for r in elems.select(F.explode(F.json_object_keys("rec")).alias("k")).distinct().orderBy("k").collect()]
    if not keys:
        return None
    schema = T.StructType([T.StructField(k, T.StringType()) for k in keys])
    parsed = elems.select("page_number", "page_id", F.col("record_index").cast("int").alias("record_index"), F.from_json("rec", schema).alias("r"))
    named = [F.col(f"r.`{k}`").alias(k.lstrip(":")) for k in keys]
    return parsed.select(*named, *LINEAGE_COLUMNS)


@dataclass(frozen=True)
class StagedPull:
    """A pull written once in cursor order, its records numbered by year.

    The column ROW rises through all files. ``spans`` has year, first ROW and
    number of records of each run of rows that follow each other, a few per
    file. Records from one place of a year to another are therefore one range
    of ROW, by which Parquet skips what lies outside.
    """

    rows: DataFrame
    order: list[str]
    spans: list[tuple[str, int, int]]

    def size(self, year: str) -> int:
        return sum(n for y, _, n in self.spans if y == year)

    def row_at(self, year: str, place: int) -> int:
        """ROW of the record at ``place`` (from 0) of a year."""
        for y, first, n in self.spans:
            if y == year:
                if place < n:
                    return first + place
                place -= n
        raise IndexError(f"{year} has no record at that place")

    def places_after(self, cursors: dict[str, tuple]) -> dict[str, int]:
        """For each year the number of records up to its cursor."""
        if not cursors:
            return {}
        year = F.col(lake.YEAR_COLUMN)
        upto = [F.count_if((year == y) & ~after(self.order[: len(c)], c)).alias(y) for y, c in cursors.items()]
        return self.rows.agg(*upto).first().asDict()

    def cursors_at(self, places: dict[str, int]) -> dict[str, tuple]:
        """The cursor of the record at a place of each year."""
        at = [self.row_at(y, place) for y, place in places.items()]
        found = self.rows.where(F.col(ROW).isin(at)).select(lake.YEAR_COLUMN, *self.order).collect()
        return {r[0]: tuple(r[1:]) for r in found}


ROW = "__row"


def stage_pull(records: DataFrame, path: str, order: list[str]) -> StagedPull:
    """Write the pull (with its ``partition_0``) to ``path``, sorted by year and ``order``.

    A resumed run uses the copy that was committed first, so its numbers and
    files stay the same however often a load stops.
    """
    spark = records.sparkSession
    done = [n for n in sorted(fs.list_dirs(spark, path)) if fs.exists(spark, os.path.join(path, n, "_COMMITTED"))]
    name = done[0] if done else uuid.uuid4().hex[:12]
    copy = os.path.join(path, name)
    if not done:
        by = [lake.YEAR_COLUMN, *order]
        ranged = records.repartitionByRange(*by).sortWithinPartitions(*by)
        ranged.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(copy)
        fs.write_marker(spark, os.path.join(copy, "_COMMITTED"))
    rows = spark.read.parquet(copy)
    part = F.shiftright(ROW, 33)  # the task that wrote the row
    spans = rows.groupBy(lake.YEAR_COLUMN, part.alias("part")).agg(F.min(ROW).alias("first"), F.count("*").alias("n"))
    return StagedPull(rows, order, [(r[lake.YEAR_COLUMN], r["first"], r["n"]) for r in spans.orderBy("first").collect()])


def cursor_order(records: DataFrame, spec: DatasetSpec) -> tuple[DataFrame, list[str]]:
    """The records with their cursor and key as never-NULL text, and the columns that order them."""
    # NULL cursor values sort first as empty text, so no record is skipped.
    keyed = records.withColumns(
        {"__cursor": F.coalesce(F.col(spec.order_field), F.lit("")), "__key": F.coalesce(F.col(spec.key_column), F.lit(""))}
    )
    return keyed, ["__cursor", "__key", *[c for c in LINEAGE_COLUMNS if c in records.columns]]


def _whole_pages(records: int, page_size: int) -> int:
    return -(-records // page_size) * page_size


def land_run(
    pull: StagedPull,
    root: str,
    spec: DatasetSpec,
    years: list[str],
    log: CursorLog,
    steps: int = 8,
    on_step: Callable[[str, int], None] | None = None,
) -> bool:
    """One run over the open loads of ``years``; True when all are finished.

    The run goes on after each year's saved cursor. With ``has_limit`` it ends
    at the first page boundary at or past ``max_ingested`` and leaves the cursor
    open. What it lands is divided into at most ``steps`` batches per year;
    each step writes the next batch of every year in one job and then saves
    their cursors, so the number of jobs doesn't depend on the number of
    records. A batch is named by the place it starts at: one that is written
    again overwrites itself. ``on_step`` is called with ("written", n) and
    ("saved", n). A year without records writes nothing.
    """
    saved = log.current(spec.name)
    left = [y for y in years if saved.get(y) != "" and pull.size(y)]
    log.save_all(spec.name, {y: OPEN_MARK for y in left if y not in saved})
    cursors = {y: c for y in left if (c := decode_position(saved.get(y))) is not None}
    place = {y: 0 for y in left} | pull.places_after(cursors)
    limit = _whole_pages(spec.max_ingested, spec.page_size) if spec.has_limit and spec.max_ingested else None
    end = {y: pull.size(y) if limit is None else min(pull.size(y), place[y] + limit) for y in left}
    # A run that used up its limit doesn't ask whether more follows.
    closing = [y for y in left if limit is None or end[y] - place[y] < limit]
    width = {y: _whole_pages(max(1, -(-(end[y] - place[y]) // steps)), spec.page_size) for y in left}
    step = 0
    while batches := {y: (place[y], min(end[y], place[y] + width[y])) for y in left if place[y] < end[y]}:
        step += 1
        chosen, batch = F.lit(False), F.lit(None).cast("string")
        for y, (first, stop) in batches.items():
            here = F.col(ROW).between(pull.row_at(y, first), pull.row_at(y, stop - 1))
            chosen, batch = chosen | here, F.when(here, f"{first:012d}").otherwise(batch)
        rows = pull.rows.where(chosen).withColumn(lake.BATCH_COLUMN, batch)
        lake.write_snapshots(rows.drop(ROW, "__cursor", "__key"), root, spec.name, batch_id=F.col(lake.BATCH_COLUMN))
        if on_step:
            on_step("written", step)
        place |= {y: stop for y, (_, stop) in batches.items()}
        log.save_all(spec.name, {y: encode_position(c) for y, c in pull.cursors_at({y: place[y] - 1 for y in batches}).items()})
        if on_step:
            on_step("saved", step)
    log.save_all(spec.name, {y: "" for y in closing})
    return len(closing) == len(left)


def resume_ingest(
    records: DataFrame,
    root: str,
    spec: DatasetSpec,
    year: str,
    log: CursorLog,
    on_step: Callable[[str, int], None] | None = None,
) -> bool:
    """Land a keyset pull as one year's snapshot, going on after the saved cursor; True when it is finished."""
    keyed, order = cursor_order(records.withColumn(lake.YEAR_COLUMN, F.lit(year)), spec)
    pull = stage_pull(keyed, os.path.join(root, "_pull", spec.name, year), order)
    return land_run(pull, root, spec, [year], log, on_step=on_step)


def in_window(records: DataFrame, spec: DatasetSpec, year: str) -> DataFrame:
    """With ``has_year_limit`` only the records created in ``year``."""
    if not spec.has_year_limit or spec.created_column not in records.columns:
        return records
    return scan_year(records, try_timestamp(spec.created_column), int(year))


def _landed_paths(spark: SparkSession, root: str, name: str, year: str) -> bool:
    return fs.has_files(spark, os.path.join(lake.dataset_path(root, name), f"{lake.YEAR_COLUMN}={year}"))


def land_dataset(api: DataFrame, root: str, spec: DatasetSpec, year: str, log: CursorLog) -> None:
    """Land what the responses hold of a dataset's pull for ``year`` and log how far it came.

    An empty pull writes nothing: no snapshot, no staged copy, no cursor.
    """
    records = pulled_records(api, spec.dataset_id, year)
    if records is None:
        return
    records = in_window(records, spec, year)
    if spec.resumable:
        resume_ingest(records, root, spec, year, log)
    elif lake.write_snapshot(records, root, spec.name, year):
        log.save(spec.name, year, "")


def yearly_ingest(
    spark: SparkSession,
    api: DataFrame,
    specs: list[DatasetSpec],
    root: str,
    run_date: str | None = None,
    landed: DataFrame | None = None,
    saved_cursors: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Land every configured dataset's pull for the run year, then register and verify.

    A dataset-year is skipped when its snapshot is already landed (in
    ``landed`` or in the store) and no load is open. The row counts of the raw
    tables are exposed as the view ``raw_row_counts``. Returns one report row
    per dataset: (dataset, year, records, status) with status 'skipped',
    'loaded' or 'missing'. With ``strict`` the run fails naming every
    dataset whose snapshot is missing or whose raw table is empty.
    """
    year = run_year_of(run_date)
    log = CursorLog(spark, os.path.join(root, "_cursors"))
    listed = set()
    if landed is not None:
        listed = {r["path"] for r in landed.where(F.col("year") == year).select("path").distinct().collect()}
    open_saved = set()
    if saved_cursors is not None:
        open_saved = {
            r["dataset"] for r in latest_cursors(saved_cursors).where((F.col("year") == year) & F.col("is_open")).collect()
        }
    report = []
    for spec in specs:
        path = f"raw/{spec.name}/{year}/data.parquet"
        in_store = _landed_paths(spark, root, spec.name, year)
        mine = log.latest(spec.name, year)
        # The store's own log decides once it has an entry.
        is_open = spec.name in open_saved if mine is None else mine != ""
        if (path in listed or in_store) and not is_open:
            report.append((spec.name, year, 0, "skipped"))
            continue
        land_dataset(api, root, spec, year, log)
        landed_now = _landed_paths(spark, root, spec.name, year)
        n = lake.read_snapshots(spark, root, spec.name).where(F.col(lake.YEAR_COLUMN) == year).count() if landed_now else 0
        report.append((spec.name, year, n, "loaded" if n > 0 else "missing"))
    present = [s.name for s in specs if fs.has_files(spark, lake.dataset_path(root, s.name))]
    lake.register_raw(spark, root, present)
    if present:
        counts = row_counts({s: spark.table(f"raw_external.`{lake.table_name_for(s)}`") for s in present})
        checked = [tuple(r) for r in counts.collect()]  # a row per dataset
        spark.createDataFrame(checked, counts.schema).createOrReplaceTempView("raw_row_counts")
        empty = [r["table_name"] for r in spark.table("raw_row_counts").where(~F.col("passed")).collect()]
    if strict:
        missing = [r[0] for r in report if r[3] == "missing"]
        if missing or not present or empty:
            raise DataCheckError(f"run {year}: missing snapshots {missing}, empty tables {empty if present else []}")
    schema = "dataset string, year string, records bigint, status string"
    return spark.createDataFrame(report, schema)
