"""State scenarios and laws of the keyed merges, scans and the snapshot store."""

from __future__ import annotations

import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.oracle import rows_of
from zipmarts.functions import try_double, try_int
from zipmarts.operators.incremental import latest_per_key, upsert
from zipmarts.plans import staging, transform
from zipmarts.plans.models import Models
from zipmarts.sources import fs, tables
from zipmarts.plans.keyed import lot_table, request_table, typed_lot_versions, typed_request_versions
from zipmarts.sources.keyed import KeyedTable


def _scratch(purpose: str) -> str:
    return tempfile.mkdtemp(prefix=f"zipmarts-{purpose}-", dir="/tmp")


def test_year_by_year_merge_equals_one_build(spark, sf001):
    raw = tables.service_requests(spark, sf001)
    table = request_table(spark, _scratch("years"))
    years = sorted(r[0] for r in raw.select(try_int("partition_0")).distinct().collect() if r[0] is not None)
    for y in years:
        transform.incremental_merge(table, raw.where(try_int("partition_0") <= y), typed_request_versions)
    stepwise = table.read().select(*staging.REQUEST_COLUMNS)
    assert sorted(rows_of(stepwise)) == sorted(rows_of(Models.from_folder(spark, sf001).stg_311_requests))
    versions = table.versions()
    transform.incremental_merge(table, raw, typed_request_versions)
    assert table.versions() == versions, "merging a year again must change nothing"


def test_empty_target_gets_a_full_build(spark, sf001):
    raw = tables.tax_lots(spark, sf001)
    table = lot_table(spark, _scratch("empty"))
    table.merge(typed_lot_versions(raw).limit(0))
    assert table.read().count() == 0
    transform.incremental_merge(table, raw, typed_lot_versions)
    assert table.read().count() == Models.from_folder(spark, sf001).stg_pluto.count()


def test_transform_rerun_changes_nothing(spark, sf0001):
    wh = transform.Warehouse(spark, _scratch("warehouse"))
    first = sorted(rows_of(wh.run(*transform.base_raw(spark, sf0001))))
    content = {n: sorted(rows_of(wh.mart(n)), key=repr) for n in wh.mart_tables}
    second = sorted(rows_of(wh.run(*transform.base_raw(spark, sf0001))))
    assert first == second
    assert content == {n: sorted(rows_of(wh.mart(n)), key=repr) for n in wh.mart_tables}


_rows = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", "k3", None]), st.integers(2023, 2025), st.sampled_from(["a", "b", "c"]), st.integers(0, 9)),
    min_size=1,
    max_size=12,
)


def _brute_latest(rows):
    best = {}
    unkeyed = []
    for r in rows:
        if r[0] is None:
            unkeyed.append(r)
        elif r[0] not in best or (r[1], r[2], r[3]) > (best[r[0]][1], best[r[0]][2], best[r[0]][3]):
            best[r[0]] = r
    return sorted(list(best.values()) + unkeyed, key=repr)


@settings(max_examples=8, deadline=None)
@given(target=_rows, delta=_rows)
def test_upsert_keeps_newest_and_is_idempotent(spark, target, delta):
    schema = "k string, y int, v string, x int"
    t = latest_per_key(spark.createDataFrame(target, schema), "k", ["y", "v"])
    d = spark.createDataFrame(delta, schema)
    once = upsert(t, d, "k", ["y", "v"])
    twice = upsert(once, d, "k", ["y", "v"])
    got = sorted([tuple(r) for r in once.collect()], key=repr)
    assert got == sorted([tuple(r) for r in twice.collect()], key=repr) or any(r[0] is None for r in delta)
    keyed = [r for r in got if r[0] is not None]
    assert keyed == [r for r in _brute_latest(list(target) + list(delta)) if r[0] is not None]


def test_top_k_per_group_matches_a_full_sort(spark):
    from pyspark.sql import functions as F

    from zipmarts.operators.topk import top_k_per_group

    # Made-up counts: group g1 has many terms with ties, g2 only two.
    rows = [("g1", f"t{i:03d}", (i * 7) % 13) for i in range(300)] + [("g2", "a", 1), ("g2", "b", 1)]
    df = spark.createDataFrame(rows, "g string, term string, n int")
    got = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("term").asc()], 5, spread="term", buckets=8)
    got = sorted((r["g"], r["rank"], r["term"]) for r in got.collect())
    want = []
    for g in ("g1", "g2"):
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        want += [(g, i + 1, r[1]) for i, r in enumerate(ordered)]
    assert got == sorted(want)


def test_stream_upsert_survives_a_failed_batch(spark):
    from pyspark.errors import StreamingQueryException

    from zipmarts.streaming.upsert import stream_upsert

    root = _scratch("stream-fail")
    landing = os.path.join(root, "landing")
    schema = "k string, y string, v string"
    # Made-up rows: k2 gets a newer version in the second file, k3 an older one.
    spark.createDataFrame([("k1", "2024", "a"), ("k2", "2024", "b"), ("k3", "2025", "c")], schema).coalesce(1).write.parquet(
        os.path.join(landing, "f1")
    )
    spark.createDataFrame([("k2", "2025", "d"), ("k3", "2024", "e"), ("k4", "2024", "f")], schema).coalesce(1).write.parquet(
        os.path.join(landing, "f2")
    )
    failures = {"left": 1}

    table = KeyedTable(spark, os.path.join(root, "table"), "k", ["y", "v"])

    def typer(batch):
        if table.versions() and failures["left"]:
            failures["left"] -= 1
            raise RuntimeError("made-up failure inside a micro-batch")
        return batch

    def run():
        return stream_upsert(
            spark, os.path.join(landing, "*"), spark.createDataFrame([], schema).schema,
            table, os.path.join(root, "ckpt"), typer, max_files_per_trigger=1,
        )

    try:
        run()
        raised = False
    except StreamingQueryException:
        raised = True
    assert raised
    table = run()
    got = sorted(tuple(r) for r in table.read().collect())
    assert got == [("k1", "2024", "a"), ("k2", "2025", "d"), ("k3", "2025", "c"), ("k4", "2024", "f")]
    before = table.versions()
    assert before == [1, 2], "one version per micro-batch"
    run()
    assert table.versions() == before, "a rerun with no new files changes nothing"


def test_a_merge_rewrites_only_the_partitions_it_touches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k", ["y"], parts=8)
    schema = "k string, y int, v string"
    # Made-up rows; the second batch has an older version of k01 that must not win.
    table.merge(spark.createDataFrame([(f"k{i:02d}", 2025, "a") for i in range(60)], schema), version=1)
    first = set(table.read().inputFiles())
    delta = spark.createDataFrame([("k01", 2024, "old"), ("k02", 2026, "new")], schema)
    table.merge(delta, version=2)
    second = set(table.read().inputFiles())
    assert 6 <= len(first & second) < len(first) == 8
    table.merge(delta, version=2)
    assert set(table.read().inputFiles()) == second and table.versions() == [1, 2]
    found = {r["k"]: (r["y"], r["v"]) for r in table.read().collect()}
    assert len(found) == 60 and found["k01"] == (2025, "a") and found["k02"] == (2026, "new")
    assert {r["v"] for r in table.read(version=1).collect()} == {"a"}
    table.merge(delta, delta_wins=True)
    assert {r["k"]: r["v"] for r in table.matching(delta).collect()} == {"k01": "old", "k02": "new"}
    table.merge(delta.limit(0), version=9)
    assert table.versions() == [1, 2, 3, 9] and table.read().count() == 60


def test_a_keyed_table_gets_more_partitions_as_it_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("zipmarts.sources.keyed.ROWS_PER_PART", 20)
    table = KeyedTable(spark, str(tmp_path), "k", ["y"], parts=4)
    batch = lambda first, last, y: spark.createDataFrame([(i, y) for i in range(first, last)], "k long, y int")
    for _ in range(3):  # the same rows again don't count as growth
        table.merge(batch(0, 30, 1))
    assert len(table.read().inputFiles()) == 4
    table.merge(batch(20, 300, 0))
    assert len(table.read().inputFiles()) == 16
    table.merge(batch(299, 301, 2))
    assert {r["k"]: r["y"] for r in table.read().collect()} == {i: 1 if i < 30 else 2 if i >= 299 else 0 for i in range(301)}
    assert table.read(version=1).count() == 30 and table.matching(batch(5, 9, 0)).count() == 4


def test_exact_median_matches_numpy_on_skewed_groups(spark):
    import numpy as np
    from pyspark.sql import functions as F

    from zipmarts.operators.quantiles import exact_median

    rng = np.random.default_rng(7)
    # Made-up durations: group "hot" holds most rows and spans several 2^32
    # buckets; "even" has an even count with repeats; "one" a single value.
    hot = [int(v) for v in rng.integers(0, 3 * 2**33, size=3001)]
    even = [5, 5, 9, 2**40, 7, 7]
    rows = [("hot", v) for v in hot] + [("even", v) for v in even] + [("one", 123456789)]
    df = spark.createDataFrame(rows, "g string, v long")
    counts = df.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v", counts).collect()}
    assert got["hot"] == float(np.median(hot))
    assert got["even"] == float(np.median(even))
    assert got["one"] == 123456789.0


def test_a_new_license_year_alone_updates_the_marts(spark, sf0001):
    wh = transform.Warehouse(spark, _scratch("licenses-only"))
    lic, req, lots = transform.base_raw(spark, sf0001)
    total = lambda: wh.mart("mart_business_density_by_zip").agg(F.sum("active_license_count")).first()[0]
    wh.run(lic.where("partition_0 < '2025'"), req, lots)
    before = total()
    wh.run(lic, req, lots)
    after = total()
    assert after > before
    wh.run(lic, req, lots)
    assert total() == after


def test_the_license_view_shows_snapshots_landed_later(spark, sf0001):
    path = os.path.join(_scratch("landed-licenses"), "raw")
    rows = spark.read.parquet(f"{sf0001}/issued_licenses.parquet")
    rows.where("partition_0 = '2023'").write.parquet(path)
    view = staging.create_license_view(spark, path, name="licenses_landing")
    first = view.count()
    rows.where("partition_0 = '2024'").write.mode("append").parquet(path)
    assert spark.table("licenses_landing").count() == rows.where("partition_0 in ('2023', '2024')").count() > first
    staged = staging.stage_licenses(rows.where("partition_0 in ('2023', '2024')"))
    assert spark.table("licenses_landing").exceptAll(staged).isEmpty()


def test_only_decimal_text_becomes_a_number(spark):
    # Made up for the test.
    texts = ["40.7100", "-1e2", ".5", "NaN", "Infinity", "1.5d", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(try_double("t")).collect()
    assert [r[0] for r in rows] == [40.71, -100.0, 0.5, None, None, None, None, None]


def test_refreshing_again_changes_nothing(spark, sf0001, tmp_path):
    from zipmarts.plans.refresh import refresh_and_compare

    first = sorted(rows_of(refresh_and_compare(spark, sf0001, str(tmp_path), "2026")))
    files = lambda: sorted(os.path.join(d, f) for d, _, names in os.walk(tmp_path) for f in names)
    before = files()
    assert sorted(rows_of(refresh_and_compare(spark, sf0001, str(tmp_path), "2026"))) == first
    assert files() == before and request_table(spark, str(tmp_path)).versions() == [1, 2]


def test_text_without_a_day_is_no_date(spark):
    from zipmarts.functions import try_date, try_timestamp

    # Made up for the test.
    rows = spark.createDataFrame([("2024",), ("2024-03",), ("2024-3-5",), (" 2024 ",)], "t string").select(try_date("t"), try_timestamp("t")).collect()
    assert [r[0] is None and r[1] is None for r in rows] == [True, True, False, True]
