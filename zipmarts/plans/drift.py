"""Screening a pull before it is merged: each column's fill and values beside those of the last snapshot.

Snapshot rows and pulled records are counted as (column, value) pairs in one
aggregate, so neither the number of columns nor that of values decides how many
jobs run, and no key of the records has to be known beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipmarts.sources import lake, pages, tables

# Raw table and the dataset id of its pull.
PULLS = {"service_requests": "p2vd-9hcz", "issued_licenses": "k4mq-7trx", "tax_lots": "w8jn-3sue"}

_PAIRS = "map<string, string>"


def snapshot_pairs(raw: DataFrame) -> DataFrame:
    """One map from column to text per row of the latest snapshot year of ``raw``."""
    latest = raw.agg(F.max(lake.YEAR_COLUMN)).first()[0]
    named = [x for c in raw.columns if c != lake.YEAR_COLUMN for x in (F.lit(c), F.col(f"`{c}`").cast("string"))]
    return raw.where(F.col(lake.YEAR_COLUMN) == latest).select(F.create_map(*named).alias("pairs"))


def record_pairs(responses: DataFrame) -> DataFrame:
    """One map from key to text per record of the responses; numbers as written, nested values as JSON."""
    is_array = F.json_array_length("body").isNotNull()
    records = F.from_json(pages.number_text(F.col("body")), f"array<{_PAIRS}>")
    return responses.select(F.explode(F.when(is_array, records)).alias("pairs"))


def _column_of(key: Column) -> Column:
    """The column that a record key is landed as."""
    aliases = [x for column, alias in pages.KEY_ALIASES.items() for x in (F.lit(alias), F.lit(column))]
    return F.coalesce(F.create_map(*aliases)[key], key)


def drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the columns of two sets of rows given as (table_name, pairs).

    Returns for each table and column: ``presence`` ('new', 'lost' or 'both'),
    the share of rows with a value on either side and ``value_shift``, half the
    sum of the differences between the shares of each value. It is 0 for equal
    and 1 for disjoint distributions, and NULL where a side has no value.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    sides = before.select("table_name", "pairs", one.alias("before"), none.alias("after")).unionAll(
        after.select("table_name", "pairs", none.alias("before"), one.alias("after"))
    )
    # A pair without a column stands for the row itself.
    row = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value")))
    entries = F.concat(row, F.coalesce(F.map_entries("pairs"), F.array().cast("array<struct<key: string, value: string>>")))
    pairs = sides.select("table_name", "before", "after", F.explode(entries).alias("e"))
    values = pairs.groupBy("table_name", _column_of(F.col("e.key")).alias("column_name"), F.col("e.value").alias("value")).agg(
        F.sum("before").alias("before"), F.sum("after").alias("after")
    )
    filled = F.col("value").isNotNull()
    columns = values.groupBy("table_name", "column_name").agg(
        *[F.sum(side).alias(f"rows_{side}") for side in ("before", "after")],
        *[F.coalesce(F.sum(F.when(filled, F.col(side))), none).alias(f"valued_{side}") for side in ("before", "after")],
    )
    sizes = columns.where("column_name is null").select("table_name", F.col("rows_before").alias("all_before"), F.col("rows_after").alias("all_after"))
    named = columns.where("column_name is not null")
    shares = F.abs(F.col("before") / F.col("valued_before") - F.col("after") / F.col("valued_after"))
    both_valued = named.where("valued_before > 0 and valued_after > 0").select("table_name", "column_name", "valued_before", "valued_after")
    shifts = values.where(filled).join(both_valued, ["table_name", "column_name"]).groupBy("table_name", "column_name").agg(
        (F.sum(shares) / 2).alias("value_shift")
    )
    presence = F.when(F.col("rows_before") == 0, "new").when(F.col("rows_after") == 0, "lost").otherwise("both")

    def share(side: str) -> Column:
        return F.when(F.col(f"valued_{side}") > 0, F.col(f"valued_{side}") / F.col(f"all_{side}")).otherwise(0.0).alias(f"filled_{side}")

    return named.join(sizes, "table_name").join(shifts, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", presence.alias("presence"), share("before"), share("after"), "value_shift"
    )


def pull_drift_report(spark: SparkSession, folder: str, run_year: str = "2026") -> DataFrame:
    """Every column of the three datasets in their last snapshot and in the pull of ``run_year``.

    A lost, new or recoded column shows before the pull is merged. A snapshot
    without rows has no columns here.
    """
    responses = pages.ok_responses(tables.api_pages(spark, folder).unionByName(tables.read_table(spark, folder, "lot_pages")), run_year=run_year)
    before = after = None
    for name, dataset_id in PULLS.items():
        old = snapshot_pairs(tables.read_table(spark, folder, name)).withColumn("table_name", F.lit(name))
        new = record_pairs(responses.where(F.col("dataset_id") == dataset_id)).withColumn("table_name", F.lit(name))
        before, after = (old, new) if before is None else (before.unionAll(old), after.unionAll(new))
    return drift(before, after)
