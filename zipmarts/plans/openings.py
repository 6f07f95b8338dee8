"""Do new businesses draw complaints? Requests near each one in the year before and after it opened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zipmarts.operators.incremental import latest_per_key
from zipmarts.operators.nearest import Grid, great_circle_m, valid_coordinates
from zipmarts.plans.models import Models

YEAR_DAYS = 365
NEAR_M = 200.0


def _day(c: Column) -> Column:
    """Days since 1970 of a date or timestamp."""
    return F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date"))


def _around(opened: DataFrame, requests: DataFrame, radius_m: float) -> DataFrame:
    """Requests near each spot and day of ``opened`` in the year before and after.

    Both sides have one row per spot and day. They meet by map cell and period
    of a year, so a crowded cell is spread over its years.
    """
    grid = Grid(radius_m)
    band = grid.band(F.col("lat"))
    period = lambda day: F.floor(day / YEAR_DAYS)
    placed = requests.select(
        band.alias("band"), grid.cell(F.col("lon"), grid.cells_in(band)).alias("cell"), period(F.col("day")).alias("period"),
        F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), F.col("day").alias("on_day"), "requests",
    )
    asked = opened.select("lat", "lon", "day", F.inline(grid.around(F.col("lat"), F.col("lon"))))
    asked = asked.select("*", F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda s: period(F.col("day")) + s)).alias("period"))
    since = F.col("on_day") - F.col("day")
    near = asked.join(placed, ["band", "cell", "period"]).where(
        (since >= -YEAR_DAYS) & (since < YEAR_DAYS) & (great_circle_m(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon")) <= radius_m)
    )
    return near.groupBy("lat", "lon", "day").agg(
        F.sum(F.when(since < 0, F.col("requests"))).alias("near_before"), F.sum(F.when(since >= 0, F.col("requests"))).alias("near_after")
    )


def after_opening(requests: DataFrame, licenses: DataFrame, radius_m: float = NEAR_M) -> DataFrame:
    """Per license category, requests near its openings before and after, against the trend of the whole city.

    ``licenses`` has one row per license. Openings whose two years aren't
    wholly covered by the requests are left out. Years start at midnight, so
    requests are first counted by spot and day.
    """
    valid = valid_coordinates(F.col("latitude"), F.col("longitude"))
    spot = [F.col("latitude").alias("lat"), F.col("longitude").alias("lon")]
    dated = requests.where(valid & F.col("created_at").isNotNull())
    daily = dated.groupBy(*spot, _day(F.col("created_at")).alias("day")).agg(F.count("*").alias("requests"))
    # The last day counts as covered only if a request came at or after the midnight that ends the year.
    covered = dated.agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    midnight = lambda days: F.date_add("license_created_date", days).cast("timestamp_ntz")
    opened = (
        licenses.where(valid & F.col("license_created_date").isNotNull())
        .join(F.broadcast(covered))  # one row
        .where((midnight(-YEAR_DAYS) >= F.col("first")) & (midnight(YEAR_DAYS) <= F.col("last")))
        .groupBy(*spot, _day(F.col("license_created_date")).alias("day"), "license_category")
        .agg(F.count("*").alias("openings"))
    )
    # One row per calendar day, however many requests there are.
    days = daily.select("day", "requests").unionAll(opened.select("day", F.lit(0).cast("long"))).groupBy("day").agg(F.sum("requests").alias("n"))
    by_day = Window.orderBy("day")
    total = lambda start, end: F.coalesce(F.sum("n").over(by_day.rangeBetween(start, end)), F.lit(0))
    city = days.select("day", total(-YEAR_DAYS, -1).alias("city_before"), total(0, YEAR_DAYS - 1).alias("city_after"))
    near = _around(opened.select("lat", "lon", "day").distinct(), daily, radius_m)
    counts = ["near_before", "near_after", "city_before", "city_after"]
    joined = opened.join(near, ["lat", "lon", "day"], "left").join(city, "day").fillna(0, counts)
    summed = joined.groupBy("license_category").agg(F.sum("openings").alias("openings"), *[F.sum(F.col(c) * F.col("openings")).alias(c) for c in counts])
    ratio = lambda a, b: a / F.nullif(b, F.lit(0))
    nearby, trend = ratio(F.col("near_after"), F.col("near_before")), ratio(F.col("city_after"), F.col("city_before"))
    return summed.withColumn("relative_change", nearby / F.when(trend > 0, trend))


def complaints_after_opening(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints within 200 m of newly licensed businesses, before and after they opened."""
    m = Models.from_folder(spark, folder)
    wanted = ["license_number", "extract_date", "license_category", "license_created_date", "latitude", "longitude"]
    licenses = latest_per_key(m.stg_issued_licenses.select(*wanted), "license_number", ["extract_date"])
    return after_opening(m.requests("created_at", "latitude", "longitude"), licenses)
