"""Complaints by place: ZIPs recovered from nearby lots, hot spots on a map grid, buildings and addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zipmarts.functions import decode_borough, try_double, try_int, try_timestamp
from zipmarts.operators.incremental import latest_per_key
from zipmarts.operators.nearest import nearest_within, valid_coordinates
from zipmarts.plans.models import Models
from zipmarts.plans.staging import active_licenses, stage_licenses

RECOVERY_RADIUS_M = 100.0
CELLS_PER_DEGREE = 100
HOTSPOT_SCORE = 1.96
LOT_RADIUS_M = 100.0
EPISODE_DAYS = 30


def recover_zips(requests: DataFrame, lots: DataFrame, radius_m: float = RECOVERY_RADIUS_M) -> DataFrame:
    """Requests without a ZIP, with that of the nearest lot at most ``radius_m`` away."""
    lost = requests.where(F.col("zip_code").isNull()).select("request_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    whole = F.col("zip_code").rlike("^[0-9]{5}$")
    places = lots.where(whole).select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "bbl", "zip_code")
    found = nearest_within(lost, places, radius_m, "bbl")
    return lost.join(found, ["lat", "lon"], "left").select("request_id", "place.zip_code", "place.bbl", "distance_m")


def recovered_request_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Every request without a usable ZIP and the ZIP recovered from the nearest tax lot."""
    m = Models.from_folder(spark, folder)
    return recover_zips(m.requests("zip_code", "latitude", "longitude"), m.lots("zip_code", "latitude", "longitude"))


def _in_cells(rows: DataFrame) -> DataFrame:
    """Rows with valid coordinates and the map cell they lie in."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return rows.where(valid_coordinates(lat, lon)).withColumns(
        {"cell_lat": F.floor(lat * CELLS_PER_DEGREE).cast("int"), "cell_lon": F.floor(lon * CELLS_PER_DEGREE).cast("int")}
    )


def hotspots(requests: DataFrame, licenses: DataFrame) -> DataFrame:
    """Getis-Ord Gi* of each map cell that holds requests, beside its businesses.

    The score compares the requests in a cell and its eight neighbours with what
    the whole city would lead one to expect there. It is NULL where there is
    nothing to compare with: all cells are neighbours or hold equally many.
    """
    cell = ["cell_lat", "cell_lon"]
    counted = _in_cells(requests).groupBy(*cell).agg(F.count("*").alias("requests"))
    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    given = counted.select(*cell, "requests", F.inline(steps))
    own = F.when((F.col("a") == 0) & (F.col("b") == 0), F.col("requests"))
    summed = given.groupBy((F.col("cell_lat") + F.col("a")).alias("cell_lat"), (F.col("cell_lon") + F.col("b")).alias("cell_lon")).agg(
        F.max(own).alias("requests"), F.sum("requests").alias("nearby_requests"), F.count("*").alias("k")
    )
    city = counted.agg(
        F.count("*").cast("double").alias("n"), F.avg("requests").alias("m"), F.stddev_pop("requests").alias("s"), (F.min("requests") < F.max("requests")).alias("varied")
    )
    scored = summed.where(F.col("requests").isNotNull()).join(F.broadcast(city))  # one row
    n, k = F.col("n"), F.col("k")
    spread = F.col("s") * F.sqrt((n * k - k * k) / (n - 1))
    score = F.when(F.col("varied") & (k < n), (F.col("nearby_requests") - F.col("m") * k) / spread)
    businesses = _in_cells(licenses).groupBy(*cell).agg(F.count_distinct("business_id").alias("businesses"))
    return scored.join(businesses, cell, "left").select(
        *cell,
        "requests",
        F.coalesce("businesses", F.lit(0).cast("long")).alias("businesses"),
        "nearby_requests",
        score.alias("gi_star"),
        F.coalesce(score > HOTSPOT_SCORE, F.lit(False)).alias("is_hotspot"),
    )


def complaint_hotspot_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Complaint hot spots finer than ZIPs, in cells of a hundredth of a degree."""
    m = Models.from_folder(spark, folder)
    return hotspots(m.requests("latitude", "longitude"), m.active_licenses)


def _plain(c: Column) -> Column:
    """Upper case, single blanks, none outside; NULL when nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.upper(c), r"\s+", " ")), F.lit(""))


def _located(rows: DataFrame, address: Column, borough: Column) -> DataFrame:
    """Rows that have both an address and a borough, in the form in which they are matched."""
    known = F.when(F.trim(borough) != "", decode_borough(borough))
    return rows.withColumns({"address": address, "borough": known}).where(F.col("address").isNotNull() & F.col("borough").isNotNull())


def by_business_address(licenses: DataFrame, requests: DataFrame, lots: DataFrame) -> DataFrame:
    """Businesses, complaints and lots of every licensed address.

    ``licenses`` are staged active ones; ``requests`` and ``lots`` have the raw
    address and borough of one row per key. Each side is reduced to a row per
    address before the match, so no row fans out.
    """
    place = ["address", "borough"]
    street = F.concat(_plain(F.col("address_building")), F.lit(" "), _plain(F.col("address_street")))
    licensed = _located(licenses, street, F.col("borough")).groupBy(*place).agg(F.count_distinct("business_id").alias("businesses"))
    complaints = _located(requests, _plain(F.col("incident_address")), F.col("borough")).groupBy(*place).agg(F.count("*").alias("complaints"))
    built = F.when(F.col("year_built") > 0, F.col("year_built"))
    buildings = _located(lots, _plain(F.col("address")), F.col("borough")).groupBy(*place).agg(
        F.count("*").alias("tax_lots"), F.min(built).alias("oldest_year_built"), F.sum("assessed_total_value").alias("assessed_value")
    )
    joined = licensed.join(complaints, place, "left").join(buildings, place, "left").fillna(0, ["complaints", "tax_lots"])
    ratio = F.col("complaints") / F.nullif(F.col("businesses"), F.lit(0))
    return joined.select(*place, "businesses", "complaints", "tax_lots", "oldest_year_built", "assessed_value", ratio.alias("complaints_per_business"))


def complaints_at_business_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints and buildings at the street address of each licensed business."""
    m = Models.from_folder(spark, folder)
    year = try_int("partition_0").alias("year")
    requests = latest_per_key(m.raw_requests.select("unique_key", year, "updated_at", "incident_address", "borough"), "unique_key", ["year", "updated_at"])
    lots = m.raw_lots.select("bbl", year, "address", "borough", try_int("yearbuilt").alias("year_built"), try_double("assesstot").alias("assessed_total_value"))
    return by_business_address(active_licenses(stage_licenses(m.raw_licenses)), requests, latest_per_key(lots, "bbl", ["year"]))


def building_profiles(requests: DataFrame, lots: DataFrame, radius_m: float = LOT_RADIUS_M) -> DataFrame:
    """Lots of each land use and decade of building, with the requests nearest to them.

    Requests are counted by spot before the search, and by lot after it, so
    neither a busy spot nor a busy lot is carried row by row.
    """
    located = lots.where(valid_coordinates(F.col("latitude"), F.col("longitude")))
    spots = requests.groupBy(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).agg(F.count("*").alias("requests"))
    places = located.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "bbl")
    found = nearest_within(spots, places, radius_m, "bbl").select("lat", "lon", "place.bbl")
    complaints = spots.join(found, ["lat", "lon"]).groupBy("bbl").agg(F.sum("requests").alias("complaints"))
    decade = F.when(F.col("year_built") >= 1, (F.floor(F.col("year_built") / 10) * 10).cast("int"))
    profiled = located.join(complaints, "bbl", "left").groupBy("land_use_code", decade.alias("built_decade")).agg(
        F.count("*").alias("lots"),
        F.sum(F.col("residential_units").cast("long")).alias("residential_units"),
        F.avg("assessed_total_value").alias("mean_assessed_value"),
        F.coalesce(F.sum("complaints"), F.lit(0)).alias("complaints"),
    )
    return profiled.withColumn("complaints_per_lot", F.col("complaints") / F.col("lots"))


def complaints_by_building_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints per lot by land use and building age."""
    m = Models.from_folder(spark, folder)
    columns = ("land_use_code", "year_built", "residential_units", "assessed_total_value", "latitude", "longitude")
    return building_profiles(m.requests("latitude", "longitude"), m.lots(*columns))


def recurring_problems(requests: DataFrame) -> DataFrame:
    """Problems with at least two episodes: the same complaint type at the same address after over EPISODE_DAYS of silence.

    ``requests`` has one row per request. Requests of the same EPISODE_DAYS of
    the calendar can't be that far apart, so they are first reduced to one row;
    what is then put in order for a problem grows with its years, not with its
    requests.
    """
    problem = ["address", "borough", "complaint_type"]
    named = requests.where(F.col("created_at").isNotNull()).select(
        _plain(F.col("incident_address")).alias("address"), *[_plain(F.col(c)).alias(c) for c in problem[1:]], "created_at", "closed_at"
    )
    stretch = F.floor(F.datediff(F.col("created_at").cast("date"), F.lit("1970-01-01").cast("date")) / EPISODE_DAYS)
    reduced = named.dropna(subset=problem).groupBy(*problem, stretch.alias("stretch")).agg(
        F.count("*").alias("requests"), F.min("created_at").alias("first"), F.max("created_at").alias("last"),
        F.max("closed_at").alias("closed"), F.max(F.col("closed_at").isNull()).alias("unclosed"),
    )
    in_order = Window.partitionBy(*problem).orderBy("stretch")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    silence = F.col("first") - F.lag("last").over(in_order)
    begins = F.coalesce(silence > F.expr(f"interval {EPISODE_DAYS} days"), F.lit(True))
    all_closed = ~F.max("unclosed").over(before) & (F.max("closed").over(before) <= F.col("first"))
    marked = reduced.select("*", begins.alias("begins"), (begins & F.coalesce(all_closed, F.lit(False))).alias("returned"))
    return marked.groupBy(*problem).agg(
        F.sum("requests").alias("requests"), F.count_if("begins").alias("episodes"), F.min("first").alias("first_created_at"),
        F.max("last").alias("last_created_at"), F.count_if("returned").alias("returned_after_closing"),
    ).where("episodes >= 2")


def recurring_address_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints that came back to the same address, and how often after the city had closed them."""
    raw = Models.from_folder(spark, folder).raw_requests.select(
        "unique_key", try_int("partition_0").alias("year"), "updated_at", "incident_address", "borough", "complaint_type",
        try_timestamp("created_date").alias("created_at"), try_timestamp("closed_date").alias("closed_at"),
    )
    return recurring_problems(latest_per_key(raw, "unique_key", ["year", "updated_at"]))
