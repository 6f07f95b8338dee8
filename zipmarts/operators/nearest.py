"""Nearest neighbours on the sphere within a radius, found through a grid."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
NEARER = (1 / 64, 1 / 16, 1 / 4)  # shares of the radius that are searched first


def valid_coordinates(lat: Column, lon: Column) -> Column:
    """Both present, latitude within 90 and longitude within 180 degrees."""
    return F.coalesce((F.abs(lat) <= 90) & (F.abs(lon) <= 180), F.lit(False))


def great_circle_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance in metres by the haversine formula, which stays exact for near points."""
    across = F.sin(F.radians(lat_b - lat_a) / 2)
    along = F.sin(F.radians(lon_b - lon_a) / 2)
    h = across * across + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * along * along
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


class Grid:
    """Cells at least as wide as ``radius_m`` in both directions, at every latitude.

    The sphere is cut into bands one radius high, and each band into equal
    cells. Their number falls towards the poles, where one cell holds a whole
    band. All points within the radius of a point lie in its cell or in those
    around it, across the 180th meridian too.
    """

    def __init__(self, radius_m: float):
        self.angle = math.degrees(radius_m / EARTH_RADIUS_M) * (1 + 1e-9)

    def band(self, lat: Column) -> Column:
        return F.floor(lat / self.angle)

    def cells_in(self, band: Column) -> Column:
        """How many cells a band has."""
        # The farthest from the equator that a point near the band can be.
        edge = F.greatest(F.abs(band), F.abs(band + 1)) * self.angle + self.angle
        reach = F.degrees(F.asin(F.lit(math.sin(math.radians(self.angle))) / F.cos(F.radians(edge))))
        return F.when(edge + self.angle >= 90, F.lit(1).cast("long")).otherwise(F.greatest(F.lit(1).cast("long"), F.floor(360 / (reach * (1 + 1e-9)))))

    def cell(self, lon: Column, cells: Column) -> Column:
        return F.pmod(F.floor((lon + 180) / 360 * cells), cells)

    def around(self, lat: Column, lon: Column) -> Column:
        """Band and cell of every cell that can hold a point within the radius."""
        def in_band(step: Column) -> Column:
            band = self.band(lat) + step
            cells = self.cells_in(band)
            near = F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda d: F.pmod(self.cell(lon, cells) + d, cells))
            return F.transform(F.array_distinct(near), lambda c: F.struct(band.alias("band"), c.alias("cell")))

        return F.flatten(F.transform(F.array(*map(F.lit, (-1, 0, 1))), in_band))


def _searched(points: DataFrame, spots: DataFrame, grid: Grid, reach_m: float) -> DataFrame:
    """``points`` (lat, lon, best) with the nearest place at most ``reach_m`` away where ``best`` was NULL.

    Places are put into all cells around them and gathered by cell, so a point
    meets them in its own cell as one row, and no pairs are kept or sorted.
    """
    lat, lon = F.col("lat"), F.col("lon")
    held = F.struct(lat.alias("lat"), lon.alias("lon"), "place").alias("held")
    cells = spots.select(F.inline(grid.around(lat, lon)), held).groupBy("band", "cell").agg(F.collect_list("held").alias("held"))
    # A point that has its place asks in a cell that holds none, of which there are many, so these points stay spread out.
    unused = -1 - F.pmod(F.xxhash64("lat", "lon"), F.lit(1 << 31))
    own = F.when(F.col("best").isNull(), grid.cell(lon, grid.cells_in(grid.band(lat)))).otherwise(unused)
    asked = points.withColumns({"band": grid.band(lat), "cell": own})
    distances = F.transform("held", lambda s: F.struct(great_circle_m(lat, lon, s["lat"], s["lon"]).alias("distance_m"), s["place"].alias("place")))
    nearest = F.array_min(F.filter(distances, lambda s: s["distance_m"] <= reach_m))
    return asked.join(cells, ["band", "cell"], "left").select("lat", "lon", F.coalesce("best", nearest).alias("best"))


def nearest_within(points: DataFrame, places: DataFrame, radius_m: float, name: str) -> DataFrame:
    """The place nearest to each point, if one is at most ``radius_m`` away.

    ``points`` has lat and lon, ``places`` has lat, lon, the column ``name`` and
    any others. Equally near places are told apart by the smallest ``name``.
    Returns each distinct lat and lon with ``place``, a struct of the columns
    of the place, and distance_m. Repeated points are searched for once and
    of places at one spot only the first by name is compared, so a crowded spot
    costs no more than others.

    The search begins close by and goes farther only for points that have found
    nothing, so that where places are dense a point is compared with few of them.
    """
    others = [c for c in places.columns if c not in ("lat", "lon", name)]
    spots = places.where(valid_coordinates(F.col("lat"), F.col("lon"))).groupBy("lat", "lon").agg(F.min(F.struct(name, *others)).alias("place"))
    place_type = spots.schema["place"].dataType.simpleString()
    found = points.where(valid_coordinates(F.col("lat"), F.col("lon"))).select("lat", "lon").distinct()
    found = found.withColumn("best", F.lit(None).cast(f"struct<distance_m: double, place: {place_type}>"))
    for share in NEARER:
        # Wider cells than needed: rounding can't hide a place at the edge.
        found = _searched(found, spots, Grid(radius_m * share * 1.01), radius_m * share)
    found = _searched(found, spots, Grid(radius_m), radius_m)
    return found.where("best is not null").select("lat", "lon", "best.place", "best.distance_m")
