"""ZIP-level marts: business density, complaints, built environment and their joins.

Every mart aggregates first and joins after, so the joins only ever see one
row per (ZIP, borough) group. The aggregates run with map-side partial
aggregation, which keeps a ZIP holding a large share of all rows from
overloading one task. ``count(distinct ...)`` is planned by Spark as a
two-level aggregate keyed on (group, value), so a hot ZIP is spread over its
distinct values too.

The default joins match on ZIP alone, by design:
a ZIP with m density rows and n complaint rows gives m x n rows, and the
measures must therefore never be summed across rows. ``by_borough=True``
is the opt-in fix that matches on ZIP and borough, NULL borough to NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipmarts.functions import decode_borough, guarded_ratio, int_avg
from zipmarts.plans.staging import active_licenses, latest_year_only, with_zip

GROUP = ["zip_code", "borough"]
# Lot columns the built-environment mart reads.
UNIT_COLUMNS = ["zip_code", "borough", "year_built", "assessed_total_value", "residential_units"]


def business_density(licenses: DataFrame, latest_only: bool = False) -> DataFrame:
    """Distinct businesses with an active license per ZIP and borough.

    Counts distinct ``business_id`` (not licenses) over every snapshot, so a
    business once active counts for ever; ``latest_only`` keeps only the
    highest snapshot year.
    """
    rows = latest_year_only(licenses) if latest_only else licenses
    return (
        active_licenses(rows)
        .groupBy(*GROUP)
        .agg(F.count_distinct("business_id").alias("active_license_count"))
    )


def complaints_by_zip(requests: DataFrame) -> DataFrame:
    """Requests and distinct complaint types per ZIP and borough, over every request."""
    return (
        with_zip(requests)
        .groupBy(*GROUP)
        .agg(
            F.count(F.lit(1)).alias("complaint_count"),
            F.count_distinct("complaint_type").alias("distinct_complaint_types"),
        )
    )


def resident_units(lots: DataFrame, exact: bool = False) -> DataFrame:
    """Lot count, mean year built, mean assessed total value and residential units.

    ``avg_year_built`` is the truncated integer mean by default (a year of 0
    counts); ``exact=True`` gives the fractional mean.
    """
    return (
        with_zip(lots)
        .groupBy(*GROUP)
        .agg(
            F.count(F.lit(1)).alias("tax_lot_count"),
            int_avg("year_built", exact=exact).alias("avg_year_built"),
            F.avg("assessed_total_value").alias("avg_assessed_total_value"),
            F.sum(F.col("residential_units").cast("long")).alias("total_residential_units"),
        )
    )


def _outer_match(left: DataFrame, right: DataFrame, by_borough: bool) -> DataFrame:
    """Full outer match of two per-group marts on ZIP (and borough, NULL matching NULL)."""
    # Both sides hold one row per (ZIP, borough) group: hash them rather than sort.
    l, r = left.hint("shuffle_hash").alias("l"), right.alias("r")
    cond = F.col("l.zip_code") == F.col("r.zip_code")
    if by_borough:
        cond = cond & F.col("l.borough").eqNullSafe(F.col("r.borough"))
    return l.join(r, cond, "full")


def complaints_per_business(
    density: DataFrame,
    complaints: DataFrame,
    exact: bool = False,
    by_borough: bool = False,
) -> DataFrame:
    """Density beside complaints per ZIP, with complaints per business.

    Full outer match; ZIP and borough prefer the density side. Missing counts
    become 0, but the ratio is taken before that fill, so a ZIP with
    businesses and no complaints shows 0 complaints and a NULL ratio.
    """
    joined = _outer_match(density, complaints, by_borough)
    return joined.select(
        F.coalesce(F.col("l.zip_code"), F.col("r.zip_code")).alias("zip_code"),
        F.coalesce(F.col("l.borough"), F.col("r.borough")).alias("borough"),
        F.coalesce(F.col("l.active_license_count"), F.lit(0).cast("long")).alias("active_license_count"),
        F.coalesce(F.col("r.complaint_count"), F.lit(0).cast("long")).alias("complaint_count"),
        guarded_ratio(F.col("r.complaint_count"), F.col("l.active_license_count"), exact=exact).alias(
            "complaints_per_business"
        ),
    )


def complaints_by_land_value(ratio: DataFrame, units: DataFrame, by_borough: bool = False) -> DataFrame:
    """The flagship: complaints per business beside the built environment, nine columns.

    Full outer match with no zero fill: a measure is NULL when its side is
    absent. The value column is total assessed value, not land value.
    """
    joined = _outer_match(ratio, units, by_borough)
    return joined.select(
        F.coalesce(F.col("l.zip_code"), F.col("r.zip_code")).alias("zip_code"),
        F.coalesce(F.col("l.borough"), F.col("r.borough")).alias("borough"),
        F.col("l.active_license_count").alias("active_license_count"),
        F.col("l.complaint_count").alias("complaint_count"),
        F.col("l.complaints_per_business").alias("complaints_per_business"),
        F.col("r.tax_lot_count").alias("tax_lot_count"),
        F.col("r.avg_year_built").alias("avg_year_built"),
        F.col("r.avg_assessed_total_value").alias("avg_assessed_total_value"),
        F.col("r.total_residential_units").alias("total_residential_units"),
    )


def normalise_boroughs(df: DataFrame) -> DataFrame:
    """Upper-case boroughs and expand the two-letter codes, for matching across datasets."""
    return df.withColumn("borough", decode_borough("borough"))


def top_k(df: DataFrame, by: str, k: int, ties: list) -> DataFrame:
    """The ``k`` rows greatest by ``by``, ties broken by ``ties``; planned as a take-ordered."""
    return df.orderBy(F.col(by).desc(), *ties).limit(k)


def top_complaint_zips(complaints: DataFrame, k: int = 10) -> DataFrame:
    """The documented user query: the ``k`` groups with the most requests."""
    return top_k(complaints, "complaint_count", k, [F.col("zip_code").asc(), F.col("borough").asc_nulls_first()])
