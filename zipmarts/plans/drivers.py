"""What drives complaints per business: correlation, regression, clusters and outliers.

All work starts from ``zip_features``, one row per ZIP with its complaint
count, active businesses, residential units and mean assessed value. That
table is bounded by the number of ZIPs, however large the raw data; the
features are aggregated from the raw tables with partial aggregation first.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipmarts.operators.stats import kmeans, least_squares, pearson, standardise
from zipmarts.plans.analytics import zip_features
from zipmarts.plans.models import Models

FEATURES = ["businesses", "residential_units", "mean_value"]


def _with_ratio(features: DataFrame) -> DataFrame:
    ratio = F.col("complaints").cast("double") / F.nullif(F.col("businesses"), F.lit(0)).cast("double")
    return features.withColumn("ratio", ratio)


def driver_correlation(features: DataFrame) -> DataFrame:
    """Pearson correlation of complaints per business with each feature across ZIPs."""
    rows = _with_ratio(features)
    parts = []
    for f in FEATURES:
        both = rows.where(F.col("ratio").isNotNull() & F.col(f).isNotNull())
        parts.append(
            both.agg(
                F.count(F.lit(1)).alias("zip_count"),
                pearson(F.col("ratio"), F.col(f).cast("double")).alias("pearson_r"),
            ).select(F.lit(f).alias("feature"), "zip_count", "pearson_r")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def complaint_driver_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of complaints per business with businesses, housing and value."""
    return driver_correlation(zip_features(Models.from_folder(spark, folder)))


def complete_features(features: DataFrame) -> DataFrame:
    """ZIPs where all four values are present."""
    cond = F.col("complaints").isNotNull()
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    return features.where(cond).select(
        "zip_code",
        F.col("complaints").cast("double").alias("complaints"),
        *[F.col(f).cast("double").alias(f) for f in FEATURES],
    )


_COEF_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("zip_count", T.LongType()),
    ]
)


def complaint_rate_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fit of complaints on businesses, residential units and mean value."""
    data = complete_features(zip_features(Models.from_folder(spark, folder))).checkpoint()
    coefs, n = least_squares(data, "complaints", FEATURES)
    terms = ["intercept", *FEATURES]
    return spark.createDataFrame([(t, c, n) for t, c in zip(terms, coefs)], _COEF_SCHEMA)


def profile_clusters(features: DataFrame, k: int = 4) -> DataFrame:
    """k-means over standardised log features, seeded at spread quantiles of complaints."""
    cols = ["complaints", *FEATURES]
    # One row per ZIP: checkpointed once so every k-means round reads it
    # instead of re-aggregating the raw tables.
    data = complete_features(features).checkpoint()
    logged = data.select("zip_code", *[F.log1p(F.col(c)).alias(c) for c in cols])
    scaled = standardise(logged, cols).checkpoint()
    n = scaled.count()
    if n == 0:
        return scaled.select("zip_code", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")).limit(0)
    order = Window.orderBy(F.col("__raw_complaints").asc(), F.col("zip_code").asc())
    positions = [max(1, math.ceil((2 * i + 1) * n / (2 * k))) for i in range(k)]
    ranked = scaled.join(data.select("zip_code", F.col("complaints").alias("__raw_complaints")), "zip_code").withColumn(
        "__pos", F.row_number().over(order)
    )
    seeds = {r["__pos"]: [r[c] for c in cols] for r in ranked.where(F.col("__pos").isin(positions)).collect()}
    centers = [seeds[p] for p in positions]
    result = kmeans(scaled, cols, centers).select("zip_code", "cluster", "distance")
    return result


def zip_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Four ZIP profiles by k-means over log-scaled complaints, businesses, housing and value."""
    return profile_clusters(zip_features(Models.from_folder(spark, folder)))


def outlier_scores(features: DataFrame, threshold: float = 3.0) -> DataFrame:
    """z-score of each ZIP's complaints per business against the citywide spread."""
    rows = _with_ratio(features).where(F.col("businesses") > 0).checkpoint()
    stats = rows.agg(F.avg("ratio").alias("m"), F.stddev_pop("ratio").alias("s")).first()
    m, s = stats["m"], stats["s"]
    if m is None or not s:
        z = F.lit(None).cast("double")
    else:
        z = (F.col("ratio") - F.lit(m)) / F.lit(s)
    return rows.select("zip_code", "complaints", "businesses", "ratio", z.alias("z_score")).withColumn(
        "is_outlier", F.coalesce(F.abs(F.col("z_score")) > threshold, F.lit(False))
    )


def complaint_outlier_zips(spark: SparkSession, folder: str) -> DataFrame:
    """z-score of each ZIP's complaints per business and whether it is an outlier."""
    return outlier_scores(zip_features(Models.from_folder(spark, folder)))


def cause_features(m: Models) -> DataFrame:
    """Per-ZIP complaints per business beside built-environment and zoning measures.

    Adds to ``zip_features`` the share of lots per land-use group, the mean
    floor count and the mean year built, each from the keyed lot table.
    """
    lots = m.lots("zip_code", "floor_count", "year_built", "land_use_code").where(F.col("zip_code").isNotNull())
    built = lots.groupBy("zip_code").agg(
        F.avg("floor_count").alias("mean_floors"),
        F.avg(F.when(F.col("year_built") > 0, F.col("year_built"))).alias("mean_year_built"),
        F.avg(F.when(F.col("land_use_code").isin("01", "02", "03"), 1.0).otherwise(0.0)).alias("share_residential"),
        F.avg(F.when(F.col("land_use_code").isin("04", "05"), 1.0).otherwise(0.0)).alias("share_mixed_commercial"),
    )
    return _with_ratio(zip_features(m)).join(built, "zip_code", "left")


CAUSE_FEATURES = [
    "businesses",
    "residential_units",
    "mean_value",
    "mean_floors",
    "mean_year_built",
    "share_residential",
    "share_mixed_commercial",
]


_CAUSE_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("joint_coefficient", T.DoubleType()),
        T.StructField("joint_zip_count", T.LongType()),
    ]
)


def complaint_cause_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Which ZIP measures go with complaints per business, zoning included.

    For each candidate driver: ZIPs used, Pearson correlation with the ratio,
    the slope of a one-variable least-squares fit of the ratio on the driver
    (change in complaints per business for one standard deviation of the
    driver), and the driver's coefficient in one joint least-squares fit of
    the standardised ratio on all standardised drivers over the ZIPs where
    every driver is present. The joint coefficient separates a driver's own
    association from the others'; it is NULL when the drivers are collinear
    or there are too few ZIPs. Rows are sorted by the strength of the
    correlation.
    """
    rows = cause_features(Models.from_folder(spark, folder)).where(F.col("ratio").isNotNull()).checkpoint()
    parts = []
    for f in CAUSE_FEATURES:
        both = rows.where(F.col(f).isNotNull())
        x = F.col(f).cast("double")
        parts.append(
            both.agg(
                F.count(F.lit(1)).alias("zip_count"),
                pearson(F.col("ratio"), x).alias("pearson_r"),
                (F.covar_pop(F.col("ratio"), x) / F.nullif(F.stddev_pop(x), F.lit(0.0))).alias("slope_per_sd"),
            ).select(F.lit(f).alias("feature"), "zip_count", "pearson_r", "slope_per_sd")
        )
    single = parts[0]
    for p in parts[1:]:
        single = single.unionByName(p)

    complete = rows.where(F.col("ratio").isNotNull())
    for f in CAUSE_FEATURES:
        complete = complete.where(F.col(f).isNotNull())
    cols = ["ratio", *CAUSE_FEATURES]
    scaled = standardise(complete.select(*[F.col(c).cast("double").alias(c) for c in cols]), cols)
    coefs, n = least_squares(scaled, "ratio", CAUSE_FEATURES)
    joint = spark.createDataFrame([(f, c, n) for f, c in zip(CAUSE_FEATURES, coefs[1:])], _CAUSE_SCHEMA)
    out = single.join(joint, "feature", "left")
    return out.orderBy(F.abs(F.col("pearson_r")).desc_nulls_last(), "feature")
