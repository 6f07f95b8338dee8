"""Analyses over the staged models: time series, rankings, resolution times and ZIP profiles.

Each public job takes a Spark session and the folder of raw tables. All
grouping is by ZIP, agency or type, with map-side partial aggregation; windows
only run over already-aggregated rows (a ZIP's distinct types, an agency's
years), never over raw rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zipmarts.functions import clean_zip, normalize_text
from zipmarts.operators.quantiles import exact_median
from zipmarts.operators.topk import top_k_per_group
from zipmarts.plans.models import Models
from zipmarts.sources import tables

MICROS_PER_HOUR = 3_600_000_000.0
# Request columns the resolution-time and backlog jobs read.
_DURATION_COLUMNS = ["agency", "created_at", "closed_at"]


def _zip_requests(m: Models, *cols: str) -> DataFrame:
    return m.requests("zip_code", *cols).where(F.col("zip_code").isNotNull())


def monthly_complaints(requests: DataFrame) -> DataFrame:
    """Requests per ZIP and creation month, with how many are exactly 'Closed'."""
    rows = requests.where(F.col("zip_code").isNotNull() & F.col("created_at").isNotNull())
    return rows.groupBy("zip_code", F.trunc(F.col("created_at").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("request_status") == "Closed").alias("closed"),
    )


def monthly_complaints_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly request counts per ZIP by creation month, with how many are closed."""
    return monthly_complaints(Models.from_folder(spark, folder).requests("zip_code", "created_at", "request_status"))


def type_counts_per_zip(requests: DataFrame) -> DataFrame:
    """Requests per ZIP and normalised complaint type (trimmed, upper-cased, blanks dropped)."""
    typed = requests.where(F.col("zip_code").isNotNull()).select("zip_code", normalize_text("complaint_type").alias("complaint_type"))
    return typed.where(F.col("complaint_type").isNotNull()).groupBy("zip_code", "complaint_type").agg(
        F.count(F.lit(1)).alias("requests")
    )


def top_types_per_zip(requests: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent normalised types per ZIP, ties by type ascending."""
    counts = type_counts_per_zip(requests)
    w = Window.partitionBy("zip_code").orderBy(F.col("requests").desc(), F.col("complaint_type").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "zip_code", "rank", "complaint_type", "requests"
    )


def complaint_type_rank_per_zip(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent normalised complaint types in each ZIP."""
    return top_types_per_zip(Models.from_folder(spark, folder).requests("zip_code", "complaint_type"))


def closed_durations(requests: DataFrame) -> DataFrame:
    """Agency and time to close in microseconds, for requests closed at or after creation."""
    rows = requests.where(
        F.col("agency").isNotNull()
        & F.col("created_at").isNotNull()
        & F.col("closed_at").isNotNull()
        & (F.col("closed_at") >= F.col("created_at"))
    )
    return rows.select("agency", F.timestamp_diff("MICROSECOND", "created_at", "closed_at").alias("micros"))


def resolution_times(requests: DataFrame) -> DataFrame:
    """Count, mean, exact median and longest time to close per agency, in hours.

    The (agency, duration) pairs are checkpointed to the shared checkpoint
    folder first: the median's selection passes then read two narrow columns
    instead of deduplicating the request versions again, and a lost executor
    re-reads the checkpoint rather than recomputing the lineage.
    """
    durations = closed_durations(requests).checkpoint()
    stats = durations.groupBy("agency").agg(
        F.count(F.lit(1)).alias("closed_requests"),
        (F.avg("micros") / MICROS_PER_HOUR).alias("mean_hours"),
        (F.max("micros") / MICROS_PER_HOUR).alias("max_hours"),
    )
    medians = exact_median(durations, ["agency"], "micros", stats.select("agency", F.col("closed_requests").alias("n")))
    return stats.join(medians, "agency").select(
        "agency",
        "closed_requests",
        "mean_hours",
        (F.col("median") / MICROS_PER_HOUR).alias("median_hours"),
        "max_hours",
    )


def agency_resolution_times(spark: SparkSession, folder: str) -> DataFrame:
    """Closed requests, mean, exact median and longest hours to close per agency."""
    return resolution_times(Models.from_folder(spark, folder).requests(*_DURATION_COLUMNS))


def approx_resolution_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile hours to close per agency.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1 / accuracy of the group size) and merges sketches map-side, so it is
    cheap for the full history and every returned value is an observed one.
    """
    durations = closed_durations(Models.from_folder(spark, folder).requests(*_DURATION_COLUMNS))
    hours = F.col("micros") / MICROS_PER_HOUR
    pct = F.percentile_approx(hours, [0.5, 0.9, 0.99], 10000)
    agg = durations.groupBy("agency").agg(F.count(F.lit(1)).alias("closed_requests"), pct.alias("p"))
    return agg.select(
        "agency",
        "closed_requests",
        F.col("p")[0].alias("p50_hours"),
        F.col("p")[1].alias("p90_hours"),
        F.col("p")[2].alias("p99_hours"),
    )


def backlog(requests: DataFrame, first_year: int = 2010, last_year: int = 2025) -> DataFrame:
    """Open requests per agency at each year end, by a difference array over years.

    A request is open at the end of year Y from its creation year until the
    year before it closed. Each request contributes +1 at its first open year
    and -1 after its last, so the job aggregates two rows per request rather
    than one per open year; a running sum over each agency's years (at most
    ``last_year - first_year + 1`` rows) gives the counts.
    """
    rows = requests.where(F.col("agency").isNotNull() & F.col("created_at").isNotNull())
    start = F.greatest(F.year("created_at"), F.lit(first_year))
    end = F.least(F.coalesce(F.year("closed_at") - 1, F.lit(last_year)), F.lit(last_year))
    spans = rows.select("agency", start.alias("s"), end.alias("e")).where(F.col("s") <= F.col("e"))
    events = spans.select("agency", F.col("s").alias("year"), F.lit(1).alias("d")).unionByName(
        spans.where(F.col("e") < last_year).select("agency", (F.col("e") + 1).alias("year"), F.lit(-1).alias("d"))
    )
    deltas = events.groupBy("agency", "year").agg(F.sum("d").alias("d"))
    years = deltas.select("agency").distinct().select(
        "agency", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")
    )
    w = Window.partitionBy("agency").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    counts = years.join(deltas, ["agency", "year"], "left").withColumn(
        "open_requests", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(w).cast("long")
    )
    return counts.where(F.col("open_requests") > 0).select("agency", F.col("year").cast("int").alias("year"), "open_requests")


def open_backlog_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Open requests each agency carried at every year end, 2010 to 2025."""
    return backlog(Models.from_folder(spark, folder).requests(*_DURATION_COLUMNS))


def _requests_per_zip(m: Models) -> DataFrame:
    return _zip_requests(m).groupBy("zip_code").agg(F.count(F.lit(1)).alias("complaints"))


def _lots_per_zip(m: Models) -> DataFrame:
    lots = m.lots("zip_code", "residential_units", "assessed_total_value")
    return lots.where(F.col("zip_code").isNotNull()).groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("tax_lot_count"),
        F.sum(F.col("residential_units").cast("long")).alias("residential_units"),
        F.avg("assessed_total_value").alias("mean_value"),
    )


def _businesses_per_zip(m: Models) -> DataFrame:
    return m.active_licenses.groupBy("zip_code").agg(F.count_distinct("business_id").alias("businesses"))


def land_use_mix(m: Models) -> DataFrame:
    """Complaint volume of ZIPs grouped by their dominant land use (most lots, ties to smallest code)."""
    lots = m.lots("zip_code", "land_use_code").where(F.col("zip_code").isNotNull())
    code_counts = lots.where(F.col("land_use_code").isNotNull()).groupBy("zip_code", "land_use_code").agg(
        F.count(F.lit(1)).alias("n")
    )
    dominant = code_counts.groupBy("zip_code").agg(
        F.min_by("land_use_code", F.struct((-F.col("n")).alias("neg_n"), F.col("land_use_code"))).alias("land_use_code")
    )
    per_zip = (
        dominant.join(_lots_per_zip(m).select("zip_code", "tax_lot_count"), "zip_code", "left")
        .join(_requests_per_zip(m), "zip_code", "left")
    )
    return per_zip.groupBy("land_use_code").agg(
        F.count(F.lit(1)).alias("zip_count"),
        F.coalesce(F.sum("tax_lot_count"), F.lit(0)).cast("long").alias("tax_lot_count"),
        F.coalesce(F.sum("complaints"), F.lit(0)).cast("long").alias("complaint_count"),
    )


def land_use_complaint_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Complaint volume of ZIPs grouped by their dominant land use."""
    return land_use_mix(Models.from_folder(spark, folder))


def complaints_per_residential_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints per thousand residential units per ZIP, matched on ZIP alone."""
    m = Models.from_folder(spark, folder)
    joined = _requests_per_zip(m).join(_lots_per_zip(m), "zip_code", "full")
    units = F.col("residential_units")
    return joined.select(
        "zip_code",
        F.coalesce(F.col("complaints"), F.lit(0)).cast("long").alias("complaint_count"),
        units.alias("total_residential_units"),
        (F.lit(1000.0) * F.coalesce(F.col("complaints"), F.lit(0)) / F.nullif(units, F.lit(0)).cast("double")).alias(
            "complaints_per_1000_units"
        ),
    )


def zip_features(m: Models) -> DataFrame:
    """One row per ZIP in any dataset: complaints, businesses, residential units, mean value.

    Complaints and businesses are 0 when absent; the lot measures stay NULL.
    """
    joined = (
        _requests_per_zip(m)
        .join(_businesses_per_zip(m), "zip_code", "full")
        .join(_lots_per_zip(m), "zip_code", "full")
    )
    return joined.select(
        "zip_code",
        F.coalesce(F.col("complaints"), F.lit(0)).cast("long").alias("complaints"),
        F.coalesce(F.col("businesses"), F.lit(0)).cast("long").alias("businesses"),
        F.col("residential_units"),
        F.col("mean_value"),
    )


def zip_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per ZIP: volume, 2025 volume, top type, businesses and housing."""
    m = Models.from_folder(spark, folder)
    # One deduplication of the request versions feeds both the counts and the top type.
    latest = m.requests("zip_code", "created_at", "complaint_type")
    reqs = latest.where(F.col("zip_code").isNotNull()).groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_if(F.year("created_at") == 2025).alias("complaints_2025"),
    )
    top = top_types_per_zip(latest, k=1).select("zip_code", F.col("complaint_type").alias("top_complaint_type"))
    lots = _lots_per_zip(m).select("zip_code", "residential_units")
    joined = reqs.join(_businesses_per_zip(m), "zip_code", "full").join(lots, "zip_code", "full").join(top, "zip_code", "left")
    complaints = F.coalesce(F.col("complaints"), F.lit(0)).cast("long")
    businesses = F.coalesce(F.col("businesses"), F.lit(0)).cast("long")
    return joined.select(
        "zip_code",
        complaints.alias("complaints"),
        F.coalesce(F.col("complaints_2025"), F.lit(0)).cast("long").alias("complaints_2025"),
        "top_complaint_type",
        businesses.alias("businesses"),
        "residential_units",
        (complaints.cast("double") / F.nullif(businesses, F.lit(0)).cast("double")).alias("complaints_per_business"),
    )


def approx_distinct_requests_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct requests per cleaned ZIP over every raw row.

    The sketch is fixed-size per ZIP and merged map-side, so a ZIP holding a
    large share of rows costs no more memory than a small one.
    """
    raw = tables.service_requests(spark, folder)
    rows = raw.select(clean_zip("incident_zip").alias("zip_code"), "unique_key").where(F.col("zip_code").isNotNull())
    est = F.approx_count_distinct("unique_key", rsd=0.01)
    return rows.groupBy("zip_code").agg(F.greatest(est, F.lit(1)).cast("long").alias("approx_requests"))


def approx_top_complaint_types(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Complaint types making up at least ``share`` of all staged requests.

    Types are few, so a partial-aggregated count per type costs each map task
    one row per type it saw; that count is exact, which satisfies any error
    bound of a heavy-hitter sketch at lower cost than building one. The total
    is computed in the same aggregate as a window over the (small) type table.
    """
    requests = Models.from_folder(spark, folder).requests("complaint_type")
    typed = requests.select(normalize_text("complaint_type").alias("complaint_type"))
    counts = typed.groupBy("complaint_type").agg(F.count(F.lit(1)).alias("approx_requests"))
    total = F.sum("approx_requests").over(Window.partitionBy(F.lit(0)))
    return (
        counts.withColumn("__n", total)
        .where(F.col("complaint_type").isNotNull() & (F.col("approx_requests") >= F.lit(share) * F.col("__n")))
        .select("complaint_type", "approx_requests")
    )


def business_density_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active businesses and licenses per ZIP and license category."""
    active = Models.from_folder(spark, folder).active_licenses
    return active.groupBy("zip_code", "license_category").agg(
        F.count_distinct("business_id").alias("active_businesses"),
        F.count_distinct("license_number").alias("active_licenses"),
    )


def volume_forecast(requests: DataFrame, first_year: int = 2015, last_year: int = 2025, horizon: int = 2026) -> DataFrame:
    """Straight-line trend of yearly request counts per ZIP and its value at ``horizon``.

    With the years fixed, least squares reduces to two sums per ZIP:
    slope = sum((year - mean_year) * count) / sum((year - mean_year)^2), and
    years without requests add nothing to either sum, so no zero rows are made.
    """
    years = list(range(first_year, last_year + 1))
    mean_year = sum(years) / len(years)
    sxx = float(sum((y - mean_year) ** 2 for y in years))
    rows = requests.where(F.col("zip_code").isNotNull() & F.col("created_at").isNotNull())
    yr = F.year("created_at")
    in_range = rows.where((yr >= first_year) & (yr <= last_year))
    sums = in_range.groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((yr - F.lit(mean_year)).cast("double")).alias("sxy"),
    )
    slope = F.col("sxy") / F.lit(sxx)
    mean_count = F.col("n").cast("double") / F.lit(float(len(years)))
    return sums.select(
        "zip_code",
        slope.alias("slope"),
        (mean_count + slope * F.lit(horizon - mean_year)).alias("forecast_2026"),
    )


def complaint_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line trend of yearly requests per ZIP over 2015-2025 and its 2026 value."""
    return volume_forecast(Models.from_folder(spark, folder).requests("zip_code", "created_at"))


def open_request_age(requests: DataFrame) -> DataFrame:
    """Per ZIP, requests still open in their latest version and how long they have been open.

    A request is open when its latest version has no closing time and a
    status other than exactly 'Closed'. Ages are in days up to the newest
    creation time in the table, so the result depends on the data alone, not
    on when the job runs; that one timestamp is read first and enters the
    plan as a literal.
    """
    rows = requests.where(F.col("zip_code").isNotNull() & F.col("created_at").isNotNull())
    ref = rows.agg(F.max("created_at").alias("ref")).first()["ref"]
    open_rows = rows.where(
        F.col("closed_at").isNull() & ~F.coalesce(F.col("request_status") == "Closed", F.lit(False))
    )
    days = F.timestamp_diff("SECOND", F.col("created_at"), F.lit(ref)) / 86400.0
    return open_rows.groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("open_requests"),
        F.avg(days).alias("mean_age_days"),
        F.max(days).alias("max_age_days"),
        F.count_if(days > 365).alias("open_over_a_year"),
    )


def open_request_age_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Requests still open per ZIP and how long they have been open."""
    m = Models.from_folder(spark, folder)
    return open_request_age(m.requests("zip_code", "created_at", "closed_at", "request_status"))


# A term is a maximal run of letters or digits, in any script, after lower-casing.
TERM_SPLIT = r"[^\p{L}\p{N}]+"


def descriptor_terms(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent descriptor terms per normalised complaint type.

    Every descriptor is split whole into terms on the executors; the counts
    per (type, term) are aggregated map-side right after the split, so the
    shuffle carries one row per distinct term per task, not one per word.
    Ties go to the term that sorts first.
    """
    rows = requests.select(
        normalize_text("complaint_type").alias("complaint_type"),
        F.explode(F.split(F.lower(F.col("complaint_descriptor")), TERM_SPLIT)).alias("term"),
    ).where(F.col("complaint_type").isNotNull() & (F.length("term") > 0))
    counts = rows.groupBy("complaint_type", "term").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = top_k_per_group(
        counts, ["complaint_type"], [F.col("occurrences").desc(), F.col("term").asc()], k, spread="term"
    )
    return ranked.select("complaint_type", F.col("rank").cast("int").alias("rank"), "term", "occurrences")


def descriptor_term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent descriptor terms per complaint type, over the full descriptor text."""
    return descriptor_terms(Models.from_folder(spark, folder).requests("complaint_type", "complaint_descriptor"))


def category_complaint_mix(m: Models) -> DataFrame:
    """Each license category's share of a ZIP's active businesses beside the ZIP's complaints.

    One row per (ZIP, license category) among active licenses: the
    category's distinct active businesses, their share of all distinct
    active businesses in the ZIP, the ZIP's request count and its most
    frequent normalised complaint type. All inputs are per-ZIP or per-(ZIP,
    category) aggregates, so the joins never see raw rows.
    """
    active = m.active_licenses
    per_category = active.groupBy("zip_code", "license_category").agg(
        F.count_distinct("business_id").alias("active_businesses")
    )
    per_zip = active.groupBy("zip_code").agg(F.count_distinct("business_id").alias("__zip_businesses"))
    latest = m.requests("zip_code", "complaint_type")
    complaints = latest.where(F.col("zip_code").isNotNull()).groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("zip_complaints")
    )
    top = top_types_per_zip(latest, k=1).select("zip_code", F.col("complaint_type").alias("top_complaint_type"))
    share = F.col("active_businesses").cast("double") / F.nullif(F.col("__zip_businesses"), F.lit(0)).cast("double")
    return (
        per_category.join(per_zip, "zip_code")
        .join(complaints, "zip_code", "left")
        .join(top, "zip_code", "left")
        .select(
            "zip_code",
            "license_category",
            "active_businesses",
            share.alias("business_share"),
            F.coalesce(F.col("zip_complaints"), F.lit(0)).cast("long").alias("zip_complaints"),
            "top_complaint_type",
        )
    )


def license_category_complaint_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per ZIP and license category: active businesses, their share of the ZIP, and the ZIP's complaints."""
    return category_complaint_mix(Models.from_folder(spark, folder))


def category_type_lift(spark: SparkSession, folder: str) -> DataFrame:
    """How much more often each complaint type occurs where a license category is over-represented.

    A category is over-represented in a ZIP when its share of the ZIP's
    businesses exceeds its share of all businesses. One row per category and
    type; ``lift`` compares the type's share of the requests in those ZIPs with
    its share of all requests in ZIPs that have a business.
    """
    m = Models.from_folder(spark, folder)
    owned = m.active_licenses.where("license_category is not null and business_id is not null")
    distinct = F.count_distinct("business_id")
    here = owned.groupBy("zip_code", "license_category").agg(distinct.alias("own"))
    in_zip = owned.groupBy("zip_code").agg(distinct.alias("zip_all"))
    in_category = owned.groupBy("license_category").agg(distinct.alias("category_all"))
    everywhere = owned.agg(distinct.alias("all"))
    over = (
        here.join(in_zip, "zip_code").join(in_category, "license_category").join(F.broadcast(everywhere))
        .where(F.col("own") * F.col("all") > F.col("category_all") * F.col("zip_all"))
        .select("zip_code", "license_category")
    )
    typed = m.requests("zip_code", "complaint_type").select("zip_code", F.upper(F.trim("complaint_type")).alias("complaint_type"))
    requests = typed.where("complaint_type <> ''").join(in_zip.select("zip_code"), "zip_code").groupBy("zip_code", "complaint_type").agg(F.count("*").alias("n"))
    types = requests.groupBy("complaint_type").agg(F.sum("n").alias("type_all"))
    total = requests.agg(F.sum("n").alias("total"))
    near = over.join(requests, "zip_code")
    by_pair = near.groupBy("license_category", "complaint_type").agg(F.sum("n").alias("type_requests"))
    by_category = near.groupBy("license_category").agg(F.sum("n").alias("all_requests"))
    zips = over.groupBy("license_category").agg(F.count("*").alias("zip_count"))
    # The result itself has a row for each category and type.
    pairs = in_category.select("license_category").crossJoin(types).join(F.broadcast(total))
    found = pairs.join(zips, "license_category", "left").join(by_category, "license_category", "left").join(by_pair, ["license_category", "complaint_type"], "left")
    counts = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("zip_count", "type_requests", "all_requests")}
    share = F.col("type_requests") / F.nullif(F.col("all_requests"), F.lit(0))
    return found.withColumns(counts).select(
        "license_category", "complaint_type", *counts, (share / (F.col("type_all") / F.col("total"))).alias("lift")
    )
