"""DuckDB SQL stating what the analysis jobs return, used to test them."""

from __future__ import annotations

from zipmarts.plans.models_sql import mart_ctes, staging_ctes, zip_sql


def _q(body: str) -> str:
    return f"WITH {staging_ctes()},{mart_ctes()}, {body}"


_NORM_TYPE = "nullif(upper(trim(complaint_type)), '')"

_PER_ZIP = """
req_zip AS (SELECT zip_code, count(*) AS complaints FROM stg_311_requests WHERE zip_code IS NOT NULL GROUP BY 1),
biz_zip AS (SELECT zip_code, count(DISTINCT business_id) AS businesses FROM active_licenses GROUP BY 1),
lot_zip AS (SELECT zip_code, count(*) AS tax_lot_count, CAST(sum(residential_units) AS BIGINT) AS residential_units,
                   avg(assessed_total_value) AS mean_value
            FROM stg_pluto WHERE zip_code IS NOT NULL GROUP BY 1),
all_zip AS (SELECT zip_code FROM req_zip UNION SELECT zip_code FROM biz_zip UNION SELECT zip_code FROM lot_zip),
features AS (
  SELECT a.zip_code, coalesce(r.complaints, 0) AS complaints, coalesce(b.businesses, 0) AS businesses,
         l.residential_units, l.mean_value,
         CAST(coalesce(r.complaints, 0) AS DOUBLE) / nullif(coalesce(b.businesses, 0), 0) AS ratio
  FROM all_zip a LEFT JOIN req_zip r USING (zip_code) LEFT JOIN biz_zip b USING (zip_code) LEFT JOIN lot_zip l USING (zip_code)
)"""

MONTHLY_COMPLAINTS_SQL = _q(
    """x AS (SELECT 1)
SELECT zip_code, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS requests,
       count(*) FILTER (WHERE request_status = 'Closed') AS closed
FROM stg_311_requests WHERE zip_code IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2"""
)

TYPE_RANK_PER_ZIP_SQL = _q(
    f"""t AS (SELECT zip_code, {_NORM_TYPE} AS complaint_type FROM stg_311_requests WHERE zip_code IS NOT NULL),
c AS (SELECT zip_code, complaint_type, count(*) AS requests FROM t WHERE complaint_type IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY zip_code ORDER BY requests DESC, complaint_type ASC) AS INTEGER) AS rank FROM c)
SELECT zip_code, rank, complaint_type, requests FROM r WHERE rank <= 3"""
)

_DURATIONS = """d AS (
  SELECT agency, CAST(epoch_us(closed_at) - epoch_us(created_at) AS DOUBLE) / 3600000000.0 AS hours
  FROM stg_311_requests
  WHERE agency IS NOT NULL AND created_at IS NOT NULL AND closed_at IS NOT NULL AND closed_at >= created_at)"""

RESOLUTION_TIMES_SQL = _q(
    f"""{_DURATIONS}
SELECT agency, count(*) AS closed_requests, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS median_hours, max(hours) AS max_hours
FROM d GROUP BY agency"""
)

BACKLOG_SQL = _q(
    """y AS (SELECT CAST(range AS INTEGER) AS year FROM range(2010, 2026)),
o AS (SELECT agency, year FROM stg_311_requests, y
      WHERE agency IS NOT NULL AND created_at IS NOT NULL
        AND created_at < make_timestamp(year + 1, 1, 1, 0, 0, 0)
        AND (closed_at IS NULL OR closed_at >= make_timestamp(year + 1, 1, 1, 0, 0, 0)))
SELECT agency, year, count(*) AS open_requests FROM o GROUP BY 1, 2"""
)

LAND_USE_MIX_SQL = _q(
    f"""{_PER_ZIP},
codes AS (SELECT zip_code, land_use_code, count(*) AS n FROM stg_pluto
          WHERE zip_code IS NOT NULL AND land_use_code IS NOT NULL GROUP BY 1, 2),
dom AS (SELECT zip_code, land_use_code FROM (
          SELECT *, row_number() OVER (PARTITION BY zip_code ORDER BY n DESC, land_use_code ASC) AS rn FROM codes)
        WHERE rn = 1)
SELECT d.land_use_code, count(*) AS zip_count, CAST(coalesce(sum(l.tax_lot_count), 0) AS BIGINT) AS tax_lot_count,
       CAST(coalesce(sum(r.complaints), 0) AS BIGINT) AS complaint_count
FROM dom d LEFT JOIN lot_zip l USING (zip_code) LEFT JOIN req_zip r USING (zip_code)
GROUP BY d.land_use_code"""
)

COMPLAINTS_PER_RESIDENTIAL_UNIT_SQL = _q(
    f"""{_PER_ZIP}
SELECT coalesce(r.zip_code, l.zip_code) AS zip_code, coalesce(r.complaints, 0) AS complaint_count,
       l.residential_units AS total_residential_units,
       1000.0 * coalesce(r.complaints, 0) / nullif(l.residential_units, 0) AS complaints_per_1000_units
FROM req_zip r FULL OUTER JOIN lot_zip l USING (zip_code)"""
)

ZIP_SCORECARD_SQL = _q(
    f"""{_PER_ZIP},
r25 AS (SELECT zip_code, count(*) FILTER (WHERE year(created_at) = 2025) AS complaints_2025
        FROM stg_311_requests WHERE zip_code IS NOT NULL GROUP BY 1),
t AS (SELECT zip_code, {_NORM_TYPE} AS complaint_type FROM stg_311_requests WHERE zip_code IS NOT NULL),
c AS (SELECT zip_code, complaint_type, count(*) AS n FROM t WHERE complaint_type IS NOT NULL GROUP BY 1, 2),
top AS (SELECT zip_code, complaint_type FROM (
          SELECT *, row_number() OVER (PARTITION BY zip_code ORDER BY n DESC, complaint_type ASC) AS rn FROM c) WHERE rn = 1)
SELECT f.zip_code, f.complaints, coalesce(r25.complaints_2025, 0) AS complaints_2025,
       top.complaint_type AS top_complaint_type, f.businesses, f.residential_units,
       CAST(f.complaints AS DOUBLE) / nullif(f.businesses, 0) AS complaints_per_business
FROM features f LEFT JOIN r25 USING (zip_code) LEFT JOIN top USING (zip_code)"""
)

TOP_COMPLAINT_TYPES_SQL = _q(
    f"""t AS (SELECT {_NORM_TYPE} AS complaint_type FROM stg_311_requests),
c AS (SELECT complaint_type, count(*) AS approx_requests FROM t GROUP BY 1)
SELECT complaint_type, approx_requests FROM c
WHERE complaint_type IS NOT NULL AND approx_requests >= 0.01 * (SELECT count(*) FROM t)"""
)

DENSITY_BY_CATEGORY_SQL = _q(
    """x AS (SELECT 1)
SELECT zip_code, license_category, count(DISTINCT business_id) AS active_businesses,
       count(DISTINCT license_number) AS active_licenses
FROM active_licenses GROUP BY 1, 2"""
)

VOLUME_FORECAST_SQL = _q(
    """base AS (SELECT zip_code, year(created_at) AS y FROM stg_311_requests
             WHERE zip_code IS NOT NULL AND created_at IS NOT NULL AND year(created_at) BETWEEN 2015 AND 2025),
zips AS (SELECT DISTINCT zip_code FROM base),
grid AS (SELECT zip_code, CAST(range AS INTEGER) AS y FROM zips, range(2015, 2026)),
counts AS (SELECT g.zip_code, g.y, count(b.y) AS n FROM grid g LEFT JOIN base b USING (zip_code, y) GROUP BY 1, 2)
SELECT zip_code, regr_slope(n, y) AS slope, regr_intercept(n, y) + regr_slope(n, y) * 2026 AS forecast_2026
FROM counts GROUP BY zip_code"""
)


def _corr(feature: str) -> str:
    return f"""SELECT '{feature}' AS feature, count(*) AS zip_count,
  CASE WHEN count(*) >= 2 AND stddev_pop(ratio) > 0 AND stddev_pop({feature}) > 0
       THEN corr(ratio, {feature}) END AS pearson_r
FROM features WHERE ratio IS NOT NULL AND {feature} IS NOT NULL"""


DRIVER_CORRELATION_SQL = _q(
    f"""{_PER_ZIP}
{_corr('businesses')} UNION ALL {_corr('residential_units')} UNION ALL {_corr('mean_value')}"""
)

OUTLIER_ZIPS_SQL = _q(
    f"""{_PER_ZIP},
b AS (SELECT * FROM features WHERE businesses > 0),
s AS (SELECT avg(ratio) AS m, stddev_pop(ratio) AS sd FROM b)
SELECT zip_code, complaints, businesses, ratio,
       CASE WHEN sd > 0 THEN (ratio - m) / sd END AS z_score,
       coalesce(abs(CASE WHEN sd > 0 THEN (ratio - m) / sd END) > 3, false) AS is_outlier
FROM b, s"""
)

DISTINCT_REQUESTS_BY_ZIP_EXACT_SQL = f"""
SELECT {zip_sql('incident_zip')} AS zip_code, count(DISTINCT unique_key) AS requests
FROM service_requests WHERE {zip_sql('incident_zip')} IS NOT NULL GROUP BY 1"""

OPEN_REQUEST_AGE_SQL = _q(
    """r AS (SELECT * FROM stg_311_requests WHERE zip_code IS NOT NULL AND created_at IS NOT NULL),
ref AS (SELECT max(created_at) AS t FROM r),
o AS (SELECT zip_code, (epoch(ref.t) - epoch(created_at)) / 86400.0 AS days FROM r, ref
      WHERE closed_at IS NULL AND NOT coalesce(request_status = 'Closed', false))
SELECT zip_code, count(*) AS open_requests, avg(days) AS mean_age_days, max(days) AS max_age_days,
       count(*) FILTER (WHERE days > 365) AS open_over_a_year
FROM o GROUP BY zip_code"""
)

DESCRIPTOR_TERMS_SQL = _q(
    f"""t AS (SELECT {_NORM_TYPE} AS complaint_type,
                unnest(regexp_split_to_array(lower(complaint_descriptor), '[^\\p{{L}}\\p{{N}}]+')) AS term
         FROM stg_311_requests),
c AS (SELECT complaint_type, term, count(*) AS occurrences FROM t
      WHERE complaint_type IS NOT NULL AND length(term) > 0 GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY complaint_type ORDER BY occurrences DESC, term ASC) AS INTEGER) AS rank
      FROM c)
SELECT complaint_type, rank, term, occurrences FROM r WHERE rank <= 10"""
)

CATEGORY_COMPLAINT_MIX_SQL = _q(
    f"""pc AS (SELECT zip_code, license_category, count(DISTINCT business_id) AS active_businesses
         FROM active_licenses GROUP BY 1, 2),
pz AS (SELECT zip_code, count(DISTINCT business_id) AS zb FROM active_licenses GROUP BY 1),
rc AS (SELECT zip_code, count(*) AS zip_complaints FROM stg_311_requests WHERE zip_code IS NOT NULL GROUP BY 1),
t AS (SELECT zip_code, {_NORM_TYPE} AS complaint_type FROM stg_311_requests WHERE zip_code IS NOT NULL),
c AS (SELECT zip_code, complaint_type, count(*) AS n FROM t WHERE complaint_type IS NOT NULL GROUP BY 1, 2),
top AS (SELECT zip_code, complaint_type FROM (
          SELECT *, row_number() OVER (PARTITION BY zip_code ORDER BY n DESC, complaint_type ASC) AS rn FROM c) WHERE rn = 1)
SELECT pc.zip_code, pc.license_category, pc.active_businesses,
       CAST(pc.active_businesses AS DOUBLE) / nullif(pz.zb, 0) AS business_share,
       coalesce(rc.zip_complaints, 0) AS zip_complaints, top.complaint_type AS top_complaint_type
FROM pc JOIN pz USING (zip_code) LEFT JOIN rc USING (zip_code) LEFT JOIN top USING (zip_code)"""
)

CATEGORY_TYPE_LIFT_SQL = _q(
    """b AS (SELECT DISTINCT zip_code, license_category, business_id FROM active_licenses
      WHERE license_category IS NOT NULL AND business_id IS NOT NULL),
o AS (SELECT zip_code, license_category FROM b GROUP BY 1, 2
      HAVING count(DISTINCT business_id) * (SELECT count(DISTINCT business_id) FROM b)
        > (SELECT count(DISTINCT business_id) FROM b AS c WHERE c.license_category = b.license_category)
          * (SELECT count(DISTINCT business_id) FROM b AS z WHERE z.zip_code = b.zip_code)),
r AS (SELECT zip_code, upper(trim(complaint_type)) AS complaint_type FROM stg_311_requests
      WHERE trim(complaint_type) <> '' AND zip_code IN (SELECT zip_code FROM b)),
p AS (SELECT c.license_category, t.complaint_type, t.n FROM (SELECT DISTINCT license_category FROM b) c,
      (SELECT complaint_type, count(*) AS n FROM r GROUP BY 1) t),
m AS (SELECT p.*, (SELECT count(*) FROM o WHERE o.license_category = p.license_category) AS zip_count,
      (SELECT count(*) FROM r JOIN o USING (zip_code)
       WHERE o.license_category = p.license_category AND r.complaint_type = p.complaint_type) AS type_requests,
      (SELECT count(*) FROM r JOIN o USING (zip_code) WHERE o.license_category = p.license_category) AS all_requests FROM p)
SELECT license_category, complaint_type, zip_count, type_requests, all_requests,
       type_requests / nullif(all_requests, 0) / (n / (SELECT count(*) FROM r)) AS lift FROM m"""
)
