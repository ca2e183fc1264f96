"""DuckDB SQL versions of the exploratory analyses, run on row-level data to cross-check results."""

from corkwise.functions.duckdb_sql import CLEAN_REVIEWS_CTE, UNKNOWN
from corkwise.schemas import CONTENT_COLUMNS

_SEGMENT = "country = 'Argentina' AND contains(lower(variety), 'malbec')"
_CAPPED = "capped AS (SELECT * FROM clean WHERE price <= 73 AND points IS NOT NULL)"

_LINE = """count(*) AS n,
    CASE WHEN min(points) < max(points) THEN regr_slope(price, points) END AS slope,
    CASE WHEN min(points) < max(points) THEN regr_intercept(price, points) END AS intercept,
    CASE WHEN min(points) < max(points) AND min(price) < max(price)
        THEN corr(price, points) END AS r"""

_TREND = f"""{_CAPPED},
    line AS (SELECT {_LINE}, avg(points) AS mean, min(points) AS lo, max(points) AS hi FROM capped),
    errors AS (
        SELECT price - intercept - slope * points AS e, points - mean AS d FROM capped, line),
    sums AS (
        SELECT sum(d * d) AS dd, sum(e * e) AS ee, sum(e * e * d) AS eed, sum(e * e * d * d) AS eedd
        FROM errors)"""

_BAND = """intercept + slope * x AS fitted, (x - mean) / dd AS u,
    1.959964 * sqrt(ee / line.n / line.n + 2 * u * eed / line.n + u * u * eedd) AS margin,
    fitted - margin AS band_lo, fitted + margin AS band_hi"""

_BOX = """count(price) AS n, max(q1) AS q1, max(q2) AS median, max(q3) AS q3,
    least(min(price) FILTER (price BETWEEN low AND high), max(q1)) AS whisker_lo,
    greatest(max(price) FILTER (price BETWEEN low AND high), max(q3)) AS whisker_hi,
    count(*) FILTER (price NOT BETWEEN low AND high) AS n_outliers"""

_KERNEL = "w * exp(-0.5 * pow((x - points) / h, 2)) / (h * sqrt(2 * pi()))"
_IN_BIN = "least(floor(15 * (points - lo) / (hi - lo)), 14) = idx"


def _price_fence_cte(condition: str, partition_by: str = "true") -> str:
    return f"""
    fenced AS (
        SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM (
            SELECT *, quantile_cont(price, 0.25) OVER box AS q1,
                quantile_cont(price, 0.5) OVER box AS q2, quantile_cont(price, 0.75) OVER box AS q3
            FROM clean WHERE price IS NOT NULL AND {condition}
            WINDOW box AS (PARTITION BY {partition_by})))"""


def _score_bins_cte(condition: str, partition_by: str = "true") -> str:
    return f"""
    scores AS (
        SELECT *, IF(lowest = highest, 0.5, 0) AS pad, lowest - pad AS lo, highest + pad AS hi,
            (hi - lo) / 15 AS w, IF(lowest < highest, spread * pow(size, -0.2), NULL) AS h
        FROM (
            SELECT variety, points, min(points) OVER g AS lowest, max(points) OVER g AS highest,
                stddev_samp(points) OVER g AS spread, count(*) OVER g AS size
            FROM clean WHERE points IS NOT NULL AND {condition}
            WINDOW g AS (PARTITION BY {partition_by})))"""


CLEAN_REVIEWS = f"WITH {CLEAN_REVIEWS_CTE} SELECT * EXCLUDE (observed_price) FROM clean"

_NULL_CELLS = " + ".join(f"count(*) - count({column})" for column in CONTENT_COLUMNS)

CLEANING_SUMMARY = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT (SELECT count(*) FROM raw_reviews) AS rows_in, 14 AS columns_in,
    (SELECT count(*) FROM raw_reviews) - count(*) AS duplicates, count(*) AS rows_out,
    13 AS columns_out, (SELECT {_NULL_CELLS} FROM different) AS missing_before,
    {_NULL_CELLS} AS missing_after, (SELECT median(points) FROM different) AS median_points,
    median(observed_price) AS median_price, count(*) FILTER (price <= 73) AS rows_within_cap,
    count(*) FILTER ({_SEGMENT}) AS segment_rows
FROM clean"""

PRICE_SCORE_TREND = f"""WITH {CLEAN_REVIEWS_CTE}, {_TREND},
    cells AS (SELECT points AS x, price, count(*) AS size FROM capped GROUP BY ALL)
SELECT x AS points, price, size AS n, fitted, band_lo, band_hi
FROM (SELECT cells.*, {_BAND} FROM cells, line, sums)"""

FIT_BAND = f"""WITH {CLEAN_REVIEWS_CTE}, {_TREND}
SELECT idx, x, fitted, band_lo, band_hi
FROM (
    SELECT CAST(range AS INT) AS idx, lo + idx * (hi - lo) / 99 AS x, {_BAND}
    FROM range(100), line, sums WHERE slope IS NOT NULL)"""

LINEAR_FIT = f"WITH {CLEAN_REVIEWS_CTE}, {_CAPPED} SELECT {_LINE} FROM capped"

PRICE_TREND_BY_SEGMENT = f"""WITH {CLEAN_REVIEWS_CTE}, {_CAPPED}
SELECT country, variety, {_LINE} FROM capped GROUP BY country, variety"""

SEGMENT_SCORE_DISTRIBUTION = f"""WITH {CLEAN_REVIEWS_CTE}, {_score_bins_cte(_SEGMENT)}
SELECT 'histogram' AS series, idx, x, CAST(count(*) FILTER ({_IN_BIN}) AS DOUBLE) AS y
FROM (SELECT *, CAST(range AS INT) AS idx, lo + idx * w AS x FROM scores, range(15)) GROUP BY ALL
UNION ALL
SELECT 'density', idx, x, sum({_KERNEL})
FROM (SELECT *, CAST(range AS INT) AS idx, lo + idx * (hi - lo) / 199 AS x FROM scores, range(200))
WHERE h IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'median', 0, median(points), NULL FROM scores HAVING count(*) > 0"""

SCORE_DISTRIBUTION_BY_VARIETY = f"""WITH {CLEAN_REVIEWS_CTE}, {_score_bins_cte('true', 'variety')}
SELECT variety, idx, x, count(*) FILTER ({_IN_BIN}) AS review_count,
    IF(sum({_KERNEL}) < 1e-12, 0, sum({_KERNEL})) AS density
FROM (SELECT *, CAST(range AS INT) AS idx, lo + (idx + 0.5) * w AS x FROM scores, range(15))
GROUP BY variety, idx, x"""

SEGMENT_PRICE_BOX = f"""WITH {CLEAN_REVIEWS_CTE}, {_price_fence_cte(f'price <= 73 AND {_SEGMENT}')}
SELECT {_BOX} FROM fenced"""

SEGMENT_PRICE_OUTLIERS = f"""WITH {CLEAN_REVIEWS_CTE}, {_price_fence_cte(f'price <= 73 AND {_SEGMENT}')}
SELECT variety, title, points, price, IF(price < low, 'low', 'high') AS side,
    IF(price < low, low, high) AS fence
FROM fenced WHERE price NOT BETWEEN low AND high"""

PRICE_BOX_BY_WINERY = f"""WITH {CLEAN_REVIEWS_CTE}, {_price_fence_cte(f'winery != {UNKNOWN}', 'winery')}
SELECT winery, {_BOX} FROM fenced GROUP BY winery"""

TOP_TASTER_PRICE_BOXES = f"""WITH {CLEAN_REVIEWS_CTE}, {_price_fence_cte('price <= 73', 'taster_name')},
    busiest AS (
        SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, taster_name) AS INT) AS place,
            taster_name AS taster
        FROM clean WHERE taster_name != {UNKNOWN} GROUP BY taster_name QUALIFY place <= 5)
SELECT place, taster, {_BOX} FROM busiest LEFT JOIN fenced ON taster = taster_name
GROUP BY place, taster"""

BOX_OUTLIERS = f"""WITH {CLEAN_REVIEWS_CTE}, {_price_fence_cte('price <= 73', 'taster_name')}
SELECT taster_name AS taster, title, points, price, IF(price < low, 'low', 'high') AS side,
    IF(price < low, low, high) AS fence
FROM fenced WHERE taster_name != {UNKNOWN} AND price NOT BETWEEN low AND high"""

IQR_FENCE = f"""WITH {CLEAN_REVIEWS_CTE}, {_price_fence_cte('true')}
SELECT count(*) AS n, max(q1) AS q1, max(q3) AS q3, max(high) AS fence,
    count(*) FILTER (price > high) AS n_above, avg(CAST(price > high AS INT)) AS share_above
FROM fenced"""

VALUE_BY_COUNTRY = f"""WITH {CLEAN_REVIEWS_CTE},
    largest AS (
        SELECT country, avg(points / price) FILTER (price > 0) AS avg_ratio FROM clean
        GROUP BY country ORDER BY count(*) DESC, country LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY avg_ratio DESC, country) AS INT) AS place, country,
    avg_ratio, CAST(round(CAST(avg_ratio AS DECIMAL(30, 12)), 2) AS VARCHAR) AS label
FROM largest WHERE avg_ratio IS NOT NULL"""

BEST_VALUE_WINES = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT country,
    CAST(row_number() OVER (
        PARTITION BY country ORDER BY points / price DESC, points DESC, title NULLS FIRST
    ) AS INT) AS place,
    title, points, price, points / price AS ratio
FROM different WHERE country IS NOT NULL AND points IS NOT NULL AND price > 0 QUALIFY place <= 10"""

IMPUTATION_AND_CAP_IMPACT = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT country, count(*) AS n, count(*) - count(observed_price) AS n_filled,
    count(*) FILTER (price > 73) AS n_above_cap, avg(observed_price) AS mean_observed,
    avg(price) AS mean_filled, avg(price) FILTER (price <= 73) AS mean_capped
FROM clean GROUP BY country"""

IMPUTE_PRICE_BY_SEGMENT = f"""WITH {CLEAN_REVIEWS_CTE},
    filled AS (
        SELECT *, median(price) OVER () AS overall,
            IF(country IS NULL, NULL, median(price) OVER (PARTITION BY country)) AS national,
            IF(country || variety IS NULL, NULL, median(price) OVER (PARTITION BY country, variety))
                AS closest
        FROM different)
SELECT title, country, variety, coalesce(price, closest, national, overall) AS price,
    CASE WHEN filled.price IS NOT NULL THEN 'observed' WHEN closest IS NOT NULL THEN 'segment'
        WHEN national IS NOT NULL THEN 'country' ELSE 'global' END AS price_source
FROM filled"""
