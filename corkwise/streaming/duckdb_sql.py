"""DuckDB reference queries for each streaming job's output after processing the entire feed."""

from corkwise.functions.duckdb_sql import (
    PARSED_COLUMNS,
    VALID_ID,
    key,
    lenient,
    name,
    parse_points_strict,
    parse_price_strict,
)

_PARSED = f"""
    parsed AS (
        SELECT * REPLACE (
            {parse_points_strict()} AS points, {parse_price_strict()} AS price,
            {name('country')} AS country, {name('winery')} AS winery)
        FROM review_feed WHERE {VALID_ID})"""

STREAM_DEDUPLICATE_REVIEWS = f"SELECT DISTINCT {PARSED_COLUMNS} FROM review_feed"


def _members(table: str, *columns: str, detail: str = "''") -> str:
    key_exprs = [key(name(column)) for column in columns]
    join_columns = (
        ("country", "province", "region_1") if "country" in columns else columns
    )
    return f"""
SELECT '{table}' AS table_name, count(DISTINCT ({', '.join(key_exprs)}, {detail})) AS row_count,
    count({' || '.join(map(name, join_columns))}) AS linked_reviews
FROM review_feed WHERE {VALID_ID} AND {' || '.join(key_exprs)} IS NOT NULL"""


STREAM_WAREHOUSE_LOAD = "\nUNION ALL".join(
    [
        _members("countries", "country"),
        _members("provinces", "country", "province"),
        _members("regions", "country", "province", "region_1"),
        _members("varieties", "variety"),
        _members(
            "tasters", "taster_name", detail=key("trim(taster_twitter_handle, ' ')")
        ),
        _members("wineries", "winery"),
        _members("reviews", "CAST(delivery_id AS VARCHAR)"),
    ]
)

STREAM_UPSERT_CORRECTIONS = f"""WITH {_PARSED}
SELECT id, delivery_id, published_at, title, points, price FROM parsed
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY published_at DESC NULLS LAST, delivery_id DESC) = 1"""

STREAM_BEST_WINE_PER_WINERY = f"""WITH {_PARSED}
SELECT delivery_id, winery, title, points, price FROM parsed
WHERE winery IS NOT NULL AND price IS NOT NULL
QUALIFY points = max(points) OVER (PARTITION BY {key('winery')})"""

STREAM_VALUE_BY_COUNTRY = f"""WITH {_PARSED}
SELECT min(upper(country)) AS country, count(*) AS review_count,
    count(points) FILTER (price > 0) AS rated_count,
    avg(points / CAST(price AS DOUBLE)) FILTER (price > 0) AS avg_ratio
FROM parsed WHERE country IS NOT NULL GROUP BY {key('parsed.country')}"""

STREAM_DAILY_LOAD_MONITOR = f"""
SELECT CAST(make_timestamp(epoch_us(coalesce(published_at, received_at))) AS DATE) AS published_on,
    count(*) AS n, count(*) FILTER (NOT {VALID_ID}) AS n_corrupt_id,
    count(*) - count({lenient('price')}) AS n_unpriced,
    count(*) FILTER ({lenient('price')} > 73) AS n_above_cap,
    count(*) FILTER (epoch_us(received_at) - epoch_us(published_at) > 86400000000) AS n_late
FROM review_feed GROUP BY published_on"""
