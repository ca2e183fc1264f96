"""DuckDB SQL equivalents of the profiles and audits, used to cross-check results."""

from collections.abc import Sequence

from corkwise.functions.duckdb_sql import (
    CLEAN_REVIEWS_CTE,
    NUMERIC_ID,
    PARSED_COLUMNS,
    VALID_ID,
    key,
    lenient,
    name,
    present,
    parse_points_strict,
    parse_price_strict,
)
from corkwise.schemas import CATEGORY_COLUMNS, CONTENT_COLUMNS, MEASURES, RAW_COLUMNS


def _unpivot_cte(table: str, columns: Sequence[str]) -> str:
    selects = (
        f"SELECT *, '{c}' AS column_name, {c} AS cell FROM {table}" for c in columns
    )
    return f"cells AS ({' UNION ALL '.join(selects)})"


COLUMN_PROFILE = f"""WITH {_unpivot_cte('raw_reviews', RAW_COLUMNS)}
SELECT column_name, count(is_row) - count(text) AS n_missing, count(text) AS n_present,
    count(DISTINCT text) AS n_distinct, CAST(max(length(text)) AS INT) AS max_length,
    count({lenient('text')}) AS n_numeric,
    IF(n_present > 0 AND n_numeric = n_present, 'number', 'text') AS inferred_type
FROM (SELECT unnest({list(RAW_COLUMNS)}) AS column_name)
    LEFT JOIN (SELECT column_name, true AS is_row, {present('cell')} AS text FROM cells)
    USING (column_name)
GROUP BY column_name"""

DUPLICATE_REVIEW_GROUPS = f"""
SELECT title, winery, points, price, count(*) AS copies, count(DISTINCT id) AS distinct_ids,
    min(id) AS first_id
FROM (SELECT id, {PARSED_COLUMNS} FROM raw_reviews)
GROUP BY {', '.join(CONTENT_COLUMNS)} HAVING copies > 1"""

VALUE_COUNTS = f"""WITH {CLEAN_REVIEWS_CTE}, {_unpivot_cte('clean', CATEGORY_COLUMNS)}
SELECT column_name, cell AS value, count(*) AS n, n / (SELECT count(*) FROM clean) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, cell) AS place
FROM cells GROUP BY column_name, cell"""

NUMBER_PARSE_AUDIT = f"""WITH {_unpivot_cte('raw_reviews', MEASURES)}
SELECT column_name, cell AS raw_text, count(*) AS n,
    CAST(IF(column_name = 'points', {parse_points_strict('cell')}, {parse_price_strict('cell')})
        AS DECIMAL(12, 2)) AS strict_value,
    {lenient('cell')} AS lenient_value,
    CASE WHEN strict_value IS NOT NULL THEN 'both' WHEN lenient_value IS NOT NULL THEN 'lenient'
        ELSE 'neither' END AS accepted_by
FROM cells WHERE cell IS NOT NULL GROUP BY column_name, cell"""

OVERLONG_VALUE_AUDIT = f"""WITH {_unpivot_cte('raw_reviews', RAW_COLUMNS)}
SELECT id, column_name,
    CAST(IF(column_name = 'description', strlen(cell), length(cell)) AS INT) AS actual_length,
    CASE WHEN column_name = 'description' THEN 65535
        WHEN column_name IN ('id', 'points', 'price') THEN 50 ELSE 255 END AS allowed_length
FROM cells WHERE actual_length > allowed_length"""

NAME_SPELLING_VARIANTS = f"""WITH {_unpivot_cte('raw_reviews', CATEGORY_COLUMNS)}
SELECT column_name, cell AS spelling, count(*) AS n, count(*) OVER family AS n_spellings,
    first_value(cell) OVER (family ORDER BY count(*) DESC, cell) AS commonest
FROM cells WHERE {VALID_ID} AND {name('cell')} IS NOT NULL GROUP BY column_name, cell
WINDOW family AS (PARTITION BY column_name, {key(name('cell'))}) QUALIFY n_spellings > 1"""

TASTER_FANOUT_AUDIT = f"""
SELECT first(name ORDER BY {NUMERIC_ID}, name) AS taster,
    count(DISTINCT [{key('handle')}]) AS n_handles, count(*) AS staged_rows,
    staged_rows * n_handles AS fact_rows, fact_rows - staged_rows AS extra_rows
FROM (
    SELECT id, {name('taster_name')} AS name, trim(taster_twitter_handle, ' ') AS handle
    FROM raw_reviews WHERE {VALID_ID})
WHERE name IS NOT NULL GROUP BY {key('name')}"""

COUNTRY_COUNT_RECONCILIATION = f"""WITH
    marked AS (
        SELECT upper({name('country')}) AS spelling, {VALID_ID} AS is_valid,
            {name('country')} || {name('province')} || {name('region_1')} IS NOT NULL AS is_placed,
            coalesce(n_handles, 1) AS copies, {PARSED_COLUMNS}
        FROM raw_reviews LEFT JOIN ({TASTER_FANOUT_AUDIT})
            ON {key('taster')} = {key(name('taster_name'))})
SELECT min(spelling) AS country, count(*) AS raw_rows,
    count(*) FILTER (NOT is_valid) AS corrupt_rows,
    count(*) FILTER (is_valid AND NOT is_placed) AS unplaced_rows,
    CAST(sum(IF(is_valid AND is_placed, copies - 1, 0)) AS BIGINT) AS fanout_rows,
    CAST(sum(IF(is_valid AND is_placed, copies, 0)) AS BIGINT) AS warehouse_rows,
    count(DISTINCT ({', '.join(f'marked.{c}' for c in CONTENT_COLUMNS)})) AS analysis_rows
FROM marked GROUP BY {key('spelling')}"""

EXACT_DISTINCT_BY_COUNTRY = f"""
SELECT grouping(country) = 1 AS is_total, country, count(*) AS review_count,
    count(DISTINCT {key(name('winery'))}) AS winery_count,
    count(DISTINCT {key(name('title'))}) AS title_count
FROM raw_reviews WHERE {VALID_ID} GROUP BY ROLLUP (country)"""

REALIGN_BROKEN_RECORDS = f"""
SELECT r.id AS description, r.country AS designation, r.description AS points,
    r.designation AS price, r.points AS province, r.price AS region_1, r.province AS region_2,
    r.region_1 AS taster_name, r.region_2 AS taster_twitter_handle, r.taster_name AS title,
    r.taster_twitter_handle AS variety, r.title AS winery
FROM raw_reviews r
WHERE NOT {VALID_ID} AND {lenient('r.description')} IS NOT NULL AND {lenient('r.points')} IS NULL
    AND {name('r.variety')} IS NULL AND {name('r.winery')} IS NULL"""

FIND_UNPRICED_DUPLICATES = f"""WITH {CLEAN_REVIEWS_CTE}
SELECT title, winery, points, min(price) AS lowest_price, max(price) AS highest_price
FROM different GROUP BY {', '.join(c for c in CONTENT_COLUMNS if c != 'price')}
HAVING count(price) BETWEEN 1 AND count(*) - 1"""

SUGGEST_MISSING_COUNTRIES = """WITH
    places AS (
        SELECT region_id, country_id, countries.name AS country
        FROM regions JOIN provinces USING (province_id) JOIN countries USING (country_id)),
    homes AS (
        SELECT winery_id, country_id, country,
            CAST(sum(count(*)) OVER (PARTITION BY winery_id) AS BIGINT) AS placed_reviews,
            count(*) / placed_reviews AS share
        FROM reviews JOIN places USING (region_id)
        GROUP BY winery_id, country_id, country QUALIFY share >= 0.9)
SELECT review_id, homes.*
FROM reviews ANTI JOIN places USING (region_id) JOIN homes USING (winery_id)"""
