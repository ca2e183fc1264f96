"""The warehouse queries as DuckDB SQL, for cross-checking.

Names that end in `_WITHOUT_KEYS` leave out the surrogate keys, whose values are arbitrary.
"""

from corkwise.functions.duckdb_sql import (
    NUMERIC_ID,
    VALID_ID,
    exact_mean,
    key,
    format_money,
    name,
    parse_points_strict,
    parse_price_strict,
)
from corkwise.schemas import CONTENT_COLUMNS, WAREHOUSE_SCHEMAS


def _staging_ctes(table: str) -> str:
    return f"""
    trimmed AS (
        SELECT * REPLACE (
            upper({name('country')}) AS country, {name('province')} AS province,
            {name('region_1')} AS region_1, {name('variety')} AS variety,
            {name('taster_name')} AS taster_name, {name('winery')} AS winery,
            {parse_points_strict()} AS points, {parse_price_strict()} AS price
        ), trim(taster_twitter_handle, ' ') AS handle
        FROM {table} WHERE {VALID_ID}),
    staged AS (
        SELECT *, {key('country')} AS c, {key('province')} AS p, {key('region_1')} AS r,
            {key('variety')} AS v, {key('taster_name')} AS t, {key('handle')} AS h,
            {key('winery')} AS w
        FROM trimmed)"""


def _first_spelling(
    columns: str, keys: str, required: str, order: str = NUMERIC_ID
) -> str:
    return f"""(
        SELECT {keys}, {columns} FROM staged WHERE {required} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}, {columns}) = 1)"""


_DIMENSIONS = f"""{_staging_ctes('raw_reviews')},
    dc AS {_first_spelling('country', 'c', 'c')},
    dp AS {_first_spelling('province', 'c, p', 'c || p')},
    dr AS {_first_spelling('region_1', 'c, p, r', 'c || p || r')},
    dv AS {_first_spelling('variety', 'v', 'v')},
    dt AS {_first_spelling('taster_name, handle', 't, h', 't')},
    dw AS {_first_spelling('winery', 'w', 'w')},
    places AS (SELECT * FROM dr JOIN dp USING (c, p) JOIN dc USING (c))"""

PURGE_CORRUPT_IDS = f"SELECT * FROM raw_reviews WHERE {VALID_ID}"

DIM_COUNTRIES_WITHOUT_KEYS = f"WITH {_DIMENSIONS} SELECT country AS name FROM dc"

DIM_PROVINCES_WITHOUT_KEYS = f"""WITH {_DIMENSIONS}
SELECT country, province AS name FROM dp JOIN dc USING (c)"""

DIM_REGIONS_WITHOUT_KEYS = f"""WITH {_DIMENSIONS}
SELECT country, province, region_1 AS name FROM places"""

DIM_VARIETIES_WITHOUT_KEYS = f"WITH {_DIMENSIONS} SELECT variety AS name FROM dv"

DIM_TASTERS_WITHOUT_KEYS = f"""WITH {_DIMENSIONS}
SELECT taster_name AS name, handle AS twitter_handle FROM dt"""

DIM_WINERIES_WITHOUT_KEYS = f"WITH {_DIMENSIONS} SELECT winery AS name FROM dw"

BUILD_WAREHOUSE_WITHOUT_KEYS = f"""WITH {_DIMENSIONS}
SELECT title, description, points, price, designation, places.country, places.province,
    places.region_1 AS region, dv.variety, dt.taster_name AS taster, dt.handle AS twitter_handle,
    dw.winery
FROM staged LEFT JOIN places USING (c, p, r) LEFT JOIN dv USING (v) LEFT JOIN dt USING (t)
    LEFT JOIN dw USING (w)"""

NUMBER_STAGED_REVIEWS = f"""
SELECT (SELECT coalesce(max(review_id), 0) FROM reviews)
    + row_number() OVER (ORDER BY {NUMERIC_ID}, id, title NULLS FIRST) AS review_id, id, title
FROM raw_reviews WHERE {VALID_ID}"""

_DELIVERED = f"""{_staging_ctes('review_feed')},
    dc AS {_first_spelling('country', 'c', 'c', 'delivery_id')},
    dp AS {_first_spelling('province', 'c, p', 'c || p', 'delivery_id')},
    dr AS {_first_spelling('region_1', 'c, p, r', 'c || p || r', 'delivery_id')},
    dv AS {_first_spelling('variety', 'v', 'v', 'delivery_id')},
    dt AS {_first_spelling('taster_name, handle', 't, h', 't', 'delivery_id')},
    dw AS {_first_spelling('winery', 'w', 'w', 'delivery_id')}"""

INSERT_IGNORE_NAMES_WITHOUT_KEYS = f"""WITH {_DELIVERED}
SELECT 'countries' AS table_name, name, false AS is_new, country_id AS stored_id FROM countries
UNION ALL SELECT 'varieties', name, false, variety_id FROM varieties
UNION ALL SELECT 'countries', country, true, NULL FROM dc ANTI JOIN countries ON c = {key('name')}
UNION ALL SELECT 'varieties', variety, true, NULL
    FROM dv ANTI JOIN varieties ON v = {key('name')}"""

APPEND_FEED_REVIEWS_WITHOUT_KEYS = f"""WITH {_DELIVERED},
    rc AS (
        SELECT c, country_id, coalesce(name, country) AS country
        FROM dc LEFT JOIN countries ON c = {key('name')}
        QUALIFY row_number() OVER (PARTITION BY c ORDER BY country_id) = 1),
    rp AS (
        SELECT c, p, province_id, country, coalesce(name, province) AS province
        FROM dp JOIN rc USING (c)
            LEFT JOIN provinces s ON p = {key('name')} AND s.country_id = rc.country_id
        QUALIFY row_number() OVER (PARTITION BY c, p ORDER BY province_id) = 1),
    rr AS (
        SELECT c, p, r, country, province, coalesce(name, region_1) AS region
        FROM dr JOIN rp USING (c, p)
            LEFT JOIN regions s ON r = {key('name')} AND s.province_id = rp.province_id
        QUALIFY row_number() OVER (PARTITION BY c, p, r ORDER BY region_id) = 1),
    rv AS (
        SELECT v, coalesce(name, variety) AS variety
        FROM dv LEFT JOIN varieties ON v = {key('name')}
        QUALIFY row_number() OVER (PARTITION BY v ORDER BY variety_id) = 1),
    rw AS (
        SELECT w, coalesce(name, winery) AS winery FROM dw LEFT JOIN wineries ON w = {key('name')}
        QUALIFY row_number() OVER (PARTITION BY w ORDER BY winery_id) = 1),
    rt AS (
        SELECT {key('name')} AS t, name AS taster, twitter_handle FROM tasters
        UNION ALL
        SELECT t, taster_name, handle FROM dt ANTI JOIN tasters
            ON t = {key('name')} AND h IS NOT DISTINCT FROM {key('twitter_handle')})
SELECT delivery_id, points, price, rr.country, rr.province, region, rv.variety, taster,
    twitter_handle, rw.winery
FROM staged LEFT JOIN rr USING (c, p, r) LEFT JOIN rv USING (v) LEFT JOIN rt USING (t)
    LEFT JOIN rw USING (w)"""

# Each review with all its names. A key is null here if it matches no row.
_WIDE = """
    wide AS (
        SELECT review_id, title, description, points, price, designation,
            c.name AS country, p.name AS province, g.name AS region, v.name AS variety,
            t.name AS taster, twitter_handle, w.name AS winery, c.country_id, p.province_id,
            g.region_id, v.variety_id, t.taster_id, w.winery_id, r.winery_id AS stated_winery_id
        FROM reviews r
            LEFT JOIN regions g ON r.region_id = g.region_id
            LEFT JOIN provinces p ON g.province_id = p.province_id
            LEFT JOIN countries c ON p.country_id = c.country_id
            LEFT JOIN varieties v ON r.variety_id = v.variety_id
            LEFT JOIN tasters t ON r.taster_id = t.taster_id
            LEFT JOIN wineries w ON r.winery_id = w.winery_id)"""

_ARGENTINE_MALBEC = f"""{key('country')} = 'argentina' AND contains({key('variety')}, 'malbec')
    AND winery_id IS NOT NULL"""


def _top_k_sql(column: str, measures: str, condition: str, order: str, k: int) -> str:
    return f"""WITH {_WIDE},
    totals AS (
        SELECT min({column}) AS {column}, {measures} FROM wide WHERE {condition}
        GROUP BY {key(f'wide.{column}')})
SELECT CAST(row_number() OVER (ORDER BY {order} DESC, {column} NULLS FIRST) AS INT) AS place, *
FROM totals QUALIFY place <= {k}"""


def _most_reviewed_sql(column: str, condition: str, k: int) -> str:
    named = f"{column} IS NOT NULL AND {condition}"
    return _top_k_sql(column, "count(*) AS review_count", named, "review_count", k)


FLATTEN_WAREHOUSE = f"""WITH {_WIDE}
SELECT review_id, title, description, points, price, designation, country, province, region,
    variety, taster, twitter_handle, winery
FROM wide"""

REVIEWS_BY_COUNTRY = _most_reviewed_sql("country", "true", 10)

TOP_VARIETIES_IN_REGION = _most_reviewed_sql(
    "variety", f"{key('region')} = 'napa valley'", 5
)

TOP_VARIETIES_IN_COUNTRY = _most_reviewed_sql(
    "variety", f"{key('country')} = 'argentina'", 5
)

AVG_PRICE_BY_POINTS = f"""WITH {_WIDE}
SELECT points, {format_money(exact_mean())} AS avg_price
FROM wide WHERE {key('country')} = 'us' AND price IS NOT NULL GROUP BY points"""

_TASTER_MEANS = _top_k_sql(
    "taster",
    f"{exact_mean()} AS mean, count(*) AS review_count",
    "taster_id IS NOT NULL AND price IS NOT NULL",
    "mean",
    5,
)

PRICIEST_TASTERS = f"""
SELECT place, taster, {format_money('mean')} AS avg_price, review_count FROM ({_TASTER_MEANS})"""

WINERIES_BY_VARIETY_RANGE = _top_k_sql(
    "winery",
    f"count(DISTINCT {key('variety')}) AS variety_count",
    _ARGENTINE_MALBEC,
    "variety_count",
    5,
)

BEST_WINE_PER_WINERY = f"""WITH {_WIDE}
SELECT min(winery) OVER namesakes AS winery, title, points, {format_money('price')} AS price
FROM wide WHERE {_ARGENTINE_MALBEC} AND points IS NOT NULL AND wide.price IS NOT NULL
WINDOW namesakes AS (PARTITION BY {key('wide.winery')})
QUALIFY points = max(points) OVER namesakes"""

TOP_VARIETIES_EVERY_REGION = f"""WITH {_WIDE}
SELECT region_id,
    CAST(row_number() OVER (PARTITION BY region_id ORDER BY count(*) DESC, variety) AS INT)
        AS place,
    region, variety, count(*) AS review_count,
    count(*) / sum(count(*)) OVER (PARTITION BY region_id) AS share
FROM wide WHERE region_id IS NOT NULL AND variety_id IS NOT NULL
GROUP BY region_id, region, variety_id, variety QUALIFY place <= 5"""

PRICE_BY_POINTS_EVERY_COUNTRY = f"""WITH {_WIDE}
SELECT country, points, count(*) AS review_count, {exact_mean()} AS avg_price,
    {exact_mean('sum(sum(price)) OVER world', 'sum(count(*)) OVER world')} AS world_avg_price
FROM wide WHERE country_id IS NOT NULL AND price IS NOT NULL
GROUP BY country, points WINDOW world AS (PARTITION BY points)"""

RANK_REVIEWS_WITHIN_WINERY = """
SELECT review_id, winery_id, points,
    rank() OVER (PARTITION BY winery_id ORDER BY points DESC) AS score_rank,
    count(*) OVER (PARTITION BY winery_id) AS winery_reviews,
    CAST(max(points) OVER (PARTITION BY winery_id) AS BIGINT) - points AS points_behind
FROM reviews WHERE points IS NOT NULL AND winery_id IS NOT NULL"""

GEOGRAPHY_ROLLUP = f"""WITH {_WIDE}
SELECT CASE WHEN region_id IS NOT NULL THEN 'region' WHEN province_id IS NOT NULL THEN 'province'
        WHEN country_id IS NOT NULL THEN 'country' ELSE 'world' END AS geo_level,
    country_id, province_id, region_id, count(*) AS review_count,
    count(DISTINCT stated_winery_id) AS winery_count, avg(points) AS avg_points,
    avg(price) AS avg_price
FROM wide WHERE country_id IS NOT NULL GROUP BY ROLLUP (country_id, province_id, region_id)"""

NAMESAKE_WINERIES = f"""WITH {_WIDE}
SELECT winery_id, country_id, winery, country, count(*) AS review_count,
    count(*) OVER whole AS n_countries, count(*) / sum(count(*)) OVER whole AS share
FROM wide WHERE winery_id IS NOT NULL AND country_id IS NOT NULL
GROUP BY winery_id, country_id, winery, country WINDOW whole AS (PARTITION BY winery_id)
QUALIFY n_countries > 1"""

_LINKS = (
    ("provinces", "country_id", "countries"),
    ("regions", "province_id", "provinces"),
    ("reviews", "region_id", "regions"),
    ("reviews", "variety_id", "varieties"),
    ("reviews", "taster_id", "tasters"),
    ("reviews", "winery_id", "wineries"),
)

_RULES = [
    *[
        (
            table,
            "primary_key",
            schema.names[0],
            f"count(*) - count(DISTINCT {schema.names[0]})",
        )
        for table, schema in WAREHOUSE_SCHEMAS.items()
    ],
    *[
        (table, rule, "name", violations)
        for table in ("countries", "varieties")
        for rule, violations in (
            ("not_null", "count(*) - count(name)"),
            ("unique", f"count(name) - count(DISTINCT {key('name')})"),
        )
    ],
    *[
        (table, "max_length", column, f"count(*) FILTER (length({column}) > 255)")
        for table, schema in WAREHOUSE_SCHEMAS.items()
        for column in ("name", "twitter_handle", "title", "designation")
        if column in schema.names
    ],
    *[
        (
            table,
            "foreign_key",
            column,
            f"count({column}) FILTER ({column} NOT IN (SELECT {column} FROM {parent}))",
        )
        for table, column, parent in _LINKS
    ],
]

CHECK_CONSTRAINTS = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name,"
    f" {violations} AS violations FROM {table}"
    for table, rule, column, violations in _RULES
)

ORPHAN_KEYS = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_key,"
    f" count(*) AS row_count FROM {table} ANTI JOIN {parent} USING ({column})"
    f" WHERE {column} IS NOT NULL GROUP BY {column}"
    for table, column, parent in _LINKS
)

VINTAGE_CHART = """
WITH dated AS (
    SELECT region_id, name AS region, points, price, CAST(list_filter(
        string_split(title, ' '), lambda word: regexp_full_match(word, '(19|20)[0-9][0-9]')
    )[1] AS INT) AS vintage
    FROM reviews JOIN regions USING (region_id) WHERE points IS NOT NULL)
SELECT region_id, vintage, region, count(*) AS review_count, avg(points) AS avg_points,
    median(CAST(price AS DOUBLE)) AS median_price,
    sum(sum(points)) OVER own / sum(count(*)) OVER own AS region_avg_points,
    CAST(rank() OVER (own ORDER BY avg(points) DESC) AS INT) AS vintage_rank
FROM dated WHERE vintage IS NOT NULL GROUP BY region_id, vintage, region
WINDOW own AS (PARTITION BY region_id)"""


def _survivors_cte(table: str, parent: str | None = None) -> str:
    own, *_, link = WAREHOUSE_SCHEMAS[table].names
    above = "above.survivor" if parent else "0"
    joined = f"LEFT JOIN merged_{parent} AS above USING ({link})" if parent else ""
    return f"""
    merged_{table} AS (
        SELECT {own}, CASE WHEN name IS NULL OR {above} IS NULL THEN {own}
            ELSE min({own}) OVER (PARTITION BY {key('name')}, {above}) END AS survivor
        FROM {table} {joined})"""


REPAIR_WAREHOUSE = f"""
WITH {_survivors_cte('countries')}, {_survivors_cte('provinces', 'countries')},
    {_survivors_cte('regions', 'provinces')}, {_survivors_cte('varieties')}, {_survivors_cte('tasters')},
    {_survivors_cte('wineries')}
SELECT min(review_id) AS review_id, title, description, points, price, designation,
    r.survivor AS region_id, v.survivor AS variety_id, t.survivor AS taster_id,
    w.survivor AS winery_id, count(*) AS copies
FROM reviews
LEFT JOIN merged_regions AS r USING (region_id) LEFT JOIN merged_varieties AS v USING (variety_id)
LEFT JOIN merged_tasters AS t USING (taster_id) LEFT JOIN merged_wineries AS w USING (winery_id)
GROUP BY ALL"""

_CHANGES = ", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER earlier THEN '{c}' END"
    for c in CONTENT_COLUMNS
)
_BY_PUBLICATION = "earlier AS (PARTITION BY id ORDER BY published_at NULLS FIRST)"

REVIEW_VERSION_HISTORY = f"""
WITH counted AS (
        SELECT * FROM review_feed WHERE {VALID_ID}
        QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY id, published_at)),
    compared AS (
        SELECT *, CASE WHEN row_number() OVER earlier > 1 THEN concat_ws(',', {_CHANGES}) END
            AS changed_columns
        FROM counted WINDOW {_BY_PUBLICATION})
SELECT id, CAST(row_number() OVER earlier AS INT) AS version_no, delivery_id,
    published_at AS valid_from, lead(published_at) OVER earlier AS valid_to,
    lead(delivery_id) OVER earlier IS NULL AS is_current, title,
    {parse_points_strict()} AS points, {parse_price_strict()} AS price, changed_columns
FROM compared WHERE changed_columns IS DISTINCT FROM '' WINDOW {_BY_PUBLICATION}"""
