"""The rules for names, numbers and cleaning, restated as DuckDB SQL fragments.

Each package's `duckdb_sql` module builds its queries from these. They are written for plainness,
not speed, and the tests compare their results with the library's.
"""

from corkwise.functions.parsing import MISSING_TOKENS
from corkwise.schemas import CONTENT_COLUMNS, MEASURES

VALID_ID = "coalesce(regexp_full_match(id, '[0-9]+'), false)"
NUMERIC_ID = "length(ltrim(id, '0')), ltrim(id, '0')"
UNKNOWN = "'N/A - Desconocido'"


def name(text: str) -> str:
    """The text without outer spaces, or null if it is blank."""
    return f"nullif(trim({text}, ' '), '')"


def key(text: str) -> str:
    """The text without case and accents."""
    return f"lower(strip_accents({text}))"


def present(text: str) -> str:
    """The text, or null if it is a missing-value token."""
    return f"CASE WHEN {text} NOT IN {MISSING_TOKENS} THEN {text} END"


def parse_points_strict(text: str = "points") -> str:
    """The warehouse's reading of a score."""
    return f"CASE WHEN regexp_full_match({text}, '[0-9]+') THEN TRY_CAST({text} AS INT) END"


def parse_price_strict(text: str = "price") -> str:
    """The warehouse's reading of a price."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]+([.][0-9]+)?')"
        f" THEN TRY_CAST({text} AS DECIMAL(10, 2)) END"
    )


def lenient(text: str) -> str:
    """The analysis's reading of a number."""
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    number = f"TRY_CAST(trim({text}) AS DOUBLE)"
    is_literal = f"regexp_full_match({text}, '{pattern}')"
    return f"CASE WHEN {is_literal} AND isfinite({number}) THEN {number} END"


def exact_mean(total: str = "sum(price)", count: str = "count(*)") -> str:
    """A mean price, rounded half up to six places."""
    millionths = f"(CAST({total} * 100 AS HUGEINT) * 20000 + {count}) // (2 * {count})"
    return f"CAST(CAST({millionths} AS BIGINT) * 0.000001 AS DECIMAL(14, 6))"


def format_money(amount: str) -> str:
    """An amount as text with two decimals and commas between thousands."""
    return f"format('{{:,.2f}}', round({amount}, 2))"


PARSED_COLUMNS = ", ".join(
    f"{lenient(c) if c in MEASURES else present(c)} AS {c}" for c in CONTENT_COLUMNS
)
_FILLED_COLUMNS = ", ".join(
    f"coalesce({c}, {f'median({c}) OVER ()' if c in MEASURES else UNKNOWN}) AS {c}"
    for c in CONTENT_COLUMNS
)

# Common table expressions: `different` is parsed and deduplicated, `clean` is filled as well.
CLEAN_REVIEWS_CTE = f"""
    different AS (SELECT DISTINCT {PARSED_COLUMNS} FROM raw_reviews),
    clean AS (SELECT {_FILLED_COLUMNS}, different.price AS observed_price FROM different)"""
