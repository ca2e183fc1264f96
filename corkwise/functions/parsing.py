"""Parse ids, numbers and missing values from raw text.

The warehouse uses strict parsing and the analysis uses lenient parsing. Both validate against a
regex first, because a plain cast also accepts forms such as `12d`, `0x1p3` and `NaN`.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from corkwise.schemas import PRICE_TYPE

# Tokens that spreadsheets and DataFrame libraries write for a missing value.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_DIGITS = r"\A[0-9]++\z"
_UNSIGNED_DECIMAL = r"\A[0-9]++(?:\.[0-9]++)?\z"
_DECIMAL_LITERAL = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def is_valid_id(text: Column) -> Column:
    """Check whether the text consists of one or more ASCII digits. Never returns null."""
    return text.isNotNull() & text.rlike(_DIGITS)


def strip_leading_zeros(column: str) -> Column:
    """Strip leading zeros, so ids of any size sort numerically by length, then by value."""
    return F.expr(f"trim(LEADING '0' FROM `{column}`)")


def strict_points(text: Column) -> Column:
    """Parse a digits-only score as an integer. Return null on invalid input or overflow."""
    return F.when(text.rlike(_DIGITS), text.try_cast("int"))


def strict_price(text: Column) -> Column:
    """Parse an unsigned decimal price, rounded half up to cents; null if invalid or too large."""
    return F.when(text.rlike(_UNSIGNED_DECIMAL), text.try_cast(PRICE_TYPE))


def lenient_number(text: Column) -> Column:
    """Parse a finite decimal literal as a double, ignoring surrounding spaces; null if invalid."""
    return F.when(text.rlike(_DECIMAL_LITERAL), finite_number(text))


def finite_number(value: Column) -> Column:
    """Cast the value to a double, returning null if it is infinite or NaN."""
    number = value.try_cast("double")
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(F.abs(number) < math.inf, number + 0.0)


def null_if_missing(column: str) -> Column:
    """Replace missing-value tokens in the named column with null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    max_length = max(map(len, MISSING_TOKENS))
    return F.expr(
        f"IF(octet_length(`{column}`) <= {max_length} AND `{column}` IN ({tokens}), NULL, `{column}`)"
    )
