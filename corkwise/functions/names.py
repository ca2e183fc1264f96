"""Name comparison for the warehouse: trimmed, case-insensitive and accent-insensitive.

Two names match if they are equal at the primary level of Unicode collation, in any script.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

COLLATION = "UNICODE_CI_AI"


def trimmed_name(text: Column | str) -> Column:
    """Trim leading and trailing spaces (not tabs), returning null if the result is empty."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def name_key(column: str) -> Column:
    """Return the collation key as a plain string that compares and sorts like the collated name.

    Grouping by a collated column requires a sort, and `xxhash64` ignores collation; the key can be
    hashed, grouped and joined like any string. Spaces are significant, so trim the column first if
    needed. Nulls are preserved.
    """
    # Spark uses this expression to join collated strings, but does not expose it as a SQL function.
    jvm_sql = SparkContext.getOrCreate()._jvm.org.apache.spark.sql
    expr_utils = jvm_sql.classic.ExpressionUtils
    key = jvm_sql.catalyst.expressions.CollationKey(
        expr_utils.expression(F.collate(column, COLLATION)._jc)
    )
    return F.decode(Column(expr_utils.column(key)), "ISO-8859-1")


def name_equals(column: str, value: str) -> Column:
    """Check whether the name equals `value`, ignoring case and accents."""
    return F.collate(column, COLLATION) == value


def name_contains(column: str, substring: str) -> Column:
    """Check whether the name contains `substring`, ignoring case and accents."""
    return F.collate(column, COLLATION).contains(substring)


def strip_accents(text: Column) -> Column:
    """Normalize text to NFD and remove combining marks, in any script."""

    @F.arrow_udf("string")
    def remove_combining_marks(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(pc.utf8_normalize(texts, "NFD"), r"\p{M}", "")

    return remove_combining_marks(text)
