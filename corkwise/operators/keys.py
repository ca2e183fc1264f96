"""Deterministic surrogate keys.

- `with_hashed_key` hashes the natural key of distinct dimension rows, so that other tables can
  compute the surrogate key without a join.
- `RecordNumbers` numbers rows by their position in the source files, without shuffling them.
- `with_surrogate_key` derives keys from the values of arbitrary rows, in one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkwise.functions.hashing import FINGERPRINT, fingerprint
from corkwise.operators.joins import Lookup
from corkwise.operators.numbering import with_running_total
from corkwise.session import max_group_rows
from corkwise.sources.scratch import checkpoint

# A hash of this size gives fewer than 200,000 collisions among 20 billion natural keys. It also
# keeps keys below 2 ** 53, so tools that read numbers as doubles lose no precision.
_HASH_BITS = 50
# Hash buckets for `with_surrogate_key`, each an interleaved key sequence. A trillion rows gives
# about a million rows per bucket.
_KEY_LANES = 1 << 20
_SPLIT = ("source_file", "source_offset")
_BYTES_PER_SPLIT = 40
# The splits table may be this many times the broadcast limit (13 million splits by default). Spark
# already uses far more memory per planned split, and the alternative is to shuffle every record.
_SPLIT_ALLOWANCE = 16


def hashed_key(natural_key: Sequence[str]) -> Column:
    """Return the key that `with_hashed_key` assigns unless there is a hash collision."""
    return F.shiftrightunsigned(F.xxhash64(*natural_key), 64 - _HASH_BITS) + 1


def with_hashed_key(df: DataFrame, name: str, natural_key: Sequence[str]) -> DataFrame:
    """Add a unique positive key by hashing `natural_key`, which must be unique and non-null.

    On a collision, the first row keeps the hash and the others get keys above the hash range.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(name).orderBy(*natural_key)).cast("long")
    )
    hashed = df.withColumn(name, hashed_key(natural_key))
    return hashed.withColumn(name, F.col(name) + (row_number - 1) * (1 << _HASH_BITS))


class RecordNumbers:
    """1-based record numbers in source file order.

    `records` must hold the `ORIGIN_COLUMNS` of each record exactly once. If it includes every
    record of its files, the numbers are independent of the input splits. If some records have been
    filtered out, the numbers are still unique.
    """

    def __init__(self, records: DataFrame):
        first_row = F.min("source_row")
        span = F.max("source_row") - first_row + 1
        error = F.raise_error(
            "Records cannot be numbered: their origins are missing or repeated"
        )
        size = F.when(F.count("*") <= span, span).otherwise(error)
        splits = records.groupBy(*_SPLIT).agg(size.alias("n"), first_row.alias("first"))
        splits = checkpoint(splits)
        n_splits, self._record_count = splits.selectExpr(
            "count(*)", "nvl(sum(n), 0)"
        ).first()
        is_small = n_splits <= max_group_rows(records.sparkSession)
        cumulative = with_running_total(splits, "n", _SPLIT, small_groups=is_small)
        offset = F.col("running") - F.col("n") - F.col("first") + 1
        self._shifts = Lookup(
            cumulative.select(fingerprint(*_SPLIT), offset.alias("_shift")),
            [FINGERPRINT],
            size=_BYTES_PER_SPLIT * n_splits // _SPLIT_ALLOWANCE,
        )

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add `record_no` and its upper bound, `record_count`, to any subset of the records."""
        return self._shifts.join(df.select("*", fingerprint(*_SPLIT))).selectExpr(
            *df.columns,
            "source_row + _shift AS record_no",
            f"{self._record_count}L record_count",
        )


def with_surrogate_key(df: DataFrame, name: str, after: int = 0) -> DataFrame:
    """Add a unique surrogate key greater than `after`. Keys are not consecutive.

    Keys depend only on row values, not on row order or partitioning. Identical rows are shuffled
    to the same task, so use `with_row_number` if there may be many duplicates.
    """
    bucketed = df.withColumn(
        "_lane", F.pmod(F.xxhash64(*df.columns), F.lit(_KEY_LANES))
    )
    row_number = (
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(*df.columns))
        .cast("long")
    )
    key = (row_number - 1) * _KEY_LANES + F.col("_lane") + (after + 1)
    return bucketed.select(*df.columns, key.alias(name))
