"""Skew-aware joins of a large DataFrame to a lookup table of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from corkwise.session import max_broadcast_bytes, max_group_rows
from corkwise.sources.scratch import checkpoint, scratch_table

SALT = "_salt"

# Salt at most this many of the hottest keys. Any other key holds under 0.01% of the rows.
_MAX_SALTED_KEYS = 10_000
# Expected number of sampled rows for a key right at the salting threshold.
_SAMPLES_PER_BUSY_KEY = 50
# Up to this many keys are inlined in an IN filter instead of being joined.
_MAX_LISTED_KEYS = 1000


def size_in_bytes(table: DataFrame) -> int:
    """Estimate the uncompressed in-memory size of the table."""
    sizes = [
        _value_bytes(F.col(f"`{field.name}`"), field.dataType) for field in table.schema
    ]
    return table.select(F.sum(sum(sizes, F.lit(8)))).first()[0] or 0


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on same-named columns, keeping the left keys. `nulls_match` makes the join null-safe."""
    if not nulls_match:
        return left.join(right, list(on), how)
    aliases = {key: f"_right_{key}" for key in on}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


class Lookup:
    """A lookup table that chooses between a broadcast join and a salted shuffle join.

    The table size is estimated once. A small table is broadcast to avoid a shuffle. Otherwise the
    join is salted: the rows of each skewed key are spread over several tasks, and the matching
    lookup rows are replicated to each. The table is read more than once, so either materialize or
    checkpoint it first, or pass `size` as an upper bound in bytes.
    """

    def __init__(
        self,
        table: DataFrame,
        on: Sequence[str],
        nulls_match: bool = False,
        size: int | None = None,
    ):
        self.table = table
        self.on = list(on)
        self.nulls_match = nulls_match
        self.size = size_in_bytes(table) if size is None else size
        self.is_small = self.size <= max_broadcast_bytes(table.sparkSession)

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join `rows` to the lookup table. `how` is `left`, `inner`, `left_semi` or `left_anti`."""
        if self.is_small:
            return equi_join(
                rows, F.broadcast(self.table), self.on, how, self.nulls_match
            )
        left, right = salted(rows, self.table, self.on)
        return equi_join(left, right, [*self.on, SALT], how, self.nulls_match).drop(
            SALT
        )

    def join_wide(self, rows: DataFrame) -> DataFrame:
        """Left join wide, materialized rows that cost more to shuffle than to scan twice.

        If the table is too large to broadcast, the lookup rows for the most frequent keys are still
        broadcast, and only the rows with other keys are shuffled.
        """
        if self.is_small:
            return self.join(rows)
        # This many average rows fill half the broadcast limit. Their actual size is still checked.
        max_keys = (
            max_broadcast_bytes(rows.sparkSession)
            * self.table.count()
            // (2 * self.size)
        )
        if max_keys == 0:
            return self.join(rows)
        hot_keys = Lookup(
            _find_frequent_keys(rows, self.on, max_keys), self.on, nulls_match=True
        )
        hot_table = scratch_table(hot_keys.join(self.table, "left_semi"))
        hot_df = Lookup(hot_table, self.on, self.nulls_match).join(
            hot_keys.join(rows, "left_semi")
        )
        return hot_df.unionByName(self.join(hot_keys.join(rows, "left_anti")))


def salted(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a `SALT` join key to both sides, replicating a skewed key's lookup rows once per salt."""
    skewed = F.broadcast(_find_skewed_keys(rows, list(on)))
    n_salts = F.coalesce("_salts", F.lit(1))
    # Use a hash rather than a random number so that the salt is deterministic across task retries.
    integer_columns = [
        f"`{name}`" for name, dtype in rows.dtypes if dtype in ("int", "bigint")
    ]
    row_hash = F.xxhash64(F.spark_partition_id(), *integer_columns)
    rows, table = (
        equi_join(side, skewed, on, "left", nulls_match=True) for side in (rows, table)
    )
    salted_rows = rows.withColumn(SALT, F.pmod(row_hash, n_salts))
    replicated_table = table.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.drop("_salts"), replicated_table.drop("_salts")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Run a one-off join of `rows` to a materialized or checkpointed table; see `Lookup`."""
    return Lookup(table, on, nulls_match).join(rows, how)


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer `key` occurs in `keys_df`.

    A short key list becomes an IN filter, so predicate pushdown can skip row groups.
    """
    max_keys = min(_MAX_LISTED_KEYS, max_broadcast_bytes(rows.sparkSession) // 8)
    keys = keys_df.select(key).dropna()
    literals = [str(int(value)) for (value,) in keys.take(max_keys + 1)]
    if len(literals) > max_keys:
        return lookup_join(rows, keys, [key], "left_semi")
    return rows.where(f"`{key}` IN ({', '.join(literals)})" if literals else "false")


def _find_skewed_keys(rows: DataFrame, on: list[str]) -> DataFrame:
    """Sample `rows` to find keys too frequent for one task and the number of salts each needs."""
    max_rows = max_group_rows(rows.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_BUSY_KEY / max_rows)
    n_salts = F.ceil(F.count("*") / (fraction * max_rows)).cast("int")
    counts = (
        rows.select(*on)
        .sample(fraction, seed=0)
        .groupBy(*on)
        .agg(n_salts.alias("_salts"))
    )
    return checkpoint(
        counts.where("_salts > 1").orderBy(F.desc("_salts")).limit(_MAX_SALTED_KEYS)
    )


def _find_frequent_keys(rows: DataFrame, on: list[str], max_keys: int) -> DataFrame:
    """Return the keys (at most `max_keys`) that each hold at least `1 / max_keys` of the rows."""
    counts = scratch_table(rows.groupBy(*on).agg(F.count("*").alias("_rows")))
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    return scratch_table(counts.where(F.col("_rows") >= total / max_keys).select(*on))


def _value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of one value: an 8-byte slot plus any variable-length data."""
    slot = F.lit(8).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        return slot + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in kind),
            2 * slot,
        )
    if isinstance(kind, ArrayType):
        size = F.aggregate(
            value, 3 * slot, lambda acc, x: acc + _value_bytes(x, kind.elementType)
        )
        return F.coalesce(size, slot)
    if isinstance(kind, MapType):
        raise TypeError("Cannot measure a map column")
    return slot
