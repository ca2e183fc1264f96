"""Define the six dimensions and derive their members from staged rows.

Names are trimmed of spaces and compared ignoring case and accents; null or blank names count as
missing. A member's natural key is its normalized name plus those of its ancestors, and it keeps its
first-seen spelling. Existing members are never renamed, rekeyed or trimmed.

Staged rows are first aggregated to distinct spellings, so each spelling is normalized only once
and a name that appears in a third of the rows causes no skew.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import starmap, zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from corkwise.functions.names import name_key, trimmed_name
from corkwise.functions.parsing import strip_leading_zeros
from corkwise.operators.joins import lookup_join
from corkwise.operators.keys import with_hashed_key, with_surrogate_key
from corkwise.sources.scratch import checkpoint
from corkwise.warehouse.model import highest_key, primary_key


@dataclass(frozen=True)
class Dimension:
    """A dimension table, its source columns in staging and its parent dimension."""

    table: str
    source: str
    parent: "Dimension | None" = None
    handle_source: str | None = None
    upper_case: bool = False

    @property
    def key(self) -> str:
        """The table's primary key."""
        return primary_key(self.table)

    @property
    def lineage(self) -> list["Dimension"]:
        """The hierarchy from the root dimension down to and including this one."""
        return [*self.parent.lineage, self] if self.parent else [self]

    @property
    def sources(self) -> list[str]:
        """The staging columns that together identify a member."""
        columns = [dimension.source for dimension in self.lineage]
        return [*columns, self.handle_source] if self.handle_source else columns

    @property
    def identity(self) -> list[str]:
        """The natural key columns, which hold the normalized values of `sources`."""
        return [identity_column_name(source) for source in self.sources]


COUNTRIES = Dimension("countries", "country", upper_case=True)
PROVINCES = Dimension("provinces", "province", parent=COUNTRIES)
REGIONS = Dimension("regions", "region_1", parent=PROVINCES)
VARIETIES = Dimension("varieties", "variety")
TASTERS = Dimension("tasters", "taster_name", handle_source="taster_twitter_handle")
WINERIES = Dimension("wineries", "winery")

# The dimensions that the fact table references directly.
FACT_DIMENSIONS = (REGIONS, VARIETIES, TASTERS, WINERIES)


def identity_column_name(source: str) -> str:
    """Return the natural key column name for a staging column."""
    return f"{source}_key"


def has_required_names(dimension: Dimension) -> Column:
    """Check that a staged row has a non-blank name for the dimension and each of its ancestors."""
    return F.expr(
        " AND ".join(f"trim({level.source}) != ''" for level in dimension.lineage)
    )


def with_natural_key(staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Add the dimension's natural key (`identity`) columns, derived from its `sources`."""
    trimmed = {
        identity_column_name(level.source): trimmed_name(level.source)
        for level in dimension.lineage
    }
    keys = {column: name_key(column) for column in trimmed}
    if handle := dimension.handle_source:
        trimmed[identity_column_name(handle)] = F.trim(handle)
        keys[identity_column_name(handle)] = _handle_key(identity_column_name(handle))
    return staged.withColumns(trimmed).withColumns(keys)


def aggregate_spellings(
    staged: DataFrame, dimension: Dimension, order_by: str = "id"
) -> DataFrame:
    """Return the distinct source values with their natural key, row count `n` and `first_seen`.

    `order_by` defines the row order: a numeric column, or a column of digit strings of any length.
    """
    return with_natural_key(
        _aggregate_first_seen(staged, dimension.sources, order_by), dimension
    )


def aggregate_all_spellings(
    staged: DataFrame, dimensions: Sequence[Dimension], order_by: str = "id"
) -> list[tuple[DataFrame, int]]:
    """Return each dimension's checkpointed `aggregate_spellings` and key lookup size in bytes."""
    name_columns = [
        f"name_{i}"
        for i in range(max(len(dimension.sources) for dimension in dimensions))
    ]

    def pack_sources(index: int, dimension: Dimension) -> Column:
        values = zip_longest(
            map(F.col, dimension.sources), name_columns, fillvalue=F.lit("")
        )
        return F.struct(
            F.lit(index).alias("number"),
            *[value.alias(column) for value, column in values],
        )

    stacked = staged.select(
        order_by, F.inline(F.array(*starmap(pack_sources, enumerate(dimensions))))
    )
    spellings = checkpoint(
        _aggregate_first_seen(stacked, ["number", *name_columns], order_by)
    )
    size_bytes = F.sum(
        F.octet_length(F.concat_ws("", *name_columns)) + 8 * (len(name_columns) + 2)
    )
    lookup_sizes = dict(spellings.groupBy("number").agg(size_bytes).collect())

    def extract_spellings(index: int, dimension: Dimension) -> tuple[DataFrame, int]:
        sources = [
            F.col(column).alias(source)
            for column, source in zip(name_columns, dimension.sources)
        ]
        rows = spellings.where(F.col("number") == index).select(
            *sources, "first_seen", "n"
        )
        return with_natural_key(rows, dimension), lookup_sizes.get(index, 0)

    return list(starmap(extract_spellings, enumerate(dimensions)))


def build_members(spellings: DataFrame, dimension: Dimension) -> DataFrame:
    """Build the members for an initial load: natural key, spelling, surrogate key and `is_new`."""
    members = with_hashed_key(
        _deduplicate_spellings(spellings, dimension), dimension.key, dimension.identity
    )
    return members.withColumn("is_new", F.lit(True))


def merge_members(
    spellings: DataFrame, dimension: Dimension, existing_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Like `build_members`, but members in `existing_tables` keep their keys and are not new.

    New members get surrogate keys above the current maximum. If existing rows share a natural key,
    the lowest surrogate key is used, except that all rows matching a staged taster name are kept.
    """
    table = existing_tables[dimension.table]
    join_keys = [identity_column_name(dimension.source)]
    # Semi-join first so that a small batch scans a large dimension without shuffling it.
    existing_keys = lookup_join(
        _existing_member_keys(dimension, existing_tables),
        spellings.select(*join_keys),
        join_keys,
        "left_semi",
    )
    if not dimension.handle_source:
        existing_keys = _min_key_per_member(existing_keys, dimension)
    members = _deduplicate_spellings(spellings, dimension).join(
        existing_keys, dimension.identity, "full"
    )
    with_candidate_keys = with_surrogate_key(
        members, "unused_key", after=max(highest_key(table), 0)
    )
    return with_candidate_keys.withColumns(
        {
            "is_new": F.isnull(dimension.key),
            dimension.key: F.nvl(dimension.key, "unused_key"),
        }
    ).drop("unused_key")


def _aggregate_first_seen(
    staged: DataFrame, columns: Sequence[str], order_by: str
) -> DataFrame:
    row_count = F.count("*").alias("n")
    if not isinstance(staged.schema[order_by].dataType, StringType):
        return staged.groupBy(*columns).agg(
            F.min(order_by).alias("first_seen"), row_count
        )
    # `min` on strings would sort all rows, so pre-aggregate ids that fit in a bigint numerically.
    overflow_id = F.when(F.isnull("short"), strip_leading_zeros(order_by)).alias("long")
    pre_aggregated = (
        staged.withColumn("short", F.col(order_by).try_cast("long"))
        .groupBy(*columns, overflow_id)
        .agg(F.min("short").alias("short"), row_count)
    )
    return pre_aggregated.groupBy(*columns).agg(
        F.min(F.struct(F.length("long"), "long", "short")).alias("first_seen"),
        F.sum("n").alias("n"),
    )


def _handle_key(column: str) -> Column:
    """Build a non-null key, so a missing handle joins and groups separately from an empty one."""
    return F.concat_ws(":", F.lit("handle"), name_key(column))


def _deduplicate_spellings(spellings: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per natural key, keeping the first-seen spelling."""
    name = F.trim(dimension.source)
    attributes = [(F.upper(name) if dimension.upper_case else name).alias("name")]
    if dimension.handle_source:
        attributes.append(F.trim(dimension.handle_source).alias("twitter_handle"))
    return (
        spellings.where(has_required_names(dimension))
        .groupBy(*dimension.identity)
        .agg(F.min(F.struct("first_seen", *attributes)).alias("first"))
        .select(*dimension.identity, "first.*")
        .drop("first_seen")
    )


def _existing_member_keys(
    dimension: Dimension, existing_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return natural and surrogate keys of existing rows reachable by name via the hierarchy."""
    members = existing_tables[dimension.table].withColumn(
        identity_column_name(dimension.source), name_key("name")
    )
    if dimension.handle_source:
        members = members.withColumn(
            identity_column_name(dimension.handle_source), _handle_key("twitter_handle")
        )
    if parent := dimension.parent:
        members = members.join(
            _min_key_per_member(_existing_member_keys(parent, existing_tables), parent),
            parent.key,
        )
    return members.select(*dimension.identity, dimension.key)


def _min_key_per_member(members: DataFrame, dimension: Dimension) -> DataFrame:
    return members.groupBy(*dimension.identity).agg(
        F.min(dimension.key).alias(dimension.key)
    )
