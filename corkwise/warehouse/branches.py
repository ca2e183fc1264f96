"""Load one branch of the snowflake schema and resolve staged names to its surrogate keys."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corkwise.operators.joins import Lookup
from corkwise.operators.keys import hashed_key
from corkwise.schemas import WAREHOUSE_SCHEMAS
from corkwise.session import map_concurrently
from corkwise.sources.scratch import checkpoint
from corkwise.warehouse.dimensions import (
    Dimension,
    identity_column_name,
    has_required_names,
    merge_members,
    build_members,
    aggregate_all_spellings,
    with_natural_key,
)

# Adds a dimension's surrogate key to staged rows; the key is null if a row matches no member.
KeyResolver = Callable[[DataFrame], DataFrame]


class Branch:
    """A dimension and its ancestors, built from a single scan of the staged rows.

    `existing_tables` holds the tables to extend incrementally; omit it for an initial load.
    """

    def __init__(
        self,
        dimension: Dimension,
        spellings: DataFrame,
        spelling_bytes: int,
        existing_tables: Mapping[str, DataFrame] | None = None,
    ):
        self.dimension = dimension
        self._has_hashed_keys = existing_tables is None
        self._spellings = spellings
        self._spelling_bytes = spelling_bytes

        def materialize_members(level: Dimension) -> tuple[Dimension, DataFrame]:
            if existing_tables is None:
                return level, checkpoint(build_members(self._spellings, level))
            return level, checkpoint(
                merge_members(self._spellings, level, existing_tables)
            )

        self._members = dict(
            map_concurrently(
                spellings.sparkSession, materialize_members, dimension.lineage
            )
        )

    @classmethod
    def of(
        cls,
        dimension: Dimension,
        staged: DataFrame,
        order_by: str = "id",
        existing_tables: Mapping[str, DataFrame] | None = None,
    ) -> "Branch":
        """Build one branch from staged rows. The `order_by` column determines the first spelling."""
        return cls(
            dimension,
            *aggregate_all_spellings(staged, [dimension], order_by)[0],
            existing_tables,
        )

    def new_rows(self) -> dict[str, DataFrame]:
        """Return the rows to insert into each table, parent tables first."""
        tables = {}
        for level, members in self._members.items():
            rows = members.where("is_new")
            if parent := level.parent:
                rows = rows.join(self._keys(parent), parent.identity)
            tables[level.table] = rows.select(*WAREHOUSE_SCHEMAS[level.table].names)
        return tables

    def to_own_member(self) -> KeyResolver:
        """Return a resolver that maps each row to its single matching member.

        A broadcast lookup on raw spellings is fastest. If that is too large, hashed keys are
        computed per row, so even billions of wineries do not require a shuffle of the reviews.
        """
        dimension = self.dimension
        sources = self.dimension.sources
        keys = self._keys(dimension)
        if dimension.handle_source:
            keys = keys.groupBy(*dimension.identity).agg(
                F.min(dimension.key).alias(dimension.key)
            )
        spelling_lookup = Lookup(
            self._spellings.join(keys, dimension.identity).select(
                *sources, dimension.key
            ),
            sources,
            nulls_match=dimension.handle_source is not None,
            size=self._spelling_bytes,
        )
        if self._has_hashed_keys and not spelling_lookup.is_small:
            return self._by_hashing()
        return spelling_lookup.join

    def to_every_handle(self) -> KeyResolver:
        """Return a resolver that fans rows out to all same-name members, with `handle_no` from 1."""
        source = self.dimension.source
        key = self.dimension.key
        # One name's handles fit in a single task, since its reviews are stored once per handle.
        handle_no = F.row_number().over(
            Window.partitionBy(identity_column_name(source)).orderBy(key)
        )
        handles = self._keys(self.dimension).withColumn("handle_no", handle_no)
        names = self._spellings.select(source, identity_column_name(source)).distinct()
        key_map = checkpoint(
            names.join(handles, identity_column_name(source)).select(
                source, key, "handle_no"
            )
        )
        return Lookup(key_map, [source]).join

    def _keys(self, level: Dimension) -> DataFrame:
        return self._members[level].select(*level.identity, level.key)

    def _by_hashing(self) -> KeyResolver:
        key = self.dimension.key
        natural_key = self.dimension.identity
        reassigned_keys = self._keys(self.dimension).where(
            F.col(key) != hashed_key(natural_key)
        )
        overrides = Lookup(checkpoint(reassigned_keys), natural_key)
        resolved_key = F.coalesce(
            key, F.when(has_required_names(self.dimension), hashed_key(natural_key))
        )

        def resolve_keys(staged: DataFrame) -> DataFrame:
            with_overrides = overrides.join(with_natural_key(staged, self.dimension))
            return with_overrides.withColumn(key, resolved_key).drop(*natural_key)

        return resolve_keys
