"""Full and incremental loads of staged reviews into a warehouse.

A load scans the name columns once to build the dimensions, then scans the full rows to write the
facts. Rows with `ORIGIN_COLUMNS` get surrogate keys from their position in the source files and
are written without a shuffle. Other rows are numbered in sorted order, which requires a shuffle.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkwise.functions.parsing import (
    is_valid_id,
    strip_leading_zeros,
    strict_points,
    strict_price,
)
from corkwise.operators.keys import RecordNumbers
from corkwise.operators.numbering import with_row_number
from corkwise.schemas import ORIGIN_COLUMNS, WAREHOUSE_SCHEMAS
from corkwise.session import map_concurrently, run_concurrently
from corkwise.sources.tables import literal_path
from corkwise.sources.versioned import (
    ADDED,
    COMPACTED,
    FULL,
    PARTIAL,
    Version,
    VersionedFolder,
    VersionedTable,
    read_parquet,
)
from corkwise.warehouse.branches import Branch, KeyResolver
from corkwise.warehouse.dimensions import (
    FACT_DIMENSIONS,
    Dimension,
    aggregate_all_spellings,
)
from corkwise.warehouse.model import Warehouse, highest_key


def drop_corrupt_ids(df: DataFrame) -> DataFrame:
    """Drop rows whose id is not all digits. These are usually fragments of malformed records."""
    return df.where(is_valid_id(F.col("id")))


def number_in_id_order(staged: DataFrame, after: int) -> DataFrame:
    """Add a gapless `review_id` from `after + 1`, ordered by numeric id and then by all columns."""
    digits = strip_leading_zeros("id")
    order_by = [F.length(digits), digits, *staged.columns]
    numbered = with_row_number(
        drop_corrupt_ids(staged), "review_id", order_by, after=after
    )
    return numbered.select("review_id", *staged.columns)


def insert_ignore(
    table: VersionedTable, dimension: Dimension, deliveries: DataFrame
) -> None:
    """Insert names from `deliveries` into a root dimension, skipping those that already exist."""
    existing = {dimension.table: table.read()}
    branch = Branch.of(dimension, drop_corrupt_ids(deliveries), "delivery_id", existing)
    table.append(branch.new_rows()[dimension.table])


def get_table_loads(table: str, loads: Sequence[Version]) -> list[Version]:
    """Return the subset of a warehouse's current loads needed to read `table`."""
    if table == "reviews":
        return [load for load in loads if load.kind != PARTIAL]
    last_compaction = max(
        (i for i, load in enumerate(loads) if load.kind == PARTIAL), default=0
    )
    return list(loads[last_compaction:])


class WarehouseStore(VersionedFolder):
    """A writable warehouse backed by a folder. Each load is atomic across all seven tables."""

    def read(self) -> Warehouse:
        """Return a snapshot as of the last committed load, unaffected by later loads."""
        loads = self.current()
        return self._read(
            lambda table: [load.path for load in get_table_loads(table, loads)]
        )

    def read_loads(self, paths: Sequence[str]) -> Warehouse:
        """Read each table as the union of its rows in the given load folders."""
        return self._read(lambda _: paths)

    def copy_from(self, warehouse: Warehouse, label: str = "copy") -> None:
        """Replace the contents with those of another warehouse, preserving its keys."""
        self._copy(warehouse, list(WAREHOUSE_SCHEMAS), label, FULL)

    def compact(self) -> None:
        """Compact the current loads into one, preserving rows, keys and load labels."""
        if len(self.current()) > 1:
            self.copy_from(self.read(), COMPACTED)

    def gather_dimensions(self, max_folders: int = 1) -> None:
        """Compact only the dimension tables, if they span more than `max_folders` folders."""
        if len(get_table_loads("wineries", self.current())) > max_folders:
            dimensions = [table for table in WAREHOUSE_SCHEMAS if table != "reviews"]
            self._copy(self.read(), dimensions, COMPACTED, PARTIAL)

    def rebuild(self, staged: DataFrame) -> Warehouse:
        """Rebuild all tables from the staged rows, replacing the current contents."""
        with self.new_version("rebuild", FULL) as path:
            return self.write_tables(staged, path)

    def write_tables(
        self, staged: DataFrame, path: str, records: DataFrame | None = None
    ) -> Warehouse:
        """Write all warehouse tables to the folder of an uncommitted load.

        If `staged` is a subset of the records in its source files, pass the full set as `records`.
        """
        resolvers = _write_dimensions(staged, path, "id", records=records)
        facts = _fact_rows(staged, resolvers, "id", after=0)
        facts.drop("id").write.parquet(f"{path}/reviews")
        return self.read_loads([path])

    def append(
        self, deliveries: DataFrame, label: str, own_handle: bool = False
    ) -> DataFrame:
        """Append new dimension members and facts, and return the facts with their `delivery_id`.

        Idempotent per `label`: if a load with that label exists, nothing is written and its rows
        are returned.

        As in a rebuild, a review fans out to every taster row matching its taster's name, so two
        handles produce two rows. With `own_handle` it is stored once, under its own handle.
        """
        if self.find(label) is None:
            existing = self.read() if self.current() else None
            with self.new_version(label, ADDED) as path:
                resolvers = _write_dimensions(
                    deliveries, path, "delivery_id", existing, own_handle
                )
                facts = _fact_rows(
                    deliveries, resolvers, "delivery_id", self._last_review_id()
                )
                facts.write.parquet(f"{path}/reviews")
        return self.spark.read.parquet(literal_path(f"{self.find(label).path}/reviews"))

    def _read(self, get_paths: Callable[[str], Sequence[str]]) -> Warehouse:
        return Warehouse._make(
            read_parquet(
                self.spark, [f"{path}/{table}" for path in get_paths(table)], schema
            )
            for table, schema in WAREHOUSE_SCHEMAS.items()
        )

    def _copy(
        self, warehouse: Warehouse, tables: Sequence[str], label: str, kind: str
    ) -> None:
        with self.new_version(label, kind) as path:

            def copy_table(table: str) -> None:
                getattr(warehouse, table).write.parquet(f"{path}/{table}")

            map_concurrently(self.spark, copy_table, tables)

    def _last_review_id(self) -> int:
        """Return the max `review_id` of the last load with reviews; keys increase across loads."""
        for version in reversed(get_table_loads("reviews", self.current())):
            if max_key := highest_key(self.read_loads([version.path]).reviews):
                return max(max_key, 0)
        return 0


def _write_dimensions(
    staged: DataFrame,
    path: str,
    order_by: str,
    existing: Warehouse | None = None,
    own_handle: bool = False,
    records: DataFrame | None = None,
) -> list[KeyResolver]:
    """Write new members of all dimensions, parents first, and return the facts' key resolvers."""
    tables = existing._asdict() if existing else None
    spellings = aggregate_all_spellings(
        drop_corrupt_ids(staged), FACT_DIMENSIONS, order_by
    )

    def load_dimension(dimension: Dimension) -> KeyResolver:
        branch = Branch(dimension, *spellings[FACT_DIMENSIONS.index(dimension)], tables)
        for table, df in branch.new_rows().items():
            df.write.parquet(f"{path}/{table}")
        if dimension.handle_source and not own_handle:
            return branch.to_every_handle()
        return branch.to_own_member()

    jobs = [partial(load_dimension, dimension) for dimension in FACT_DIMENSIONS]
    if set(ORIGIN_COLUMNS) <= set(staged.columns):
        jobs.append(
            lambda: RecordNumbers(staged if records is None else records).add_to
        )
    return run_concurrently(staged.sparkSession, *jobs)


def _fact_rows(
    staged: DataFrame, resolvers: Sequence[KeyResolver], source_id: str, after: int
) -> DataFrame:
    """Build fact rows with deterministic surrogate keys, retaining the `source_id` column."""
    measures = {
        "points": strict_points(F.col("points")),
        "price": strict_price(F.col("price")),
    }
    facts = drop_corrupt_ids(staged).withColumns(measures)
    for resolve in resolvers:
        facts = resolve(facts)
    key, *columns = *WAREHOUSE_SCHEMAS["reviews"].names, source_id
    if "record_no" in facts.columns:
        # Rows fanned out to additional handles are numbered after all source records.
        copy_index = (
            "coalesce(handle_no - 1, 0)" if "handle_no" in facts.columns else "0"
        )
        facts = facts.withColumn(
            key, after + F.expr(f"record_no + record_count * {copy_index}")
        )
    else:
        facts = with_row_number(
            facts.select(*columns), key, [source_id, *columns], after=after
        )
    return facts.select(key, *columns)
