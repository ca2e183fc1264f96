"""The catalog database that exposes the staging table and the warehouse to SQL users.

All its tables are external, so dropping a table, a partition or the database itself only changes
catalog metadata and never deletes data files.
"""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkwise.functions.parsing import is_valid_id
from corkwise.schemas import ORIGIN_COLUMNS, RAW_COLUMNS, SCHEMAS, WAREHOUSE_SCHEMAS
from corkwise.sources.exports import CORRUPT_ID, LOADABLE
from corkwise.sources.folders import Folder
from corkwise.sources.versioned import Version, read_parquet
from corkwise.warehouse.load import get_table_loads
from corkwise.warehouse.model import Warehouse

_TABLES = ("staging", "malformed_records", *WAREHOUSE_SCHEMAS)
_REPLACED_TABLE_PATTERN = re.compile(r"replaced_\w+_[0-9a-f]{32}")


class UnusableTargetError(ValueError):
    """Raised when a load cannot safely use the target database or location."""


class ReviewDatabase:
    """A database containing `staging`, `malformed_records` and the warehouse tables."""

    def __init__(self, spark: SparkSession, name: str):
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"A database name may hold only letters, digits and '_': {name!r}"
            )
        self.spark = spark
        self.name = name

    def table(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.name}.{table}")

    def warehouse(self) -> Warehouse:
        """Read the published loads as a `Warehouse`."""
        return Warehouse(
            *[self.table(table).drop("load_no") for table in WAREHOUSE_SCHEMAS]
        )

    def recreate(self, folder: str, keep_others: bool = False) -> None:
        """Drop and recreate the database under `folder`, with typed, empty tables.

        No files are deleted. A managed table with a conflicting name is also replaced, but it is
        renamed to `replaced_<name>_<random>` because dropping it would delete its files. A database
        with unrelated tables or files is rejected unless `keep_others` is set to preserve them.
        """
        location = (
            f"{Folder(self.spark, folder).qualified_path}/_catalog-{uuid.uuid4().hex}"
        )
        if self.spark.catalog.databaseExists(self.name):
            self._clear(keep_others)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {_quote_sql_literal(location)}"
        )
        origin_ddl = ", ".join(
            f"{column} {data_type}" for column, data_type in ORIGIN_COLUMNS.items()
        )
        table_definitions = {
            "staging": (
                f"{SCHEMAS['raw_reviews'].toDDL()}, {origin_ddl}",
                "status string",
            ),
            "malformed_records": (
                f"malformed_record string, {origin_ddl}",
                "status string",
            ),
            **{
                name: (schema.toDDL(), "load_no int")
                for name, schema in WAREHOUSE_SCHEMAS.items()
            },
        }
        for table, (columns_ddl, partition_ddl) in table_definitions.items():
            Folder(self.spark, f"{location}/{table}").create()
            self.spark.sql(
                f"CREATE TABLE {self.name}.{table} ({columns_ddl}) USING parquet"
                f" PARTITIONED BY ({partition_ddl}) LOCATION {_quote_sql_literal(f'{location}/{table}')}"
            )

    def stage(self, records: DataFrame, folder: str) -> DataFrame:
        """Write raw rows to a new folder and register its partitions in the empty staging table.

        Rows are partitioned by `status`, which makes the purge a metadata-only operation. Records
        that `read_staging_records` flagged as malformed go to `malformed_records` instead. Returns
        all records as written, unaffected by a later purge.
        """
        if "status" not in records.columns:
            status = F.when(is_valid_id(F.col("id")), LOADABLE).otherwise(CORRUPT_ID)
            records = records.withColumn("status", status)
        target = Folder(self.spark, folder)
        records.write.partitionBy("status").parquet(target.qualified_path)
        for name in target.names():
            if name.startswith("status="):
                status = name.removeprefix("status=")
                table = (
                    "staging"
                    if status in (LOADABLE, CORRUPT_ID)
                    else "malformed_records"
                )
                self._add_partition(
                    table, f"status='{status}'", f"{target.qualified_path}/{name}"
                )
        return read_parquet(self.spark, [target.qualified_path], records.schema)

    def staged_rows(self) -> DataFrame:
        """Return the 14 raw string columns of the staging table."""
        return self.table("staging").select(*RAW_COLUMNS)

    def purge_corrupt_ids(self) -> None:
        """Drop the staging partition of rows with a corrupt id, leaving other rows untouched."""
        self._drop_partition("staging", f"status='{CORRUPT_ID}'")

    def publish(self, loads: Sequence[Version]) -> None:
        """Sync the warehouse table partitions to exactly these committed `WarehouseStore` loads."""
        for table in WAREHOUSE_SCHEMAS:
            target_paths = {
                f"load_no={load.number}": load.path
                for load in get_table_loads(table, loads)
            }
            listing = self.spark.sql(f"SHOW PARTITIONS {self.name}.{table}")
            existing_partitions = {partition for (partition,) in listing.collect()}
            for partition in existing_partitions - target_paths.keys():
                self._drop_partition(table, partition)
            for partition in target_paths.keys() - existing_partitions:
                self._add_partition(
                    table, partition, f"{target_paths[partition]}/{table}"
                )

    def _drop_partition(self, table: str, partition: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name}.{table} DROP IF EXISTS PARTITION ({partition})"
        )

    def _add_partition(self, table: str, partition: str, path: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name}.{table}"
            f" ADD IF NOT EXISTS PARTITION ({partition}) LOCATION {_quote_sql_literal(path)}"
        )

    def _clear(self, keep_others: bool) -> None:
        catalog = self.spark.catalog
        tables = [
            table for table in catalog.listTables(self.name) if not table.isTemporary
        ]
        unrelated_tables = [
            t.name
            for t in tables
            if t.name not in _TABLES and not _REPLACED_TABLE_PATTERN.fullmatch(t.name)
        ]
        has_managed = any(table.tableType == "MANAGED" for table in tables)
        has_files = Folder(
            self.spark, catalog.getDatabase(self.name).locationUri
        ).holds_files()
        if not keep_others and (unrelated_tables or has_files and not has_managed):
            raise UnusableTargetError(
                f"Dropping the database {self.name} would delete files or other tables {unrelated_tables};"
                " use another, or ask to keep them"
            )
        for table in tables:
            if table.name in _TABLES and table.tableType == "MANAGED":
                new_name = f"{self.name}.replaced_{table.name}_{uuid.uuid4().hex}"
                self.spark.sql(
                    f"ALTER TABLE {self.name}.{table.name} RENAME TO {new_name}"
                )
            elif table.name in _TABLES:
                self.spark.sql(f"DROP TABLE {self.name}.{table.name}")
        if not (unrelated_tables or has_managed or has_files):
            self.spark.sql(f"DROP DATABASE {self.name}")


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
