"""Streaming jobs that append incoming reviews to staging, a deduplicated feed or a warehouse."""

from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from corkwise.analysis.cleaning import with_fingerprint
from corkwise.functions.hashing import FINGERPRINT
from corkwise.schemas import CONTENT_COLUMNS, SCHEMAS
from corkwise.session import run_concurrently
from corkwise.sources.exports import LOADABLE, file_id, is_suspect, parse_staging_batch
from corkwise.sources.folders import Folder
from corkwise.sources.tables import empty_table, create_local_table
from corkwise.sources.versioned import VersionedTable, read_parquet
from corkwise.streaming.jobs import ForeachBatchJob, StreamingJob
from corkwise.warehouse.load import WarehouseStore
from corkwise.warehouse.model import linked_review_counts, row_counts


class ExportIngest(ForeachBatchJob):
    """Ingests each file from `watch_exports` into staging once, quarantining invalid records."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        staging_ddl = f"file_id long, {SCHEMAS['raw_reviews'].toDDL()}"
        quarantine_ddl = (
            f"reason string, source_file string, malformed_record string, {staging_ddl}"
        )
        self.staging = VersionedTable(
            spark, f"{folder}/staging", StructType.fromDDL(staging_ddl)
        )
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", StructType.fromDDL(quarantine_ddl)
        )

    def save(self, batch: DataFrame, label: str) -> None:
        batch.persist()
        try:
            records = parse_staging_batch(batch, file_id(), is_suspect())
            records = records.withColumn("reason", F.col("status"))
            is_loadable = F.col("status") == LOADABLE
            # `is_suspect` is evaluated on raw lines, so the quarantine write parses only those rows.
            is_rejected = F.col("is_suspect") & ~is_loadable
            writes = [
                partial(
                    table.append,
                    records.where(condition).select(*table.schema.names),
                    label,
                )
                for table, condition in (
                    (self.staging, is_loadable),
                    (self.quarantine, is_rejected),
                )
            ]
            run_concurrently(batch.sparkSession, *writes)
        finally:
            batch.unpersist()

    def result(self) -> DataFrame:
        return self.staging.read()


class ReviewDeduplicator(StreamingJob):
    """Deduplicates parsed reviews by content, regardless of id or arrival time.

    The state holds only a 16-byte fingerprint per review. It never expires, so it should be kept
    off-heap in RocksDB: `build_session` configures that state store, and other sessions should too.

    Streaming `dropDuplicates` shuffles all duplicates of a review to one task. To limit skew, each
    Arrow batch is deduplicated before the shuffle, which shrinks a hot key by a factor of thousands.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        reviews = self._first_copies(stream)
        return reviews.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )

    def result(self) -> DataFrame:
        path = f"{self.folder}/table"
        schema = self._first_copies(
            empty_table(self.spark, SCHEMAS["review_feed"])
        ).schema
        return read_parquet(
            self.spark, [path] if Folder(self.spark, path).exists() else [], schema
        )

    @staticmethod
    def _first_copies(feed: DataFrame) -> DataFrame:
        @F.pandas_udf("boolean")
        def is_duplicate_in_batch(fingerprints: pd.Series) -> pd.Series:
            return fingerprints.duplicated()

        reviews = with_fingerprint(feed.select(*CONTENT_COLUMNS), *CONTENT_COLUMNS)
        prefiltered = reviews.where(
            ~is_duplicate_in_batch.asNondeterministic()(FINGERPRINT)
        )
        return prefiltered.dropDuplicates([FINGERPRINT]).drop(FINGERPRINT)


class WarehouseLoader(ForeachBatchJob):
    """Loads reviews into a warehouse incrementally. Each feed record becomes exactly one fact row.

    A handle that a taster adopts later cannot fan out reviews that are already loaded, so each
    review is linked to its own (name, handle) pair. Every batch reads the dimensions, so they are
    compacted into one folder whenever they have spread over `max_dimension_folders`.
    """

    max_dimension_folders = 20

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = WarehouseStore(spark, f"{folder}/warehouse")

    def save(self, batch: DataFrame, label: str) -> None:
        if self.store.find(label):
            return
        self.store.gather_dimensions(self.max_dimension_folders)
        # Cache the micro-batch: it is read once per dimension and does not support column pruning.
        batch.persist()
        try:
            self.store.append(batch, label, own_handle=True)
        finally:
            batch.unpersist()

    def result(self) -> DataFrame:
        """Return each table's row count and the number of reviews whose keys resolve to it."""
        warehouse = self.store.read()
        table_counts = row_counts(warehouse)
        linked_counts = linked_review_counts(warehouse)
        rows = [
            (table, table_counts[table], linked_counts[table]) for table in table_counts
        ]
        schema = "table_name string, row_count long, linked_reviews long"
        return create_local_table(self.spark, rows, schema)
