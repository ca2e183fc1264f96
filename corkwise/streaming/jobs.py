"""Base classes for streaming jobs, with a checkpoint and output folder and exactly-once writes.

On restart, Spark replays the incomplete micro-batch with the same batch id. Writes are atomic and
labeled with that id, so a replay either applies the batch or skips it as already committed.

No job sets a watermark, because late data must never be dropped.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from corkwise.schemas import SCHEMAS
from corkwise.sources.scratch import checkpoint
from corkwise.sources.tables import empty_table
from corkwise.sources.versioned import VersionedTable


class StreamingJob(ABC):
    """A job that resumes from its checkpoint when restarted with the same folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to the stream and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last committed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` such as `1 minute`, or else `availableNow`."""
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        if interval:
            return writer.trigger(processingTime=interval).start()
        return writer.trigger(availableNow=True).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the output."""
        self.start(stream).awaitTermination()
        return self.result()


class ForeachBatchJob(StreamingJob):
    """A job that saves each micro-batch with ordinary DataFrame writes."""

    @abstractmethod
    def save(self, batch: DataFrame, label: str) -> None:
        """Apply one batch to the output. Must be idempotent for a given label."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(
            lambda batch, batch_id: self.save(batch, f"batch-{batch_id}")
        )


class StreamingAggregation(ForeachBatchJob):
    """A small stateful aggregation of the feed whose output is overwritten after each batch."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        empty_output = self.present(
            self.aggregate(empty_table(spark, SCHEMAS["review_feed"]))
        )
        self.table = VersionedTable(spark, f"{folder}/table", empty_output.schema)

    @abstractmethod
    def aggregate(self, feed: DataFrame) -> DataFrame:
        """Define the streaming aggregation."""

    def present(self, totals: DataFrame) -> DataFrame:
        """Transform the running totals into the output table's rows."""
        return totals

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return super().writer(self.aggregate(stream)).outputMode("complete")

    def save(self, batch: DataFrame, label: str) -> None:
        self.table.replace(self.present(batch), label)

    def result(self) -> DataFrame:
        return self.table.read()


class UpsertTable(ForeachBatchJob):
    """A large table maintained by upserting feed records.

    The table is bucketed by a hash of `key`. A batch rewrites only the affected buckets and commits
    them atomically, so a plain read never returns a superseded row. Choose the number of buckets
    for the table's eventual size; it cannot change later.
    """

    buckets = 64

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        empty_output = self.contenders(empty_table(spark, SCHEMAS["review_feed"]))
        self.table = VersionedTable(spark, f"{folder}/table", empty_output.schema)

    @abstractmethod
    def contenders(self, feed: DataFrame) -> DataFrame:
        """Select the candidate rows for the upsert, projected to the table's schema."""

    @abstractmethod
    def key(self) -> Column:
        """Return the merge key, shared by rows that can supersede one another."""

    @abstractmethod
    def winners(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate rows that no other candidate supersedes."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return super().writer(self.contenders(stream))

    def save(self, batch: DataFrame, label: str) -> None:
        bucket = F.pmod(F.xxhash64(self.key()), F.lit(self.buckets))
        self.table.merge(checkpoint(batch), bucket, self.winners, label)

    def result(self) -> DataFrame:
        return self.table.read()
