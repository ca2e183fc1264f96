"""Entry points that run each streaming job from scratch on all available input in a data folder.

Checkpoints and output go to a new folder under `spark.checkpoint.dir`. To resume across runs or to
run continuously, instantiate the job with your own folder.
"""

from pyspark.sql import DataFrame, SparkSession

from corkwise.sources.archive import unpack_archive
from corkwise.sources.exports import watch_exports
from corkwise.sources.scratch import scratch_folder
from corkwise.sources.tables import read_table, stream_table
from corkwise.streaming.current import CurrentVersions, WineryLeaders
from corkwise.streaming.ingest import ExportIngest, ReviewDeduplicator, WarehouseLoader
from corkwise.streaming.jobs import StreamingJob
from corkwise.streaming.summaries import DailyLoadMonitor, ValueByCountry

# Split the export backlog into this many batches, so an interruption loses only part of the work.
_BACKLOG_BATCHES = 3


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the exports in `review_files` into staging, quarantining bad records."""
    landing_folder = scratch_folder(spark, "exports")
    file_count = unpack_archive(
        read_table(spark, data_dir, "review_files"), landing_folder
    )
    exports = watch_exports(
        spark, landing_folder, files_per_batch=file_count // _BACKLOG_BATCHES + 1
    )
    return ExportIngest(spark, scratch_folder(spark, "stream")).catch_up(exports)


def stream_deduplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed's reviews by content, ignoring their ids."""
    return _process_backlog(ReviewDeduplicator, spark, data_dir)


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the feed and return row and linked review counts per table."""
    return _process_backlog(WarehouseLoader, spark, data_dir)


def stream_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's current version, handling late and out-of-order corrections."""
    return _process_backlog(CurrentVersions, spark, data_dir)


def stream_best_wine_per_winery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each winery's top-scoring priced records, including ties."""
    return _process_backlog(WineryLeaders, spark, data_dir)


def stream_value_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review counts and mean points per dollar for every country in the feed."""
    return _process_backlog(ValueByCountry, spark, data_dir)


def stream_daily_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrupt ids, unusable prices, price outliers and late arrivals per publication date."""
    return _process_backlog(DailyLoadMonitor, spark, data_dir)


def _process_backlog(
    job_cls: type[StreamingJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    feed = stream_table(spark, data_dir, "review_feed")
    return job_cls(spark, scratch_folder(spark, "stream")).catch_up(feed)
