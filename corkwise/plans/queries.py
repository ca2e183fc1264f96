"""Entry points that run the CSV jobs on exports archived in a data folder's `review_files` table.

Extracted exports and job outputs are written to new folders under `spark.checkpoint.dir`.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkwise.plans.chart_job import read_point_layers, write_chart_tables
from corkwise.plans.warehouse_job import load_and_report, load_warehouse, stack_reports
from corkwise.schemas import RAW_COLUMNS
from corkwise.sources.archive import restore_exports
from corkwise.sources.exports import file_id, read_for_analysis, read_staging_records
from corkwise.sources.scratch import scratch_folder
from corkwise.sources.tables import create_local_table
from corkwise.sources.versioned import VersionedTable


def read_csv_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the exports into an all-string staging table and return the well-formed records."""
    records = read_staging_records(spark, restore_exports(spark, data_dir))
    staged = VersionedTable(spark, scratch_folder(spark, "staging")).replace(records)
    return staged.where(F.isnull("malformed_record")).select(file_id(), *RAW_COLUMNS)


def read_csv_for_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exports using their headers, with missing values as null and measures as numbers."""
    quarantine = VersionedTable(spark, scratch_folder(spark, "malformed_records"))
    records = read_for_analysis(spark, restore_exports(spark, data_dir), quarantine)
    return records.select(file_id(), *RAW_COLUMNS)


def csv_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a warehouse from the exports and return the row counts of each step and table."""
    result = load_warehouse(
        spark, restore_exports(spark, data_dir), *_new_target(spark)
    )
    return create_local_table(
        spark, result.counts.items(), "item string, row_count long"
    )


def csv_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a warehouse from the exports and return its seven reports as one table."""
    input_folder = restore_exports(spark, data_dir)
    return stack_reports(load_and_report(spark, input_folder, *_new_target(spark)))


def csv_to_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the exports, write the five chart tables and return a summary of each."""
    input_folder = restore_exports(spark, data_dir)
    return write_chart_tables(spark, input_folder, scratch_folder(spark, "charts"))


def csv_to_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the exports, write the chart tables and point layers, and return the point layers."""
    output_folder = scratch_folder(spark, "charts")
    write_chart_tables(
        spark, restore_exports(spark, data_dir), output_folder, with_points=True
    )
    return read_point_layers(spark, output_folder)


def _new_target(spark: SparkSession) -> tuple[str, str]:
    return f"reviews_{uuid.uuid4().hex}", scratch_folder(spark, "warehouse")
