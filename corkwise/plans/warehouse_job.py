"""Rebuild the warehouse from a folder of CSV exports and run the seven business reports."""

import logging
from collections import Counter
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkwise.session import run_concurrently
from corkwise.sources.exports import CORRUPT_ID, LOADABLE, read_staging_records
from corkwise.sources.tables import union_all
from corkwise.sources.versioned import FULL, write_parquet
from corkwise.warehouse import reports
from corkwise.warehouse.constraints import check_constraints, enforce_constraints
from corkwise.warehouse.database import ReviewDatabase, UnusableTargetError
from corkwise.warehouse.load import WarehouseStore
from corkwise.warehouse.model import Warehouse, row_counts

log = logging.getLogger(__name__)

# Maps each column of the stacked output to its source columns in the individual reports.
_STACKED_COLUMNS = {
    "place": ("place",),
    "name": ("country", "variety", "taster", "winery"),
    "title": ("title",),
    "points": ("points",),
    "price": ("avg_price", "price"),
    "n": ("review_count", "variety_count"),
}


@dataclass(frozen=True)
class FinishedLoad:
    """Loaded tables and row counts for `staged`, `malformed`, `corrupt_id` and each table."""

    warehouse: Warehouse
    counts: dict[str, int]


def _setting(default: str | int, help_text: str) -> Any:
    return field(default=default, metadata={"help": help_text})


@dataclass(frozen=True)
class ReportSettings:
    """Filter values and top-N limits for the seven reports."""

    region: str = _setting("Napa Valley", "region whose varieties are ranked")
    price_country: str = _setting("US", "country whose prices are averaged by score")
    grape_country: str = _setting(
        "ARGENTINA", "country whose varieties and wineries are ranked"
    )
    grape: str = _setting(
        "Malbec", "text that the varieties of the winery reports contain"
    )
    top_countries: int = _setting(10, "countries to list")
    top_varieties: int = _setting(5, "varieties to list")
    top_tasters: int = _setting(5, "tasters to list")
    top_wineries: int = _setting(5, "wineries to list")


def load_warehouse(
    spark: SparkSession,
    input_folder: str,
    database: str,
    location: str | None = None,
    keep_others: bool = False,
) -> FinishedLoad:
    """Rebuild `database` from the exports: stage, purge, load, validate and publish.

    Files are written to a new version under `location`, by default `<database>.files` in Spark's
    warehouse directory. No warehouse rows are visible until the load is valid and complete.
    Rerunning after an interruption at any step produces the same tables, including keys.
    `keep_others` allows the database to contain unrelated tables and leaves them untouched.
    """
    records = read_staging_records(spark, input_folder)
    target = ReviewDatabase(spark, database)
    store = WarehouseStore(spark, location or default_location(spark, database))
    target.recreate(store.path, keep_others)
    with store.new_version("rebuild", FULL) as path:
        staged_records = target.stage(records, f"{path}/staging")
        target.purge_corrupt_ids()
        warehouse = store.write_tables(
            target.table("staging"), path, records=staged_records
        )
        _, record_counts, table_counts = run_concurrently(
            spark,
            partial(_validate, warehouse, f"{path}/constraint_report"),
            partial(_record_counts, staged_records),
            partial(row_counts, warehouse),
        )
    target.publish(store.current())
    counts = record_counts | table_counts
    log.info("Loaded %s: %s", database, counts)
    return FinishedLoad(warehouse, counts)


def default_location(spark: SparkSession, database: str) -> str:
    """Return a path under Spark's warehouse directory, rejecting its local default on a cluster."""
    parent = spark.conf.get("spark.sql.warehouse.dir")
    is_unset = parent.startswith("file:") and parent.rstrip("/").endswith(
        "/spark-warehouse"
    )
    if is_unset and not spark.sparkContext.master.startswith("local"):
        raise UnusableTargetError(
            f"Executors do not share {parent}; give the warehouse a location"
        )
    return f"{parent}/{database}.files"


def run_reports(
    warehouse: Warehouse, settings: ReportSettings = ReportSettings()
) -> dict[str, DataFrame]:
    """Run the seven reports on `warehouse` and return the results keyed by report name."""
    country = settings.grape_country
    grape = settings.grape
    report_args = {
        reports.reviews_by_country: [settings.top_countries],
        reports.top_varieties_in_region: [settings.region, settings.top_varieties],
        reports.avg_price_by_points: [settings.price_country],
        reports.priciest_tasters: [settings.top_tasters],
        reports.top_varieties_in_country: [country, settings.top_varieties],
        reports.wineries_by_variety_range: [country, grape, settings.top_wineries],
        reports.best_wine_per_winery: [country, grape],
    }
    jobs = {
        func.__name__: partial(func, warehouse, *args)
        for func, args in report_args.items()
    }
    return dict(
        zip(jobs, run_concurrently(warehouse.reviews.sparkSession, *jobs.values()))
    )


def load_and_report(
    spark: SparkSession,
    input_folder: str,
    database: str,
    location: str | None = None,
    settings: ReportSettings = ReportSettings(),
) -> dict[str, DataFrame]:
    """Rebuild the warehouse and run the seven reports on the version just loaded."""
    return run_reports(
        load_warehouse(spark, input_folder, database, location).warehouse, settings
    )


def stack_reports(results: dict[str, DataFrame]) -> DataFrame:
    """Union all reports into one DataFrame, filling missing columns with null."""
    renames = {
        source: target
        for target, sources in _STACKED_COLUMNS.items()
        for source in sources
    }
    labelled_dfs = [
        df.withColumnsRenamed(renames).withColumn("report", F.lit(name))
        for name, df in results.items()
    ]
    return union_all(labelled_dfs).select("report", *_STACKED_COLUMNS)


def _record_counts(records: DataFrame) -> dict[str, int]:
    by_status = Counter(dict(records.groupBy("status").count().collect()))
    staged = by_status[LOADABLE] + by_status[CORRUPT_ID]
    malformed = by_status.total() - staged
    return {
        "staged": staged,
        "malformed": malformed,
        "corrupt_id": by_status[CORRUPT_ID],
    }


def _validate(warehouse: Warehouse, report_path: str) -> None:
    """Write the constraint report alongside the load and fail on key constraint violations."""
    enforce_constraints(write_parquet(check_constraints(warehouse), report_path))
