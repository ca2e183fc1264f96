"""Entry points for running warehouse loads and reports on the tables in a data folder.

Loads write to a new folder under `spark.checkpoint.dir` and do not modify the data folder.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkwise.schemas import WAREHOUSE_SCHEMAS
from corkwise.session import map_concurrently
from corkwise.sources.scratch import scratch_folder
from corkwise.sources.tables import read_table, with_origin
from corkwise.sources.versioned import VersionedTable, write_parquet
from corkwise.warehouse import (
    breakdowns,
    constraints,
    dimensions,
    history,
    load,
    repair,
    reports,
)
from corkwise.warehouse.branches import Branch
from corkwise.warehouse.database import ReviewDatabase
from corkwise.warehouse.dimensions import Dimension
from corkwise.warehouse.model import NAME_COLUMNS, flatten, highest_key, read_warehouse


def purge_corrupt_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage `raw_reviews`, delete the rows whose id is not all digits, and return the table."""
    folder = scratch_folder(spark, "staging")
    database = ReviewDatabase(spark, f"reviews_{uuid.uuid4().hex}")
    database.recreate(folder)
    database.stage(read_table(spark, data_dir, "raw_reviews"), f"{folder}/staging")
    database.purge_corrupt_ids()
    return database.staged_rows()


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all seven tables from `raw_reviews` and return the denormalized fact table."""
    store = load.WarehouseStore(spark, scratch_folder(spark, "warehouse"))
    return flatten(
        store.rebuild(with_origin(read_table(spark, data_dir, "raw_reviews")))
    )


def dim_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension from `raw_reviews`, with uppercase names."""
    return _build_root_dimension(spark, data_dir, dimensions.COUNTRIES)


def dim_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the province dimension from `raw_reviews`, with one row per country and name."""
    countries, provinces = _write_dimension_hierarchy(
        spark, data_dir, dimensions.PROVINCES
    )
    joined = provinces.join(
        countries.withColumnRenamed("name", "country"), "country_id"
    )
    return joined.select("province_id", "country", "name")


def dim_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension from `raw_reviews` rows that also have a province and country."""
    countries, provinces, regions = _write_dimension_hierarchy(
        spark, data_dir, dimensions.REGIONS
    )
    return (
        regions.join(provinces.withColumnRenamed("name", "province"), "province_id")
        .join(countries.withColumnRenamed("name", "country"), "country_id")
        .select("region_id", "country", "province", "name")
    )


def dim_varieties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the variety dimension (grapes and blends) from `raw_reviews`."""
    return _build_root_dimension(spark, data_dir, dimensions.VARIETIES)


def dim_tasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per taster name and handle in `raw_reviews`; empty and null handles differ."""
    return _build_root_dimension(spark, data_dir, dimensions.TASTERS)


def dim_wineries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the winery dimension from `raw_reviews`, deduplicated by name across countries."""
    return _build_root_dimension(spark, data_dir, dimensions.WINERIES)


def number_staged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless surrogate keys to `raw_reviews`, starting after the maximum existing key."""
    max_key = highest_key(read_table(spark, data_dir, "reviews"))
    staged = read_table(spark, data_dir, "raw_reviews").select("id", "title")
    return load.number_in_id_order(staged, after=max_key)


def insert_ignore_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's countries and varieties into copies of both tables, flagging new rows."""
    feed = read_table(spark, data_dir, "review_feed")

    def merge_dimension(dimension: Dimension) -> DataFrame:
        existing = read_table(spark, data_dir, dimension.table)
        table = VersionedTable(
            spark, scratch_folder(spark, dimension.table), existing.schema
        )
        table.replace(existing)
        load.insert_ignore(table, dimension, feed)
        is_new = F.col(dimension.key) > highest_key(existing)
        return table.read().select(
            F.lit(dimension.table).alias("table_name"),
            "name",
            is_new.alias("is_new"),
            F.when(~is_new, F.col(dimension.key)).alias("stored_id"),
            F.col(dimension.key).alias("member_id"),
        )

    target_dims = [dimensions.COUNTRIES, dimensions.VARIETIES]
    countries, varieties = map_concurrently(spark, merge_dimension, target_dims)
    return countries.unionByName(varieties)


def append_feed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a copy of the stored warehouse and return the appended reviews."""
    store = load.WarehouseStore(spark, scratch_folder(spark, "warehouse"))
    store.copy_from(read_warehouse(spark, data_dir))
    feed = with_origin(read_table(spark, data_dir, "review_feed"))
    appended = store.append(feed, label="review_feed")
    denormalized = flatten(store.read()._replace(reviews=appended))
    return denormalized.select(
        "review_id", "delivery_id", "points", "price", *NAME_COLUMNS
    )


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the warehouse without duplicates or orphan keys and return its reviews."""
    store = load.WarehouseStore(spark, scratch_folder(spark, "warehouse"))
    return repair.repair(read_warehouse(spark, data_dir), store)


def review_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's SCD Type 2 review history, with validity intervals and changed columns."""
    table = VersionedTable(spark, scratch_folder(spark, "review_versions"))
    return table.replace(
        history.version_history(read_table(spark, data_dir, "review_feed"))
    )


def flatten_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored warehouse as one denormalized table and return it."""
    export_table = VersionedTable(spark, scratch_folder(spark, "wide_reviews"))
    return export_table.replace(flatten(read_warehouse(spark, data_dir)))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each key, name and length constraint in the stored warehouse."""
    return constraints.check_constraints(read_warehouse(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign key values that match no parent row and need repair."""
    return constraints.orphan_keys(read_warehouse(spark, data_dir))


def reviews_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries with the most reviews."""
    return reports.reviews_by_country(read_warehouse(spark, data_dir))


def top_varieties_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most reviewed varieties in Napa Valley."""
    return reports.top_varieties_in_region(read_warehouse(spark, data_dir))


def avg_price_by_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price of US wines by score."""
    return reports.avg_price_by_points(read_warehouse(spark, data_dir))


def priciest_tasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five tasters by average price of the wines they review."""
    return reports.priciest_tasters(read_warehouse(spark, data_dir))


def top_varieties_in_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most reviewed varieties in Argentina."""
    return reports.top_varieties_in_country(read_warehouse(spark, data_dir))


def wineries_by_variety_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five Argentine wineries with the most distinct Malbec varieties and blends."""
    return reports.wineries_by_variety_range(read_warehouse(spark, data_dir))


def best_wine_per_winery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Argentine winery's top-scoring Malbecs and their prices, including ties."""
    return reports.best_wine_per_winery(read_warehouse(spark, data_dir))


def top_varieties_every_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most reviewed varieties per region."""
    return breakdowns.top_varieties_every_region(read_warehouse(spark, data_dir))


def price_by_points_every_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price by country and score, with the global average for that score."""
    return breakdowns.price_by_points_every_country(read_warehouse(spark, data_dir))


def rank_reviews_within_winery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank scored reviews within each winery; ties share a rank."""
    return breakdowns.rank_reviews_within_winery(read_table(spark, data_dir, "reviews"))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counts and averages to the region, province, country and world levels."""
    return breakdowns.geography_rollup(read_warehouse(spark, data_dir))


def namesake_wineries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored wineries whose reviews span multiple countries."""
    return breakdowns.namesake_wineries(read_warehouse(spark, data_dir))


def vintage_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average score, median price and rank of each vintage per region."""
    return breakdowns.vintage_chart(read_warehouse(spark, data_dir))


def _read_staged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.drop_corrupt_ids(read_table(spark, data_dir, "raw_reviews"))


def _build_root_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    """Build the table for a dimension that has no parent."""
    spellings = dimensions.aggregate_spellings(
        _read_staged_reviews(spark, data_dir), dimension
    )
    members = dimensions.build_members(spellings, dimension)
    return members.select(*WAREHOUSE_SCHEMAS[dimension.table].names)


def _write_dimension_hierarchy(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> list[DataFrame]:
    """Write the tables for a dimension and its ancestors, and return them root first."""
    folder = scratch_folder(spark, "dimensions")
    tables = Branch.of(dimension, _read_staged_reviews(spark, data_dir)).new_rows()
    return [write_parquet(df, f"{folder}/{table}") for table, df in tables.items()]
