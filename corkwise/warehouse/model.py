"""The snowflake schema: six dimension tables and one fact table of reviews.

Reviews have no country key. They join to countries through regions and provinces, so a review
without a region has no country.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkwise.operators.joins import Lookup
from corkwise.schemas import WAREHOUSE_SCHEMAS
from corkwise.session import map_concurrently
from corkwise.sources.tables import read_table, union_all

NAME_COLUMNS = (
    "country",
    "province",
    "region",
    "variety",
    "taster",
    "twitter_handle",
    "winery",
)


class Warehouse(NamedTuple):
    """The seven warehouse tables, with schemas defined in `corkwise.schemas`."""

    countries: DataFrame
    provinces: DataFrame
    regions: DataFrame
    varieties: DataFrame
    tasters: DataFrame
    wineries: DataFrame
    reviews: DataFrame


def read_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Read all warehouse tables from `data_dir`."""
    return Warehouse(
        **{table: read_table(spark, data_dir, table) for table in WAREHOUSE_SCHEMAS}
    )


def primary_key(table: str) -> str:
    """Return a table's primary key column name. Foreign keys referencing it use the same name."""
    return WAREHOUSE_SCHEMAS[table].names[0]


def highest_key(df: DataFrame) -> int:
    """Return the maximum value of the first column, or 0 if the DataFrame is empty."""
    return df.agg(F.max(df.columns[0])).first()[0] or 0


def geography(warehouse: Warehouse, how: str = "inner") -> DataFrame:
    """Join regions to their provinces and countries, returning the key and name of each.

    An `inner` join drops regions with no province or country; a `left` join keeps them with nulls.
    """
    return (
        warehouse.regions.withColumnRenamed("name", "region")
        .join(
            warehouse.provinces.withColumnRenamed("name", "province"),
            "province_id",
            how,
        )
        .join(
            warehouse.countries.withColumnRenamed("name", "country"), "country_id", how
        )
    )


def flatten(warehouse: Warehouse) -> DataFrame:
    """Denormalize to exactly one row per review, replacing foreign keys with dimension names."""
    dims = {
        "region_id": geography(warehouse, "left").drop("province_id", "country_id"),
        "variety_id": warehouse.varieties.withColumnRenamed("name", "variety"),
        "taster_id": warehouse.tasters.withColumnRenamed("name", "taster"),
        "winery_id": warehouse.wineries.withColumnRenamed("name", "winery"),
    }
    df = warehouse.reviews
    spark = warehouse.reviews.sparkSession
    *small_lookups, wineries = map_concurrently(
        spark, lambda key: Lookup(dims[key], [key]), dims
    )
    for lookup in small_lookups:
        df = lookup.join(df)
    # Only wineries scale with review volume, so only they are likely to be too large to broadcast.
    df = wineries.join_wide(df)
    return df.select(
        *[c for c in warehouse.reviews.columns if c not in dims], *NAME_COLUMNS
    )


def row_counts(warehouse: Warehouse) -> dict[str, int]:
    """Return the row count of each table."""
    table_tags = union_all(
        df.selectExpr(f"{i} AS table_no") for i, df in enumerate(warehouse)
    )
    counts = dict(table_tags.groupBy("table_no").count().collect())
    return {table: counts.get(i, 0) for i, table in enumerate(warehouse._fields)}


def linked_review_counts(warehouse: Warehouse) -> dict[str, int]:
    """For each table, count the reviews whose keys resolve to one of its rows."""
    marked_dims = {
        table: df.withColumn("name", F.lit("found"))
        for table, df in warehouse._asdict().items()
        if table != "reviews"
    }
    count_columns = (
        "country",
        "province",
        "region",
        "variety",
        "taster",
        "winery",
        "review_id",
    )
    counts = (
        flatten(warehouse._replace(**marked_dims))
        .agg(*map(F.count, count_columns))
        .first()
    )
    return dict(zip(warehouse._fields, counts))
