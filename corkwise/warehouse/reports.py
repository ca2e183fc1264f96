"""The seven business reports.

Name matching is case- and accent-insensitive, and each group is labelled with its first spelling in
code-point order. A review is excluded from a report if a required join key is null or unmatched.
Reviews are aggregated by key before names are joined, so joins see one row per key and avoid skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkwise.functions.money import exact_mean, format_money
from corkwise.functions.names import name_contains, name_equals, name_key
from corkwise.operators.joins import filter_by_keys, lookup_join
from corkwise.operators.ranking import top_k
from corkwise.operators.tally import Tally
from corkwise.sources.scratch import checkpoint
from corkwise.warehouse.model import Warehouse, geography


def reviews_by_country(warehouse: Warehouse, k: int = 10) -> DataFrame:
    """Return the top `k` countries by review count. Reviews without a region are excluded."""
    counts = _count_by(warehouse.reviews, "region_id").join(
        geography(warehouse), "region_id"
    )
    return _most_reviewed(counts, "country", k)


def top_varieties_in_region(
    warehouse: Warehouse, region: str = "Napa Valley", k: int = 5
) -> DataFrame:
    """Return the `k` most reviewed varieties across all regions with the given name."""
    regions = warehouse.regions.where(name_equals("name", region))
    return _top_varieties(
        warehouse, filter_by_keys(warehouse.reviews, regions, "region_id"), k
    )


def top_varieties_in_country(
    warehouse: Warehouse, country: str = "ARGENTINA", k: int = 5
) -> DataFrame:
    """Return the `k` most reviewed varieties in a country. Blends count as separate varieties."""
    return _top_varieties(warehouse, _reviews_for_country(warehouse, country), k)


def avg_price_by_points(warehouse: Warehouse, country: str = "US") -> DataFrame:
    """Return the formatted mean price per score in a country. Null scores form their own group."""
    priced_reviews = _reviews_for_country(warehouse, country).where(
        F.isnotnull("price")
    )
    mean = exact_mean(F.sum("price"), F.count("*"))
    return (
        priced_reviews.groupBy("points")
        .agg(format_money(mean).alias("avg_price"))
        .orderBy("points")
    )


def priciest_tasters(warehouse: Warehouse, k: int = 5) -> DataFrame:
    """Return the top `k` tasters by mean non-null price, combining each taster's handles."""
    totals = (
        warehouse.reviews.where(F.isnotnull("price"))
        .groupBy("taster_id")
        .agg(F.sum("price").alias("total"), F.count("*").alias("n"))
        .join(warehouse.tasters.withColumnRenamed("name", "taster"), "taster_id")
    )
    mean_prices = _aggregate_by_name(
        totals,
        "taster",
        mean=exact_mean(F.sum("total"), F.sum("n")),
        review_count=F.sum("n"),
    )
    return top_k(mean_prices, k, [F.desc("mean"), "taster"]).select(
        "place", "taster", format_money("mean").alias("avg_price"), "review_count"
    )


def wineries_by_variety_range(
    warehouse: Warehouse, country: str = "ARGENTINA", grape: str = "Malbec", k: int = 5
) -> DataFrame:
    """Return a country's top `k` wineries by number of distinct varieties and blends of a grape."""
    winery_varieties = (
        _reviews_for_variety(warehouse, country, grape)
        .select("winery_id", "variety_id")
        .distinct()
        .join(warehouse.wineries.withColumnRenamed("name", "winery"), "winery_id")
    )
    varieties = warehouse.varieties.select(
        "variety_id", name_key("name").alias("variety")
    )
    winery_varieties = lookup_join(winery_varieties, varieties, ["variety_id"], "inner")
    counts = _aggregate_by_name(
        winery_varieties, "winery", variety_count=F.count_distinct("variety")
    ).drop("name_key")
    return top_k(counts, k, [F.desc("variety_count"), "winery"])


def best_wine_per_winery(
    warehouse: Warehouse, country: str = "ARGENTINA", grape: str = "Malbec"
) -> DataFrame:
    """Return each winery's top-scoring priced wines for a grape and country, including ties.

    Maximum scores are aggregated and joined back, because a window rank would sort all of a large
    winery's reviews in a single task.
    """
    eligible_reviews = _reviews_for_variety(warehouse, country, grape).where(
        F.isnotnull("points") & F.isnotnull("price")
    )
    max_points_by_id = (
        eligible_reviews.groupBy("winery_id")
        .agg(F.max("points").alias("points"), F.count("*").alias("n"))
        .join(warehouse.wineries, "winery_id")
        .withColumn("name_key", name_key("name"))
    )
    max_points_by_name = Tally.from_counts(max_points_by_id).with_group_totals(
        ["name_key"], winery=F.min("name"), best=F.max("points")
    )
    top_scores = max_points_by_name.cells.where("points = best").drop(
        "n", "name", "best"
    )
    wines = eligible_reviews.select("winery_id", "title", "points", "price")
    # A global sort reads its input twice, so checkpoint the join result to avoid a second scan.
    return (
        checkpoint(lookup_join(wines, top_scores, ["winery_id", "points"], "inner"))
        .orderBy("name_key", F.desc("price"), "title")
        .select("winery", "title", "points", format_money("price").alias("price"))
    )


def _count_by(reviews: DataFrame, key: str) -> DataFrame:
    return reviews.groupBy(key).agg(F.count("*").alias("n"))


def _reviews_for_country(warehouse: Warehouse, country: str) -> DataFrame:
    countries = warehouse.countries.where(name_equals("name", country))
    regions = geography(warehouse._replace(countries=countries))
    return filter_by_keys(warehouse.reviews, regions, "region_id")


def _reviews_for_variety(warehouse: Warehouse, country: str, grape: str) -> DataFrame:
    varieties = warehouse.varieties.where(name_contains("name", grape))
    return filter_by_keys(
        _reviews_for_country(warehouse, country), varieties, "variety_id"
    )


def _aggregate_by_name(df: DataFrame, column: str, **measures: Column) -> DataFrame:
    return df.groupBy(name_key(column).alias("name_key")).agg(
        F.min(column).alias(column),
        *[measure.alias(name) for name, measure in measures.items()]
    )


def _most_reviewed(counts: DataFrame, column: str, k: int) -> DataFrame:
    totals = _aggregate_by_name(counts, column, review_count=F.sum("n")).drop(
        "name_key"
    )
    return top_k(totals, k, [F.desc("review_count"), column])


def _top_varieties(warehouse: Warehouse, reviews: DataFrame, k: int) -> DataFrame:
    varieties = warehouse.varieties.withColumnRenamed("name", "variety")
    return _most_reviewed(
        _count_by(reviews, "variety_id").join(varieties, "variety_id"), "variety", k
    )
