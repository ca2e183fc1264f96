"""Reports that cover every region, country or winery in one run. Members are identified by key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corkwise.functions.money import exact_mean
from corkwise.operators.joins import lookup_join
from corkwise.operators.quantiles import quantiles
from corkwise.operators.ranking import top_k_per_group, with_rank
from corkwise.operators.tally import Tally
from corkwise.warehouse.model import Warehouse, geography

# Matches a year from 1900 to 2099 as a space-delimited token.
_VINTAGE = "(?<![^ ])(?:19|20)[0-9]{2}(?![^ ])"


def top_varieties_every_region(warehouse: Warehouse, k: int = 5) -> DataFrame:
    """Return each region's `k` most reviewed varieties, with their share of all its reviews."""
    counts = warehouse.reviews.groupBy("region_id", "variety_id").agg(
        F.count("*").alias("n")
    )
    varieties = warehouse.varieties.withColumnRenamed("name", "variety")
    variety_counts = lookup_join(
        counts.where(F.isnotnull("region_id")), varieties, ["variety_id"], "inner"
    )
    with_totals = Tally.from_counts(variety_counts).with_group_totals(
        ["region_id"], total=F.sum("n")
    )
    top_varieties = top_k_per_group(
        with_totals.cells, k, [F.desc("n"), "variety", "variety_id"], ["region_id"]
    )
    return top_varieties.join(warehouse.regions, "region_id").select(
        "region_id",
        "place",
        F.col("name").alias("region"),
        "variety",
        F.col("n").alias("review_count"),
        (F.col("n") / F.col("total")).alias("share"),
    )


def price_by_points_every_country(warehouse: Warehouse) -> DataFrame:
    """Return the exact mean price per country and score, with the global mean for that score."""
    priced_reviews = _join_geography(
        warehouse, warehouse.reviews.where(F.isnotnull("price")), "country"
    )
    country_totals = priced_reviews.groupBy("country", "points").agg(
        F.count("*").alias("n"), F.sum("price").alias("total")
    )
    with_world_totals = Tally.from_counts(country_totals).with_group_totals(
        ["points"], world_n=F.sum("n"), world_total=F.sum("total")
    )
    return with_world_totals.cells.select(
        "country",
        "points",
        F.col("n").alias("review_count"),
        exact_mean(F.col("total"), F.col("n")).alias("avg_price"),
        exact_mean(F.col("world_total"), F.col("world_n")).alias("world_avg_price"),
    )


def rank_reviews_within_winery(reviews: DataFrame) -> DataFrame:
    """Rank scored reviews within each winery and compute the gap to the winery's top score."""
    ranked = with_rank(
        reviews.select("review_id", "winery_id", "points"), "points", ["winery_id"]
    )
    return ranked.select(
        "review_id",
        "winery_id",
        "points",
        F.col("rank").alias("score_rank"),
        F.col("group_size").alias("winery_reviews"),
        (F.col("best_score").cast("long") - F.col("points")).alias("points_behind"),
    )


def geography_rollup(warehouse: Warehouse) -> DataFrame:
    """Roll up review counts, exact winery counts and means by region, province, country, world."""
    levels = ("country_id", "province_id", "region_id")
    per_winery = warehouse.reviews.groupBy("region_id", "winery_id").agg(
        F.count("*").alias("n"),
        F.count("points").alias("scored"),
        F.sum("points").alias("points"),
        F.count("price").alias("priced"),
        F.sum("price").alias("price"),
    )
    # A rollup of empty input has no grand total, so always add a row with a zero count.
    zero_row = per_winery.sparkSession.range(1).select(F.lit(0).alias("n"))
    with_geography = _join_geography(warehouse, per_winery, *levels).unionByName(
        zero_row, allowMissingColumns=True
    )
    level = F.lit(["region", "province", "country", "world"])[
        F.bit_count(F.grouping_id())
    ]
    summary = with_geography.rollup(*levels).agg(
        level.alias("geo_level"),
        F.sum("n").alias("review_count"),
        F.count_distinct("winery_id").alias("winery_count"),
        F.try_divide(F.sum("points"), F.sum("scored")).alias("avg_points"),
        F.try_divide(F.sum("price").cast("double"), F.sum("priced")).alias("avg_price"),
    )
    return summary.where("review_count > 0 OR geo_level = 'world'").select(
        "geo_level", *levels, "review_count", "winery_count", "avg_points", "avg_price"
    )


def namesake_wineries(warehouse: Warehouse) -> DataFrame:
    """Find wineries reviewed in several countries, a sign the load merged same-name wineries."""
    with_country = _join_geography(
        warehouse, warehouse.reviews.where(F.isnotnull("winery_id")), "country_id"
    )
    counts = Tally.of(with_country, "winery_id", "country_id").with_group_totals(
        ["winery_id"], n_countries=F.count("*"), total=F.sum("n")
    )
    multi_country_wineries = counts.cells.where("n_countries > 1").join(
        warehouse.wineries.withColumnRenamed("name", "winery"), "winery_id"
    )
    return lookup_join(
        multi_country_wineries, warehouse.countries, ["country_id"]
    ).select(
        "winery_id",
        "country_id",
        "winery",
        F.col("name").alias("country"),
        F.col("n").alias("review_count"),
        "n_countries",
        (F.col("n") / F.col("total")).alias("share"),
    )


def _join_geography(warehouse: Warehouse, df: DataFrame, *columns: str) -> DataFrame:
    """Add the given `geography` columns, dropping rows whose region resolves to no country."""
    region_lookup = geography(warehouse).select(*dict.fromkeys(("region_id", *columns)))
    return lookup_join(df, region_lookup, ["region_id"], "inner")


def vintage_chart(warehouse: Warehouse) -> DataFrame:
    """Summarize scored reviews by region and vintage, taken as the first year in the title.

    Each vintage gets its mean score, median price and rank within the region. Ties share a rank.
    """
    vintage = F.regexp_extract("title", _VINTAGE, 0).try_cast("int").alias("vintage")
    with_vintage = warehouse.reviews.select("region_id", vintage, "points", "price")
    group_keys = ["region_id", "vintage"]
    by_price = with_vintage.dropna(subset=[*group_keys, "points"]).groupBy(
        *group_keys, "price"
    )
    price_counts = Tally.from_counts(
        by_price.agg(F.count("*").alias("n"), F.sum("points").alias("total"))
    )
    vintages = price_counts.cells.groupBy(*group_keys).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    vintages = vintages.join(
        quantiles(price_counts, "price", {"median": 0.5}, group_keys),
        group_keys,
        "left",
    )
    # A region has at most 200 vintages. Rank means as decimals so that distinct values never tie.
    region_window = Window.partitionBy("region_id")
    rank_window = region_window.orderBy(
        (F.col("total").cast("decimal(38,22)") / F.col("n")).desc()
    )
    return vintages.join(warehouse.regions, "region_id").select(
        *group_keys,
        F.col("name").alias("region"),
        F.col("n").alias("review_count"),
        (F.col("total") / F.col("n")).alias("avg_points"),
        F.col("median").alias("median_price"),
        (F.sum("total").over(region_window) / F.sum("n").over(region_window)).alias(
            "region_avg_points"
        ),
        F.rank().over(rank_window).alias("vintage_rank"),
    )
