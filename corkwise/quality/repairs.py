"""Suggested repairs for reviews that the two pipelines drop, misparse or double-count.

Each function only returns suggestions. No repairs are applied, so reports are unaffected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkwise.analysis.cleaning import parse_reviews
from corkwise.functions.hashing import FINGERPRINT, fingerprint
from corkwise.functions.names import trimmed_name
from corkwise.functions.parsing import is_valid_id, lenient_number
from corkwise.operators.joins import Lookup, lookup_join
from corkwise.schemas import CONTENT_COLUMNS, RAW_COLUMNS
from corkwise.sources.scratch import checkpoint
from corkwise.warehouse.model import Warehouse, geography


def realign_broken_records(raw: DataFrame) -> DataFrame:
    """Return the trailing fragments of records split inside `description`, with fields realigned.

    A fragment starts with the rest of the description, so every field is shifted two columns left.
    The warehouse drops it, and the analysis reads its designation as a country. It is detected by a
    corrupt id, a numeric description, a non-numeric score and two blank trailing fields.
    """
    shift = RAW_COLUMNS.index("description")
    is_fragment = (
        ~is_valid_id(F.col("id"))
        & lenient_number(F.col("description")).isNotNull()
        & lenient_number(F.col("points")).isNull()
    )
    for column in RAW_COLUMNS[-shift:]:
        is_fragment &= trimmed_name(column).isNull()
    return (
        raw.where(is_fragment).select(*RAW_COLUMNS[:-shift]).toDF(*RAW_COLUMNS[shift:])
    )


def find_unpriced_duplicates(raw: DataFrame) -> DataFrame:
    """Find reviews with a null price that match a priced review on all other content columns.

    Cleaning keeps both and imputes the median price, so the wine is counted twice, once at the
    wrong price. `lowest_price` and `highest_price` come from the matching priced reviews.
    """
    match_cols = [column for column in CONTENT_COLUMNS if column != "price"]
    output_cols = ("title", "winery", "points")
    reviews = parse_reviews(raw).select(fingerprint(*match_cols), *output_cols, "price")
    unpriced = reviews.where(F.isnull("price")).drop("price").distinct()
    price_ranges = (
        reviews.where(F.isnotnull("price"))
        .groupBy(FINGERPRINT)
        .agg(
            F.min("price").alias("lowest_price"), F.max("price").alias("highest_price")
        )
    )
    return unpriced.join(price_ranges, [FINGERPRINT]).drop(FINGERPRINT)


def suggest_missing_countries(
    warehouse: Warehouse, min_share: float = 0.9
) -> DataFrame:
    """Suggest a country for stored reviews that do not join to one, which country reports omit.

    A country is suggested if it accounts for at least `min_share` of the winery's `placed_reviews`.
    This excludes winery names shared by producers in several countries.
    """
    country_lookup = Lookup(
        geography(warehouse).select("region_id", "country_id"), ["region_id"]
    )
    reviews = country_lookup.join(warehouse.reviews.where(F.isnotnull("winery_id")))
    counts = (
        reviews.where(F.isnotnull("country_id"))
        .groupBy("winery_id", "country_id")
        .count()
    )
    top_countries = counts.groupBy("winery_id").agg(
        F.min(F.struct(-F.col("count"), "country_id"))["country_id"].alias(
            "country_id"
        ),
        F.sum("count").alias("placed_reviews"),
        (F.max("count") / F.sum("count")).alias("share"),
    )
    dominant_countries = checkpoint(top_countries.where(F.col("share") >= min_share))
    unmatched = reviews.where(F.isnull("country_id")).select("review_id", "winery_id")
    suggestions = lookup_join(unmatched, dominant_countries, ["winery_id"], "inner")
    return lookup_join(suggestions, warehouse.countries, ["country_id"]).selectExpr(
        "review_id",
        "winery_id",
        "country_id",
        "name AS country",
        "placed_reviews",
        "share",
    )
