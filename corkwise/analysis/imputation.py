"""Cleaning impact metrics and alternative strategies for imputing missing prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkwise.analysis.charts import IN_SEGMENT, PRICE_CAP, Segment, is_within_cap
from corkwise.analysis.cleaning import (
    CleanReviews,
    content_columns,
    deduplicate_reviews,
    fill_measures,
    count_null_columns,
)
from corkwise.operators.joins import Lookup
from corkwise.operators.quantiles import medians, quantiles
from corkwise.operators.tally import Tally, row_count, weighted_mean
from corkwise.schemas import CONTENT_COLUMNS, MEASURES
from corkwise.session import map_concurrently
from corkwise.sources.scratch import checkpoint
from corkwise.sources.tables import create_local_table
from corkwise.sources.versioned import VersionedTable

# Grouping keys for median price imputation, ordered from most to least specific.
_FALLBACK_GROUP_KEYS = {"segment": ("country", "variety"), "country": ("country",)}


def summary_columns(segment: Segment = Segment()) -> list[Column]:
    """Return the grouping columns to pass to `CleanReviews.of` for `cleaning_summary`."""
    return [segment.flag(), count_null_columns(CONTENT_COLUMNS).alias("gaps")]


def cleaning_summary(cleaned: CleanReviews, cap: float = PRICE_CAP) -> DataFrame:
    """Return one row with input and output shapes, duplicates, nulls, medians and chart counts."""

    def weighted_sum(value: Column) -> Column:
        return F.coalesce(F.sum(F.col("n") * value), F.lit(0))

    rows_in = F.coalesce(F.sum("raw_rows"), F.lit(0))
    return cleaned.tally.cells.agg(
        rows_in.alias("rows_in"),
        F.lit(len(cleaned.raw.columns)).alias("columns_in"),
        (rows_in - row_count()).alias("duplicates"),
        row_count().alias("rows_out"),
        F.lit(len(content_columns(cleaned.raw))).alias("columns_out"),
        weighted_sum(F.col("gaps")).alias("missing_before"),
        weighted_sum(count_null_columns(MEASURES)).alias("missing_after"),
        *[
            F.lit(cleaned.medians[c]).cast("double").alias(f"median_{c}")
            for c in MEASURES
        ],
        row_count(is_within_cap(cap)).alias("rows_within_cap"),
        row_count(F.col(IN_SEGMENT)).alias("segment_rows"),
    )


def imputation_and_cap_impact(raw_df: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """Return each country's mean price as observed, after imputation, and then within the cap."""
    cleaned = CleanReviews.of(raw_df, "country")
    counts_df = cleaned.fill(
        cleaned.observed.cells.withColumn("observed", F.col("price"))
    )
    return counts_df.groupBy("country").agg(
        row_count().alias("n"),
        row_count(F.isnull("observed")).alias("n_filled"),
        row_count(~is_within_cap(cap)).alias("n_above_cap"),
        weighted_mean(F.col("observed")).alias("mean_observed"),
        weighted_mean(F.col("price")).alias("mean_filled"),
        weighted_mean(F.when(is_within_cap(cap), F.col("price"))).alias("mean_capped"),
    )


def impute_price_by_segment(raw_df: DataFrame) -> DataFrame:
    """Deduplicate reviews, impute missing prices and record each price's `price_source`.

    A null price gets the exact median of the observed prices for its country and variety, falling
    back to the country median and then the global median. Null join keys never match.
    """
    reviews_df = checkpoint(
        deduplicate_reviews(raw_df, "title", "country", "variety", "price")
    )
    observed = Tally.of(
        reviews_df.where(F.isnotnull("price")), "country", "variety", "price"
    )

    def build_median_lookup(level: str) -> Lookup:
        keys = _FALLBACK_GROUP_KEYS[level]
        return Lookup(
            checkpoint(quantiles(observed, "price", {f"{level}_price": 0.5}, keys)),
            keys,
        )

    for lookup in map_concurrently(
        raw_df.sparkSession, build_median_lookup, _FALLBACK_GROUP_KEYS
    ):
        reviews_df = lookup.join(reviews_df)
    price_source = F.when(F.isnotnull("price"), "observed")
    for level in _FALLBACK_GROUP_KEYS:
        price_source = price_source.when(F.isnotnull(f"{level}_price"), level)
    global_median = F.lit(medians(observed, ["price"])["price"])
    return reviews_df.select(
        "title",
        "country",
        "variety",
        F.coalesce(
            "price",
            *[f"{level}_price" for level in _FALLBACK_GROUP_KEYS],
            global_median,
        ).alias("price"),
        price_source.otherwise("global").alias("price_source"),
    )


def fill_with_approximate_medians(
    raw_df: DataFrame, target: VersionedTable, accuracy: int = 10_000
) -> DataFrame:
    """Write deduplicated reviews with score and price imputed, and return the fill values.

    Medians are estimated from fixed-size sketches, with a relative rank error of at most
    1/`accuracy`.
    """
    agg_exprs = [
        F.struct(
            F.count(c), F.count_if(F.isnull(c)), F.percentile_approx(c, 0.5, accuracy)
        )
        for c in MEASURES
    ]
    stats = dict(
        zip(MEASURES, deduplicate_reviews(raw_df, *MEASURES).agg(*agg_exprs).first())
    )
    fill_values = {column: median for column, (_, _, median) in stats.items()}
    target.replace(fill_measures(deduplicate_reviews(raw_df), fill_values))
    return create_local_table(
        raw_df.sparkSession,
        [(column, *summary) for column, summary in stats.items()],
        "column_name string, n_present long, n_missing long, fill_value double",
    )
