"""Price and score distributions of cleaned reviews: box plots, IQR outliers and value rankings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkwise.analysis.charts import (
    IN_SEGMENT,
    PRICE_CAP,
    SCORE_BINS,
    Segment,
    capped_by_top_tasters,
    is_within_cap,
)
from corkwise.analysis.cleaning import UNKNOWN, CleanReviews, deduplicate_reviews
from corkwise.functions.hashing import FINGERPRINT, uniform_hash
from corkwise.operators.distributions import histogram
from corkwise.operators.quantiles import find_outliers, box_stats, iterate_upper_fences
from corkwise.operators.ranking import top_k_per_group
from corkwise.operators.tally import Tally
from corkwise.schemas import MEASURES
from corkwise.sources.scratch import checkpoint
from corkwise.sources.tables import create_local_table

# Densities below this threshold come from the far tail of a kernel and are reported as zero.
_NEGLIGIBLE_DENSITY = 1e-12


def iterated_price_fence(tally: Tally) -> DataFrame:
    """Remove prices above the upper IQR fence until none remain; return one row per iteration."""
    iterations = [
        (i, *fence)
        for i, fence in enumerate(iterate_upper_fences(tally, "price"), start=1)
    ]
    schema = "round_no int, n long, q1 double, q3 double, fence double, n_removed long"
    return create_local_table(tally.cells.sparkSession, iterations, schema)


def price_box_by_winery(tally: Tally) -> DataFrame:
    """Return exact box plot statistics of uncapped prices for each known winery."""
    return box_stats(tally.where(F.col("winery") != UNKNOWN), "price", ["winery"])


def score_distribution_by_variety(tally: Tally, bins: int = SCORE_BINS) -> DataFrame:
    """Return a score histogram per variety, with the density at each bin centre `x`."""
    density = F.col("density")
    return histogram(tally, "points", bins, ["variety"]).select(
        "variety",
        "idx",
        F.col("centre").alias("x"),
        F.col("n").alias("review_count"),
        F.when(density < _NEGLIGIBLE_DENSITY, 0.0).otherwise(density).alias("density"),
    )


def taster_price_outliers(raw_df: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """Return each known taster's IQR price outliers among reviews priced up to the cap."""
    cleaned = CleanReviews.of(raw_df, "taster_name")
    condition = is_within_cap(cap) & (F.col("taster_name") != UNKNOWN)
    reviews_df = cleaned.copies("taster_name", "title", *MEASURES).where(condition)
    outliers_df = find_outliers(
        reviews_df, cleaned.tally.where(condition), "price", ["taster_name"]
    )
    return (
        outliers_df.distinct()
        .drop(FINGERPRINT)
        .withColumnRenamed("taster_name", "taster")
    )


def segment_price_outliers(
    raw_df: DataFrame, segment: Segment = Segment(), cap: float = PRICE_CAP
) -> DataFrame:
    """Return a segment's IQR price outliers among reviews priced up to the cap."""
    cleaned = CleanReviews.of(raw_df, segment.flag())
    condition = F.col(IN_SEGMENT) & is_within_cap(cap)
    reviews_df = cleaned.copies(segment.flag(), "variety", "title", *MEASURES).where(
        condition
    )
    outliers_df = find_outliers(reviews_df, cleaned.tally.where(condition), "price")
    return outliers_df.distinct().drop(FINGERPRINT, IN_SEGMENT)


def jitter_points(
    raw_df: DataFrame,
    segment: Segment = Segment(),
    cap: float = PRICE_CAP,
    width: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Return a segment's reviews priced up to the cap, with horizontal jitter for a strip plot.

    The offset is uniform between `-width` and `width`, and deterministic for a review and seed.
    """
    reviews_df = CleanReviews.of(raw_df).copies(segment.flag(), "title", "price")
    segment_df = reviews_df.where(F.col(IN_SEGMENT) & is_within_cap(cap)).distinct()
    return segment_df.select("title", "price", _jitter_offset(width, seed))


def point_layers(
    cleaned: CleanReviews, segment: Segment = Segment(), cap: float = PRICE_CAP
) -> dict[str, DataFrame]:
    """Return the strip and outlier point layers for the segment and top-taster box plots.

    `cleaned` must include `taster_name` and the segment flag in its grouping columns.
    """
    reviews_df = cleaned.copies(
        segment.flag(), "taster_name", "title", *MEASURES
    ).where(is_within_cap(cap))
    in_segment = F.col(IN_SEGMENT)
    output_columns = ("title", *MEASURES)
    segment_df = checkpoint(reviews_df.where(in_segment).distinct())
    segment_outliers_df = find_outliers(
        segment_df, cleaned.tally.where(in_segment & is_within_cap(cap)), "price"
    )
    top_tasters = capped_by_top_tasters(cleaned.tally, cap=cap)
    taster_outliers_df = find_outliers(
        reviews_df, top_tasters, "price", ["taster_name"]
    ).distinct()
    return {
        "segment_strip": segment_df.select(*output_columns, _jitter_offset()),
        "segment_outlier": segment_outliers_df.select(*output_columns, "side"),
        "taster_outlier": taster_outliers_df.select(
            F.col("taster_name").alias("taster"), *output_columns, "side"
        ),
    }


def best_value_wines(raw_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` wines per country by points per dollar.

    Only observed scores and prices are used, because imputed values would distort the ranking.
    """
    rated_df = deduplicate_reviews(raw_df, "country", "title", *MEASURES).where(
        F.isnotnull("country") & F.isnotnull("points") & (F.col("price") > 0)
    )
    rated_df = rated_df.withColumn("ratio", F.col("points") / F.col("price"))
    top_df = top_k_per_group(
        rated_df, k, [F.desc("ratio"), F.desc("points"), "title"], ["country"]
    )
    return top_df.select("country", "place", "title", *MEASURES, "ratio")


def _jitter_offset(width: float = 0.1, seed: int = 0) -> Column:
    return (width * (2 * uniform_hash(seed, FINGERPRINT) - 1)).alias("x_offset")
