"""Compute exploratory chart data as DataFrames, independent of any plotting library.

Each chart function takes a `Tally` of cleaned reviews grouped by at least the columns it uses.
Build one with `CleanReviews.of(raw, ...).tally`, or `Tally.of(df, ...)` for already cleaned rows.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkwise.analysis.cleaning import UNKNOWN
from corkwise.functions.money import format_label
from corkwise.operators.distributions import density_curve, histogram
from corkwise.operators.quantiles import box_stats, quantiles
from corkwise.operators.ranking import top_k
from corkwise.operators.regression import fit_trend
from corkwise.operators.tally import Tally, weighted_mean
from corkwise.sources.tables import union_all

# Higher prices are valid, but the price charts exclude them to keep the axis scale readable.
PRICE_CAP = 73.0
SCORE_BINS = 15
TOP_COUNTRIES = 10
TOP_TASTERS = 5

IN_SEGMENT = "in_segment"


@dataclass(frozen=True)
class Segment:
    """A filter on country and grape variety, including blends.

    `country` must match exactly. `grape` is a regular expression, such as `Malbec|Côt`, matched
    anywhere in the variety. The pattern is case-insensitive but accent-sensitive.
    """

    country: str = "Argentina"
    grape: str = "Malbec"

    def matches(self) -> Column:
        """Return a predicate for whether a parsed or cleaned review belongs to the segment."""
        country, variety = (
            F.coalesce(c, F.lit(UNKNOWN)) for c in ("country", "variety")
        )
        return (country == self.country) & variety.rlike(f"(?iu){self.grape}")

    def flag(self) -> Column:
        """Return `matches` as the `IN_SEGMENT` column that segment charts need in their tally."""
        return self.matches().alias(IN_SEGMENT)


def is_within_cap(cap: float = PRICE_CAP) -> Column:
    """Return a predicate for prices at or below the cap. No lower bound is applied."""
    return F.col("price") <= cap


def price_score_trend(tally: Tally, cap: float = PRICE_CAP) -> DataFrame:
    """Return review counts by score and price, with the trend line and its 95% confidence band."""
    scatter = tally.where(is_within_cap(cap) & F.isnotnull("points")).over(
        "points", "price"
    )
    trend = fit_trend(scatter, "points", "price")
    return scatter.cells.select("points", "price", "n", *trend.band(F.col("points")))


def segment_score_distribution(
    tally: Tally, bins: int = SCORE_BINS, grid: int = 200
) -> DataFrame:
    """Return `histogram`, `density` and `median` series for the flagged segment's scores."""
    scores = tally.where(F.col(IN_SEGMENT)).of_values("points")

    def to_series(name: str, df: DataFrame, idx: str, x: str, y: str) -> DataFrame:
        return df.selectExpr(
            f"'{name}' series", f"{idx} idx", f"`{x}` x", f"double({y}) y"
        )

    median_df = quantiles(scores, "points", {"median": 0.5}).dropna()
    return union_all(
        [
            to_series(
                "histogram", histogram(scores, "points", bins), "idx", "left", "n"
            ),
            to_series(
                "density",
                density_curve(scores, "points", grid, bins),
                "idx",
                "x",
                "density",
            ),
            to_series("median", median_df, "0", "median", "NULL"),
        ]
    )


def segment_price_box(tally: Tally, cap: float = PRICE_CAP) -> DataFrame:
    """Return exactly one row of box plot statistics for the segment's prices up to the cap."""
    return box_stats(tally.where(F.col(IN_SEGMENT) & is_within_cap(cap)), "price")


def value_by_country(tally: Tally, k: int = TOP_COUNTRIES) -> DataFrame:
    """Rank the `k` most reviewed countries by mean points per dollar.

    Countries are selected before rows without a positive price are dropped. The metric is the mean
    of the per-row ratios, not the ratio of the means.
    """
    rated = priced_in_top_countries(tally, k).where(F.isnotnull("points"))
    ratio = weighted_mean(F.col("points") / F.col("price")).alias("avg_ratio")
    ranked_df = top_k(
        rated.cells.groupBy("country").agg(ratio), k, [F.desc("avg_ratio"), "country"]
    )
    return ranked_df.withColumn("label", format_label("avg_ratio"))


def top_taster_price_boxes(
    tally: Tally, k: int = TOP_TASTERS, cap: float = PRICE_CAP
) -> DataFrame:
    """Return box plot statistics of prices up to the cap for the top `k` known tasters.

    Tasters are ranked by review count before the cap is applied. A taster whose prices all exceed
    the cap keeps their rank, with zero counts and null statistics.
    """
    stats_df = box_stats(capped_by_top_tasters(tally, k, cap), "price", ["taster_name"])
    return (
        _top_tasters(tally, k)
        .join(F.broadcast(stats_df), "taster_name", "left")
        .fillna(0, subset=["n", "n_outliers"])
        .select("place", F.col("taster_name").alias("taster"), *stats_df.columns[1:])
        .orderBy("place")
    )


def priced_in_top_countries(tally: Tally, k: int = TOP_COUNTRIES) -> Tally:
    """Filter to reviews with a positive price from the `k` most reviewed countries."""
    return _filter_to_top(
        tally.where(F.col("price") > 0),
        _top_by_review_count(tally, "country", k),
        "country",
    )


def capped_by_top_tasters(
    tally: Tally, k: int = TOP_TASTERS, cap: float = PRICE_CAP
) -> Tally:
    """Filter to reviews up to the cap by the `k` known tasters with the most reviews overall."""
    return _filter_to_top(
        tally.where(is_within_cap(cap)), _top_tasters(tally, k), "taster_name"
    )


def _top_tasters(tally: Tally, k: int) -> DataFrame:
    return _top_by_review_count(
        tally.where(F.col("taster_name") != UNKNOWN), "taster_name", k
    )


def _top_by_review_count(tally: Tally, column: str, k: int) -> DataFrame:
    """Return the top values and their rank (`place`): at most `k` rows, so safe to broadcast."""
    return top_k(tally.over(column).cells, k, [F.desc("n"), column]).drop("n")


def _filter_to_top(tally: Tally, top_df: DataFrame, join_key: str) -> Tally:
    return replace(
        tally, cells=tally.cells.join(F.broadcast(top_df), join_key, "left_semi")
    )
