"""Entry points for running the exploratory analyses on the tables in a data directory.

Unless noted otherwise, queries run on `raw_reviews` after cleaning. The segment is
Argentine Malbec and the price cap is 73 dollars.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from corkwise.analysis import charts, cleaning, imputation, prices, sampling, trends
from corkwise.analysis.charts import Segment
from corkwise.operators.quantiles import upper_fence
from corkwise.operators.tally import Tally
from corkwise.sources.scratch import scratch_folder
from corkwise.sources.tables import read_table
from corkwise.sources.versioned import VersionedTable


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table: drop the id, parse numbers, deduplicate and impute nulls."""
    return cleaning.clean_reviews(_read_raw_reviews(spark, data_dir))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaning metrics: table shapes, duplicates, nulls, medians and chart row counts."""
    cleaned = cleaning.CleanReviews.of(
        _read_raw_reviews(spark, data_dir), *imputation.summary_columns()
    )
    return imputation.cleaning_summary(cleaned)


def price_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price-score scatter data up to the cap, with a trend line and 95% confidence band."""
    return charts.price_score_trend(_build_tally(spark, data_dir))


def segment_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histogram, density curve and median of the segment's scores."""
    return charts.segment_score_distribution(
        _build_tally(spark, data_dir, Segment().flag())
    )


def segment_price_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for the segment's prices up to the cap."""
    return charts.segment_price_box(_build_tally(spark, data_dir, Segment().flag()))


def value_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most reviewed countries by mean points per dollar."""
    return charts.value_by_country(_build_tally(spark, data_dir, "country"))


def top_taster_price_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of prices up to the cap for the five most active tasters."""
    return charts.top_taster_price_boxes(_build_tally(spark, data_dir, "taster_name"))


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress prices up to the cap on score and return the slope, intercept and correlation."""
    return trends.linear_fit(_build_tally(spark, data_dir))


def fit_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price trend and its 95% confidence band at 100 evenly spaced scores."""
    return trends.fit_band(_build_tally(spark, data_dir))


def bootstrap_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price trend and a 95% confidence band from 1,000 bootstrap resamples."""
    return trends.bootstrap_trend_band(_build_tally(spark, data_dir))


def price_trend_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of price on score for each country and variety."""
    return trends.price_trend_by_segment(
        _build_tally(spark, data_dir, "country", "variety")
    )


def robust_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an uncapped price trend that is robust to extreme prices and data entry errors."""
    return trends.robust_price_trend(_build_tally(spark, data_dir))


def iqr_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upper IQR fence as a data-driven price cap, with the share of prices above it."""
    return upper_fence(_build_tally(spark, data_dir), "price")


def iterated_price_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the upper IQR price fence iteratively until no high outliers remain."""
    return prices.iterated_price_fence(_build_tally(spark, data_dir))


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews whose price is an IQR outlier for their taster."""
    return prices.taster_price_outliers(_read_raw_reviews(spark, data_dir))


def segment_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews whose price is an IQR outlier within the segment."""
    return prices.segment_price_outliers(_read_raw_reviews(spark, data_dir))


def jitter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment's reviews up to the cap, with deterministic jitter for a strip plot."""
    return prices.jitter_points(_read_raw_reviews(spark, data_dir))


def price_box_by_winery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact box plot statistics for each winery's prices."""
    return prices.price_box_by_winery(_build_tally(spark, data_dir, "winery"))


def score_distribution_by_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a score histogram with a density overlay for each variety."""
    return prices.score_distribution_by_variety(
        _build_tally(spark, data_dir, "variety")
    )


def best_value_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten wines per country by points per dollar, using observed values only."""
    return prices.best_value_wines(_read_raw_reviews(spark, data_dir))


def imputation_and_cap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how median imputation and the price cap affect each country's mean price."""
    return imputation.imputation_and_cap_impact(_read_raw_reviews(spark, data_dir))


def impute_price_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices with the most specific group median, falling back to the global one."""
    return imputation.impute_price_by_segment(_read_raw_reviews(spark, data_dir))


def approx_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews imputed with approximate medians and return the fill values."""
    target = VersionedTable(spark, scratch_folder(spark, "filled_reviews"))
    return imputation.fill_with_approximate_medians(
        _read_raw_reviews(spark, data_dir), target
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified sample of the `reviews` table, up to 100 rows per score, with weights."""
    return sampling.scatter_sample(read_table(spark, data_dir, "reviews"))


def approx_price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles and the upper IQR fence for each variety in the `reviews` table."""
    return sampling.approx_price_fences(read_table(spark, data_dir, "reviews"))


def _read_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_reviews")


def _build_tally(spark: SparkSession, data_dir: str, *columns: Column | str) -> Tally:
    return cleaning.CleanReviews.of(_read_raw_reviews(spark, data_dir), *columns).tally
