"""Entry points that run the models on the warehouse stored in a data directory.

The three predictors log their held-out metrics; `model_quality` returns them as a table.
"""

from pyspark.sql import DataFrame, SparkSession

from corkwise.models import price, score, segments, tasters, themes, variety
from corkwise.session import run_concurrently
from corkwise.sources.tables import read_table, create_local_table
from corkwise.warehouse.model import read_warehouse


def learned_price_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices from score, location, variety and winery, and impute the missing ones."""
    return price.predict_prices(read_warehouse(spark, data_dir)).rows


def score_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each review's score from its tasting note."""
    return score.predict_scores(read_table(spark, data_dir, "reviews")).rows


def variety_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each review's grape variety from its tasting note."""
    return variety.predict_varieties(read_table(spark, data_dir, "reviews")).rows


def model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each predictor's held-out metric to a constant baseline, to vet it for imputation."""
    warehouse = read_warehouse(spark, data_dir)
    results = run_concurrently(
        spark,
        lambda: price.predict_prices(warehouse),
        lambda: score.predict_scores(warehouse.reviews),
        lambda: variety.predict_varieties(warehouse.reviews),
    )
    schema = (
        "model string, metric string, labels long, held_out double, baseline double"
    )
    return create_local_table(
        spark, [predictions.quality for predictions in results], schema
    )


def taster_score_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taster's mean score, both raw and adjusted for the wineries they review."""
    return tasters.taster_score_effects(read_table(spark, data_dir, "reviews"))


def winery_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wineries into six market segments by quality, price level and review count."""
    return segments.winery_segments(read_table(spark, data_dir, "reviews"))


def tasting_note_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flavour themes of the tasting notes by country, variety and price band."""
    return themes.tasting_note_themes(read_warehouse(spark, data_dir))
