"""Regressions of price on score, computed from a `Tally` of cleaned reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkwise.analysis.charts import PRICE_CAP, is_within_cap
from corkwise.operators.bootstrap import bootstrap_band
from corkwise.operators.huber import fit_huber
from corkwise.operators.regression import fit_line, fit_trend
from corkwise.operators.tally import Tally
from corkwise.sources.tables import create_local_table

# Coefficients closer to zero than this are floating-point noise.
_NUMERIC_TOLERANCE = 1e-8


def linear_fit(tally: Tally, cap: float = PRICE_CAP) -> DataFrame:
    """Return one row with the least-squares fit and correlation of price on score up to the cap."""
    return fit_line(tally.where(is_within_cap(cap)), "points", "price")


def price_trend_by_segment(tally: Tally, cap: float = PRICE_CAP) -> DataFrame:
    """Compute `linear_fit` for each country and variety, with no minimum group size."""
    fits_df = fit_line(
        tally.where(is_within_cap(cap)), "points", "price", ["country", "variety"]
    )
    return fits_df.withColumns(
        {
            name: F.when(F.abs(name) <= _NUMERIC_TOLERANCE, 0.0).otherwise(F.col(name))
            for name in ("slope", "intercept", "r")
        }
    )


def fit_band(
    tally: Tally, cap: float = PRICE_CAP, grid: int = 100, confidence: float = 0.95
) -> DataFrame:
    """Evaluate the trend line and its closed-form confidence band at evenly spaced scores."""
    trend = fit_trend(tally.where(is_within_cap(cap)), "points", "price")
    grid_df = trend.on_grid(tally.cells.sparkSession.range(1, numPartitions=1), grid)
    return grid_df.select("idx", "x", *trend.band(F.col("x"), confidence))


def bootstrap_trend_band(
    tally: Tally,
    cap: float = PRICE_CAP,
    grid: int = 100,
    n_resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return the trend line and a 95% confidence band from refitting on bootstrap resamples."""
    capped = tally.where(is_within_cap(cap))
    return bootstrap_band(capped, "points", "price", grid, n_resamples, seed)


def robust_price_trend(tally: Tally, threshold: float = 10.0) -> DataFrame:
    """Fit a Huber regression on all prices, bounding residual influence at `threshold` dollars."""
    fit = fit_huber(tally, "points", "price", threshold)
    return create_local_table(
        tally.cells.sparkSession, [fit], "n long, slope double, intercept double"
    )
