"""Bootstrap confidence band for a least-squares regression line.

Uses the Poisson bootstrap: each row gets a Poisson(1) weight, so a tally cell of n rows gets a
Poisson(n) weight and one pass over the cells computes all resamples. Cells are grouped, sorted and
seeded by their hashes, which makes the result independent of partitioning.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkwise.operators.regression import fit_trend
from corkwise.operators.tally import Tally

_SUMS = ("n", "sx", "sy", "sxx", "sxy")
_CELLS_PER_GROUP = 20_000
_CELLS_PER_DRAW = 2000


def bootstrap_band(
    tally: Tally,
    x: str,
    y: str,
    grid: int,
    resamples: int,
    seed: int,
    confidence_level: float = 0.95,
) -> DataFrame:
    """Return `idx`, `x`, `fitted`, `band_lo` and `band_hi` at `grid` evenly spaced points.

    The points span the range of x. Resamples with one distinct x cannot be fitted and are skipped.
    """
    points = tally.where(F.isnotnull(x) & F.isnotnull(y)).over(x, y)
    trend = fit_trend(points, x, y)
    centred_df = points.cells.select(
        (F.col(x) - trend.x_mean).alias("dx"),
        (F.col(y) - trend.y_mean).alias("dy"),
        "n",
        F.xxhash64(F.lit(seed), x, y).alias("cell_seed"),
    )
    fits_df = _fit_each_resample(_draw_resamples(centred_df, resamples))
    prediction = (
        F.col("shift") + trend.y_mean + F.col("slope") * (F.col("x") - trend.x_mean)
    )
    tail_prob = (1 - confidence_level) / 2
    # Each percentile aggregates one value per resample, regardless of the input size.
    return (
        trend.on_grid(fits_df, grid)
        .groupBy("idx", "x", trend.fitted(F.col("x")).alias("fitted"))
        .agg(
            F.percentile(prediction, tail_prob).alias("band_lo"),
            F.percentile(prediction, 1 - tail_prob).alias("band_hi"),
        )
    )


def _draw_resamples(centred_df: DataFrame, resamples: int) -> DataFrame:
    """Compute partial sums and the min and max sampled `dx` per hash bucket and `resample`."""

    def resample_bucket(cells: pa.Table) -> pa.Table:
        sums = np.zeros((len(_SUMS), resamples))
        min_dx = np.full(resamples, np.inf)
        max_dx = np.full(resamples, -np.inf)
        for batch in (
            cells.sort_by("cell_seed").combine_chunks().to_batches(_CELLS_PER_DRAW)
        ):
            dx, dy, n, seeds = (
                batch[name].to_numpy() for name in ("dx", "dy", "n", "cell_seed")
            )
            weights = np.random.default_rng(seeds.view(np.uint64)).poisson(
                n, (resamples, len(n))
            )
            sums += np.array([np.ones(len(n)), dx, dy, dx * dx, dx * dy]) @ weights.T
            min_dx = np.minimum(min_dx, np.where(weights > 0, dx, np.inf).min(axis=1))
            max_dx = np.maximum(max_dx, np.where(weights > 0, dx, -np.inf).max(axis=1))
        return pa.table(
            [np.arange(resamples), *sums, min_dx, max_dx], ["resample", *stat_cols]
        )

    stat_cols = (*_SUMS, "lowest", "highest")
    buckets = centred_df.groupBy(
        F.pmod("cell_seed", F.lit(1 + centred_df.count() // _CELLS_PER_GROUP))
    )
    return buckets.applyInArrow(
        resample_bucket,
        ", ".join(["resample long", *(f"{c} double" for c in stat_cols)]),
    )


def _fit_each_resample(partial_sums_df: DataFrame) -> DataFrame:
    """Fit each resample's `slope` and `shift`, the intercept in mean-centred coordinates."""
    n, sx, sy, sxx, sxy = map(F.sum, _SUMS)
    x_varies = F.min("lowest") < F.max("highest")
    slope = F.when(x_varies, F.try_divide(n * sxy - sx * sy, n * sxx - sx * sx))
    return partial_sums_df.groupBy("resample").agg(
        slope.alias("slope"), F.try_divide(sy - slope * sx, n).alias("shift")
    )
