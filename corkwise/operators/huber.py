"""Outlier-robust linear regression on tallied points (Huber, 1964).

The loss is half the squared residual up to a threshold and grows linearly beyond it.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkwise.operators.regression import fit_trend
from corkwise.operators.tally import Tally

# Steps smaller than this, relative to the coefficient magnitude, are treated as rounding error.
_TOLERANCE = 1e-11
_MIN_DAMPING = 1e-12


class RobustLine(NamedTuple):
    """A line fitted to `n` rows. Coefficients are None with fewer than two distinct x values."""

    n: int
    slope: float | None
    intercept: float | None


class _StepResult(NamedTuple):
    """A step's change in total loss, with the negative gradient (`pull`) and curvature after it."""

    loss_change: float
    pull: np.ndarray
    inner_curvature: np.ndarray
    outer_curvature: np.ndarray


def fit_huber(tally: Tally, x: str, y: str, threshold: float) -> RobustLine:
    """Regress `y` on `x` by minimising the total Huber loss, skipping null coordinates."""
    trend = fit_trend(tally, x, y)
    if trend.slope is None:
        return RobustLine(trend.n, None, None)
    x_range = trend.x_max - trend.x_min
    scaled_df = tally.cells.dropna(subset=[x, y]).select(
        "n",
        ((F.col(x) - trend.x_mean) / x_range).alias("d"),
        F.col(y).alias("y"),
        F.lit(float(threshold)).alias("threshold"),
    )
    centred_intercept, scaled_slope = _minimise_loss(scaled_df, threshold).tolist()
    return RobustLine(
        trend.n,
        scaled_slope / x_range,
        centred_intercept - scaled_slope / x_range * trend.x_mean,
    )


def _minimise_loss(scaled_df: DataFrame, threshold: float) -> np.ndarray:
    """Return the optimal intercept and slope on `d`, using one pass per damped Newton step.

    Full damping is iteratively reweighted least squares, which always lowers the loss. Damping
    decays as steps succeed, and as the loss is piecewise quadratic the last steps hit the minimum.
    """
    coefficients, damping = np.zeros(2), 1.0
    current = _evaluate_step(scaled_df, coefficients, step=np.zeros(2))
    while True:
        damped_hessian = current.inner_curvature + damping * current.outer_curvature
        step = np.linalg.lstsq(damped_hessian, current.pull, rcond=None)[0]
        if not np.abs(step).max() > _TOLERANCE * (
            threshold + np.abs(coefficients).max()
        ):
            return coefficients
        candidate = _evaluate_step(scaled_df, coefficients, step)
        if candidate.loss_change < 0:
            coefficients = coefficients + step
            current = candidate
            damping = max(damping / 100, _MIN_DAMPING)
        elif damping < 1:
            damping = min(damping * 10, 1.0)
        else:
            return coefficients


def _evaluate_step(
    scaled_df: DataFrame, coefficients: np.ndarray, step: np.ndarray
) -> _StepResult:
    def build_linear_sql(params: np.ndarray) -> str:
        return "(double('{!r}') + double('{!r}') * d)".format(*params.tolist())

    def build_clip_sql(residual: str) -> str:
        return f"greatest(-threshold, least({residual}, threshold))"

    residuals_df = scaled_df.selectExpr(
        "*",
        f"y - {build_linear_sql(coefficients)} AS e",
        f"{build_linear_sql(step)} AS lift",
    )
    updated_df = residuals_df.selectExpr(
        "*",
        f"{build_clip_sql('e')} AS old_pull",
        f"{build_clip_sql('e - lift')} AS pull",
        "IF(abs(e - lift) <= threshold, 1D, 0D) AS inner_weight",
        "IF(abs(e - lift) <= threshold, 0D, threshold / abs(e - lift)) AS outer_weight",
    )
    hessian_entries = ("1", "d", "d", "d * d")
    terms = [
        # Numerically stable form: a huge residual cancels exactly, preserving the smaller terms.
        "(pull - old_pull) * (e - (pull + old_pull) / 2) - pull * lift",
        "pull",
        "pull * d",
        *[
            f"{weight} * {entry}"
            for weight in ("inner_weight", "outer_weight")
            for entry in hessian_entries
        ],
    ]
    sums = np.array(
        updated_df.selectExpr(*[f"sum(n * ({term}))" for term in terms]).first()
    )
    return _StepResult(sums[0], sums[1:3], *sums[3:].reshape(2, 2, 2))
