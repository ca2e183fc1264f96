"""Least-squares linear regression and confidence bands computed from frequency tables.

Cells with a null x or y are ignored. All sums use mean-centred values, which keeps them
numerically stable however large the cell counts are.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkwise.operators.tally import Tally, row_count


@dataclass(frozen=True)
class Trend:
    """A least-squares line and the sums needed for its confidence band.

    In the `sum_*` fields, `e` is the residual and `d` is the deviation of x from its mean. The fit
    is undefined with fewer than two distinct x values: `slope` is None and the columns are null.
    """

    n: int
    x_min: float | None
    x_max: float | None
    x_mean: float | None
    y_mean: float | None
    slope: float | None
    sum_dd: float | None
    sum_ee: float | None
    sum_eed: float | None
    sum_eedd: float | None

    def fitted(self, x: Column) -> Column:
        """Return the fitted value at `x`."""
        if self.slope is None:
            return F.lit(None).cast("double")
        return self.y_mean + self.slope * (x - self.x_mean)

    def band(self, x: Column, confidence: float = 0.95) -> list[Column]:
        """Return the `fitted` value and its confidence bounds `band_lo` and `band_hi` at `x`.

        The band uses White's (1980) heteroscedasticity-robust standard errors and is
        asymptotically equivalent to bootstrapping the rows.
        """
        fitted, margin = self.fitted(x), F.lit(None)
        if self.slope is not None:
            # Round the critical value to six decimals to match statistical tables: 1.959964 at 95%.
            z = round(NormalDist().inv_cdf((1 + confidence) / 2), 6)
            u = (x - self.x_mean) / self.sum_dd
            variance = self.sum_ee / self.n**2 + u * (
                2 * self.sum_eed / self.n + u * self.sum_eedd
            )
            margin = z * F.sqrt(F.greatest(variance, F.lit(0.0)))
        lower, upper = fitted - margin, fitted + margin
        return [fitted.alias("fitted"), lower.alias("band_lo"), upper.alias("band_hi")]

    def on_grid(self, df: DataFrame, n_points: int) -> DataFrame:
        """Explode each row into `n_points` evenly spaced `x` values, indexed by `idx`.

        The result is empty if the fit is undefined.
        """
        indexed = df.withColumn(
            "idx", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
        )
        if self.slope is None:
            return indexed.withColumn("x", F.lit(None).cast("double")).where(
                F.lit(False)
            )
        step = (self.x_max - self.x_min) / (n_points - 1)
        return indexed.withColumn("x", self.x_min + F.col("idx") * step)


def fit_line(tally: Tally, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's `n`, least-squares `slope` and `intercept`, and Pearson correlation `r`.

    The last three are null with fewer than two distinct x values. A constant y gives slope 0 and a
    null `r`.
    """
    n, dx, dy = F.col("n"), F.col("_dx"), F.col("_dy")
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    sxx = F.sum(n * dx * dx)
    sxy = F.sum(n * dx * dy)
    syy = F.sum(n * dy * dy)
    slope = F.when(x_varies, F.when(y_varies, F.try_divide(sxy, sxx)).otherwise(0.0))
    return (
        _centre_on_means(tally, x, y, by)
        .cells.groupBy(*by)
        .agg(
            row_count().alias("n"),
            slope.alias("slope"),
            (F.max("_y_mean") - slope * F.max("_x_mean")).alias("intercept"),
            F.when(x_varies & y_varies, F.try_divide(sxy, F.sqrt(sxx * syy))).alias(
                "r"
            ),
        )
    )


def fit_trend(tally: Tally, x: str, y: str) -> Trend:
    """Fit one regression line to all rows and collect the statistics for its confidence band."""
    n, dx, dy = F.col("n"), F.col("_dx"), F.col("_dy")
    centred = _centre_on_means(tally, x, y, ()).with_group_totals(
        (), _sxx=F.sum(n * dx * dx), _sxy=F.sum(n * dx * dy)
    )
    slope = F.try_divide("_sxy", "_sxx")
    squared_residuals = n * (dy - slope * dx) ** 2
    stats = centred.cells.agg(
        row_count().alias("n"),
        F.min(x).alias("x_min"),
        F.max(x).alias("x_max"),
        F.max("_x_mean").alias("x_mean"),
        F.max("_y_mean").alias("y_mean"),
        F.when(F.min(x) < F.max(x), F.max(slope)).alias("slope"),
        F.max("_sxx").alias("sum_dd"),
        F.sum(squared_residuals).alias("sum_ee"),
        F.sum(squared_residuals * dx).alias("sum_eed"),
        F.sum(squared_residuals * dx * dx).alias("sum_eedd"),
    )
    return Trend(**stats.first().asDict())


def _centre_on_means(tally: Tally, x: str, y: str, by: Sequence[str]) -> Tally:
    """Add the group means of x and y, and each cell's deviations from them (`_dx`, `_dy`)."""
    n = F.col("n")
    summed = tally.where(F.isnotnull(x) & F.isnotnull(y)).with_group_totals(
        by, _rows=F.sum(n), _x_sum=F.sum(n * F.col(x)), _y_sum=F.sum(n * F.col(y))
    )
    x_mean = F.col("_x_sum") / F.col("_rows")
    y_mean = F.col("_y_sum") / F.col("_rows")
    return summed.with_columns(
        {
            "_x_mean": x_mean,
            "_y_mean": y_mean,
            "_dx": F.col(x) - x_mean,
            "_dy": F.col(y) - y_mean,
        }
    )
