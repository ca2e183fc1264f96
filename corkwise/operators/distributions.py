"""Histograms and Gaussian kernel density estimates of tallied values, overall or per group.

A group's range runs from its minimum to its maximum, padded by 0.5 on each side if the two are
equal. Densities use Scott's rule for the bandwidth and are scaled to match the histogram counts.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkwise.operators.tally import Tally, row_count


def histogram(
    tally: Tally, value_col: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and equal-width bin, including empty bins.

    The last bin includes the maximum. Columns: `idx`, `left`, `centre`, `n`, and the `density` at
    the bin centre, which is null for a group with only one distinct value.
    """
    lo = F.col("_lo")
    hi = F.col("_hi")
    idx = F.col("idx")
    bin_width = (hi - lo) / bins
    bin_idx = F.least(
        F.floor(bins * (F.col(value_col) - lo) / (hi - lo)), F.lit(bins - 1)
    )
    bin_centre = lo + (idx + 0.5) * bin_width
    return (
        _expand_to_grid(tally, value_col, by, bins)
        .groupBy(*by, "idx")
        .agg(
            F.max(lo + idx * bin_width).alias("left"),
            F.max(bin_centre).alias("centre"),
            row_count(bin_idx == idx).alias("n"),
            F.sum(_kernel(value_col, bin_centre) * bin_width).alias("density"),
        )
    )


def density_curve(
    tally: Tally, value_col: str, grid_size: int, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return `idx`, `x` and `density` at `grid_size` evenly spaced points across the range.

    The density is scaled for `bins` bins. Groups with only one distinct value are omitted.
    """
    span = F.col("_hi") - F.col("_lo")
    x = F.col("_lo") + F.col("idx") * span / (grid_size - 1)
    return (
        _expand_to_grid(tally, value_col, by, grid_size)
        .where(F.isnotnull("_bandwidth"))
        .groupBy(*by, "idx")
        .agg(
            F.max(x).alias("x"),
            F.sum(_kernel(value_col, x) * span / bins).alias("density"),
        )
    )


def _expand_to_grid(
    tally: Tally, value_col: str, by: Sequence[str], grid_size: int
) -> DataFrame:
    """Explode each distinct value into one row per `idx`, with its group's range and bandwidth."""
    v = F.col(value_col)
    n = F.col("n")
    n_rows = F.col("_rows")
    tally_with_stats = (
        tally.of_values(value_col, by)
        .with_group_totals(
            by, _rows=F.sum(n), _sum=F.sum(v * n), _min=F.min(v), _max=F.max(v)
        )
        .with_group_totals(by, _squares=F.sum(n * (v - F.col("_sum") / n_rows) ** 2))
    )
    has_variance = F.col("_min") < F.col("_max")
    padding = F.when(has_variance, 0.0).otherwise(0.5)
    return tally_with_stats.cells.select(
        *by,
        value_col,
        "n",
        (F.col("_min") - padding).alias("_lo"),
        (F.col("_max") + padding).alias("_hi"),
        F.when(
            has_variance, F.sqrt(F.col("_squares") / (n_rows - 1)) * n_rows**-0.2
        ).alias("_bandwidth"),
    ).withColumn("idx", F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1))))


def _kernel(value_col: str, x: Column) -> Column:
    """Return a tally cell's contribution to the density at `x`, in rows per unit."""
    bandwidth = F.col("_bandwidth")
    gaussian = F.exp(-0.5 * F.try_divide(x - F.col(value_col), bandwidth) ** 2)
    return F.try_divide(F.col("n") * gaussian, bandwidth * math.sqrt(2 * math.pi))
