"""Exact quantiles, box plot statistics and outlier fences computed from frequency tables.

Quantile p is linearly interpolated at the zero-based position p * (n - 1) of the sorted values.
Nulls are ignored. Spark's `percentile` buffers a group's values in memory, so quantiles are
computed from cumulative counts instead, unless the tally is known to be small.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkwise.operators.joins import lookup_join
from corkwise.operators.tally import Tally, row_count
from corkwise.sources.scratch import checkpoint

# Outlier fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


class Fence(NamedTuple):
    """The upper outlier fence of `n` values and the number of values strictly above it."""

    n: int
    q1: float
    q3: float
    fence: float
    n_above: int


def quantiles(
    tally: Tally, value: str, probs: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row of quantiles per group. `probs` maps output column names to probabilities."""
    stats = tally.cumulative(value, by).cells.groupBy(*by)
    stats = stats.agg(
        F.max("total").alias("total"), *_alias_columns(_quantile_bounds(value, probs))
    )
    return stats.select(*by, *_alias_columns(_interpolate_quantiles(probs)))


def medians(tally: Tally, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the median of each column, or None for a column with no non-null values."""
    if tally.fits_one_task():
        result = tally.cells.selectExpr(
            *[f"percentile(`{c}`, 0.5, n)" for c in columns]
        ).first()
        return dict(zip(columns, result))
    unpivoted = replace(
        tally, cells=tally.cells.unpivot("n", list(columns), "column", "value")
    )
    result = dict(quantiles(unpivoted, "value", {"median": 0.5}, ["column"]).collect())
    return {column: result.get(column) for column in columns}


def box_stats(
    tally: Tally, value: str, by: Sequence[str] = (), multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return each group's `n`, `q1`, `median`, `q3`, `whisker_lo`, `whisker_hi` and `n_outliers`.

    Whiskers end at the most extreme values on or within the fences, but never inside the box.
    Without `by`, the result always has one row.
    """
    is_inlier = F.col(value).between(*fences(multiplier))
    q1, q3 = F.max("q1"), F.max("q3")
    return (
        _with_quartiles(tally, value, by)
        .groupBy(*by)
        .agg(
            row_count().alias("n"),
            q1.alias("q1"),
            F.max("median").alias("median"),
            q3.alias("q3"),
            F.least(F.min(F.when(is_inlier, F.col(value))), q1).alias("whisker_lo"),
            F.greatest(F.max(F.when(is_inlier, F.col(value))), q3).alias("whisker_hi"),
            row_count(~is_inlier).alias("n_outliers"),
        )
    )


def find_outliers(
    df: DataFrame,
    tally: Tally,
    value: str,
    by: Sequence[str] = (),
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return the rows strictly outside their group's fences in `tally`, with `side` and `fence`."""
    quartiles = quantiles(tally, value, {"q1": 0.25, "q3": 0.75}, by)
    if by:
        enriched = lookup_join(df, checkpoint(quartiles), by, "inner", nulls_match=True)
    else:
        overall = quartiles.first().asDict()
        enriched = df.withColumns(
            {name: F.lit(q).cast("double") for name, q in overall.items()}
        )
    lower, upper = fences(multiplier)
    is_low = F.col(value) < lower
    return enriched.where(is_low | (F.col(value) > upper)).select(
        *df.columns,
        F.when(is_low, "low").otherwise("high").alias("side"),
        F.when(is_low, lower).otherwise(upper).alias("fence"),
    )


def upper_fence(
    tally: Tally, value: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return one row with `n`, `q1`, `q3`, the upper `fence`, `n_above` and `share_above`."""
    _, upper = fences(multiplier)
    summary = _with_quartiles(tally, value, ()).agg(
        row_count().alias("n"),
        F.max("q1").alias("q1"),
        F.max("q3").alias("q3"),
        F.max(upper).alias("fence"),
        row_count(F.col(value) > upper).alias("n_above"),
    )
    return summary.withColumn("share_above", F.try_divide("n_above", "n"))


def iterate_upper_fences(
    tally: Tally, value: str, multiplier: float = IQR_MULTIPLIER
) -> Iterator[Fence]:
    """Iteratively remove high outliers, yielding each upper fence, until none remain.

    The remaining values are always the lowest n, so cumulative counts are computed once and each
    iteration only aggregates them.
    """
    cumulative = checkpoint(tally.cumulative(value).cells)
    probs = {"q1": 0.25, "q3": 0.75}
    n = cumulative.agg(F.max("total")).first()[0]
    while n:
        bounds = cumulative.agg(*_alias_columns(_quantile_bounds(value, probs, str(n))))
        q1, q3 = bounds.select(*_interpolate_quantiles(probs, str(n)).values()).first()
        fence = q3 + multiplier * (q3 - q1)
        is_outlier = (F.col(value) > fence) & (F.col("running") <= n)
        n_above = cumulative.agg(row_count(is_outlier)).first()[0]
        yield Fence(n, q1, q3, fence, n_above)
        if not n_above:
            return
        n -= n_above


def fences(multiplier: float = IQR_MULTIPLIER) -> tuple[Column, Column]:
    """Return the lower and upper outlier fences, computed from the `q1` and `q3` columns."""
    margin = multiplier * (F.col("q3") - F.col("q1"))
    return F.col("q1") - margin, F.col("q3") + margin


def _with_quartiles(tally: Tally, value: str, by: Sequence[str]) -> DataFrame:
    bounds = tally.cumulative(value, by).with_group_totals(
        by, **_quantile_bounds(value, _QUARTILES)
    )
    return bounds.cells.withColumns(_interpolate_quantiles(_QUARTILES))


def _quantile_bounds(
    value: str, probs: Mapping[str, float], n: str = "total"
) -> dict[str, Column]:
    """Build aggregates for the values at the floor and ceiling of each quantile's position."""
    return {
        f"_{name}_{side}": F.expr(
            f"min(IF(running > {side}({_position(p, n)}), `{value}`, NULL))"
        )
        for name, p in probs.items()
        for side in ("floor", "ceil")
    }


def _interpolate_quantiles(
    probs: Mapping[str, float], n: str = "total"
) -> dict[str, Column]:
    return {
        name: F.expr(
            f"_{name}_floor + {_position(p, n)} % 1 * (_{name}_ceil - _{name}_floor)"
        )
        for name, p in probs.items()
    }


def _position(p: float, n: str) -> str:
    return f"({p}D * ({n} - 1))"


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
