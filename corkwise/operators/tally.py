"""Frequency tables, the pre-aggregated input to the statistical operators.

Scores and prices have low cardinality, so counting their combinations in one pass shrinks the data
by orders of magnitude and removes the skew from hot values. Multi-pass statistics then read the
counts and remain exact.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkwise.operators.joins import lookup_join
from corkwise.operators.numbering import has_large_group, with_running_total
from corkwise.session import max_group_rows
from corkwise.sources.scratch import checkpoint


@dataclass(frozen=True)
class Tally:
    """A frequency table. Each row of `cells` is a combination of values with its row count `n`.

    `small_by` caches a size check: each group of cells keyed by these columns fits in one task. It
    is empty if the whole table fits, and None if unknown. Groups that have not passed the check use
    algorithms that distribute them across the cluster.
    """

    cells: DataFrame
    small_by: frozenset[str] | None = None

    @classmethod
    def of(cls, df: DataFrame, *columns: Column | str) -> "Tally":
        """Eagerly count the rows of `df`, grouped by the given columns."""
        return cls.from_counts(df.groupBy(*columns).agg(F.count("*").alias("n")))

    @classmethod
    def from_counts(cls, counts: DataFrame) -> "Tally":
        """Checkpoint rows that already have a count `n` and check whether they fit in one task."""
        cells = checkpoint(counts)
        is_small = cells.count() <= max_group_rows(cells.sparkSession)
        return cls(cells, frozenset() if is_small else None)

    def row_total(self) -> int:
        """Return the total number of source rows."""
        return self.cells.agg(row_count()).first()[0]

    def where(self, condition: Column) -> "Tally":
        """Filter the cells by `condition`."""
        return replace(self, cells=self.cells.where(condition))

    def with_columns(self, columns: Mapping[str, Column]) -> "Tally":
        """Add the given columns to the cells."""
        return replace(self, cells=self.cells.withColumns(dict(columns)))

    def over(self, *columns: str) -> "Tally":
        """Re-aggregate the counts by a subset of the columns, with one cell per combination."""
        cells = self.cells.groupBy(*columns).agg(F.sum("n").alias("n"))
        if self.fits_one_task(columns):
            return replace(self, cells=cells)
        return Tally.from_counts(cells)

    def of_values(self, value: str, by: Sequence[str] = ()) -> "Tally":
        """Aggregate to one cell per group and non-null value."""
        return self.where(F.isnotnull(value))._checked(by).over(*by, value)

    def cumulative(self, value: str, by: Sequence[str] = ()) -> "Tally":
        """Return `of_values` with each group's cumulative count (`running`) and size (`total`)."""
        counts = self.of_values(value, by)._checked(by)
        is_small = counts.fits_one_task(by)
        cells = with_running_total(
            counts.cells, "n", [value], by, small_groups=is_small
        )
        return replace(counts, cells=cells if is_small else checkpoint(cells))

    def with_group_totals(self, by: Sequence[str], **aggregates: Column) -> "Tally":
        """Add per-group aggregates to every cell. Each must be a plain aggregate function call."""
        tally = self._checked(by)
        if tally.fits_one_task(by):
            window = Window.partitionBy(*by)
            return tally.with_columns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            )
        totals = self.cells.groupBy(*by).agg(
            *[agg.alias(name) for name, agg in aggregates.items()]
        )
        if by:
            joined = lookup_join(
                self.cells, checkpoint(totals), by, "inner", nulls_match=True
            )
            return replace(self, cells=joined)
        row = totals.first()
        return self.with_columns(
            {c: F.lit(row[c]).cast(dtype) for c, dtype in totals.dtypes}
        )

    def fits_one_task(self, by: Sequence[str] = ()) -> bool:
        """Return whether each group of cells keyed by `by` is known to fit in one task."""
        return self.small_by is not None and self.small_by <= set(by)

    def _checked(self, by: Sequence[str]) -> "Tally":
        if self.fits_one_task(by) or has_large_group(self.cells, by):
            return self
        return replace(self, small_by=frozenset(by))


def row_count(condition: Column | None = None) -> Column:
    """Build an aggregate that sums the cell counts, optionally only where `condition` holds."""
    weight = F.col("n") if condition is None else F.when(condition, F.col("n"))
    return F.coalesce(F.sum(weight), F.lit(0))


def weighted_mean(value: Column) -> Column:
    """Build an aggregate for the mean of `value` weighted by cell count, ignoring nulls."""
    return F.try_divide(F.sum(value * F.col("n")), row_count(value.isNotNull()))
