"""Exact mean prices and number formatting. Ties always round away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(total: Column, count: Column) -> Column:
    """Compute `total / count` as decimal(14,6), rounding only once.

    Spark's `avg` uses an intermediate double and its decimal division applies its own rounding, so
    either can be off in the last decimal place. Integer division in millionths avoids this.
    """
    millionths = F.call_function("div", F.abs(total) * 2_000_000 + count, count * 2)
    signed = F.when(total < 0, -millionths).otherwise(millionths)
    return (signed * F.lit(Decimal("0.000001"))).cast("decimal(14,6)")


def format_money(amount: Column | str) -> Column:
    """Format an amount with two decimal places and thousands separators: `1,200.50`."""
    # Round first because format_number uses half-even rounding.
    return F.format_number(F.round(amount, 2), 2)


def format_label(value: Column | str, digits: int = 2) -> Column:
    """Format a chart label with fixed decimal places and no thousands separators: `1200.50`."""
    return F.when(F.isnotnull(value), F.format_string(f"%.{digits}f", value))
