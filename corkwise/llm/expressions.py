"""Column expressions that process the words and spans of a text in near-linear time."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns, blocking predicate pushdown so it is evaluated only once."""
    return F.inline(F.array(struct))


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def matches(text: Column | str, pattern: str) -> Column:
    """Return all non-overlapping matches of a regular expression, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def index_range(stop: Column, step: int = 1) -> Column:
    """Return `range(0, stop, step)` as an array, which is empty if `stop` is not positive."""
    indices = F.sequence(F.lit(0), stop - 1, F.lit(step))
    return F.when(stop > 0, indices).otherwise(F.array().cast("array<int>"))


def windows(
    items: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of `width` items to one value by recursively combining halves.

    `width` must be a power of two. This avoids calling `slice` inside a lambda, which would copy
    the whole array for each window.
    """

    def combine_halves(half_windows: Column) -> Column:
        count = F.greatest(F.size(half_windows) - width // 2, F.lit(0))
        halves = F.slice(half_windows, 1, count), F.slice(
            half_windows, 1 + width // 2, count
        )
        return F.zip_with(*halves, lambda left, right: combine(left, right))

    return (
        items
        if width == 1
        else let(windows(items, width // 2, combine), combine_halves)
    )


def total(numbers: Column) -> Column:
    """Return the sum of an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the cumulative sums or maxima of an array of non-negative integers.

    Appending to an array copies it, so the prefix scan runs within each block, then across blocks.
    """

    def scan(values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(F.lit(0)).cast("array<long>"),
            lambda acc, value: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), value))
            ),
        )

    def scan_blocks(values: Column) -> Column:
        block_starts = index_range(F.size(values), _SCAN_BLOCK)
        return F.transform(
            block_starts, lambda i: scan(F.slice(values, i + 1, _SCAN_BLOCK))
        )

    def merge_blocks(blocks: Column) -> Column:
        def apply_prefixes(prefixes: Column) -> Column:
            return F.transform(
                blocks,
                lambda block, i: F.transform(
                    F.slice(block, 2, _SCAN_BLOCK),
                    lambda value: combine(prefixes[i], value),
                ),
            )

        block_totals = F.transform(blocks, lambda block: F.element_at(block, -1))
        return F.flatten(let(scan(block_totals), apply_prefixes))

    return let(let(numbers, scan_blocks), merge_blocks)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")
