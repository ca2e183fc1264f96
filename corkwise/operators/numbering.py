"""Row numbers and running totals that avoid processing a large group in a single task.

Large groups are range-partitioned by their sort order. Each partition is numbered locally, then
offset by the total size of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkwise.operators.joins import equi_join, lookup_join
from corkwise.session import max_group_rows, shuffle_partitions
from corkwise.sources.scratch import checkpoint


def has_large_group(df: DataFrame, by: Sequence[Column | str]) -> bool:
    """Return whether any group exceeds the per-task row limit."""
    sizes = df.groupBy(*by).agg(F.count("*").alias("_size"))
    return (sizes.agg(F.max("_size")).first()[0] or 0) > max_group_rows(df.sparkSession)


def with_row_number(
    df: DataFrame,
    name: str,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    after: int = 0,
) -> DataFrame:
    """Number each group's rows from `after + 1` without gaps. Ties get consecutive numbers."""
    # Using the source partition ID as the last sort key lets many ties span several partitions.
    ranged = _partition_by_range(
        df.withColumn("_origin", F.spark_partition_id()), *by, *order, "_origin"
    )
    ranged = ranged.sortWithinPartitions(*by, *order).drop("_origin")
    ranged = checkpoint(
        ranged.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    sizes = ranged.groupBy(*by, "_range").agg(
        F.count("*").alias("_size"), F.min("_position").alias("_first")
    )
    row_number = F.col("_before") + F.col("_position") - F.col("_first") + (after + 1)
    return _with_range_offsets(ranged, sizes, by).select(
        *df.columns, row_number.alias(name)
    )


def with_offset_value(
    df: DataFrame, value: str, offset: int, order: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add the 1-based row number (`place`) and the value `offset` rows ahead (`neighbour`).

    Both are computed per group, and `order` must be unique within each group. If any group is
    large, a self-join on the row number replaces the `lead` window function.
    """
    df = checkpoint(df)
    if not has_large_group(df, by):
        window = Window.partitionBy(*by).orderBy(*order)
        position = F.row_number().over(window).cast("long")
        return df.withColumns(
            {"place": position, "neighbour": F.lead(value, offset).over(window)}
        )
    numbered = with_row_number(df, "place", order, by)
    shifted = numbered.select(
        *by, (F.col("place") - offset).alias("place"), F.col(value).alias("neighbour")
    )
    return equi_join(
        numbered, checkpoint(shifted), [*by, "place"], "left", nulls_match=True
    )


def with_running_total(
    df: DataFrame,
    weight: str,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    small_groups: bool = False,
) -> DataFrame:
    """Add each group's inclusive cumulative sum of `weight` (`running`) and its sum (`total`).

    `order` must be unique within each group. If `has_large_group` returned False, set
    `small_groups` to use a plain window function.
    """

    def running_sum(*keys: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(*order)
        return F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    if small_groups:
        total = F.sum(weight).over(Window.partitionBy(*by))
        return df.withColumns({"running": running_sum(*by), "total": total})

    ranged = checkpoint(
        _partition_by_range(df, *by, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    sizes = ranged.groupBy(*by, "_range").agg(F.sum(weight).alias("_size"))
    return _with_range_offsets(ranged, sizes, by).select(
        *df.columns,
        (F.col("_before") + running_sum(*by, "_range")).alias("running"),
        F.col("_total").alias("total"),
    )


def _partition_by_range(df: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition `df` into partitions with roughly equal row counts.

    The partition count is explicit because AQE would otherwise coalesce partitions of duplicate
    rows, which compress so well that they look small.
    """
    return df.repartitionByRange(shuffle_partitions(df.sparkSession), *order)


def _with_range_offsets(
    ranged: DataFrame, sizes: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the size of each row's group in earlier partitions (`_before`) and overall (`_total`)."""
    # These windows are small: each group has at most one row per range partition.
    window = Window.partitionBy(*by)
    offsets = sizes.withColumns(
        {
            "_before": F.sum("_size").over(window.orderBy("_range")) - F.col("_size"),
            "_total": F.sum("_size").over(window),
        }
    )
    return lookup_join(
        ranged, checkpoint(offsets), [*by, "_range"], "inner", nulls_match=True
    )
