"""Single-pass, fixed-memory estimates for inputs where exact frequency tables are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkwise.functions.names import name_key, trimmed_name
from corkwise.warehouse.load import drop_corrupt_ids


def approx_distinct_by_country(raw: DataFrame, precision: int = 14) -> DataFrame:
    """Count reviews and estimate distinct wineries and titles, per raw country and in total.

    Names are compared as in the warehouse. The standard error is about 2 ** (-`precision` / 2).
    """
    columns = ("winery", "title")
    names = drop_corrupt_ids(raw).select(
        "country", *[trimmed_name(c).alias(c) for c in columns]
    )
    hash_exprs = {c: F.when(F.isnotnull(c), F.xxhash64(name_key(c))) for c in columns}
    hashed = names.withColumns(hash_exprs)
    sketches = hashed.groupBy("country").agg(
        F.count("*").alias("n"),
        *[F.hll_sketch_agg(c, precision).alias(c) for c in columns],
    )
    # A rollup of empty input has no grand total, so always add a zero-count placeholder row.
    placeholder = raw.sparkSession.range(1).select(F.lit(0).alias("n"))
    summary = (
        sketches.unionByName(placeholder, allowMissingColumns=True)
        .rollup("country")
        .agg(
            (F.grouping("country") == 1).alias("is_total"),
            F.sum("n").alias("review_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(c)).alias(f"{c}_count")
                for c in columns
            ],
        )
    )
    return summary.where("is_total OR review_count > 0").select(
        "is_total", "country", "review_count", "winery_count", "title_count"
    )


def approx_frequent_values(
    raw: DataFrame,
    columns: Sequence[str] = ("winery", "variety", "region_1", "taster_name"),
    share: float = 0.002,
) -> DataFrame:
    """Return every value found in at least `share` of all rows, and none below half that share.

    Counts come from frequent-items sketches, with an error below `share` / 4 times the row count.
    Null and empty values are excluded.
    """
    # Upper bound on how many values can reach the threshold, plus null and the empty string.
    top_k = math.ceil(2 / share) + 2
    max_tracked = math.ceil(16 / share)
    top_values = raw.agg(
        F.count("*").alias("total"),
        *[
            F.expr(f"approx_top_k(`{c}`, {top_k}, {max_tracked})").alias(c)
            for c in columns
        ],
    )
    return (
        top_values.unpivot("total", list(columns), "column_name", "top")
        .select(
            "total", "column_name", F.inline("top").alias("value", "estimated_count")
        )
        .where(
            (F.col("value") != "")
            & (F.col("estimated_count") >= 0.75 * share * F.col("total"))
        )
        .drop("total")
    )
