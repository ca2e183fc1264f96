"""Top-k selection and ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkwise.operators.joins import lookup_join
from corkwise.operators.tally import Tally
from corkwise.sources.scratch import checkpoint

_NUM_SALT_BUCKETS = 256


def top_k(df: DataFrame, k: int, order: Sequence[Column | str]) -> DataFrame:
    """Return the top `k` rows by `order`, with a 1-based `place` as the first column."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(row_number.alias("place"), *df.columns)


def top_k_per_group(
    df: DataFrame, k: int, order: Sequence[Column | str], by: Sequence[str]
) -> DataFrame:
    """Return each group's top `k` rows by `order`, with a 1-based `place`.

    Rows are first ranked within salt buckets, so the final ranking sees at most `k` rows per bucket
    regardless of group size. Spark also applies the limit before each shuffle.
    """

    def keep_top_k(candidates: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return candidates.withColumn("place", row_number).where(F.col("place") <= k)

    salted = df.withColumn("_heat", F.spark_partition_id() % _NUM_SALT_BUCKETS)
    return keep_top_k(keep_top_k(salted, *by, "_heat").drop("_heat", "place"), *by)


def with_rank(df: DataFrame, score: str, by: Sequence[str]) -> DataFrame:
    """Add each row's `rank` by descending score, with `group_size` and `best_score`.

    Ties share a rank and leave a gap. Ranks are computed from counts per score and joined back,
    which avoids sorting the input rows. Rows with a null score or group key are dropped.
    """
    scores = Tally.of(df.dropna(subset=[*by, score]), *by, score).cumulative(score, by)
    ranks = scores.with_group_totals(by, best_score=F.max(score)).cells.select(
        *by,
        score,
        (F.col("total") - F.col("running") + 1).alias("rank"),
        F.col("total").alias("group_size"),
        "best_score",
    )
    return lookup_join(df, checkpoint(ranks), [*by, score], "inner")
