"""Low-cost summaries of stored reviews: stratified plot samples and approximate price fences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkwise.analysis.charts import PRICE_CAP, is_within_cap
from corkwise.operators.quantiles import fences
from corkwise.operators.ranking import top_k_per_group


def scatter_sample(
    reviews_df: DataFrame,
    rows_per_score: int = 100,
    cap: float = PRICE_CAP,
    seed: int = 0,
) -> DataFrame:
    """Sample reviews priced up to the cap, stratified by score so rare scores are represented.

    `weight` is the number of reviews that each sampled row represents. Sampling is uniform within
    each score and depends only on the review IDs and the seed.
    """
    eligible_df = reviews_df.where(F.isnotnull("points") & is_within_cap(cap))
    hashed_df = eligible_df.select(
        "review_id",
        "points",
        "price",
        F.xxhash64(F.lit(seed), "review_id").alias("draw"),
    )
    sample_df = top_k_per_group(
        hashed_df, rows_per_score, ["draw", "review_id"], ["points"]
    )
    stratum_size = F.col("stratum_size")
    strata_df = eligible_df.groupBy("points").agg(F.count("*").alias("stratum_size"))
    weight = stratum_size / F.least(stratum_size, F.lit(rows_per_score))
    return sample_df.join(strata_df, "points").select(
        "review_id", "points", "price", stratum_size, weight.alias("weight")
    )


def approx_price_fences(reviews_df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate price quartiles and the upper IQR fence for each variety.

    The quartiles have a relative rank error of at most 1/`accuracy`.
    """
    quartiles = F.percentile_approx(
        F.col("price").cast("double"), [0.25, 0.5, 0.75], accuracy
    )
    quartiles_df = (
        reviews_df.where(F.isnotnull("price"))
        .groupBy("variety_id")
        .agg(F.count("*").alias("n"), quartiles.alias("quartiles"))
    )
    quartile_columns = [
        F.col("quartiles")[i].alias(name)
        for i, name in enumerate(("q1", "median", "q3"))
    ]
    _, upper_fence = fences()
    return quartiles_df.select("variety_id", "n", *quartile_columns).withColumn(
        "fence", upper_fence
    )
