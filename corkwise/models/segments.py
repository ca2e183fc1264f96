"""Market segmentation of wineries."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkwise.sources.scratch import checkpoint


def winery_segments(
    reviews_df: DataFrame, n_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster wineries with k-means on mean score, mean log price and log review count.

    The three features are standardised and all wineries are weighted equally. Segments are
    numbered in ascending order of price.
    """
    wineries_df = checkpoint(
        reviews_df.where(
            F.isnotnull("winery_id") & F.isnotnull("points") & (F.col("price") > 0)
        )
        .groupBy("winery_id")
        .agg(
            F.count("*").alias("review_count"),
            F.avg("points").alias("avg_points"),
            F.avg(F.ln("price")).alias("avg_log_price"),
        )
    )
    features = [F.col("avg_points"), F.col("avg_log_price"), F.ln("review_count")]
    feature_stats = wineries_df.agg(
        *[F.array(F.avg(f), F.stddev_pop(f)) for f in features]
    ).first()
    if feature_stats[0][0] is None:
        return wineries_df.withColumn("segment", F.lit(0))
    scaled_features = [
        (feature - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats)
    ]
    features_df = wineries_df.select(
        array_to_vector(F.array(*scaled_features)).alias("features")
    )
    model = KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.01).fit(features_df)
    centroids = sorted(model.clusterCenters(), key=lambda centroid: centroid[1])
    return wineries_df.withColumn(
        "segment", _nearest_centroid(scaled_features, centroids)
    )


def _nearest_centroid(features: list[Column], centroids: list[np.ndarray]) -> Column:
    distances = [
        F.struct(
            sum((x - float(c)) ** 2 for x, c in zip(features, centroid)).alias(
                "distance"
            ),
            F.lit(cluster_id).alias("number"),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*distances))["number"]
