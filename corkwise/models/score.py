"""Predict a review's score from its tasting note."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkwise.models.holdout import HeldOutQuality, Predictions
from corkwise.models.notes import labelled_notes, build_hashing_tf
from corkwise.session import map_concurrently
from corkwise.sources.scratch import checkpoint
from corkwise.sources.tables import union_all

_MAX_HASH_FEATURES = 1 << 21


def predict_scores(
    reviews_df: DataFrame, folds: int = 3, shrinkage: float = 5.0
) -> Predictions:
    """Return each review's `predicted_points` from a ridge regression on all words in its note.

    Words are hashed into sparse vectors and the weights fitted by L-BFGS, so time and memory are
    linear in vocabulary size. `shrinkage` is the L2 penalty in units of labelled rows. A note with
    no known words gets the intercept, and predictions are clipped to the training label range.
    """
    notes_df = labelled_notes(reviews_df, "points", folds)
    vocab_size = (
        notes_df.select(F.explode("words"))
        .agg(F.approx_count_distinct("col"))
        .first()[0]
    )
    notes_df = checkpoint(
        build_hashing_tf(vocab_size, _MAX_HASH_FEATURES)
        .transform(notes_df)
        .drop("words")
    )
    labelled_df = notes_df.where(F.isnotnull("label"))
    fold_stats = labelled_df.groupBy("fold").agg(
        F.count("*").alias("n"), F.min("label").alias("lo"), F.max("label").alias("hi")
    )
    fold_stats = fold_stats.collect()

    def predict_fold(fold: int) -> DataFrame:
        training_stats = [row for row in fold_stats if row.fold != fold]
        min_label = min((row.lo for row in training_stats), default=None)
        max_label = max((row.hi for row in training_stats), default=None)
        held_out_df = notes_df.where(F.col("fold") == fold)
        prediction = F.lit(min_label)
        if min_label != max_label and vocab_size:
            penalty = shrinkage / sum(row.n for row in training_stats)
            ridge = LinearRegression(
                solver="l-bfgs", regParam=penalty, standardization=False
            )
            ridge.setTol(1e-3)
            held_out_df = ridge.fit(labelled_df.where(F.col("fold") != fold)).transform(
                held_out_df
            )
            prediction = F.greatest(
                F.lit(min_label), F.least("prediction", F.lit(max_label))
            )
        prediction = prediction.cast("double").alias("predicted_points")
        return held_out_df.select("review_id", "points", prediction, "label")

    fold_dfs = map_concurrently(reviews_df.sparkSession, predict_fold, range(folds))
    predictions_df = checkpoint(union_all(fold_dfs))
    rmse = F.sqrt(F.avg((F.col("predicted_points") - F.col("label")) ** 2))
    metrics = predictions_df.agg(F.count("label"), rmse, F.stddev_pop("label")).first()
    quality = HeldOutQuality("score", "root mean squared error", *metrics)
    return Predictions(predictions_df.drop("label"), quality.logged())
