"""Predict a wine's price from its score, location, variety and winery."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkwise.models.holdout import HeldOutQuality, Predictions, with_folds
from corkwise.operators.joins import lookup_join
from corkwise.operators.quantiles import medians
from corkwise.operators.tally import Tally
from corkwise.sources.scratch import checkpoint
from corkwise.warehouse.model import Warehouse

# Shrinkage per feature, ordered from coarse to fine. A category with this many labelled rows has
# its effect halved.
_SHRINKAGE = {
    "points": 8,
    "variety_id": 8,
    "country_id": 8,
    "province_id": 16,
    "region_id": 16,
    "winery_id": 2,
}


def predict_prices(warehouse: Warehouse, folds: int = 5) -> Predictions:
    """Return each review's `predicted_price`, and a `filled_price` with missing prices imputed.

    Log price is modelled as a sum of one effect per feature. Each effect is the shrunken mean of
    the residuals from the preceding features; null or unseen categories have no effect. Reviews
    with the same title share a fold. All fold models are fitted together, on labels aggregated by
    the coarse features. Only the winery effect needs another pass over the reviews.
    """
    training_df = with_folds(checkpoint(_build_training_data(warehouse)), folds)
    *coarse_cols, fine_col = _SHRINKAGE
    label_totals_df = training_df.groupBy(*coarse_cols, "fold").agg(
        F.count("label").alias("n"), F.sum("label").alias("total")
    )
    tally = Tally.from_counts(label_totals_df).with_columns(
        {f"fit_{k}": F.lit(0.0) for k in range(folds)}
    )
    for features in ([], *([feature] for feature in coarse_cols)):
        tally = _add_feature_effect(tally, features, folds)
    coarse_fits_df = checkpoint(tally.cells.drop("n", "total"))

    fitted_df = lookup_join(
        training_df, coarse_fits_df, [*coarse_cols, "fold"], nulls_match=True
    ).drop(*coarse_cols)
    fitted_df = fitted_df.withColumns(
        {"n": F.isnotnull("label").cast("int"), "total": F.col("label")}
    )
    fitted_df = checkpoint(fitted_df)
    residual_aggs = [
        agg.alias(name) for name, agg in _residual_aggregates(folds).items()
    ]
    fitted_df = lookup_join(
        fitted_df,
        checkpoint(fitted_df.groupBy(fine_col).agg(*residual_aggs)),
        [fine_col],
    )
    fitted_df = fitted_df.withColumns(_updated_predictions([fine_col], folds))

    held_out_fit = F.array(*[f"fit_{k}" for k in range(folds)])[F.col("fold")]
    predictions_df = checkpoint(
        fitted_df.select(
            "review_id", "price", F.exp(held_out_fit).alias("predicted_price")
        )
    )
    imputed_cols = {
        "filled_price": F.coalesce(F.col("price").cast("double"), "predicted_price"),
        "is_filled": F.isnull("price"),
    }
    return Predictions(
        predictions_df.withColumns(imputed_cols), _evaluate_predictions(predictions_df)
    )


def _build_training_data(warehouse: Warehouse) -> DataFrame:
    """Return each review's features, its log price as `label`, and its title hash as `group`."""
    regions_df = warehouse.regions.selectExpr(
        "region_id AS stated", "region_id", "province_id parent"
    )
    locations_df = regions_df.join(
        warehouse.provinces, F.col("parent") == F.col("province_id"), "left"
    )
    reviews_df = warehouse.reviews.withColumnRenamed("region_id", "stated")
    return lookup_join(
        reviews_df, locations_df.drop("parent", "name"), ["stated"]
    ).select(
        "review_id",
        "price",
        F.nvl2("title", F.xxhash64("title"), F.xxhash64("review_id")).alias("group"),
        F.when(F.col("price") > 0, F.ln("price")).alias("label"),
        *_SHRINKAGE,
    )


def _residual_aggregates(folds: int) -> dict[str, Column]:
    """Build aggregates for the training label count and residual sum of each fold's model."""
    return {
        f"{name}_{k}": F.expr(f"sum(IF(fold != {k}, {expr}, NULL))")
        for k in range(folds)
        for name, expr in (("seen", "n"), ("left", f"total - n * fit_{k}"))
    }


def _updated_predictions(features: list[str], folds: int) -> dict[str, Column]:
    """Add one feature's effect to each fold's prediction, or the mean if `features` is empty."""

    def build_effect_sql(k: int) -> str:
        if not features:
            return f"try_divide(left_{k}, seen_{k})"
        shrunken_mean = (
            f"coalesce(left_{k} / (seen_{k} + {_SHRINKAGE[features[0]]}), 0)"
        )
        return f"IF({features[0]} IS NULL, 0, {shrunken_mean})"

    return {
        f"fit_{k}": F.expr(f"fit_{k} + {build_effect_sql(k)}") for k in range(folds)
    }


def _add_feature_effect(tally: Tally, features: list[str], folds: int) -> Tally:
    updated_df = tally.with_group_totals(features, **_residual_aggregates(folds)).cells
    updated_df = updated_df.withColumns(_updated_predictions(features, folds)).select(
        *tally.cells.columns
    )
    return replace(
        tally, cells=updated_df if tally.fits_one_task() else checkpoint(updated_df)
    )


def _evaluate_predictions(predictions_df: DataFrame) -> HeldOutQuality:
    labelled_df = predictions_df.where("price > 0").withColumn(
        "price", F.col("price").cast("double")
    )
    median = F.lit(medians(Tally.of(labelled_df, "price"), ["price"])["price"])
    errors = [
        F.avg(F.abs(F.ln(p / F.col("price"))))
        for p in (F.col("predicted_price"), median)
    ]
    metrics = labelled_df.agg(F.count("*"), *errors).first()
    return HeldOutQuality("price", "mean absolute log error", *metrics).logged()
