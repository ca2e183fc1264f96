"""Estimate each taster's scoring bias, controlling for the wineries they review.

A score is the overall mean plus a taster effect plus a winery effect, fitted by ridge regression.
Given the taster effects, each winery effect has a closed form. Substituting it leaves a linear
system with one unknown per taster, regardless of the number of wineries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corkwise.operators.joins import SALT, Lookup, salted
from corkwise.operators.numbering import has_large_group
from corkwise.sources.scratch import checkpoint, scratch_table
from corkwise.sources.tables import create_local_table

_TOLERANCE = 1e-11
_MAX_STEPS = 1000


def taster_score_effects(
    reviews_df: DataFrame, penalty: float = 5.0, max_direct_tasters: int = 500
) -> DataFrame:
    """Return each taster's raw mean score and their expected score for an average winery.

    With up to `max_direct_tasters` tasters, the system matrix is aggregated in one pass and solved
    directly. With more, the conjugate gradient method is used and all vectors stay distributed.
    """
    valid_df = reviews_df.dropna(subset=["points", "taster_id", "winery_id"])
    sum_aggs = [F.sum("n").alias("n"), F.sum("points").alias("points")]
    cells = (
        valid_df.withColumn("n", F.lit(1))
        .groupBy("taster_id", "winery_id")
        .agg(*sum_aggs)
    )
    cells = checkpoint(cells)
    tasters = checkpoint(cells.groupBy("taster_id").agg(*sum_aggs))
    n_tasters, global_mean = tasters.agg(
        F.count("*"), F.try_divide(F.sum("points"), F.sum("n"))
    ).first()

    centred_points = F.col("points") - F.col("n") * F.lit(global_mean).cast("double")
    cells = cells.withColumn("excess", centred_points).drop("points")
    solve = _solve_directly if n_tasters <= max_direct_tasters else _solve_iteratively
    return tasters.join(solve(cells, tasters, penalty), "taster_id").select(
        "taster_id",
        F.col("n").alias("review_count"),
        (F.col("points") / F.col("n")).alias("avg_points"),
        (F.col("effect") + global_mean).alias("adjusted_points"),
    )


def _solve_directly(cells: DataFrame, tasters: DataFrame, penalty: float) -> DataFrame:
    taster_ids = np.sort(tasters.select("taster_id").toArrow()["taster_id"].to_numpy())

    def build_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield this partition's contribution to the augmented matrix (right-hand side last)."""
        system = np.zeros((len(taster_ids), len(taster_ids) + 1))
        for batch in batches:
            entries = pc.list_flatten(batch["visits"])
            winery_idx = pc.list_parent_indices(batch["visits"]).to_numpy()
            taster_idx = np.searchsorted(taster_ids, entries.field("taster_id"))
            counts, centred_points = np.zeros((2, batch.num_rows, len(taster_ids)))
            counts[winery_idx, taster_idx] = entries.field("n")
            centred_points[winery_idx, taster_idx] = entries.field("excess")
            weights = counts / (counts.sum(axis=1, keepdims=True) + penalty)
            system[:, :-1] += np.diag(counts.sum(axis=0)) - weights.T @ counts
            system[:, -1] += centred_points.sum(
                axis=0
            ) - weights.T @ centred_points.sum(axis=1)
        yield pa.record_batch(
            {"entry": np.arange(system.size), "value": system.ravel()}
        )

    # collect_list is bounded: at most one entry per taster, and the caller checks the taster count.
    taster_stats = F.collect_list(F.struct("taster_id", "n", "excess")).alias("visits")
    partial_sums_df = (
        cells.groupBy("winery_id")
        .agg(taster_stats)
        .mapInArrow(build_normal_equations, "entry long, value double")
    )
    totals = (
        partial_sums_df.groupBy("entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("entry")
    )
    system = totals["value"].to_numpy().reshape(len(taster_ids), len(taster_ids) + 1)
    effects = np.linalg.solve(
        system[:, :-1] + penalty * np.eye(len(taster_ids)), system[:, -1]
    )
    return create_local_table(
        cells.sparkSession, zip(taster_ids, effects), "taster_id long, effect double"
    )


def _solve_iteratively(
    cells: DataFrame, tasters: DataFrame, penalty: float
) -> DataFrame:
    is_skewed = has_large_group(cells, ["winery_id"])

    def sum_residuals_by_taster(df: DataFrame) -> DataFrame:
        """Subtract the winery effects from `excess` and sum the residuals per taster as `left`."""
        residual_sum = F.sum(
            F.col("excess") - F.col("n") * F.col("winery_effect")
        ).alias("left")
        return (
            _with_winery_effect(df, penalty, is_skewed)
            .groupBy("taster_id")
            .agg(residual_sum)
        )

    residual = F.col("residual")
    direction = F.col("direction")
    preconditioned = residual / (F.col("n") + penalty)
    state_df = tasters.join(sum_residuals_by_taster(cells), "taster_id")
    state_df = state_df.selectExpr(
        "taster_id", "n", "left residual", "0D effect", "0D direction"
    )
    state_df = checkpoint(state_df)
    norm_sq = initial_norm_sq = prev_norm_sq = state_df.agg(
        F.sum(residual * preconditioned)
    ).first()[0]
    for _ in range(_MAX_STEPS):
        if norm_sq <= _TOLERANCE**2 * initial_norm_sq:
            return state_df.select("taster_id", "effect")
        state_df = state_df.withColumn(
            "direction", preconditioned + norm_sq / prev_norm_sq * direction
        )
        direction_df = Lookup(
            state_df.select("taster_id", "direction"), ["taster_id"]
        ).join(cells)
        matvec_df = sum_residuals_by_taster(
            direction_df.withColumn("excess", F.col("n") * direction)
        )
        state_df = scratch_table(state_df.join(matvec_df, "taster_id"))
        matvec = F.col("left") + penalty * direction
        step_size = norm_sq / state_df.agg(F.sum(direction * matvec)).first()[0]
        state_df = state_df.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        ).drop("left")
        prev_norm_sq = norm_sq
        norm_sq = state_df.agg(F.sum(residual * preconditioned)).first()[0]
    raise RuntimeError(f"The taster effects did not converge in {_MAX_STEPS} steps")


def _with_winery_effect(cells: DataFrame, penalty: float, is_skewed: bool) -> DataFrame:
    """Add `winery_effect`, the ridge estimate fitted to each winery's `excess` values.

    The effects change every iteration, so a broadcast would re-collect all wineries each time.
    Set `is_skewed` to use a salted join when a winery has too many tasters for one task.
    """
    excess_sum = F.sum("excess")
    review_count = F.sum("n")
    if not is_skewed:
        winery_window = Window.partitionBy("winery_id")
        effect = excess_sum.over(winery_window) / (
            review_count.over(winery_window) + penalty
        )
        return cells.withColumn("winery_effect", effect)
    effects_df = cells.groupBy("winery_id").agg(
        (excess_sum / (review_count + penalty)).alias("winery_effect")
    )
    salted_df, replicated_df = salted(cells, effects_df, ["winery_id"])
    return salted_df.join(replicated_df.hint("merge"), ["winery_id", SALT])
