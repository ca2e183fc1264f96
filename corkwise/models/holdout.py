"""Cross-fitting: each review is predicted by a model trained without it or its duplicates."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class HeldOutQuality(NamedTuple):
    """A model's score on held-out labels, alongside the score of a constant baseline."""

    model: str
    metric: str
    labels: int
    held_out: float | None
    baseline: float | None

    def logged(self) -> "HeldOutQuality":
        log.info(
            "%s: %s over %d held-out labels is %s; a constant guess gives %s", *self
        )
        return self


@dataclass(frozen=True)
class Predictions:
    """One prediction row per review, with held-out evaluation metrics."""

    rows: DataFrame
    quality: HeldOutQuality


def with_folds(df: DataFrame, n_folds: int) -> DataFrame:
    """Replace the hash column `group` with a `fold` shared by all rows in the group.

    Two groups with a non-null `label` are pinned to different folds. Even with very few labels,
    every row then has training data as long as another group is labelled.
    """
    group = F.col("group")
    min_group, max_group = (
        df.where(F.isnotnull("label")).agg(F.min(group), F.max(group)).first()
    )
    default_fold = (
        F.lit(1)
        if min_group == max_group
        else F.when(group == max_group, 1).otherwise(F.pmod(group, n_folds))
    )
    fold = F.when(group == min_group, 0).otherwise(default_fold).cast("int")
    return df.withColumn("fold", fold).drop("group")
