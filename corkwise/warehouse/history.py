"""SCD Type 2 review history: every version with its validity interval and changed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkwise.functions.parsing import strict_points, strict_price
from corkwise.operators.numbering import with_offset_value
from corkwise.schemas import CONTENT_COLUMNS
from corkwise.warehouse.load import drop_corrupt_ids


def version_history(feed: DataFrame) -> DataFrame:
    """Return one row per review `id` and `version_no`, valid from `valid_from` until `valid_to`.

    Deliveries are ordered by publication time (nulls first), regardless of arrival order. For each
    review and publication time, only the highest delivery id is kept. A delivery starts a new
    version if any raw column differs from the previous delivery; `changed_columns` lists them.
    """
    # Descriptions are only compared for equality, so hash them to reduce shuffle size.
    valid = drop_corrupt_ids(feed).withColumn("description", F.sha2("description", 256))
    latest = F.max(F.struct("delivery_id", F.struct(*CONTENT_COLUMNS).alias("content")))
    deduped = valid.groupBy("id", "published_at").agg(latest.alias("latest"))
    deduped = deduped.select("id", "published_at", "latest.*")

    def name_if_changed(column: str) -> Column:
        return F.when(
            ~F.col("content")[column].eqNullSafe(F.col("neighbour")[column]), column
        )

    changes = F.when(
        F.col("place") > 1, F.concat_ws(",", *map(name_if_changed, CONTENT_COLUMNS))
    )
    with_changes = with_offset_value(
        deduped, "content", -1, ["published_at"], ["id"]
    ).select(
        "id",
        "delivery_id",
        F.col("published_at").alias("valid_from"),
        "content.title",
        strict_points(F.col("content.points")).alias("points"),
        strict_price(F.col("content.price")).alias("price"),
        changes.alias("changed_columns"),
    )
    versions = with_changes.where(~F.col("changed_columns").eqNullSafe(""))
    return with_offset_value(
        versions, "valid_from", 1, ["valid_from"], ["id"]
    ).selectExpr(
        "id",
        "int(place) AS version_no",
        "delivery_id",
        "valid_from",
        "neighbour AS valid_to",
        "neighbour IS NULL AS is_current",
        "title",
        "points",
        "price",
        "changed_columns",
    )
