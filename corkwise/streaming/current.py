"""Streaming upsert jobs that maintain the latest review versions and each winery's top wines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkwise.functions.names import name_key, trimmed_name
from corkwise.functions.parsing import strict_points, strict_price
from corkwise.operators.joins import lookup_join
from corkwise.operators.tally import Tally
from corkwise.streaming.jobs import UpsertTable
from corkwise.warehouse.load import drop_corrupt_ids


class CurrentVersions(UpsertTable):
    """Maintain the latest published delivery for each review id, regardless of arrival order.

    Null publication times sort as the earliest, and ties are broken by the highest delivery id.
    """

    def contenders(self, feed_df: DataFrame) -> DataFrame:
        valid_df = drop_corrupt_ids(feed_df)
        return valid_df.select(
            "id", "delivery_id", "published_at", "title", *_parse_measures()
        )

    def key(self) -> Column:
        return F.col("id")

    def winners(self, candidates_df: DataFrame) -> DataFrame:
        version = F.struct("published_at", "delivery_id", "title", "points", "price")
        latest_df = candidates_df.groupBy("id").agg(F.max(version).alias("latest"))
        return latest_df.select("id", "latest.*").select(*candidates_df.columns)


class WineryLeaders(UpsertTable):
    """Maintain the top-scoring priced deliveries for each winery, including ties."""

    def contenders(self, feed_df: DataFrame) -> DataFrame:
        winery = trimmed_name("winery").alias("winery")
        parsed_df = drop_corrupt_ids(feed_df).select(
            "delivery_id", winery, "title", *_parse_measures()
        )
        return parsed_df.dropna(subset=["winery", "points", "price"])

    def key(self) -> Column:
        return name_key("winery")

    def winners(self, candidates_df: DataFrame) -> DataFrame:
        name_variants_df = candidates_df.groupBy("winery").agg(
            F.max("points").alias("points"), F.count("*").alias("n")
        )
        winery_tally = Tally.from_counts(
            name_variants_df.withColumn("name_key", name_key("winery"))
        )
        scores_df = winery_tally.with_group_totals(
            ["name_key"], best=F.max("points")
        ).cells
        top_scores_df = scores_df.where("points = best").select("winery", "points")
        return lookup_join(
            candidates_df, top_scores_df, top_scores_df.columns, "left_semi"
        ).select(*candidates_df.columns)


def _parse_measures() -> list[Column]:
    points = strict_points(F.col("points"))
    price = strict_price(F.col("price"))
    return [points.alias("points"), price.alias("price")]
