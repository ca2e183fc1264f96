"""Streaming aggregations of the feed. Duplicates and corrections count as separate records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkwise.analysis.charts import PRICE_CAP
from corkwise.functions.names import name_key, trimmed_name
from corkwise.functions.parsing import (
    is_valid_id,
    lenient_number,
    strict_points,
    strict_price,
)
from corkwise.streaming.jobs import StreamingAggregation
from corkwise.warehouse.load import drop_corrupt_ids

_MICROSECONDS_PER_DAY = 86_400_000_000


class ValueByCountry(StreamingAggregation):
    """Tracks review counts and mean points per dollar by country, named as in the warehouse."""

    def aggregate(self, feed: DataFrame) -> DataFrame:
        points_per_dollar = F.try_divide(
            strict_points(F.col("points")), strict_price(F.col("price")).cast("double")
        )
        ratios = drop_corrupt_ids(feed).select(
            trimmed_name("country").alias("spelling"), points_per_dollar.alias("ratio")
        )
        return ratios.groupBy("spelling").agg(
            F.count("*").alias("n"),
            F.count("ratio").alias("rated"),
            F.sum("ratio").alias("total"),
        )

    def present(self, totals: DataFrame) -> DataFrame:
        by_country = totals.dropna(subset="spelling").groupBy(
            name_key("spelling").alias("key")
        )
        return by_country.agg(
            F.min(F.upper("spelling")).alias("country"),
            F.sum("n").alias("review_count"),
            F.sum("rated").alias("rated_count"),
            F.try_divide(F.sum("total"), F.sum("rated")).alias("avg_ratio"),
        ).drop("key")


class DailyLoadMonitor(StreamingAggregation):
    """Tracks data quality per UTC publication date. Records delayed over 24 hours count as late."""

    price_cap = PRICE_CAP

    def aggregate(self, feed: DataFrame) -> DataFrame:
        # Use epoch microseconds so that dates do not depend on the session time zone.
        published_micros = F.unix_micros(F.coalesce("published_at", "received_at"))
        midnight_micros = published_micros - F.pmod(
            published_micros, _MICROSECONDS_PER_DAY
        )
        published_on = F.date_from_unix_date(
            (midnight_micros / _MICROSECONDS_PER_DAY).cast("int")
        )
        delay_micros = F.unix_micros("received_at") - published_micros
        price = lenient_number(F.col("price"))
        return feed.groupBy(published_on.alias("published_on")).agg(
            F.count("*").alias("n"),
            F.count_if(~is_valid_id(F.col("id"))).alias("n_corrupt_id"),
            F.count_if(price.isNull()).alias("n_unpriced"),
            F.count_if(price > self.price_cap).alias("n_above_cap"),
            F.count_if(delay_micros > _MICROSECONDS_PER_DAY).alias("n_late"),
        )
