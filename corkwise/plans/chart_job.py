"""Build the five tables for the exploratory charts from a folder of CSV exports."""

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkwise.analysis import charts
from corkwise.analysis.charts import PRICE_CAP, Segment
from corkwise.analysis.cleaning import CleanReviews, clean_reviews, cast_extra_columns
from corkwise.analysis.imputation import cleaning_summary, summary_columns
from corkwise.analysis.prices import point_layers
from corkwise.operators.tally import Tally
from corkwise.session import run_concurrently
from corkwise.sources.exports import read_for_analysis
from corkwise.sources.scratch import scratch_folder
from corkwise.sources.tables import create_local_table, union_all
from corkwise.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

POINT_LAYERS = ("segment_strip", "segment_outlier", "taster_outlier")


class ChartWriteError(RuntimeError):
    """Raised when some chart tables could not be written.

    `failures` maps each failed table to its exception. All other tables were written.
    """

    def __init__(self, failures: dict[str, Exception]):
        super().__init__(f"Could not write the chart tables {', '.join(failures)}")
        self.failures = failures


class _ChartSpec(NamedTuple):
    """A chart's table builder, its review filter, and a SQL expression for its headline metric."""

    table: Callable[[Tally], DataFrame]
    reviews: Callable[[Tally], Tally]
    headline: str


def read_reviews(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    separator: str = ";",
    encoding: str = "ISO-8859-1",
) -> DataFrame:
    """Read the exports using their headers, quarantining overlong records in `overlong_records`."""
    quarantine = VersionedTable(spark, f"{output_folder}/overlong_records")
    raw = read_for_analysis(spark, input_folder, quarantine, separator, encoding)
    return raw.drop("source_file")


def clean_export(
    spark: SparkSession,
    input_folder: str,
    separator: str = ";",
    encoding: str = "ISO-8859-1",
    output_folder: str | None = None,
) -> DataFrame:
    """Read exports with any column layout and return the cleaned reviews, keeping extra columns."""
    output_folder = output_folder or scratch_folder(spark, "export")
    return clean_reviews(
        read_reviews(spark, input_folder, output_folder, separator, encoding)
    )


def write_chart_tables(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    segment: Segment = Segment(),
    cap: float = PRICE_CAP,
    with_points: bool = False,
    **csv_options: str,
) -> DataFrame:
    """Clean the exports and overwrite the five chart tables, one `VersionedTable` per chart name.

    The exports are parsed once, using `separator` and `encoding` if given, and every chart is
    computed from the same tally. `with_points` also writes the `POINT_LAYERS`. Returns each chart's
    row count, the number of cleaned reviews it uses and its headline metric.
    """
    raw = cast_extra_columns(
        read_reviews(spark, input_folder, output_folder, **csv_options)
    )
    cleaned = CleanReviews.of(raw, "country", "taster_name", *summary_columns(segment))
    tally = cleaned.tally
    specs = _build_chart_specs(cap)
    layers = point_layers(cleaned, segment, cap) if with_points else {}
    failures = {}

    def log_cleaning_summary() -> None:
        log.info(
            "Cleaned the reviews: %s", cleaning_summary(cleaned, cap).first().asDict()
        )

    def write_table(name: str) -> tuple | None:
        spec = specs.get(name)
        try:
            target = VersionedTable(spark, f"{output_folder}/{name}")
            written = target.replace(spec.table(tally) if spec else layers[name])
        except Exception as error:
            log.exception("Could not write the chart table %s", name)
            failures[name] = error
            return None
        if not spec:
            return None
        row_count, headline = written.selectExpr("count(*)", spec.headline).first()
        return name, row_count, spec.reviews(tally).row_total(), headline

    write_tasks = [partial(write_table, name) for name in (*specs, *layers)]
    summaries = run_concurrently(spark, *write_tasks, log_cleaning_summary)
    if failures:
        raise ChartWriteError(failures)
    schema = "chart string, row_count long, review_count long, headline double"
    return create_local_table(spark, filter(None, summaries), schema)


def read_point_layers(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read and union the point layer tables, filling missing columns with nulls."""
    layers = union_all(
        VersionedTable(spark, f"{output_folder}/{name}")
        .read()
        .withColumn("layer", F.lit(name))
        for name in POINT_LAYERS
    )
    return layers.select(
        "layer", "taster", "title", "points", "price", "side", "x_offset"
    )


def _build_chart_specs(cap: float) -> dict[str, _ChartSpec]:
    within_cap = charts.is_within_cap(cap)
    in_segment = F.col(charts.IN_SEGMENT)
    return {
        "price_score_trend": _ChartSpec(
            table=partial(charts.price_score_trend, cap=cap),
            reviews=lambda tally: tally.where(within_cap),
            headline="regr_slope(fitted, points)",
        ),
        "segment_score_distribution": _ChartSpec(
            table=charts.segment_score_distribution,
            reviews=lambda tally: tally.where(in_segment),
            headline="max(x) FILTER (WHERE series = 'median')",
        ),
        "segment_price_box": _ChartSpec(
            table=partial(charts.segment_price_box, cap=cap),
            reviews=lambda tally: tally.where(in_segment & within_cap),
            headline="max(median)",
        ),
        "value_by_country": _ChartSpec(
            table=charts.value_by_country,
            reviews=charts.priced_in_top_countries,
            headline="max(avg_ratio)",
        ),
        "top_taster_price_boxes": _ChartSpec(
            table=partial(charts.top_taster_price_boxes, cap=cap),
            reviews=partial(charts.capped_by_top_tasters, cap=cap),
            headline="min_by(median, place)",
        ),
    }
