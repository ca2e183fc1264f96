"""Physical plan tests for column pruning, shuffles and predicate pushdown."""

import re

import pytest

from corkwise.analysis import queries as analysis
from corkwise.operators.joins import size_in_bytes
from corkwise.quality import queries as quality
from corkwise.session import MAX_BROADCAST_BYTES
from corkwise.warehouse import queries as warehouse
from corkwise.warehouse.model import flatten, read_warehouse
from tests.support import (
    assert_same_rows,
    get_plan_text,
    settings,
    get_shuffled_columns,
)


@pytest.mark.parametrize(
    "query, columns",
    [
        (warehouse.reviews_by_country, "region_id"),
        (warehouse.top_varieties_in_region, "region_id variety_id"),
        (warehouse.avg_price_by_points, "points price region_id"),
        (warehouse.priciest_tasters, "price taster_id"),
        (warehouse.wineries_by_variety_range, "region_id variety_id winery_id"),
        (warehouse.dim_wineries, "id winery"),
        (quality.number_parse_audit, "points price"),
    ],
)
def test_review_scans_prune_unused_columns(spark, data_dir, query, columns):
    plan = get_plan_text(query(spark, data_dir))
    [schema] = re.findall(r"reviews\.parquet\].*?ReadSchema: ([^\n]*)", plan, re.DOTALL)
    assert re.findall(r"(\w+):", schema) == columns.split()


def test_flatten_returns_same_rows_when_wineries_exceed_broadcast_threshold(
    spark, data_dir
):
    tables = read_warehouse(spark, data_dir)
    with settings(
        spark, {MAX_BROADCAST_BYTES: str(size_in_bytes(tables.wineries) - 1)}
    ):
        split_join_df = flatten(tables)
    assert "Union" in get_plan_text(split_join_df)
    assert_same_rows(split_join_df, flatten(tables))


def test_country_and_variety_filters_are_pushed_down(spark, data_dir):
    plan = get_plan_text(warehouse.wineries_by_variety_range(spark, data_dir))
    assert re.search(r"PushedFilters: .*In\(region_id.*In\(variety_id", plan)


@pytest.mark.parametrize(
    "query",
    [
        analysis.best_value_wines,
        analysis.jitter_points,
        quality.country_count_reconciliation,
        quality.duplicate_review_groups,
        quality.unpriced_copies,
    ],
)
def test_duplicate_detection_does_not_shuffle_descriptions(spark, data_dir, query):
    shuffled_columns = get_shuffled_columns(query(spark, data_dir))
    assert "fingerprint" in shuffled_columns and "description" not in shuffled_columns
