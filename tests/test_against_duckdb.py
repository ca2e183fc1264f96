"""Check that every query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    run_duckdb_query,
    get_executed_plans,
    settings,
    write_tables,
)


def _generate_query_cases():
    for package in ("warehouse", "analysis", "quality", "streaming"):
        statements = vars(import_module(f"corkwise.{package}.duckdb_sql"))
        for name, query in vars(import_module(f"corkwise.{package}.queries")).items():
            sql = statements.get(name.upper()) or statements.get(
                f"{name.upper()}_WITHOUT_KEYS"
            )
            if callable(query) and isinstance(sql, str):
                yield pytest.param(query, sql, id=name)


@pytest.fixture(
    scope="module", params=["sample", "awkward", "awkward_as_if_huge", "empty"]
)
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def folder(request, tables, tmp_path_factory):
    if tables == "sample":
        return request.getfixturevalue("data_dir")
    records = {} if tables == "empty" else generate_edge_case_tables()
    return write_tables(tmp_path_factory.mktemp(tables), **records)


@pytest.fixture(scope="module")
def started(request, spark, tables, folder):
    """Yield a future for each selected query. Queries run concurrently to speed up the suite.

    On teardown, assert that no executed plan contains a cross join or a row-at-a-time Python UDF.
    """
    start_time = time.time()
    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    selected_queries = dict.fromkeys(
        test.callspec.params["query"] for test in module_tests
    )
    conf = LARGE_SCALE_CONF if tables == "awkward_as_if_huge" else {}

    def run_query(query):
        return query(spark, folder).toArrow()

    with settings(spark, conf), ThreadPoolExecutor(max_workers=5) as pool:
        yield {query: pool.submit(run_query, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)
    plans = list(get_executed_plans(spark, start_time))
    assert plans
    assert not [
        p
        for p in plans
        if re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", p)
    ]


@pytest.mark.parametrize("query, sql", list(_generate_query_cases()))
def test_matches_duckdb_without_cross_joins_or_row_udfs(started, folder, query, sql):
    actual = started[query].result()
    expected = run_duckdb_query(folder, sql)
    surrogate_keys = [
        column for column in actual.column_names if column not in expected.column_names
    ]
    assert [
        c for c in actual.column_names if c not in surrogate_keys
    ] == expected.column_names
    assert_same_rows(actual.drop_columns(surrogate_keys), expected)
    for key in surrogate_keys:
        assert key.endswith("_id")
        unique_columns = (
            [key, "table_name"] if "table_name" in actual.column_names else [key]
        )
        assert actual.group_by(unique_columns).aggregate([]).num_rows == actual.num_rows
        assert all(value > 0 for value in actual[key].to_pylist())
