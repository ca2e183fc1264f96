"""Tests that both pipelines match a Python `csv` and DuckDB reference on the sample exports."""

import pytest

from corkwise.analysis import duckdb_sql as analysis_sql
from corkwise.plans.chart_job import write_chart_tables
from corkwise.plans.warehouse_job import load_warehouse, run_reports
from corkwise.schemas import RAW_COLUMNS
from corkwise.sources.archive import restore_exports
from corkwise.sources.versioned import VersionedTable
from corkwise.warehouse import duckdb_sql as warehouse_sql
from corkwise.warehouse.model import flatten
from tests import plain_csv
from tests.support import assert_same_rows, run_duckdb_query, rows, write_tables


@pytest.fixture(scope="module")
def exports(spark, data_dir):
    return restore_exports(spark, data_dir)


def test_warehouse_and_reports_match_duckdb(spark, data_dir, exports, tmp_path):
    load_result = load_warehouse(spark, exports, "sample", str(tmp_path / "warehouse"))
    raw_records = [
        dict(zip(RAW_COLUMNS, fields)) for _, *fields in plain_csv.staged(data_dir)
    ]
    loaded_tables = {
        name: df.toArrow().to_pylist()
        for name, df in load_result.warehouse._asdict().items()
    }
    reference_dir = write_tables(tmp_path, raw_reviews=raw_records, **loaded_tables)

    expected_facts = run_duckdb_query(
        reference_dir, warehouse_sql.BUILD_WAREHOUSE_WITHOUT_KEYS
    )
    assert_same_rows(flatten(load_result.warehouse).drop("review_id"), expected_facts)
    expected_counts = {
        "staged": len(raw_records),
        "malformed": len(list(plain_csv.read_records(data_dir))) - len(raw_records),
        "corrupt_id": len(raw_records)
        - run_duckdb_query(reference_dir, warehouse_sql.PURGE_CORRUPT_IDS).num_rows,
        "reviews": expected_facts.num_rows,
    }
    for dimension in loaded_tables.keys() - {"reviews"}:
        sql = getattr(warehouse_sql, f"DIM_{dimension.upper()}_WITHOUT_KEYS")
        expected_counts[dimension] = run_duckdb_query(reference_dir, sql).num_rows
    assert load_result.counts == expected_counts
    for name, report in run_reports(load_result.warehouse).items():
        assert_same_rows(
            report,
            run_duckdb_query(reference_dir, getattr(warehouse_sql, name.upper())),
        )


def test_chart_tables_match_duckdb(spark, data_dir, exports, tmp_path):
    summary_df = write_chart_tables(spark, exports, str(tmp_path / "charts"))
    accepted_records = [
        fields for _, fields in plain_csv.read_records(data_dir) if len(fields) <= 14
    ]
    reference_dir = write_tables(
        tmp_path, raw_reviews=[dict(zip(RAW_COLUMNS, f)) for f in accepted_records]
    )
    for name, row_count, _, headline in rows(summary_df):
        chart_df = VersionedTable(spark, str(tmp_path / "charts" / name)).read()
        expected = run_duckdb_query(reference_dir, getattr(analysis_sql, name.upper()))
        assert (chart_df.columns, row_count) == (
            expected.column_names,
            expected.num_rows,
        )
        assert_same_rows(chart_df, expected)
        if name == "price_score_trend":
            [slope] = run_duckdb_query(reference_dir, analysis_sql.LINEAR_FIT)[
                "slope"
            ].to_pylist()
            assert headline == pytest.approx(slope)
