"""End-to-end tests for the jobs, from an export directory to the output tables."""

import logging

import pytest

from corkwise.analysis.cleaning import UNKNOWN
from corkwise.cli import main
from corkwise.plans import queries
from corkwise.plans.chart_job import (
    ChartWriteError,
    read_point_layers,
    write_chart_tables,
)
from corkwise.plans.warehouse_job import ReportSettings, load_warehouse, run_reports
from corkwise.sources.versioned import VersionedTable
from corkwise.warehouse import load
from corkwise.warehouse.constraints import BrokenConstraintError
from corkwise.warehouse.database import ReviewDatabase
from tests import golden
from tests.support import assert_same_rows, make_export_bytes, rows, write_tables


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    (export_dir / "reviews_1.csv").write_bytes(golden.EXPORT)
    return str(export_dir)


@pytest.fixture(scope="module")
def loaded(spark, exports):
    return load_warehouse(spark, exports, "golden")


def archive(output_dir, *contents):
    files = [
        {"file_id": i, "file_name": "same.csv", "content": c}
        for i, c in enumerate(contents)
    ]
    return write_tables(output_dir, review_files=files)


def test_load_reports_step_counts_and_publishes_sql_tables(spark, loaded):
    assert loaded.counts == golden.LOAD_COUNTS
    assert rows(spark.sql("SELECT count(*) FROM golden.reviews")) == [(14,)]
    assert rows(spark.sql("SELECT count(*) FROM golden.staging")) == [(12,)]


def test_reports_match_golden_rows_in_order(loaded):
    results = run_reports(loaded.warehouse)
    assert {name: rows(report) for name, report in results.items()} == golden.REPORTS


def test_reports_apply_custom_settings(loaded):
    settings = ReportSettings(
        region="úco", grape_country="us", grape="ROSE", top_countries=1
    )
    results = run_reports(loaded.warehouse, settings)
    assert rows(results["reviews_by_country"]) == [(1, "ARGENTINA", 6)]
    assert rows(results["top_varieties_in_region"]) == [
        (1, "Malbec", 3),
        (2, "Malbec-Syrah", 1),
    ]
    assert rows(results["best_wine_per_winery"]) == [("Oak", "T7", 87, "10.13")]


def test_invalid_load_is_not_published_and_rerun_matches_clean_load(
    spark, exports, loaded, tmp_path, monkeypatch
):
    original_fact_rows = load._fact_rows

    def duplicate_fact_rows(*args, **kwargs):
        facts_df = original_fact_rows(*args, **kwargs)
        return facts_df.union(facts_df)

    with monkeypatch.context() as patch, pytest.raises(
        BrokenConstraintError, match="primary_key"
    ):
        patch.setattr(load, "_fact_rows", duplicate_fact_rows)
        load_warehouse(spark, exports, "rerun", str(tmp_path))
    database = ReviewDatabase(spark, "rerun")
    assert database.warehouse().reviews.isEmpty()

    load_warehouse(spark, exports, "rerun", str(tmp_path))
    for rerun_df, expected_df in zip(database.warehouse(), loaded.warehouse):
        assert_same_rows(rerun_df, expected_df)


def test_missing_input_raises_without_side_effects(spark, loaded, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_warehouse(spark, str(tmp_path / "absent"), "golden")
    with pytest.raises(FileNotFoundError):
        write_chart_tables(spark, str(tmp_path / "absent"), str(tmp_path / "charts"))
    assert spark.table("golden.reviews").count() == 14
    assert not list(tmp_path.iterdir())


def test_load_handles_duplicate_malformed_and_overlong_records(spark, tmp_path, caplog):
    invalid_export = make_export_bytes(
        "1;short", "2;long" + ";" * 13, "3" + ";" * 11 + "t" * 300 + ";;"
    )
    counts_df = queries.csv_to_warehouse(
        spark, archive(tmp_path, golden.EXPORT, golden.EXPORT, invalid_export)
    )
    count_overrides = {"staged": 27, "malformed": 2, "corrupt_id": 2, "reviews": 29}
    assert dict(rows(counts_df)) == golden.LOAD_COUNTS | count_overrides
    assert "1 rows of reviews break the rule max_length on title" in caplog.text


def test_csv_to_reports_unions_all_reports(spark, tmp_path):
    report_rows = rows(queries.csv_to_reports(spark, archive(tmp_path, golden.EXPORT)))
    assert len(report_rows) == sum(map(len, golden.REPORTS.values()))
    assert ("priciest_tasters", 1, "Cy", None, None, "605.31", 2) in report_rows
    assert ("avg_price_by_points", None, None, None, 87, "10.13", None) in report_rows
    assert (
        report_rows.count(
            ("best_wine_per_winery", None, "Peña", "T3", 85, "10.00", None)
        )
        == 2
    )


@pytest.mark.parametrize(
    "contents", [[], [make_export_bytes()]], ids=["no_files", "only_a_header"]
)
def test_jobs_handle_empty_input(spark, tmp_path, contents):
    input_dir = archive(tmp_path, *contents)
    counts = dict(rows(queries.csv_to_warehouse(spark, input_dir)))
    assert counts == dict.fromkeys(golden.LOAD_COUNTS, 0)
    for chart, row_count, review_count, headline in rows(
        queries.csv_to_chart_tables(spark, input_dir)
    ):
        assert (row_count, review_count, headline) == (
            int(chart == "segment_price_box"),
            0,
            None,
        )


def test_chart_summary_ignores_duplicate_file(spark, tmp_path):
    summary_df = queries.csv_to_chart_tables(
        spark, archive(tmp_path, golden.EXPORT, golden.EXPORT)
    )
    expected = [
        ("price_score_trend", 11, 11, 0.802934),
        ("segment_score_distribution", 216, 4, 90.0),
        ("segment_price_box", 1, 4, 16.2825),
        ("value_by_country", 3, 10, 5.907179),
        ("top_taster_price_boxes", 3, 6, 20.0),
    ]
    assert_same_rows(summary_df, expected, tolerance=1e-6)


def test_chart_write_failure_is_isolated_and_rerun_overwrites_tables(
    spark, exports, tmp_path, caplog
):
    def read_chart(name):
        return VersionedTable(spark, str(tmp_path / name)).read()

    conflicting_file = tmp_path / "segment_price_box"
    conflicting_file.write_text("a file where a folder should be")
    with pytest.raises(ChartWriteError) as exc_info:
        write_chart_tables(spark, exports, str(tmp_path))
    assert list(exc_info.value.failures) == ["segment_price_box"]
    assert read_chart("top_taster_price_boxes").count() == 3

    conflicting_file.unlink()
    with caplog.at_level(logging.INFO, "corkwise"):
        write_chart_tables(spark, exports, str(tmp_path))
    expected_metrics = {
        "rows_in": 13,
        "duplicates": 1,
        "missing_before": 40,
        "missing_after": 0,
    }
    for name, value in expected_metrics.items():
        assert f"'{name}': {value}" in caplog.text
    assert_same_rows(
        read_chart("segment_price_box"), [(4, 11.92375, 16.2825, 22.5, 10.0, 30.0, 0)]
    )
    assert_same_rows(
        read_chart("value_by_country").select("place", "country", "label"),
        [(1, "US", "5.91"), (2, UNKNOWN, "5.87"), (3, "Argentina", "4.95")],
    )
    density_df = read_chart("segment_score_distribution").where(
        "series = 'density' AND idx = 0"
    )
    assert_same_rows(density_df, [("density", 0, 85.0, 0.133008)], tolerance=1e-6)


def test_point_layers_and_overlong_records_are_written(spark, tmp_path, caplog):
    def make_review_line(price):
        return f"1;Argentina;;;90;{price};;;;Ana;;T{price};Malbec;"

    export_dir = tmp_path / "exports"
    output_dir = str(tmp_path / "charts")
    export_dir.mkdir()
    prices = [1, 20, 21, 22, 23, 70, 70, 500]
    (export_dir / "a.csv").write_bytes(
        make_export_bytes(*map(make_review_line, prices), make_review_line(9) + ";")
    )
    with caplog.at_level(logging.INFO, "corkwise"):
        assert main(["charts", str(export_dir), output_dir, "--points"]) == 0
    assert "Set 1 records with too many fields aside" in caplog.text
    points_df = read_point_layers(spark, output_dir)
    expected = [("segment_strip", None, float(price), None) for price in prices[:6]]
    for layer, taster in (("segment_outlier", None), ("taster_outlier", "Ana")):
        expected += [(layer, taster, 1.0, "low"), (layer, taster, 70.0, "high")]
    assert_same_rows(points_df.select("layer", "taster", "price", "side"), expected)
    assert points_df.where("abs(x_offset) <= 0.1").count() == 6
    assert VersionedTable(spark, f"{output_dir}/overlong_records").read().count() == 1


def test_cli_commands(spark, exports, data_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "reviews_by_country" in capsys.readouterr().out
    assert (
        main(["run", "reviews_by_country", data_dir, "--output", str(tmp_path / "top")])
        == 0
    )
    assert VersionedTable(spark, str(tmp_path / "top")).read().count() == 10
    assert main(["watch", "exports", exports, str(tmp_path / "stream")]) == 0
    assert (
        VersionedTable(spark, str(tmp_path / "stream" / "staging")).read().count() == 12
    )
    assert main(["charts", str(tmp_path / "absent"), str(tmp_path / "charts")]) == 1


def test_cli_warehouse_lifecycle(spark, exports, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "wines")
    output_dir = str(tmp_path / "out")
    assert main(["report", warehouse_dir]) == 1
    assert main(["load", exports, "wines", "--location", warehouse_dir]) == 0
    geography = {"country": "Chile", "province": "Maipo", "region_1": "Buin"}
    feed_record = {"delivery_id": 1, "id": "1", **geography}
    append_command = [
        "append",
        warehouse_dir,
        write_tables(tmp_path, review_feed=[feed_record]),
        "march",
    ]
    for command in (append_command, ["compact", warehouse_dir], append_command):
        assert main([*command, "--database", "wines"]) == 0
        assert spark.table("wines.reviews").count() == golden.LOAD_COUNTS["reviews"] + 1
    assert ".added.march." in capsys.readouterr().out
    assert main(["check", warehouse_dir]) == 0
    assert main(["flatten", warehouse_dir, f"{output_dir}/wide"]) == 0
    assert (
        VersionedTable(spark, f"{output_dir}/wide")
        .read()
        .where("region = 'Buin'")
        .count()
        == 1
    )
    assert main(["report", warehouse_dir, "--output", output_dir]) == 0
    top_countries_df = VersionedTable(spark, f"{output_dir}/reviews_by_country").read()
    assert_same_rows(
        top_countries_df, [*golden.REPORTS["reviews_by_country"], (3, "CHILE", 1)]
    )
