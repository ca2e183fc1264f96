"""Tests that keys are unique, deterministic and assigned without shuffling the reviews."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from corkwise.operators import keys
from corkwise.operators.keys import RecordNumbers, with_hashed_key
from corkwise.session import MAX_BROADCAST_BYTES
from corkwise.sources.exports import read_staging_records
from corkwise.sources.tables import read_table, with_origin
from corkwise.warehouse import duckdb_sql, queries
from corkwise.warehouse.database import ReviewDatabase
from corkwise.warehouse.load import WarehouseStore
from corkwise.warehouse.model import flatten
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    LARGE_SCALE_CONF,
    make_arrow_table,
    assert_same_rows,
    run_duckdb_query,
    make_export_bytes,
    rows,
    settings,
    get_shuffled_columns,
    write_tables,
)


def test_hashed_keys_are_unique_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(keys, "_HASH_BITS", 3)
    dimension_df = spark.range(500).selectExpr("string(id) AS name")
    keyed_rows = rows(with_hashed_key(dimension_df, "key", ["name"]))
    assert len({key for _, key in keyed_rows if key > 0}) == 500
    assert_same_rows(
        with_hashed_key(dimension_df.repartition(5), "key", ["name"]), keyed_rows
    )


def test_dimension_lookups_handle_hash_collisions(
    spark, tmp_path, as_if_huge, monkeypatch
):
    monkeypatch.setattr(keys, "_HASH_BITS", 1)
    input_dir = write_tables(tmp_path, **generate_edge_case_tables())
    expected = run_duckdb_query(input_dir, duckdb_sql.BUILD_WAREHOUSE_WITHOUT_KEYS)
    assert_same_rows(
        queries.build_warehouse(spark, input_dir).drop("review_id"), expected
    )


def test_rows_without_source_metadata_are_keyed_by_value(spark, tmp_path, at_any_size):
    input_dir = write_tables(tmp_path, **generate_edge_case_tables())
    store = WarehouseStore(spark, str(tmp_path / "store"))
    denormalized = flatten(
        store.rebuild(read_table(spark, input_dir, "raw_reviews"))
    ).toArrow()
    expected = run_duckdb_query(input_dir, duckdb_sql.BUILD_WAREHOUSE_WITHOUT_KEYS)
    assert_same_rows(denormalized.drop_columns("review_id"), expected)
    assert len(denormalized["review_id"].unique()) == denormalized.num_rows


def test_review_keys_do_not_depend_on_size_thresholds(spark, tmp_path):
    raw_df = read_table(
        spark, write_tables(tmp_path, **generate_edge_case_tables()), "raw_reviews"
    )
    store = WarehouseStore(spark, str(tmp_path / "store"))
    baseline_df = store.rebuild(raw_df).reviews
    with settings(spark, LARGE_SCALE_CONF):
        assert_same_rows(store.rebuild(raw_df).reviews, baseline_df)


@pytest.mark.parametrize("split_bytes", ["100", "1000000"])
def test_csv_record_numbers_do_not_depend_on_file_splits(spark, tmp_path, split_bytes):
    def make_csv_line(record_no):
        return {0: f"x{record_no}" + ";" * 13, 3: "short"}.get(
            record_no % 7, f"{record_no}" + ";" * 13
        )

    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "a.csv").write_bytes(
        make_export_bytes(*map(make_csv_line, range(1, 30)))
    )
    (export_dir / "b.csv").write_bytes(
        make_export_bytes(*map(make_csv_line, range(30, 121)))
    )
    database = ReviewDatabase(spark, "numbered")
    database.recreate(str(tmp_path))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        staged_df = database.stage(
            read_staging_records(spark, str(export_dir)), f"{tmp_path}/staging"
        )
    database.purge_corrupt_ids()
    numbered_df = RecordNumbers(staged_df).add_to(database.table("staging"))
    expected = [(str(n), n, 120) for n in range(1, 121) if n % 7 not in (0, 3)]
    assert_same_rows(numbered_df.select("id", "record_no", "record_count"), expected)


def test_parquet_rows_are_numbered_across_row_groups(spark, tmp_path):
    arrow_table = make_arrow_table(
        "raw_reviews", [{"id": str(n)} for n in range(1, 101)]
    )
    pq.write_table(arrow_table, tmp_path / "raw_reviews.parquet", row_group_size=9)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        raw_df = with_origin(read_table(spark, str(tmp_path), "raw_reviews"))
        numbered_df = RecordNumbers(raw_df).add_to(raw_df.where("id LIKE '%5'"))
        expected = [(str(n), n) for n in range(5, 100, 10)]
        assert_same_rows(numbered_df.select("id", "record_no"), expected)


def test_filtered_records_get_unique_numbers_and_duplicates_are_rejected(spark):
    source_exprs = (
        "'a.csv' AS source_file",
        "id div 10 AS source_offset",
        "id AS source_row",
    )
    records_df = spark.range(30).selectExpr(*source_exprs)
    filtered_df = records_df.where("source_row % 3 = 0")
    assert (
        len(
            set(
                rows(RecordNumbers(filtered_df).add_to(filtered_df).select("record_no"))
            )
        )
        == 10
    )
    with pytest.raises(Exception, match="missing or repeated"):
        RecordNumbers(records_df.union(records_df))


def test_descriptions_are_not_shuffled_when_wineries_exceed_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    shuffled_columns = {}
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        shuffled_columns[path.rpartition("/")[2]] = get_shuffled_columns(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    records = [
        {"id": "1", "description": "Fig.", "winery": f"Winery {n}"} for n in range(500)
    ]
    raw_df = with_origin(
        read_table(spark, write_tables(tmp_path, raw_reviews=records), "raw_reviews")
    )
    with settings(spark, {MAX_BROADCAST_BYTES: "2000"}):
        warehouse = WarehouseStore(spark, str(tmp_path / "store")).rebuild(raw_df)
    assert "description" not in shuffled_columns["reviews"]
    expected = [(n + 1, f"Winery {n}") for n in range(500)]
    assert_same_rows(flatten(warehouse).select("review_id", "winery"), expected)
