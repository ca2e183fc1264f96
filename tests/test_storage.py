"""Test that writes are atomic, loads are idempotent, and files are never deleted."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from corkwise.plans.warehouse_job import default_location
from corkwise.schemas import SCHEMAS
from corkwise.sources.scratch import CHECKPOINT_SETTING, shared_root
from corkwise.sources.versioned import COMPACTED, FULL, VersionedTable
from corkwise.warehouse.constraints import check_constraints
from corkwise.warehouse.database import ReviewDatabase, UnusableTargetError
from corkwise.warehouse.dimensions import COUNTRIES
from corkwise.warehouse.load import WarehouseStore, insert_ignore
from corkwise.warehouse.model import read_warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.support import assert_same_rows, rows, table, write_tables


def test_replace_is_atomic_and_append_is_idempotent(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path / "a [folder]"))
    first_snapshot = target.replace(spark.range(2))
    target.append(spark.range(2, 3), "monday")
    assert rows(target.append(spark.range(7, 9), "monday")) == [(2,)]
    with pytest.raises(Exception, match="stopped"):
        target.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id")
        )
    assert_same_rows(target.read(), [(0,), (1,), (2,)])
    assert target.unused_paths() == []

    replaced_paths = {version.path for version in target.current()}
    target.replace(target.read().where("id > 0"))
    assert_same_rows(target.read(), [(1,), (2,)])
    assert_same_rows(first_snapshot, [(0,), (1,)])
    assert replaced_paths <= set(target.unused_paths())
    assert target.current()[0].path not in target.unused_paths()


def test_detects_concurrent_write(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="Another job"), target.new_version(
        "slow", FULL
    ):
        target.replace(spark.range(1))
    assert rows(target.read()) == [(0,)]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_repeated_purge_and_recreate_preserve_files(spark, tmp_path):
    database = ReviewDatabase(spark, "purged")
    database.recreate(str(tmp_path))
    raw_df = table(spark, "raw_reviews", [{"id": "1"}, {"id": "1"}, {"id": "x"}, {}])
    database.stage(raw_df, str(tmp_path / "staging"))
    files = set(tmp_path.rglob("*.parquet"))
    assert database.staged_rows().count() == 4
    for _ in range(2):
        database.purge_corrupt_ids()
        assert rows(database.staged_rows().select("id")) == [("1",), ("1",)]
    database.recreate(str(tmp_path))
    assert database.staged_rows().isEmpty()
    assert set(tmp_path.rglob("*.parquet")) == files


def test_database_containing_files_is_not_dropped(spark, tmp_path):
    spark.sql(f"CREATE DATABASE occupied LOCATION '{tmp_path}'")
    Path(tmp_path, "notes.txt").write_text("not ours")
    with pytest.raises(ValueError, match="would delete files"):
        ReviewDatabase(spark, "occupied").recreate(str(tmp_path))
    assert Path(tmp_path, "notes.txt").exists()


def test_managed_tables_are_replaced_but_keep_their_files(spark, tmp_path):
    spark.sql("CREATE DATABASE earlier")
    spark.range(3).write.saveAsTable("earlier.reviews")
    database = ReviewDatabase(spark, "earlier")
    for _ in range(2):
        database.recreate(str(tmp_path))
        assert database.warehouse().reviews.isEmpty()
    [replaced_table] = spark.catalog.listTables("earlier", "replaced_*")
    assert database.table(replaced_table.name).count() == 3

    spark.range(1).write.saveAsTable("earlier.unrelated")
    with pytest.raises(UnusableTargetError, match="unrelated"):
        database.recreate(str(tmp_path))
    database.recreate(str(tmp_path), keep_others=True)
    assert database.table("unrelated").count() == 1


def test_default_location_rejects_local_warehouse_dir_on_cluster():
    def make_yarn_session(path):
        context = SimpleNamespace(master="yarn")
        return SimpleNamespace(
            sparkContext=context, conf={"spark.sql.warehouse.dir": path}
        )

    assert (
        default_location(make_yarn_session("hdfs:///lake"), "wines")
        == "hdfs:///lake/wines.files"
    )
    with pytest.raises(UnusableTargetError, match="do not share"):
        default_location(make_yarn_session("file:/home/me/spark-warehouse"), "wines")


def test_insert_ignore_is_idempotent(spark, tmp_path):
    countries = VersionedTable(spark, str(tmp_path), SCHEMAS["countries"])
    countries.replace(table(spark, "countries", [{"country_id": 7, "name": "PERÚ"}]))
    names = ["peru ", "Chíle", "CHILE", " "]
    feed = [
        {"delivery_id": i, "id": "1", "country": name} for i, name in enumerate(names)
    ]
    for _ in range(2):
        insert_ignore(countries, COUNTRIES, table(spark, "review_feed", feed))
        existing_row, inserted_row = sorted(rows(countries.read()))
        assert existing_row == (7, "PERÚ") and inserted_row[1] == "CHÍLE"


def test_warehouse_append_is_idempotent(spark, tmp_path):
    tables = generate_edge_case_tables()
    original = read_warehouse(spark, write_tables(tmp_path, **tables))
    feed = table(spark, "review_feed", tables["review_feed"])
    store = WarehouseStore(spark, str(tmp_path / "store"))
    store.copy_from(original)
    appended = store.append(feed, "march")
    assert_same_rows(store.append(feed, "march"), appended)
    assert all(
        set(rows(old)) < set(rows(new)) for old, new in zip(original, store.read())
    )
    assert store.read().reviews.count() == original.reviews.count() + appended.count()
    assert min(rows(appended.select("review_id"))) > max(
        rows(original.reviews.select("review_id"))
    )


def test_rebuild_is_independent_of_row_order_and_partitioning(spark, tmp_path):
    records = generate_edge_case_tables()["raw_reviews"]
    store = WarehouseStore(spark, str(tmp_path))
    first_snapshot = store.rebuild(table(spark, "raw_reviews", records))
    store.rebuild(table(spark, "raw_reviews", reversed(records)).repartition(5))
    for rebuilt_df, original_df in zip(store.read(), first_snapshot):
        assert_same_rows(rebuilt_df, original_df)


def test_detects_constraint_violations(spark, tmp_path):
    members = [(1, "Rosé"), (1, "ROSE"), (None, "rose "), (2, None)]
    varieties = [{"variety_id": key, "name": name} for key, name in members]
    reviews = [{"review_id": 1, "variety_id": 1}, {"review_id": 2, "variety_id": 9}]
    warehouse = read_warehouse(
        spark, write_tables(tmp_path, varieties=varieties, reviews=reviews)
    )
    expected = [
        ("varieties", "primary_key", "variety_id", 2),
        ("varieties", "unique", "name", 1),
        ("varieties", "not_null", "name", 1),
        ("reviews", "foreign_key", "variety_id", 1),
    ]
    assert_same_rows(check_constraints(warehouse).where("violations > 0"), expected)


def test_label_is_preserved_by_compaction_and_cleared_by_overwrite(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path))
    target.append(spark.range(1), "monday")
    target.replace(target.read(), COMPACTED)
    assert VersionedTable(spark, str(tmp_path)).find("monday")
    VersionedTable(spark, str(tmp_path)).replace(spark.range(2))
    assert target.find("monday") is None
