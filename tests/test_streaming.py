"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from corkwise.sources.exports import read_staging_records, watch_exports
from corkwise.sources.folders import Folder
from corkwise.sources.tables import stream_table
from corkwise.sources.versioned import VersionedTable
from corkwise.streaming import duckdb_sql
from corkwise.streaming.current import CurrentVersions, WineryLeaders
from corkwise.streaming.ingest import ExportIngest, ReviewDeduplicator, WarehouseLoader
from corkwise.streaming.summaries import DailyLoadMonitor, ValueByCountry
from corkwise.warehouse.constraints import check_constraints
from corkwise.warehouse.load import get_table_loads
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_duckdb_query,
    get_executed_plans,
    make_export_bytes,
    rows,
    write_tables,
)


class FeedTable:
    """A Parquet streaming source that writes one file per micro-batch."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.files = folder / "review_feed.parquet"
        self.files.mkdir(parents=True)

    def deliver(self, *batches):
        for batch in batches:
            index = len(list(self.files.iterdir()))
            pq.write_table(
                make_arrow_table("review_feed", batch), self.files / f"{index}.parquet"
            )
        return stream_table(
            self.spark, str(self.folder), "review_feed", files_per_batch=1
        )


@pytest.fixture
def feed(spark, tmp_path):
    return FeedTable(spark, tmp_path / "feed")


@pytest.fixture
def deliveries():
    records = generate_edge_case_tables()["review_feed"]
    random.Random(1).shuffle(records)
    return records


def remove_last_commit(job):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits_dir = Path(job.folder, "progress", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def inject_failure_before_marker(monkeypatch, folder_name):
    """Fail writes to the named output between writing the data files and the commit marker."""
    original_add_marker = Folder.add_marker

    def add_marker_or_fail(folder, name):
        if f"/{folder_name}/" in folder.qualified_path:
            raise RuntimeError("stopped for the test")
        original_add_marker(folder, name)

    monkeypatch.setattr(Folder, "add_marker", add_marker_or_fail)


@pytest.mark.parametrize(
    "job_type, sql",
    [
        (ReviewDeduplicator, duckdb_sql.STREAM_DEDUPLICATE_REVIEWS),
        (WarehouseLoader, duckdb_sql.STREAM_WAREHOUSE_LOAD),
        (CurrentVersions, duckdb_sql.STREAM_UPSERT_CORRECTIONS),
        (WineryLeaders, duckdb_sql.STREAM_BEST_WINE_PER_WINERY),
        (ValueByCountry, duckdb_sql.STREAM_VALUE_BY_COUNTRY),
        (DailyLoadMonitor, duckdb_sql.STREAM_DAILY_LOAD_MONITOR),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_out_of_order_batches_with_replay(
    spark, tmp_path, feed, deliveries, job_type, sql
):
    job = job_type(spark, str(tmp_path / "job"))
    job.start(feed.deliver(deliveries[:200], deliveries[200:205])).awaitTermination()
    remove_last_commit(job)
    result = job_type(spark, job.folder).catch_up(feed.deliver(deliveries[205:]))
    full_feed_dir = write_tables(tmp_path, review_feed=deliveries)
    assert_same_rows(result, run_duckdb_query(full_feed_dir, sql))


def test_most_duplicates_are_dropped_before_state_store(spark, tmp_path, feed):
    duplicates = [
        {"delivery_id": i, "id": str(i), "title": "Same"} for i in range(30_000)
    ]
    job = ReviewDeduplicator(spark, str(tmp_path / "job"))
    query = job.start(feed.deliver(duplicates))
    query.awaitTermination()
    [state_operator] = query.lastProgress.stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert rows(job.result().select("title")) == [("Same",)]


def test_target_table_is_up_to_date_after_every_batch(spark, tmp_path, feed):
    def make_review(delivery_id, winery, points):
        review = {"id": "1", "winery": winery, "points": points, "price": "9"}
        return {"delivery_id": delivery_id, **review}

    def run_batches(*batches):
        job.catch_up(feed.deliver(*batches))
        return VersionedTable(spark, f"{job.folder}/table").read()

    job = WineryLeaders(spark, str(tmp_path / "job"))
    run_batches([make_review(i, f"w{i}", "90") for i in range(20)])
    before = run_batches(
        [
            make_review(20, "W0", "95"),
            make_review(21, "w1", "90"),
            make_review(22, "w2", "80"),
        ]
    )
    assert_same_rows(before.select("delivery_id"), [(i,) for i in range(1, 22)])

    run_batches([make_review(23, "w1", "91")])
    remove_last_commit(job)
    after = run_batches()
    assert_same_rows(after.select("delivery_id"), [(i,) for i in (*range(2, 21), 23)])
    assert after.columns == job.result().columns
    assert len(set(after.inputFiles()) - set(before.inputFiles())) == 1
    assert job.table.unused_paths() == []


def test_warehouse_keys_are_stable_across_restart(
    spark, tmp_path, feed, deliveries, monkeypatch
):
    job = WarehouseLoader(spark, str(tmp_path / "job"))
    job.start(feed.deliver(deliveries[:10])).awaitTermination()
    before = [set(rows(table)) for table in job.store.read()]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_before_marker(patch, "warehouse")
        job.catch_up(feed.deliver(deliveries[10:]))
    assert [set(rows(table)) for table in job.store.read()] == before

    job.start(feed.deliver()).awaitTermination()
    assert all(old < set(rows(table)) for old, table in zip(before, job.store.read()))
    violations = check_constraints(job.store.read()).where(
        "violations > 0 AND rule != 'max_length'"
    )
    assert rows(violations) == []


def test_warehouse_loader_compacts_dimension_tables(spark, tmp_path, feed, deliveries):
    job = WarehouseLoader(spark, str(tmp_path / "job"))
    job.max_dimension_folders = 1
    result = job.catch_up(
        feed.deliver(deliveries[:50], deliveries[50:100], deliveries[100:])
    )
    full_feed_dir = write_tables(tmp_path, review_feed=deliveries)
    assert_same_rows(
        result, run_duckdb_query(full_feed_dir, duckdb_sql.STREAM_WAREHOUSE_LOAD)
    )
    loads = job.store.current()
    assert [
        len(get_table_loads(table, loads)) for table in ("wineries", "reviews")
    ] == [2, 3]


def test_exports_are_loaded_or_quarantined_exactly_once(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    content = make_export_bytes("1" + ";" * 13, "x" + ";" * 13, "  ", "3" + ";" * 14)
    (landing_dir / "reviews_1.csv").write_bytes(content)
    job = ExportIngest(spark, str(tmp_path / "job"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_before_marker(patch, "staging")
        job.catch_up(watch_exports(spark, str(landing_dir), files_per_batch=1))

    (landing_dir / "reviews_2.csv").write_bytes(content)
    staged_df = job.catch_up(watch_exports(spark, str(landing_dir), files_per_batch=1))
    assert_same_rows(staged_df.select("file_id", "id"), [(1, "1"), (2, "1")])
    reasons = ("corrupt_id", "too_few_fields", "too_many_fields")
    rejected_df = job.quarantine.read().select("file_id", "reason")
    assert_same_rows(
        rejected_df, [(file_id, reason) for file_id in (1, 2) for reason in reasons]
    )


def test_quarantine_prefilters_lines_before_parsing(spark, tmp_path):
    landing_dir = tmp_path / "drop"
    start_time = time.time()
    landing_dir.mkdir()
    (landing_dir / "reviews_1.csv").write_bytes(
        make_export_bytes("1" + ";" * 13, "x" + ";" * 13)
    )
    job = ExportIngest(spark, str(tmp_path / "job"))
    job.catch_up(watch_exports(spark, str(landing_dir), files_per_batch=1))
    [plan] = [
        plan
        for plan in get_executed_plans(spark, start_time)
        if job.quarantine.path in plan
    ]
    assert "NOT RLIKE(cast(line" in plan.partition("Generate")[2]


@pytest.mark.parametrize("note", ["plain", '"quoted\r\nbreak"'])
def test_prefilter_catches_all_invalid_records(spark, tmp_path, note):
    # Synthetic records, deliberately malformed.
    rng = random.Random(0)
    ids = ["7", "7", "007", '"7"', '""7', "", " 7", "7\n", "NULL", "\\N", "7é", "\xb2"]
    fields = [
        "",
        "NULL",
        "é",
        "\xf0\x92",
        "a\nb",
        '"a;b"',
        '"é""',
        '5" pot',
        '"',
        '""',
        '"a"b',
    ]
    lines = [
        ";".join(
            [rng.choice(ids), *rng.choices(fields, k=rng.choice([12, 13, 13, 14]))]
        )
        + '"x"x'
        for _ in range(500)
    ]
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    (landing_dir / "reviews_1.csv").write_bytes(
        make_export_bytes(*lines, "", f"8;;{note}" + ";" * 11, *lines)
    )
    job = ExportIngest(spark, str(tmp_path / "job"))
    staged_df = job.catch_up(watch_exports(spark, str(landing_dir), files_per_batch=1))
    columns = ("id", "description", "winery")
    actual = rows(staged_df.selectExpr(*columns, "'loadable'"))
    actual += rows(job.quarantine.read().select(*columns, "reason"))
    assert len(actual) == 1001 and len({row[-1] for row in actual}) == 4
    assert_same_rows(
        actual, read_staging_records(spark, str(landing_dir)).select(*columns, "status")
    )
