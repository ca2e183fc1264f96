"""Helpers for building small tables and comparing results."""

import io
import json
import math
import re
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark.sql.pandas.types import to_arrow_schema

from corkwise.schemas import SCHEMAS
from corkwise.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS

HEADER = (
    "ID;country;description;designation;points;price;province;region_1;region_2;taster_name;"
    "taster_twitter_handle;title;variety;winery"
)

# Force small test inputs through the code paths used for very large datasets.
LARGE_SCALE_CONF = {
    MAX_BROADCAST_BYTES: "0",
    MAX_GROUP_ROWS: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def make_arrow_table(name, records):
    """Build an Arrow table with the named schema, filling omitted columns with nulls."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[name]))


def table(spark, name, records):
    return spark.createDataFrame(make_arrow_table(name, records))


def write_tables(folder, **records):
    """Write every table to `folder` as Parquet; unspecified tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, records.get(name, [])),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def make_export_bytes(*records, header=HEADER, end="\r\n"):
    return ("\r\n".join([header, *records]) + end).encode("latin-1")


def rows(data):
    """Collect a DataFrame or Arrow table as tuples, converting timestamps to epoch seconds."""
    arrow_table = data if isinstance(data, pa.Table) else data.toArrow()
    return [
        tuple(
            value.timestamp() if isinstance(value, datetime) else value for value in row
        )
        for row in zip(*[column.to_pylist() for column in arrow_table.columns])
    ]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows are equal, ignoring row order and comparing floats within `tolerance`."""

    def sort_key(row):
        exact_key = [
            (v is None, str(v)) for v, is_approx in zip(row, is_float) if not is_approx
        ]
        return exact_key, [
            (v is None, round(v or 0, 6))
            for v, is_approx in zip(row, is_float)
            if is_approx
        ]

    def values_match(actual_value, expected_value):
        if isinstance(actual_value, float) and expected_value is not None:
            return math.isclose(
                actual_value, expected_value, rel_tol=tolerance, abs_tol=10 * tolerance
            )
        return actual_value == expected_value

    actual, expected = (
        r if isinstance(r, list) else rows(r) for r in (actual, expected)
    )
    assert len(actual) == len(expected)
    is_float = [
        any(isinstance(v, float) for v in column) for column in zip(*actual, *expected)
    ]
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def run_duckdb_query(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_plan_text(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_executed_plans(spark, start_time):
    """Yield physical plans from the event log for actions started since `start_time` (epoch seconds)."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    [log_path] = Path(spark.conf.get("spark.eventLog.dir")).glob("[!.]*")
    with zstandard.open(log_path, "rb") as stream:
        for line in io.BufferedReader(stream):
            if b"SQLExecutionStart" in line[:100] and line.endswith(b"\n"):
                event = json.loads(line)
                if event["time"] >= 1000 * start_time:
                    yield event["physicalPlanDescription"]


def get_shuffled_columns(df):
    """Return the names of all shuffle input columns in the DataFrame's plan."""
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", get_plan_text(df))
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
