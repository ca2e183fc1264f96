"""Read a data folder's input tables, each a Parquet file or folder named `<table>.parquet`."""

import re
from collections.abc import Iterable, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corkwise.schemas import SCHEMAS
from corkwise.sources.folders import Folder


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        f"{literal_path(data_dir)}/{table}.parquet"
    )


def with_origin(df: DataFrame) -> DataFrame:
    """Add the `ORIGIN_COLUMNS` to a batch or streaming DataFrame read directly from Parquet."""
    return df.selectExpr(
        "*",
        "_metadata.file_path AS source_file",
        "0L AS source_offset",
        "_metadata.row_index AS source_row",
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a table's existing and newly added files, with the `ORIGIN_COLUMNS`."""
    if not Folder(spark, f"{data_dir}/{table}.parquet").exists():
        raise FileNotFoundError(f"{data_dir} has no table {table}")
    # Streaming sources accept a single file only through a glob; this one matches a file or folder.
    pattern = f"{literal_path(data_dir)}/{{{table}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[table])
    return with_origin(
        reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*nulls).where("false")


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Embed a few precomputed rows in the plan as a local relation that needs no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    if not records:
        return empty_table(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def literal_path(path: str) -> str:
    """Escape glob characters so Spark readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)
