"""Convert between a folder of CSV exports and an archive table with one file per row."""

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkwise.sources.exports import file_id
from corkwise.sources.folders import Folder
from corkwise.sources.scratch import scratch_folder
from corkwise.sources.tables import literal_path, read_table


def unpack_archive(archive_df: DataFrame, folder: str) -> int:
    """Write each row's raw `content` to `reviews_<file_id>.csv` and return the file count.

    Executors write each file to a temporary path and rename it once complete, so task retries and
    streams watching the folder never see a partial file.
    """
    target = Folder(archive_df.sparkSession, folder)
    target.create()
    # Arrow expects plain paths for local folders and the s3 scheme instead of Hadoop's s3a.
    target_uri = re.sub(r"^s3a:", "s3:", target.qualified_path.removeprefix("file:"))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        fs, root = FileSystem.from_uri(target_uri)
        for batch in batches:
            for export_id, content in zip(
                batch["file_id"].to_pylist(), batch["content"]
            ):
                temp_path = f"{root}/_{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as output:
                    output.write(content.as_buffer())
                fs.move(temp_path, f"{root}/reviews_{export_id}.csv")
            yield pa.record_batch({"written": [batch.num_rows]})

    counts_df = archive_df.select("file_id", "content").mapInArrow(
        write_files, "written long"
    )
    return counts_df.agg(F.sum("written")).first()[0] or 0


def restore_exports(spark: SparkSession, data_dir: str) -> str:
    """Unpack a data folder's `review_files` table into shared storage and return the folder."""
    folder = scratch_folder(spark, "exports")
    unpack_archive(read_table(spark, data_dir, "review_files"), folder)
    return folder


def read_as_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read numbered exports, each under 2 GB, as `file_id`, `file_name` and `content`."""
    files_df = spark.read.format("binaryFile").load(literal_path(folder))
    return files_df.select(file_id("path"), F.col("_metadata.file_name"), "content")
