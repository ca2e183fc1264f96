"""Exchange Arrow files between tasks through the cluster's shared storage."""

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from corkwise.sources.folders import Folder
from corkwise.sources.scratch import scratch_folder


def create_shared_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under `spark.checkpoint.dir` and return its fully qualified path."""
    folder = Folder(spark, scratch_folder(spark, label))
    folder.create()
    return folder.qualified_path


def write_batch(path: str, batch: pa.RecordBatch) -> None:
    """Write an Arrow file atomically, so that task retries are safe."""
    filesystem, fs_path = _resolve_filesystem(path)
    temp_path = f"{fs_path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, fs_path)


def map_batch(path: str) -> pa.RecordBatch:
    """Read an Arrow batch, memory-mapped on a mounted filesystem or fetched from object storage."""
    filesystem, fs_path = _resolve_filesystem(path)
    return pa.ipc.open_file(filesystem.open_input_file(fs_path)).get_batch(0)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), "/" + path.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
