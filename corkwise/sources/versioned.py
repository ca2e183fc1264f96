"""Versioned Parquet outputs with atomic commits.

Each write goes to a new subfolder and is committed by creating a marker file. A failed job
therefore leaves the previous snapshot readable, and a retried load is detected by its label. Files
are never overwritten or deleted; `unused_paths` lists the subfolders that a retention job can
safely remove. Each output supports only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from corkwise.sources.folders import Folder
from corkwise.sources.tables import empty_table, literal_path

# Version kinds. A bucketed version is a full snapshot that references earlier folders for unchanged
# buckets. A partial version replaces only some of a folder's tables.
FULL = "full"
ADDED = "added"
BUCKETED = "bucketed"
PARTIAL = "partial"
_MANIFEST = "_buckets.json"

# Label for a full version that compacts earlier versions without changing their data.
COMPACTED = "_compacted"


class Version(NamedTuple):
    """A committed write."""

    number: int
    kind: str
    label: str
    path: str

    @property
    def is_full(self) -> bool:
        return self.kind in (FULL, BUCKETED)


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    if not paths:
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(*map(literal_path, paths))


def write_parquet(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write `df` to a path that must not already exist, then read it back."""
    df.write.parquet(path, compression=compression)
    return read_parquet(df.sparkSession, [path], df.schema)


class VersionedFolder:
    """A folder whose current snapshot is the latest full version plus later incremental writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = Folder(spark, path).qualified_path
        self._markers = Folder(spark, f"{self.path}/_finished")
        self._claims = Folder(spark, f"{self.path}/_claimed")
        self._history: list[Version] = []

    def history(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        # Writers claim a version number before adding the commit marker, so a single existence
        # check shows whether the cached history needs refreshing.
        if not self._history or self._claims.holds(str(self._history[-1].number + 1)):
            self._history = [self._version(name) for name in self._markers.names()]
        return list(self._history)

    def current(self) -> list[Version]:
        """Return the versions in the current snapshot, oldest first."""
        versions = self.history()
        start = max(
            (i for i, version in enumerate(versions) if version.is_full), default=0
        )
        return versions[start:]

    def find(self, label: str) -> Version | None:
        """Return the version with this label if its data is in the current snapshot, else None."""
        for version in reversed(self.history()):
            if version.label == label:
                return version
            if version.is_full and version.label != COMPACTED:
                break
        return None

    def unused_paths(self) -> list[str]:
        """List unreferenced subfolders from replaced versions and superseded uncommitted writes."""
        versions = self.current()
        latest = versions[-1].number if versions else 0
        names = Folder(self.spark, self.path).names()
        matches = (
            re.fullmatch(r"(\d{9})\.[a-z]+\.[\w-]+\.\w+", name) for name in names
        )
        paths = {
            f"{self.path}/{match[0]}"
            for match in matches
            if match and int(match[1]) <= latest
        }
        return sorted(paths - self._paths_in_use())

    @contextmanager
    def new_version(self, label: str, kind: str) -> Iterator[str]:
        """Yield the output path for a new version and commit it if the block succeeds."""
        if not re.fullmatch(r"[\w-]+", label, re.ASCII):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {label!r}"
            )
        prior_history = self.history()
        number = prior_history[-1].number + 1 if prior_history else 1
        name = f"{number:09d}.{kind}.{label}.{uuid.uuid4().hex[:12]}"
        yield f"{self.path}/{name}"
        if self.history() != prior_history:
            raise RuntimeError(
                f"Another job changed {self.path} during this write; run it again"
            )
        if not self._claims.holds(str(number)):
            self._claims.add_marker(str(number))
        self._markers.add_marker(name)
        self._history = [*prior_history, self._version(name)]

    def _paths_in_use(self) -> set[str]:
        return {version.path for version in self.current()}

    def _version(self, name: str) -> Version:
        number, kind, label, _ = name.split(".")
        return Version(int(number), kind, label, f"{self.path}/{name}")


class VersionedTable(VersionedFolder):
    """A versioned Parquet table. Provide a schema to allow reads before the first write."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        super().__init__(spark, path)
        self.schema = schema

    def read(self, versions: Sequence[Version] | None = None) -> DataFrame:
        """Read the current snapshot or the given versions. Later writes don't affect the result."""
        versions = self.current() if versions is None else versions
        paths = [
            path for version in versions for path in self._folders(version).values()
        ]
        if self.schema is not None:
            return read_parquet(self.spark, paths, self.schema)
        if not paths:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return self.spark.read.parquet(*map(literal_path, paths))

    def replace(self, df: DataFrame, label: str = "replace") -> DataFrame:
        """Replace the table's contents with `df` and return the written rows."""
        return self._write(df, label, FULL)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append `df`, matching columns by name, and return the written rows.

        If the table already contains `label`, skip the write and return that version's rows.
        """
        if label and (existing_version := self.find(label)):
            return read_parquet(self.spark, [existing_version.path], df.schema)
        return self._write(df, label or "append", ADDED)

    def merge(
        self,
        df: DataFrame,
        bucket: Column,
        merge_fn: Callable[[DataFrame], DataFrame],
        label: str,
    ) -> None:
        """Upsert `df` by applying `merge_fn` to the existing and new rows of the affected buckets.

        `bucket` maps each row to one of a fixed set of bucket ids and must not change between
        calls. Other buckets are neither read nor written. Repeating the latest label is a no-op.
        """
        if self.find(label):
            return
        existing_paths = {
            name: path
            for v in self.current()
            for name, path in self._folders(v).items()
        }
        affected_buckets = {
            f"_bucket={bucket_id}"
            for (bucket_id,) in df.select(bucket).distinct().collect()
        }
        bucket_paths = {
            n: path
            for n, path in existing_paths.items()
            if n.startswith("_bucket=") and n not in affected_buckets
        }
        existing_df = read_parquet(
            self.spark,
            [existing_paths[n] for n in existing_paths.keys() - bucket_paths],
            df.schema,
        )
        with self.new_version(label, BUCKETED) as path:
            merged_df = merge_fn(df.unionByName(existing_df)).withColumn(
                "_bucket", bucket
            )
            # Rebalancing splits a bucket that is too large for one task.
            merged_df.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(
                path
            )
            folder = Folder(self.spark, path)
            bucket_paths |= {
                n: f"{path}/{n}" for n in folder.names() if n.startswith("_bucket=")
            }
            relative_paths = [
                full_path.removeprefix(f"{self.path}/")
                for full_path in bucket_paths.values()
            ]
            folder.write_text(_MANIFEST, json.dumps(relative_paths))

    def _write(self, df: DataFrame, label: str, kind: str) -> DataFrame:
        with self.new_version(label, kind) as path:
            return write_parquet(df, path)

    def _folders(self, version: Version) -> dict[str, str]:
        """Return the paths of a version's data folders, keyed by folder name."""
        paths = [version.path]
        if version.kind == BUCKETED:
            manifest = json.loads(Folder(self.spark, version.path).read_text(_MANIFEST))
            paths = [f"{self.path}/{relative_path}" for relative_path in manifest]
        return {path.rpartition("/")[2]: path for path in paths}

    def _paths_in_use(self) -> set[str]:
        folders = [
            path
            for version in self.current()
            for path in self._folders(version).values()
        ]
        return super()._paths_in_use() | {
            path.partition("/_bucket=")[0] for path in folders
        }
