"""Spark session setup, broadcast and group size limits, and concurrent job execution."""

import tempfile
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from pathlib import Path
from threading import Lock
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

MAX_BROADCAST_BYTES = "spark.corkwise.maxBroadcastBytes"
MAX_GROUP_ROWS = "spark.corkwise.maxGroupRows"

# Defaults for sessions created by the library. None of them affects query results.
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Without this, a long-running stream retains the checkpoints of all its batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming deduplication state never expires, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Use a shuffled hash join when the other side's partitions are small, to avoid sorting reviews.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Reviews compress well, so even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Reduce query planning and code generation time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}

_SHIP_LOCK = Lock()

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("corkwise").config(map=_SESSION_DEFAULTS)
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, regardless of where the driver was launched."""
    with _SHIP_LOCK:
        _ship_once(spark.sparkContext)


@cache
def _ship_once(context: SparkContext) -> None:
    package = Path(__file__).parent
    # A package imported from an archive came with --py-files, so the executors already have it.
    if package.is_dir():
        # Spark distributes the archive, so the executors do not need access to this directory.
        temp_dir = Path(tempfile.mkdtemp(prefix="corkwise-"))
        archive = temp_dir / f"{temp_dir.name}.zip"
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in package.rglob("*.py"):
                zip_file.writestr(
                    str(module.relative_to(package.parent)), module.read_bytes()
                )
        context.addPyFile(str(archive))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 * 1024 * 1024)))


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "200000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for shuffles that Spark must not coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently on the cluster and return their results in order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `job` concurrently to each item of a small collection."""
    return run_concurrently(spark, *[partial(job, item) for item in items])
