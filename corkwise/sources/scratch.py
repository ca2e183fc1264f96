"""Materialize intermediate results in shared storage so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from corkwise.sources.versioned import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="corkwise-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in shared storage without creating the folder."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame and return the checkpointed result."""
    shared_root(df.sparkSession)
    stored_df = df.checkpoint()
    # AQE coalesces small results into one partition. An explicit coalesce(1) moves no data and lets
    # downstream aggregations and window functions run without a shuffle.
    return stored_df.coalesce(1) if stored_df.rdd.getNumPartitions() == 1 else stored_df


def scratch_table(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize the DataFrame as Parquet so the planner has accurate size statistics.

    Use this instead of `checkpoint` for iterative self-joins. A checkpoint inherits the planner's
    size estimate and each join multiplies it, so after a dozen iterations planning stalls on a
    million-digit estimate.
    """
    return write_parquet(df, scratch_folder(df.sparkSession, "table"), compression)
