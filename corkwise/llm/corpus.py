"""Helpers for reading corpus tables and managing intermediate results between operator phases."""

import gc
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from corkwise.operators.joins import SALT, equi_join, salted
from corkwise.sources.tables import literal_path

# Composite key that distinguishes rows even when `doc_id` is null or shared by different texts.
ROW_KEY = ("doc_id", "text_hash")


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<table>.parquet` without enforcing a schema."""
    return spark.read.parquet(f"{literal_path(data_dir)}/{table}.parquet")


def select_texts(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text` (with nulls replaced by empty strings) and any extra columns."""
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *extra_cols,
    )


def with_row_key(texts_df: DataFrame) -> DataFrame:
    """Add the `text_hash` column required by `ROW_KEY`."""
    return texts_df.withColumn("text_hash", F.xxhash64("text"))


def document_struct() -> Column:
    """Wrap all input columns in a `document` struct to avoid column name collisions."""
    return F.struct("*").alias("document")


def restore_documents(df: DataFrame, new_text: Column | None = None) -> DataFrame:
    """Expand `document_struct`, updating `text` and `n_chars` where `new_text` is not null."""
    if new_text is None:
        return df.select("document.*")
    updates = {"text": F.col("new_text"), "n_chars": F.length("new_text")}

    def restore_field(field: StructField) -> Column:
        value = F.col("document")[field.name]
        if field.name in updates:
            value = F.coalesce(updates[field.name].cast(field.dataType), value)
        return value.alias(field.name)

    with_new_text_df = df.select("document", new_text.alias("new_text"))
    return with_new_text_df.select(*map(restore_field, df.schema["document"].dataType))


def shuffle_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Sort-merge join to a table that grows with the corpus, salting skewed keys (no broadcast)."""
    salted_df, replicated_df = salted(left_df, right_df, on)
    return equi_join(
        salted_df, replicated_df.hint("merge"), [*on, SALT], how, nulls_match
    ).drop(SALT)


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether `crc32(string(doc_id)) % n_folds` equals `fold`. Return false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger GC so Spark can delete shuffle files of finished phases before the next one runs.

    Spark deletes them when their plans are garbage collected, but only forces GC every 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()
