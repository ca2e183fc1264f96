"""Audits of the raw reviews that a warehouse load will drop, merge or duplicate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkwise.analysis.cleaning import with_fingerprint
from corkwise.functions.names import name_key, trimmed_name
from corkwise.functions.parsing import is_valid_id
from corkwise.operators.joins import equi_join, lookup_join
from corkwise.operators.tally import Tally, row_count
from corkwise.schemas import CATEGORY_COLUMNS
from corkwise.sources import exports
from corkwise.sources.scratch import checkpoint
from corkwise.warehouse.dimensions import TASTERS, aggregate_spellings
from corkwise.warehouse.load import drop_corrupt_ids

_STATUS_COUNTS = {
    "n_short": exports.TOO_FEW_FIELDS,
    "n_long": exports.TOO_MANY_FIELDS,
    "n_corrupt_id": exports.CORRUPT_ID,
    "n_loadable": exports.LOADABLE,
}


def audit_exports(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count each export's records by status and flag duplicate files.

    For a duplicate, `same_as` is the id of the first byte-identical file. `files` has `file_id` and
    `content` columns, and `records` comes from `read_staging_records`.
    """
    counts = records.groupBy(exports.file_id()).agg(
        F.count("*").alias("n_records"),
        *[
            F.count_if(F.col("status") == s).alias(name)
            for name, s in _STATUS_COUNTS.items()
        ],
    )
    digests = Tally.of(files, "file_id", F.sha2("content", 256).alias("digest"))
    hashed_files = digests.with_group_totals(["digest"], first=F.min("file_id")).cells
    same_as = F.when(F.col("first") < F.col("file_id"), F.col("first")).alias("same_as")
    return (
        hashed_files.join(counts, "file_id", "left")
        .fillna(0)
        .select(*counts.columns, same_as)
    )


def name_spelling_variants(raw: DataFrame) -> DataFrame:
    """Return spellings the warehouse merges into one name, with the most frequent in each group."""
    spellings = (
        drop_corrupt_ids(raw)
        .unpivot([], list(CATEGORY_COLUMNS), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("n"))
        .withColumn("family", trimmed_name("spelling"))
        .dropna(subset="family")
        .withColumn("family", name_key("family"))
    )
    variant_groups = Tally.from_counts(spellings).with_group_totals(
        ["column_name", "family"],
        n_spellings=F.count("*"),
        top=F.min(F.struct(-F.col("n"), "spelling")),
    )
    return variant_groups.cells.where("n_spellings > 1").select(
        "column_name",
        "spelling",
        "n",
        "n_spellings",
        F.col("top.spelling").alias("commonest"),
    )


def taster_fanout_audit(raw: DataFrame) -> DataFrame:
    """Count each taster's handles and the extra fact rows they cause through join fan-out."""
    fact_rows = F.col("staged_rows") * F.col("n_handles")
    return _aggregate_tasters(raw).select(
        "taster",
        "n_handles",
        "staged_rows",
        fact_rows.alias("fact_rows"),
        (fact_rows - F.col("staged_rows")).alias("extra_rows"),
    )


def country_count_reconciliation(raw: DataFrame) -> DataFrame:
    """Reconcile review counts per country between the warehouse and the analysis table.

    The warehouse count excludes rows with a corrupt id or an incomplete location, and includes
    fan-out rows from tasters with multiple handles. The analysis count excludes only duplicates.
    """
    has_location = F.lit(True)
    for column in ("country", "province", "region_1"):
        has_location &= trimmed_name(column).isNotNull()
    counts = raw.groupBy(
        trimmed_name("country").alias("spelling"),
        trimmed_name("taster_name").alias("taster"),
        is_valid_id(F.col("id")).alias("is_valid"),
        has_location.alias("is_placed"),
    ).agg(F.count("*").alias("n"))
    handles = checkpoint(_aggregate_tasters(raw).select("name_key", "n_handles"))
    counts = lookup_join(
        counts.withColumn("name_key", name_key("taster")), handles, ["name_key"]
    )

    valid = F.col("is_valid")
    located = F.col("is_placed")
    fact_rows = F.sum(
        F.when(valid & located, F.col("n") * F.nvl("n_handles", F.lit(1))).otherwise(0)
    )
    warehouse_df = counts.groupBy(name_key("spelling").alias("key")).agg(
        F.min(F.upper("spelling")).alias("country"),
        row_count().alias("raw_rows"),
        row_count(~valid).alias("corrupt_rows"),
        row_count(valid & ~located).alias("unplaced_rows"),
        (fact_rows - row_count(valid & located)).alias("fanout_rows"),
        fact_rows.alias("warehouse_rows"),
    )
    keyed = raw.withColumn("key", trimmed_name("country")).withColumn(
        "key", name_key("key")
    )
    analysis_df = with_fingerprint(keyed, "key").distinct().groupBy("key")
    analysis_df = analysis_df.agg(F.count("*").alias("analysis_rows"))
    return equi_join(
        warehouse_df, analysis_df, ["key"], "inner", nulls_match=True
    ).drop("key")


def _aggregate_tasters(raw: DataFrame) -> DataFrame:
    name_col, handle_col = TASTERS.identity
    first_spelling = F.min(
        F.struct("first_seen", F.trim(TASTERS.source).alias("name"))
    )["name"]
    return (
        aggregate_spellings(drop_corrupt_ids(raw), TASTERS)
        .where(trimmed_name(TASTERS.source).isNotNull())
        .groupBy(F.col(name_col).alias("name_key"))
        .agg(
            first_spelling.alias("taster"),
            F.count_distinct(handle_col).alias("n_handles"),
            F.sum("n").alias("staged_rows"),
        )
    )
