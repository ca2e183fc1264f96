"""Entry points that run the profiles, audits and repair suggestions on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from corkwise.quality import load_audits, profiles, repairs, sketches, wineries
from corkwise.sources.archive import restore_exports
from corkwise.sources.exports import read_staging_records
from corkwise.sources.tables import read_table
from corkwise.warehouse.model import read_warehouse


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing and distinct counts, max length and inferred type for each raw column."""
    return profiles.column_profile(_read_raw_reviews(spark, data_dir))


def duplicate_review_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of duplicate reviews with their row and distinct id counts."""
    return profiles.duplicate_review_groups(_read_raw_reviews(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ranked frequency table of each categorical column after cleaning."""
    return profiles.value_counts(_read_raw_reviews(spark, data_dir))


def number_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare strict and lenient parsing of each score and price string."""
    return profiles.number_parse_audit(_read_raw_reviews(spark, data_dir))


def overlong_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that exceed their column's length limit."""
    return profiles.overlong_value_audit(_read_raw_reviews(spark, data_dir))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, corrupt-id and loadable records per export, and flag duplicate files."""
    records = read_staging_records(spark, restore_exports(spark, data_dir))
    return load_audits.audit_exports(
        read_table(spark, data_dir, "review_files"), records
    )


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spellings that the warehouse merges but exact comparison treats as distinct."""
    return load_audits.name_spelling_variants(_read_raw_reviews(spark, data_dir))


def taster_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extra fact rows per taster caused by join fan-out on multiple handles."""
    return load_audits.taster_fanout_audit(_read_raw_reviews(spark, data_dir))


def country_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile review counts per country between the warehouse and the analysis table."""
    return load_audits.country_count_reconciliation(_read_raw_reviews(spark, data_dir))


def approx_distinct_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct winery and title counts, per country and in total."""
    return sketches.approx_distinct_by_country(_read_raw_reviews(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which wineries, varieties, regions and tasters appear in at least 0.2% of rows."""
    return sketches.approx_frequent_values(_read_raw_reviews(spark, data_dir))


def winery_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster winery names that are transitively linked by single-edit typos."""
    return wineries.winery_name_clusters(_read_raw_reviews(spark, data_dir))


def resolve_winery_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each winery spelling to a producer using names, locations and titles."""
    return wineries.resolve_winery_identities(_read_raw_reviews(spark, data_dir))


def realign_broken_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing fragments of split records in `raw_reviews`, with fields realigned."""
    return repairs.realign_broken_records(_read_raw_reviews(spark, data_dir))


def unpriced_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates that deduplication misses due to a null price, with their matches' prices."""
    return repairs.find_unpriced_duplicates(_read_raw_reviews(spark, data_dir))


def suggest_missing_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a country for each stored review missing one, if its winery's other reviews agree."""
    return repairs.suggest_missing_countries(read_warehouse(spark, data_dir))


def _read_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_reviews")
