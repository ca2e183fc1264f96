"""Read folders of CSV review exports for warehouse staging and analysis.

A typical export has a header, a single-byte encoding, `;` separators and CRLF line endings. Fields
containing separators, line breaks or escaped quotes are double-quoted. Batch and streaming reads
share the same parser (`delimited`), which splits large exports across tasks.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corkwise.functions.parsing import is_valid_id, lenient_number, null_if_missing
from corkwise.schemas import CONTENT_COLUMNS, MEASURES, ORIGIN_COLUMNS, RAW_COLUMNS
from corkwise.sources.delimited import Dialect, read_lines, split_records
from corkwise.sources.folders import Folder
from corkwise.sources.scratch import scratch_table
from corkwise.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Values of the `status` column for staged records.
LOADABLE = "loadable"
CORRUPT_ID = "corrupt_id"
TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"

# Strings that represent null in database dumps.
NULL_MARKERS = ("\\N", "NULL")

_STAGING_DIALECT = Dialect(encoding="Windows-1252")
# More distinct headers than this means the files are not exports of a single table.
_MAX_LAYOUTS = 1000
_RESERVED = {*ORIGIN_COLUMNS, "malformed_record"}


class ExportLayoutError(ValueError):
    """Raised when export headers do not match the review schema."""


def read_staging_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the exports as untrimmed Windows-1252 text, bound by position.

    Beside the 14 fields come the `ORIGIN_COLUMNS`, `status` and, for a record with the wrong number
    of fields, its text in `malformed_record`. Empty fields are empty strings.
    """
    _require_folder(spark, folder)
    return parse_staging_batch(read_lines(spark.read, folder, _STAGING_DIALECT))


def watch_exports(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream exports as they arrive in a folder. Pass each micro-batch to `parse_staging_batch`."""
    _require_folder(spark, folder)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return read_lines(reader, folder, _STAGING_DIALECT)


def parse_staging_batch(lines_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Parse a `watch_exports` micro-batch into the same format as `read_staging_records`.

    `extra_columns` are expressions over `Records.rows`, such as `is_suspect`, to add to the output.
    """

    def extract_field(position: int, name: str) -> Column:
        text = F.coalesce(F.get("fields", position), F.lit(""))
        return F.when(~text.isin(*NULL_MARKERS), text).alias(name)

    field_count_diff = F.size("fields") - len(RAW_COLUMNS)
    status = (
        F.when(field_count_diff > 0, TOO_MANY_FIELDS)
        .when(field_count_diff < 0, TOO_FEW_FIELDS)
        .when(is_valid_id(F.get("fields", 0)), LOADABLE)
        .otherwise(CORRUPT_ID)
    )
    return split_records(lines_df, _STAGING_DIALECT).rows.select(
        *ORIGIN_COLUMNS,
        *[extract_field(*column) for column in enumerate(RAW_COLUMNS)],
        F.when(field_count_diff != 0, F.col("record")).alias("malformed_record"),
        status.alias("status"),
        *extra_columns,
    )


def is_suspect() -> Column:
    """Flag records that may not be loadable, without decoding or splitting them."""
    field_regex = _STAGING_DIALECT.separator + _STAGING_DIALECT.field_pattern
    loadable_regex = rf"\A[0-9]++(?:{field_regex}){{{len(RAW_COLUMNS) - 1}}}\z"
    return (~F.col("skimmed").rlike(loadable_regex)).alias("is_suspect")


def read_for_analysis(
    spark: SparkSession,
    folder: str,
    quarantine_table: VersionedTable | None = None,
    separator: str = ";",
    encoding: str = "ISO-8859-1",
) -> DataFrame:
    """Read exports, mapping columns by each file's header.

    Returns `source_file`, the 14 review columns, then any extra columns. Headers may list columns
    in any order and may omit the id. Both CRLF and LF line endings are supported. Missing-value
    tokens become nulls, and score and price are parsed as doubles. Records with too few fields are
    padded with nulls; those with too many are dropped and written to `quarantine_table`, if given.
    """
    _require_folder(spark, folder)
    dialect = Dialect.of_folder(spark, folder, separator, encoding)
    records = split_records(read_lines(spark.read, folder, dialect), dialect)
    layouts = records.layouts(_MAX_LAYOUTS)
    if len(layouts) > _MAX_LAYOUTS:
        raise ExportLayoutError(
            f"The files in {folder} have over {_MAX_LAYOUTS} different headers"
        )
    column_aliases = _spellings(layouts)

    def extract_field(name: str) -> Column:
        positions = [
            F.array_position("header", alias) for alias in column_aliases[name]
        ]
        return F.get("fields", (sum(positions, F.lit(0)) - 1).cast("int")).alias(name)

    has_extra_fields = F.size("fields") > F.size("header")
    malformed_record = F.when(has_extra_fields, F.col("record")).alias(
        "malformed_record"
    )
    parsed_df = records.rows.select(
        "source_file", malformed_record, *map(extract_field, column_aliases)
    )
    if quarantine_table:
        parsed_df = scratch_table(parsed_df)
        # Unlike `dropna`, this filter is pushed down to the scan, which can then skip row groups.
        malformed_df = parsed_df.where(F.isnotnull("malformed_record"))
        quarantined_df = quarantine_table.replace(
            malformed_df.select("source_file", "malformed_record")
        )
        log.info("Set %d records with too many fields aside", quarantined_df.count())
    typed_columns = [
        (
            lenient_number(F.col(name)) if name in MEASURES else null_if_missing(name)
        ).alias(name)
        for name in column_aliases
    ]
    return parsed_df.where(F.isnull("malformed_record")).select(
        "source_file", *typed_columns
    )


def file_id(source_file: Column | str = "source_file") -> Column:
    """Extract a file name's numeric suffix (17 for `reviews_0017.csv`), or null if absent."""
    return (
        F.regexp_extract(source_file, r"_(-?[0-9]+)\.csv\z", 1)
        .try_cast("long")
        .alias("file_id")
    )


def _require_folder(spark: SparkSession, folder: str) -> None:
    if not Folder(spark, folder).exists():
        raise FileNotFoundError(
            f"The folder of review exports does not exist: {folder}"
        )


def _spellings(layouts: set[tuple[str, ...]]) -> dict[str, set[str]]:
    """Validate the headers and map each lowercase column name to its aliases in those headers.

    An unnamed column maps to `id`, since it is the row index that DataFrame libraries write first.
    """
    aliases = {name: set() for name in RAW_COLUMNS}
    for header in layouts:
        names = [alias.lower() or "id" for alias in header]
        if missing := [name for name in CONTENT_COLUMNS if name not in names]:
            raise ExportLayoutError(
                f"A header lacks {', '.join(missing)}: {header[:20]}"
            )
        if len(set(names) - _RESERVED) < len(names) or any(
            "`" in name for name in names
        ):
            raise ExportLayoutError(
                f"A header repeats a name or has an unusable one: {header}"
            )
        for name, alias in zip(names, header):
            aliases.setdefault(name, set()).add(alias)
    return {
        name: aliases[name]
        for name in (*RAW_COLUMNS, *sorted(aliases.keys() - RAW_COLUMNS))
    }
