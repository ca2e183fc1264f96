"""Clean raw reviews to build the analysis table.

Cleaning drops the id, parses numbers leniently and deduplicates reviews before imputing nulls:
strings with a placeholder, score and price with their exact medians. Strings are compared exactly
and never trimmed. Rows that become identical after imputation are all kept. Extra columns are part
of the deduplication key; their nulls get the placeholder in string columns and are left as they
are in numeric columns.

Most analyses need only a few narrow columns, so they deduplicate on a fingerprint of all content
columns to avoid shuffling the tasting notes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkwise.functions.hashing import FINGERPRINT, fingerprint
from corkwise.functions.parsing import finite_number, lenient_number, null_if_missing
from corkwise.operators.quantiles import medians
from corkwise.operators.tally import Tally
from corkwise.schemas import CONTENT_COLUMNS, MEASURES, ORIGIN_COLUMNS, RAW_COLUMNS
from corkwise.sources.scratch import scratch_table

# Placeholder for missing string values.
UNKNOWN = "N/A - Desconocido"

_KNOWN_COLUMNS = {*RAW_COLUMNS, *ORIGIN_COLUMNS}


def parse_reviews(raw_df: DataFrame) -> DataFrame:
    """Convert missing-value tokens to null and measures to double, preserving other columns."""
    dtypes = dict(raw_df.dtypes)

    def parse_column(column: str) -> Column:
        if column not in MEASURES:
            return null_if_missing(column)
        return (lenient_number if dtypes[column] == "string" else finite_number)(
            F.col(column)
        )

    return raw_df.withColumns(
        {column: parse_column(column) for column in CONTENT_COLUMNS}
    )


def content_columns(raw_df: DataFrame) -> list[str]:
    """Return the 13 standard content columns plus any extras, excluding id and origin columns."""
    return [*CONTENT_COLUMNS, *(c for c in raw_df.columns if c not in _KNOWN_COLUMNS)]


def cast_extra_columns(raw_df: DataFrame) -> DataFrame:
    """Cast each extra string column to double if all its non-missing values are numeric."""
    extras = {
        c: null_if_missing(c)
        for c, dtype in raw_df.dtypes
        if c not in _KNOWN_COLUMNS and dtype == "string"
    }
    if not extras:
        return raw_df
    is_numeric = [
        F.when(F.isnotnull(c), F.isnotnull(lenient_number(c))) for c in extras.values()
    ]
    numeric_columns = compress(extras, raw_df.agg(*map(F.bool_and, is_numeric)).first())
    return raw_df.withColumns(
        extras | {c: lenient_number(extras[c]) for c in numeric_columns}
    )


def with_fingerprint(raw_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Parse reviews and select a content fingerprint for deduplication plus the given columns."""
    return parse_reviews(raw_df).select(fingerprint(*content_columns(raw_df)), *columns)


def deduplicate_reviews(raw_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Parse and deduplicate reviews without imputing. `columns` defaults to all content columns."""
    if not columns:
        return (
            parse_reviews(raw_df)
            .select([f"`{c}`" for c in content_columns(raw_df)])
            .distinct()
        )
    return with_fingerprint(raw_df, *columns).distinct().drop(FINGERPRINT)


def fill_measures(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Fill nulls with the given per-column values, skipping columns that are not in `df`."""
    return df.withColumns(
        {
            c: F.coalesce(c, F.lit(value))
            for c, value in fill_values.items()
            if c in df.columns
        }
    )


def count_null_columns(columns: Sequence[str]) -> Column:
    """Return the per-row null count across the given columns."""
    return F.expr(" + ".join(f"int(`{column}` IS NULL)" for column in columns))


@dataclass(frozen=True)
class CleanReviews:
    """Raw reviews and the aggregates computed from them in a single pass.

    `observed` counts deduplicated reviews before imputation, grouped by score, price and any other
    requested columns. Its `raw_rows` column holds the count before deduplication. The `medians` and
    all other statistics over those columns are derived from it.
    """

    raw: DataFrame
    observed: Tally
    medians: Mapping[str, float | None]

    @classmethod
    def of(cls, raw_df: DataFrame, *group_columns: Column | str) -> "CleanReviews":
        hashed_df = with_fingerprint(raw_df, *MEASURES, *group_columns)
        deduped_df = hashed_df.groupBy(*hashed_df.columns).count()
        grouped = deduped_df.groupBy(*hashed_df.drop(FINGERPRINT).columns)
        counts_df = grouped.agg(
            F.count("*").alias("n"), F.sum("count").alias("raw_rows")
        )
        observed = Tally.from_counts(counts_df)
        return cls(raw_df, observed, medians(observed, MEASURES))

    @property
    def tally(self) -> Tally:
        """Review counts after deduplication and imputation."""
        return replace(self.observed, cells=self.fill(self.observed.cells))

    def rows(self, *columns: Column | str) -> DataFrame:
        """Return deduplicated, imputed reviews. `columns` defaults to all content columns."""
        return self.fill(deduplicate_reviews(self.raw, *columns))

    def copies(self, *columns: Column | str) -> DataFrame:
        """Return imputed, fingerprinted rows, including duplicates.

        Call `distinct()` to get the cleaned rows. Filter first to avoid shuffling unneeded rows.
        """
        return self.fill(with_fingerprint(self.raw, *columns))

    def fill(self, parsed_df: DataFrame) -> DataFrame:
        """Impute null measures with their medians and null strings with `UNKNOWN`."""
        return fill_measures(parsed_df, self.medians).fillna(UNKNOWN)


def clean_reviews(raw_df: DataFrame) -> DataFrame:
    """Build the analysis table: one row per distinct review, with missing values imputed."""
    deduped_df = scratch_table(deduplicate_reviews(cast_extra_columns(raw_df)))
    fill_values = medians(Tally.of(deduped_df, *MEASURES), MEASURES)
    return fill_measures(deduped_df, fill_values).fillna(UNKNOWN)
