"""Column profiles of raw reviews: missing values, lengths, duplicates and unparseable numbers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkwise.analysis.cleaning import UNKNOWN, deduplicate_reviews, with_fingerprint
from corkwise.functions.hashing import FINGERPRINT, fingerprint
from corkwise.functions.parsing import (
    lenient_number,
    null_if_missing,
    strict_points,
    strict_price,
)
from corkwise.operators.numbering import with_row_number
from corkwise.schemas import (
    CATEGORY_COLUMNS,
    MAX_DESCRIPTION_BYTES,
    MAX_NAME_CHARS,
    MAX_NUMBER_CHARS,
    MEASURES,
    RAW_COLUMNS,
)
from corkwise.sources.scratch import checkpoint


def column_profile(raw: DataFrame) -> DataFrame:
    """Return missing, present and distinct counts, max length and inferred type per text column."""
    unpivoted = raw.unpivot([], raw.columns, "column_name", "text")
    unpivoted = unpivoted.withColumn("text", null_if_missing("text"))
    text = F.col("text")
    values = unpivoted.select(
        "column_name",
        fingerprint("text"),
        F.length("text").alias("length"),
        # Numbers start with a character that sorts before ':', so most strings skip the regex.
        ((text < ":") & lenient_number(text).isNotNull()).alias("is_numeric"),
    )

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    # Include every column in the profile even if the input is empty.
    names = raw.sparkSession.range(1).select(
        F.explode(F.lit(raw.columns)).alias("column_name")
    )
    counts = (
        values.groupBy(*values.columns)
        .count()
        .unionByName(names, allowMissingColumns=True)
    )
    profile = counts.groupBy("column_name").agg(
        count_where(F.isnull("length")).alias("n_missing"),
        count_where(F.isnotnull("length")).alias("n_present"),
        F.count("length").alias("n_distinct"),
        F.max("length").alias("max_length"),
        count_where(F.col("is_numeric")).alias("n_numeric"),
    )
    all_numeric = (F.col("n_present") > 0) & (F.col("n_numeric") == F.col("n_present"))
    return profile.withColumn(
        "inferred_type", F.when(all_numeric, "number").otherwise("text")
    )


def duplicate_review_groups(raw: DataFrame) -> DataFrame:
    """Return the review groups that cleaning would deduplicate, with row and distinct id counts."""
    output_cols = ("title", "winery", *MEASURES)
    fingerprinted = with_fingerprint(raw, *output_cols, "id")
    return (
        fingerprinted.groupBy(*fingerprinted.columns)
        .count()
        .groupBy(FINGERPRINT, *output_cols)
        .agg(
            F.sum("count").alias("copies"),
            F.count("id").alias("distinct_ids"),
            F.min("id").alias("first_id"),
        )
        .where("copies > 1")
        .drop(FINGERPRINT)
    )


def value_counts(raw: DataFrame) -> DataFrame:
    """Return the full ranked frequency table of each categorical column after cleaning."""
    clean = deduplicate_reviews(raw, *CATEGORY_COLUMNS).fillna(UNKNOWN)
    unpivoted = clean.unpivot([], list(CATEGORY_COLUMNS), "column_name", "value")
    counts = checkpoint(
        unpivoted.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    )
    total_rows = (counts.agg(F.sum("n")).first()[0] or 0) // len(CATEGORY_COLUMNS)
    shares = counts.withColumn("share", F.try_divide("n", F.lit(total_rows)))
    return with_row_number(shares, "place", [F.desc("n"), "value"], ["column_name"])


def number_parse_audit(raw: DataFrame) -> DataFrame:
    """Compare strict (warehouse) and lenient (analysis) parsing of each score and price string."""
    text = F.col("raw_text")
    is_score = F.col("column_name") == "points"
    strict_value = F.when(is_score, strict_points(text)).otherwise(strict_price(text))
    accepted_by = (
        F.when(F.isnotnull("strict_value"), "both")
        .when(F.isnotnull("lenient_value"), "lenient")
        .otherwise("neither")
    )
    return (
        raw.unpivot([], list(MEASURES), "column_name", "raw_text")
        .dropna()
        .groupBy("column_name", "raw_text")
        .agg(F.count("*").alias("n"))
        .withColumn("strict_value", strict_value.cast("decimal(12,2)"))
        .withColumn("lenient_value", lenient_number(text))
        .withColumn("accepted_by", accepted_by)
    )


def overlong_value_audit(raw: DataFrame) -> DataFrame:
    """Return one row per value that exceeds its column's length limit.

    Length is measured in bytes for `description` and in code points for all other columns.
    """
    limits = dict.fromkeys(RAW_COLUMNS, MAX_NAME_CHARS)
    limits |= dict.fromkeys(("id", *MEASURES), MAX_NUMBER_CHARS)
    limits["description"] = MAX_DESCRIPTION_BYTES
    args = ", ".join(
        f"'{column}', {'octet_length' if column == 'description' else 'length'}({column}), {limit}"
        for column, limit in limits.items()
    )
    stack_expr = (
        f"stack({len(limits)}, {args}) AS (column_name, actual_length, allowed_length)"
    )
    # Prefilter on byte length, which is cheap to get and an upper bound on the code point count.
    candidates = raw.where(
        " OR ".join(f"octet_length({c}) > {n}" for c, n in limits.items())
    )
    return candidates.selectExpr("id", stack_expr).where(
        "actual_length > allowed_length"
    )
