"""Validate a warehouse's primary key, foreign key, unique name and length constraints.

Parquet enforces none of these, so violations are counted after a load rather than raised per row.
All keys are checked in one aggregation over their values, which avoids joins and hot-key skew.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkwise.functions.names import name_key
from corkwise.schemas import MAX_NAME_CHARS, WAREHOUSE_SCHEMAS
from corkwise.sources.tables import create_local_table, union_all
from corkwise.warehouse.model import Warehouse, primary_key

log = logging.getLogger(__name__)

# A foreign key has the same column name as the primary key it references.
_TABLE_BY_PRIMARY_KEY = {primary_key(table): table for table in WAREHOUSE_SCHEMAS}
_TABLE_BY_FOREIGN_KEY = {
    column: table
    for table, schema in WAREHOUSE_SCHEMAS.items()
    for column in schema.names[1:]
    if column in _TABLE_BY_PRIMARY_KEY
}
_UNIQUE_NAME_TABLES = ("countries", "varieties")
_LENGTH_LIMITED_COLUMNS = [
    (table, column)
    for table, schema in WAREHOUSE_SCHEMAS.items()
    for column in schema.names
    if column in ("name", "twitter_handle", "title", "designation")
]

# All declared constraints, as (table, rule, column) tuples.
RULES = (
    *[
        (table, "primary_key", column)
        for column, table in _TABLE_BY_PRIMARY_KEY.items()
    ],
    *[
        (table, "foreign_key", column)
        for column, table in _TABLE_BY_FOREIGN_KEY.items()
    ],
    *[
        (table, rule, "name")
        for table in _UNIQUE_NAME_TABLES
        for rule in ("not_null", "unique")
    ],
    *[(table, "max_length", column) for table, column in _LENGTH_LIMITED_COLUMNS],
)


class BrokenConstraintError(RuntimeError):
    """Raised when a warehouse violates a key or name constraint."""


def check_constraints(warehouse: Warehouse) -> DataFrame:
    """Return the number of `violations` for each `table_name`, `rule` and `column_name`.

    Null foreign keys are allowed, and a row that violates several rules counts under each.
    """
    zero_counts = create_local_table(
        warehouse.reviews.sparkSession,
        [(*rule, 0) for rule in RULES],
        "table_name string, rule string, column_name string, violations long",
    )
    violations = [
        _find_key_violations(warehouse),
        _find_name_violations(warehouse),
        _find_length_violations(warehouse),
    ]
    return (
        union_all(
            [zero_counts, *(df.select(*zero_counts.columns) for df in violations)]
        )
        .groupBy("table_name", "rule", "column_name")
        .agg(F.sum("violations").alias("violations"))
    )


def enforce_constraints(report: DataFrame) -> None:
    """Raise if a `check_constraints` report has violations. `max_length` only logs a warning."""
    errors = []
    for table, rule, column, violations in sorted(
        report.where("violations > 0").collect()
    ):
        message = f"{violations} rows of {table} break the rule {rule} on {column}"
        if rule == "max_length":
            log.warning(message)
        else:
            errors.append(message)
    if errors:
        raise BrokenConstraintError("; ".join(errors))


def orphan_keys(warehouse: Warehouse) -> DataFrame:
    """Return each foreign key value that has no parent row, with its count of referencing rows."""
    violations = _find_key_violations(warehouse).where(
        F.col("column_name").isin(*_TABLE_BY_FOREIGN_KEY)
    )
    return violations.where("rule = 'foreign_key'").selectExpr(
        "table_name", "column_name", "key AS missing_key", "violations AS row_count"
    )


def _find_key_violations(warehouse: Warehouse) -> DataFrame:
    """Find each `key` that is a null or duplicate primary key, or an orphaned foreign key."""
    key_values = union_all(
        getattr(warehouse, table).selectExpr(
            f"'{column}' AS column_name",
            f"{column} AS key",
            f"{table_by_key is _TABLE_BY_PRIMARY_KEY} AS is_own",
        )
        for table_by_key in (_TABLE_BY_PRIMARY_KEY, _TABLE_BY_FOREIGN_KEY)
        for column, table in table_by_key.items()
    )
    key_counts = key_values.groupBy("column_name", "key").agg(
        F.expr("count_if(is_own) AS owners"),
        F.expr("count_if(NOT is_own) AS referrers"),
    )

    def build_table_case(table_by_key: dict[str, str]) -> str:
        cases = " ".join(
            f"WHEN '{column}' THEN '{table}'" for column, table in table_by_key.items()
        )
        return f"CASE column_name {cases} END"

    return key_counts.where("IF(key IS NULL, owners > 0, owners != 1)").selectExpr(
        f"IF(owners = 0, {build_table_case(_TABLE_BY_FOREIGN_KEY)}, {build_table_case(_TABLE_BY_PRIMARY_KEY)}) AS table_name",
        "IF(owners = 0, 'foreign_key', 'primary_key') AS rule",
        "column_name",
        "key",
        "IF(owners = 0, referrers, owners - int(key IS NOT NULL)) AS violations",
    )


def _find_name_violations(warehouse: Warehouse) -> DataFrame:
    names = union_all(
        getattr(warehouse, table).selectExpr(f"'{table}' AS table_name", "name")
        for table in _UNIQUE_NAME_TABLES
    )
    name_counts = names.groupBy("table_name", name_key("name").alias("key")).count()
    return name_counts.selectExpr(
        "table_name",
        "IF(key IS NULL, 'not_null', 'unique') AS rule",
        "'name' AS column_name",
        "count - int(key IS NOT NULL) AS violations",
    )


def _find_length_violations(warehouse: Warehouse) -> DataFrame:
    # Check the byte length first: it is a constant-time upper bound on the character count.
    return union_all(
        getattr(warehouse, table)
        .where(
            f"octet_length({column}) > {MAX_NAME_CHARS} AND length({column}) > {MAX_NAME_CHARS}"
        )
        .selectExpr(f"'{table}' AS table_name", f"'{column}' AS column_name")
        for table, column in _LENGTH_LIMITED_COLUMNS
    ).selectExpr("*", "'max_length' AS rule", "1 AS violations")
