"""Write a repaired copy of a warehouse with deduplicated tables and no orphan foreign keys.

Dimension members are merged if their untrimmed names match, ignoring case and accents, and they
share the same repaired parent, where applicable. Members with a null name or missing parent are
never merged, and taster handles are ignored when matching. The lowest key survives, and all
references are remapped to it. Unreferenced members and strings over the length limit are kept.
The repair is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkwise.functions.names import name_key
from corkwise.operators.joins import Lookup
from corkwise.operators.tally import Tally
from corkwise.session import map_concurrently
from corkwise.sources.scratch import checkpoint, scratch_table
from corkwise.sources.versioned import FULL
from corkwise.warehouse.constraints import check_constraints, enforce_constraints
from corkwise.warehouse.dimensions import FACT_DIMENSIONS, Dimension
from corkwise.warehouse.load import WarehouseStore
from corkwise.warehouse.model import Warehouse


def repair(source: Warehouse, target: WarehouseStore) -> DataFrame:
    """Repair `source` and replace the contents of `target` if the result passes validation.

    Returns the deduplicated reviews, with the number of source rows merged into each as `copies`.
    """
    with target.new_version("repair", FULL) as path:

        def repair_hierarchy(dimension: Dimension) -> Lookup:
            key_map = None
            for level in dimension.lineage:
                members = getattr(source, level.table)
                remapped = _remap_foreign_key(members, key_map) if key_map else members
                keyed = _with_survivor_key(remapped, level)
                deduped = keyed.where(F.col(level.key) == F.col("survivor")).select(
                    *members.columns
                )
                deduped.write.parquet(f"{path}/{level.table}")
                key_map = Lookup(keyed.select(level.key, "survivor"), [level.key])
            return key_map

        reviews = source.reviews
        for key_map in map_concurrently(
            target.spark, repair_hierarchy, FACT_DIMENSIONS
        ):
            reviews = _remap_foreign_key(reviews, key_map)
        key, *content_columns = reviews.columns
        deduped_reviews = reviews.groupBy(*content_columns).agg(
            F.min(key).alias(key), F.count("*").alias("copies")
        )
        deduped_reviews = scratch_table(
            deduped_reviews.select(key, *content_columns, "copies")
        )
        deduped_reviews.drop("copies").write.parquet(f"{path}/reviews")
        enforce_constraints(check_constraints(target.read_loads([path])))
    return deduped_reviews


def _with_survivor_key(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Add a `survivor` column with the key each member merges into, which may be its own."""
    natural_key = (
        ["name_key", dimension.parent.key] if dimension.parent else ["name_key"]
    )
    tally = Tally.from_counts(
        members.withColumns({"name_key": name_key("name"), "n": F.lit(1)})
    )
    with_min_key = tally.with_group_totals(
        natural_key, lowest=F.min(dimension.key)
    ).cells
    has_natural_key = F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in natural_key)
    )
    survivor_key = F.when(has_natural_key, F.col("lowest")).otherwise(
        F.col(dimension.key)
    )
    return checkpoint(with_min_key.withColumn("survivor", survivor_key))


def _remap_foreign_key(df: DataFrame, key_map: Lookup) -> DataFrame:
    """Remap a foreign key to the surviving member's key, or to null if it has no match."""
    return (
        key_map.join(df)
        .withColumn(key_map.on[0], F.col("survivor"))
        .select(*df.columns)
    )
