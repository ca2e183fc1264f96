"""Fuzzy matching of names at edit distance 1, and clustering by connected components."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkwise.functions.hashing import FINGERPRINT, fingerprint
from corkwise.operators.joins import Lookup, lookup_join
from corkwise.session import shuffle_partitions
from corkwise.sources.scratch import checkpoint, scratch_table


def with_wildcards(df: DataFrame, name_col: str, keep_cols: Sequence[str]) -> DataFrame:
    """Fingerprint each pattern made by inserting a wildcard or replacing one code point with it.

    Two distinct names are at edit distance 1 if and only if they share one of these patterns.
    """
    slot = F.col("_slot")
    exploded = df.withColumn(
        "_slot", F.explode(F.sequence(F.lit(0), 2 * F.length(name_col)))
    )
    pattern_parts = {
        "_head": F.left(name_col, F.shiftright(slot, 1)),
        "_tail": F.substr(name_col, F.shiftright(slot + 1, 1) + 1),
    }
    return exploded.withColumns(pattern_parts).select(
        *keep_cols, fingerprint(*pattern_parts)
    )


def one_edit_links(df: DataFrame, key: str, name_col: str) -> DataFrame:
    """Return edges (`a`, `b`) between the keys of distinct names at edit distance 1.

    Names that share a deletion variant are linked to one representative rather than pairwise. All
    matching pairs stay connected, while the edge count is linear in the total length of the names.
    """
    # A deletion variant is shared by at most one name per position and letter of the alphabet.
    by_variant = Window.partitionBy(FINGERPRINT)
    by_gap = Window.partitionBy(FINGERPRINT, "gap")
    full_name_key = F.min(F.when(F.col("gap") == 0, F.col(key))).over(by_variant)
    # Repartition first, because each name explodes into one row per character.
    repartitioned = df.repartition(shuffle_partitions(df.sparkSession), key)
    return (
        _with_deletions(repartitioned, name_col, [key])
        .withColumn("_whole", full_name_key)
        .select(
            F.col(key).alias("a"),
            F.coalesce("_whole", F.min(key).over(by_gap)).alias("b"),
        )
        .where("a != b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list with its connected `component`.

    Each iteration orders the nodes by a new hash, relabels each node as the minimum of itself and
    its neighbours, and merges equal labels. The graph contracts geometrically, so even a path of a
    million edges takes only a few dozen iterations (Bögeholz, Brand and Todor, 2020).
    """
    mappings = []

    def sort_key(column: str) -> Column:
        return F.expr(
            f"named_struct('order', xxhash64({len(mappings)}, {column}), 'node', {column})"
        )

    def normalize_edges(pairs: DataFrame) -> DataFrame:
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        return scratch_table(pairs.where("a != b").select(*endpoints).distinct())

    edges = normalize_edges(edges)
    while not mappings or not edges.isEmpty():
        min_endpoint = F.least(sort_key("a"), sort_key("b")).alias("first")
        nodes = edges.select(F.explode(F.array("a", "b")).alias("node"), min_endpoint)
        mappings.append(
            checkpoint(
                nodes.groupBy("node").agg(F.min("first").node.alias("component"))
            )
        )
        labels = Lookup(mappings[-1], ["node"])
        for endpoint in ("a", "b"):
            edges = labels.join(edges.withColumnRenamed(endpoint, "node"), "inner")
            edges = edges.drop("node").withColumnRenamed("component", endpoint)
        edges = normalize_edges(edges)

    # A label missing from a later iteration had no remaining edges, so it is final.
    components = mappings.pop()
    while mappings:
        next_labels = components.toDF("component", "later")
        joined = lookup_join(mappings.pop(), next_labels, ["component"])
        components = joined.select(
            "node", F.coalesce("later", "component").alias("component")
        )
        components = checkpoint(components)
    return components


def _with_deletions(
    df: DataFrame, name_col: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode each name into the original and every variant with one code point deleted.

    Each variant is identified by its fingerprint, and `gap` is the deleted position, or 0 for the
    original. Two names are at edit distance 1 if and only if they share a variant and their gaps
    are equal or one gap is 0.
    """
    exploded = df.withColumn("gap", F.explode(F.sequence(F.lit(0), F.length(name_col))))
    variant = F.when(F.col("gap") == 0, F.col(name_col)).otherwise(
        F.overlay(name_col, F.lit(""), F.col("gap"), 1)
    )
    return exploded.withColumn("_text", variant).select(
        *keep_cols, "gap", fingerprint("_text")
    )
