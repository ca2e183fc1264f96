"""Connected components labelled by minimum node id, optimized for mostly star-shaped graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkwise.operators.joins import Lookup
from corkwise.sources.scratch import scratch_table


class Labels:
    """A materialized mapping from `node` to `label`. Unmapped nodes default to their own id."""

    def __init__(self, labels_df: DataFrame):
        self.table = scratch_table(labels_df)
        self._lookup = Lookup(
            self.table.select("node", F.col("label").alias("_label")), ["node"]
        )

    def attach(self, df: DataFrame, node_col: str, label_col: str) -> DataFrame:
        """Look up the label of each node in `node_col` and write it to `label_col`."""
        keyed_df = df.select(F.struct("*").alias("row"), F.col(node_col).alias("node"))
        joined_df = self._lookup.join(keyed_df)
        labelled_df = joined_df.select(
            "row.*", F.coalesce("_label", "node").alias("_label")
        )
        return labelled_df.withColumn(label_col, F.col("_label")).drop("_label")

    def then(self, next_labels: "Labels") -> "Labels":
        """Compose this mapping with `next_labels`, which may merge existing labels."""
        relabelled_df = next_labels.attach(
            self.table.select("node", "label"), "label", "label"
        )
        return Labels(relabelled_df.union(next_labels.table.select("node", "label")))


def connected_components(edges_df: DataFrame) -> Labels:
    """Label each node in a materialized edge list (`a`, `b`) with its smallest reachable node.

    Each pass hooks every node to its minimum neighbour, if smaller, flattens the trees by pointer
    jumping, and contracts them. Star graphs take one pass; the worst case is O(log n) passes.
    """
    labels = None
    while labels is None or not edges_df.isEmpty():
        grouped_edges = edges_df.where("a != b").groupBy(
            F.greatest("a", "b").alias("node")
        )
        roots = _compress_paths(
            Labels(grouped_edges.agg(F.min(F.least("a", "b")).alias("label")))
        )
        labels = roots if labels is None else labels.then(roots)
        contracted_df = roots.attach(roots.attach(edges_df, "a", "a"), "b", "b")
        edges_df = scratch_table(contracted_df.where("a != b"))
    return labels


def _compress_paths(parents: Labels) -> Labels:
    while True:
        ancestors_df = parents.attach(parents.table, "label", "further")
        if ancestors_df.where("further != label").isEmpty():
            return parents
        # Three hops per iteration cost one extra join but materialize a third fewer tables.
        ancestors_df = parents.attach(ancestors_df, "further", "label")
        parents = Labels(ancestors_df.select("node", "label"))
