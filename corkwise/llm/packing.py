"""Pack document pieces into as few fixed-size training sequences as possible.

Only the length histogram is collected to the driver, where `cutting_stock` builds the packing plan.
The plan has one slot per piece, and pieces are assigned to slots by their rank within each length.
A heavily skewed length, such as the full capacity, is ranked in ranges across the cluster.

Every input row is placed exactly once, including duplicates and rows with a null id. Pieces of
equal length are assigned in order of `doc_id` and `piece`. Empty input produces empty output.
"""

from collections import Counter
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkwise.llm.cutting_stock import Pattern, plan_sequences
from corkwise.operators.joins import lookup_join
from corkwise.operators.numbering import with_row_number
from corkwise.sources.scratch import scratch_table
from corkwise.sources.tables import create_local_table


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign a `sequence_id` and an `offset` to each piece.

    The input needs `doc_id`, `piece` and `length`. Existing `sequence_id` and `offset` columns are
    replaced, and all others are preserved. Sequences are numbered from 0 and filled from offset 0
    without gaps. Raises `ValueError` if a length is null or outside 1 to `capacity`.
    """
    staged = pieces.drop("sequence_id", "offset")
    staged = staged.select(
        F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")
    )
    staged = scratch_table(staged)
    # Sort only these columns. Wide columns, such as the token ids, are joined back at the end.
    sort_keys = staged.select("key", "row.length", "row.doc_id", "row.piece")
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    plan = plan_sequences(
        dict(sort_keys.groupBy(length_or_zero).count().collect()), capacity
    )

    ranked = with_row_number(
        sort_keys, "rank", ["doc_id", "piece"], by=["length"], after=-1
    )
    slot_index = F.col("rank") - F.col("first_rank")
    placements = lookup_join(
        ranked, _build_placement_table(pieces.sparkSession, plan), ["length"], "inner"
    )
    placements = placements.where(
        (slot_index >= 0) & (slot_index < F.col("places"))
    ).select(
        "key",
        F.expr("first_sequence + (rank - first_rank) DIV copies").alias("sequence_id"),
        (F.col("first_offset") + slot_index % F.col("copies") * F.col("length")).alias(
            "offset"
        ),
    )
    return staged.join(placements, "key").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `ids`, `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(parts)
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _build_placement_table(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Build a lookup table of rank range, first sequence and offset per pattern and length."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, count in sorted(plan.items()):
        offset = 0
        for length, group in groupby(pattern):
            copies = len(list(group))
            rows.append(
                (length, next_rank[length], count * copies, copies, sequence_id, offset)
            )
            next_rank[length] += count * copies
            offset += length * copies
        sequence_id += count
    columns = (
        "length",
        "first_rank",
        "places",
        "copies",
        "first_sequence",
        "first_offset",
    )
    return create_local_table(
        spark, rows, ", ".join(f"{name} long" for name in columns)
    )
