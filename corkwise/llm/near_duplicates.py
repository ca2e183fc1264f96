"""Near-duplicate clustering with MinHash LSH, odd sketches and exact Jaccard verification.

The algorithm avoids materializing all candidate pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that share a band form a bucket. Each member is compared with the bucket's
   lowest-id document: by odd sketch, and if that passes, on the full sets. This connects most
   clusters in linear time.
3. In buckets that still span several components, the sketches of all members of different
   components are compared within tasks. Texts are fetched only for documents with a candidate
   match, and a union-find in each task emits at most one link per document.

Large buckets are split into tiles, never truncated, and pairs within a bucket's largest component
are skipped. Every link is verified on the full sets. The false negative rate is about 1 in 100,000
for a pair exactly at the threshold, and far lower for more similar pairs.

Texts are split on ASCII whitespace, with A to Z lowercased. A null or empty text has no shingles
and matches nothing, and long texts are not truncated. Every input row gets a result. Rows with the
same id are one node, so they share a component. A row with a null id matches nothing, has a null
component and is kept. The similarity threshold is inclusive. Empty input produces empty output.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkwise.llm import arrays, odd_sketches
from corkwise.llm.components import Labels, connected_components
from corkwise.llm.corpus import (
    release_shuffles,
    restore_documents,
    shuffle_join,
    select_texts,
    document_struct,
)
from corkwise.llm.expressions import total
from corkwise.llm.odd_sketches import SimilarityConfig
from corkwise.operators.joins import Lookup, lookup_join
from corkwise.session import max_group_rows, ship_package, shuffle_partitions
from corkwise.sources.scratch import scratch_table

_CHUNK_BYTES = 2 << 20
# A tile pairs two chunks, each about this fraction of `max_group_rows`, measured in sketches. A
# text counts as a fixed number of sketches, plus one per `_SHINGLES_PER_SKETCH` shingles.
_CHUNK_SHARE = 1 / 200
_SKETCHES_PER_TEXT = 6
_SHINGLES_PER_SKETCH = 500


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the connected component of near-duplicates. The document
    with that id is kept.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    ship_package(spark)
    signatures = scratch_table(
        texts.mapInArrow(
            partial(_compute_signatures, similarity),
            "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>",
        )
    )
    eligible = signatures.where("doc_id IS NOT NULL AND n_shingles > 0")
    duplicates = _with_group_min_id(eligible.select("doc_id", "digest"), "digest")
    deduplicated = lookup_join(
        eligible, duplicates.drop("first"), ["doc_id", "digest"], "left_anti"
    )
    doc_buckets = deduplicated.select("doc_id", F.explode("bands").alias("bucket"))
    members = _with_group_min_id(doc_buckets, "bucket")
    release_shuffles(spark)

    # The corpus is shuffled only here. Later joins process only documents that share a bucket.
    candidate_ids = members.select(
        F.explode(F.array("doc_id", "first")).alias("doc_id")
    ).distinct()
    sketches = deduplicated.select("doc_id", "n_shingles", "sketch").join(
        candidate_ids, "doc_id"
    )
    sketches = Lookup(scratch_table(sketches.distinct()), ["doc_id"])
    texts = scratch_table(
        shuffle_join(texts, sketches.table, ["doc_id"], "left_semi").distinct()
    )
    release_shuffles(spark)

    links = _link_to_representatives(members, sketches, texts, similarity)
    links = links.union(duplicates.select("first", "doc_id"))
    labels = connected_components(scratch_table(links))

    extra_links = _remaining_links(members, labels, sketches, texts, similarity)
    labels = labels.then(connected_components(scratch_table(extra_links)))
    labelled = labels.attach(
        signatures.select("doc_id", "n_shingles"), "doc_id", "component_id"
    )
    return labelled.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate the input, keeping the lowest-id document of each near-duplicate cluster.

    Rows with the same id (including null) and the same text count as one document, so only one is
    kept. If their other columns differ, a hash of the row breaks the tie.
    """
    status_counts = (
        find_near_duplicates(docs, similarity).groupBy("doc_id", "kept").count()
    )
    affected_ids = scratch_table(status_counts.where("NOT kept OR count > 1"))
    rows = select_texts(docs, document_struct())
    unique_rows = lookup_join(
        rows, affected_ids.select("doc_id"), ["doc_id"], "left_anti", nulls_match=True
    )
    duplicate_ids = affected_ids.where("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return restore_documents(unique_rows)
    duplicate_rows = lookup_join(
        rows, duplicate_ids, ["doc_id"], "left_semi", nulls_match=True
    )
    selected_doc = F.min_by(
        "document", F.xxhash64(F.col("document").cast("string"))
    ).alias("document")
    deduplicated = duplicate_rows.groupBy("doc_id", F.sha2("text", 256)).agg(
        selected_doc
    )
    return restore_documents(
        unique_rows.select("document").union(deduplicated.select("document"))
    )


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
        )

    for chunk in arrays.split_batches_by_size(batches, _CHUNK_BYTES):
        shingle_sets = odd_sketches.shingle_sets(
            chunk["text"], similarity.shingle_words
        )
        signatures = odd_sketches.min_hashes(
            [s if len(s) else np.zeros(1, np.uint64) for s in shingle_sets]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                "bands": to_list_array(
                    odd_sketches.band_keys(signatures, similarity.band_rows)
                ),
                "sketch": to_list_array(odd_sketches.fold(signatures)),
            }
        )


def _with_group_min_id(df: DataFrame, key: str) -> DataFrame:
    """Add each key's minimum `doc_id` as `first`, and return only the rows with a larger id."""
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    joined = shuffle_join(df, groups.where("first < last").drop("last"), [key], "inner")
    return scratch_table(joined.where("doc_id != first").distinct())


def _filter_by_doc_ids(df: DataFrame, doc_ids: DataFrame) -> DataFrame:
    return lookup_join(
        df, scratch_table(doc_ids.toDF("doc_id").distinct()), ["doc_id"], "left_semi"
    )


def _link_to_representatives(
    members: DataFrame, sketches: Lookup, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Link the lowest-id document of each bucket to the members that are its near-duplicates."""
    pairs = sketches.join(members.select("first", "doc_id").distinct(), "inner")
    pairs = pairs.selectExpr("first AS doc_id", "doc_id AS b", "sketch AS other")
    distance = total(
        F.zip_with("sketch", "other", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    )
    candidates = sketches.join(pairs, "inner").where(
        distance <= similarity.max_distance
    )
    candidates = scratch_table(candidates.selectExpr("doc_id AS a", "b").distinct())

    representatives = scratch_table(
        _filter_by_doc_ids(texts, candidates.select("a")).toDF("a", "first_text")
    )
    text_pairs = lookup_join(
        lookup_join(texts.toDF("b", "text"), candidates, ["b"], "inner"),
        representatives,
        ["a"],
        "inner",
    )
    return text_pairs.mapInArrow(partial(_verify_pairs, similarity), "a long, b long")


def _verify_pairs(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.split_batches_by_size(batches, _CHUNK_BYTES):
        left_texts = chunk["first_text"].dictionary_encode()
        left_sets = odd_sketches.shingle_sets(
            left_texts.dictionary, similarity.shingle_words
        )
        right_sets = odd_sketches.shingle_sets(chunk["text"], similarity.shingle_words)
        is_match = [
            bool(_near_duplicate_mask(similarity, left_sets[left_index], [shingles])[0])
            for left_index, shingles in zip(left_texts.indices.to_numpy(), right_sets)
        ]
        yield chunk.select(["a", "b"]).filter(is_match)


def _near_duplicate_mask(
    similarity: SimilarityConfig, query: np.ndarray, candidates: list[np.ndarray]
) -> np.ndarray:
    """Return a mask of the candidate shingle sets that are near-duplicates of `query`."""
    sizes = np.array([len(candidate) for candidate in candidates])
    cumulative_hits = arrays.sizes_to_offsets(
        arrays.find_sorted(query, np.concatenate(candidates)) >= 0
    )
    intersection_sizes = np.diff(cumulative_hits[arrays.sizes_to_offsets(sizes)])
    return (intersection_sizes > 0) & similarity.holds(
        intersection_sizes, len(query), sizes
    )


def _remaining_links(
    members: DataFrame,
    labels: Labels,
    sketches: Lookup,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Link the component labels of near-duplicate bucket members that are not yet connected."""
    labelled = labels.attach(
        members.selectExpr("bucket AS group", "doc_id"), "doc_id", "label"
    )
    tiles = sketches.join(_replicate_to_tiles(labelled, F.lit(1)), "inner")
    candidates = _apply_per_tile(
        tiles,
        partial(_regroup_candidates, similarity),
        "group long, doc_id long, label long",
    )
    candidates = sketches.join(scratch_table(candidates.distinct()), "inner")

    weight = _SKETCHES_PER_TEXT + F.col("n_shingles") / _SHINGLES_PER_SKETCH
    tiles = lookup_join(
        texts,
        scratch_table(_replicate_to_tiles(candidates, weight)),
        ["doc_id"],
        "inner",
    )
    return _apply_per_tile(
        tiles, partial(_spanning_links, similarity), "a long, b long"
    )


def _replicate_to_tiles(df: DataFrame, weight: Column) -> DataFrame:
    """Replicate rows so that every cross-label pair in a `group` shares a (`low`, `high`) tile.

    Each group is hash-partitioned into chunks. Rows of the highest-weight label get dedicated
    chunks that are not paired with each other. Groups with only one label are dropped.
    """
    chunk_weight = max(2.0, _CHUNK_SHARE * max_group_rows(df.sparkSession))
    label_weights = df.groupBy("group", "label").agg(F.sum(weight).alias("weight"))
    groups = label_weights.groupBy("group").agg(
        F.count("*").alias("labels"),
        F.sum("weight").alias("weight"),
        F.max(F.struct("weight", "label")).alias("main"),
    )
    groups = groups.where("labels > 1").select(
        "group",
        F.col("main.label").alias("main"),
        F.ceil(F.col("main.weight") / chunk_weight).alias("main_chunks"),
        F.ceil((F.col("weight") - F.col("main.weight")) / chunk_weight).alias(
            "mixed_chunks"
        ),
    )
    is_main = F.col("label") == F.col("main")
    n_mixed = F.col("mixed_chunks")
    doc_hash = F.hash("doc_id")
    chunk = F.when(is_main, n_mixed + F.pmod(doc_hash, "main_chunks")).otherwise(
        F.pmod(doc_hash, n_mixed)
    )
    n_replicas = F.when(is_main, n_mixed).otherwise(n_mixed + F.col("main_chunks"))
    paired_chunk = F.explode(F.sequence(F.lit(0), n_replicas - 1))
    replicated = lookup_join(df, scratch_table(groups), ["group"], "inner").select(
        *df.columns, chunk.alias("chunk"), paired_chunk.alias("to")
    )
    tile = {"low": F.least("chunk", "to"), "high": F.greatest("chunk", "to")}
    return replicated.withColumns(tile).drop("to")


def _apply_per_tile(
    tiles: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    tile_key = ("group", "low", "high")
    partitioned = tiles.repartition(shuffle_partitions(tiles.sparkSession), *tile_key)
    return partitioned.groupBy(*tile_key).applyInArrow(lambda tile: func(tile), schema)


def _iter_candidate_matches(
    similarity: SimilarityConfig, tile: pa.Table, labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield row indices with their candidate matches, ordered by ascending sketch distance.

    A candidate must have a different label and pass both the sketch and set-size filters.
    """
    sketches = (
        tile["sketch"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    sizes = tile["n_shingles"].to_numpy()
    chunks = tile["chunk"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    small_side, large_side = sorted(
        (np.flatnonzero(chunks == low), np.flatnonzero(chunks == high)), key=len
    )
    large_side_sketches = sketches[large_side]
    for i, row in enumerate(small_side):
        start = i + 1 if low == high else 0
        distances = odd_sketches.hamming_distances(
            sketches[row], large_side_sketches[start:]
        )
        neighbors = np.flatnonzero(distances <= similarity.max_distance)
        if len(neighbors):
            candidates = large_side[start + neighbors[distances[neighbors].argsort()]]
            passes_size_filter = similarity.holds(
                np.minimum(sizes[row], sizes[candidates]), sizes[row], sizes[candidates]
            )
            yield row, candidates[
                passes_size_filter & (labels[candidates] != labels[row])
            ]


def _regroup_candidates(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return the rows that have a candidate match, regrouped under their minimum label.

    This merges the many buckets of a cluster into one group, to which each text is sent only once.
    """
    labels = tile["label"].to_numpy()
    is_candidate = np.zeros(len(tile), bool)
    for row, candidates in _iter_candidate_matches(similarity, tile, labels):
        is_candidate[candidates] = True
        is_candidate[row] |= len(candidates) > 0
    group = np.full(is_candidate.sum(), labels[is_candidate].min(initial=labels.max()))
    return (
        tile.select(["doc_id", "label"])
        .filter(is_candidate)
        .add_column(0, "group", [group])
    )


def _spanning_links(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Merge the labels of verified near-duplicates and link each changed label to its new one."""
    shingle_sets = odd_sketches.shingle_sets(tile["text"], similarity.shingle_words)
    original_labels = tile["label"].to_numpy()
    labels = original_labels.copy()
    for row, candidates in _iter_candidate_matches(similarity, tile, labels):
        batch_size = 1
        # One verified match resolves all candidates with that label, so check the closest first.
        while len(candidates):
            batch, candidates = candidates[:batch_size], candidates[batch_size:]
            matches = batch[
                _near_duplicate_mask(
                    similarity, shingle_sets[row], [shingle_sets[i] for i in batch]
                )
            ]
            if len(matches):
                merged_labels = labels[[row, *matches]]
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
            candidates = candidates[labels[candidates] != labels[row]]
            batch_size = 4 * batch_size
    links = np.unique(
        np.stack([labels, original_labels])[:, labels != original_labels], axis=1
    )
    return pa.table({"a": links[0], "b": links[1]})
