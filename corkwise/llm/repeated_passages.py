"""Exact substring deduplication of a corpus using sharded suffix arrays.

A suffix array only finds duplicates within its own shard, so the data is sharded by content:

1. Each window of `min_bytes` has a minimizer: the position of its 8-byte n-gram with the smallest
   hash. Windows at a similar distance from the same minimizer form a *piece* and share a common
   substring, its *core*. Identical windows have identical cores regardless of position.
2. Identical pieces are deduplicated and counted, so any number of copies costs one row. A piece
   with multiple copies is a duplicate in full. Pieces with a unique core skip the shard search.
3. The remaining pieces are partitioned by core. A skewed core with too many pieces for one task is
   split recursively into narrower pieces with longer cores until no group is too large.
4. Each shard builds a suffix array by induced sorting. A window is a duplicate if it shares a
   prefix of `min_bytes` with an adjacent window in the suffix array.

Texts are processed as UTF-8 bytes, and matches never cross documents. All occurrences are removed,
including the first, and they may overlap. Nothing is removed from null, empty or short texts, and
long texts are not truncated. Each input row is a separate document, so duplicate rows count as
copies and null ids are treated like any other id. Empty input produces no rows.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from corkwise.llm import arrays
from corkwise.llm.corpus import (
    ROW_KEY,
    release_shuffles,
    shuffle_join,
    select_texts,
    with_row_key,
)
from corkwise.llm.suffix_array import permuted_lcp, suffix_array
from corkwise.operators.joins import lookup_join
from corkwise.session import max_group_rows, ship_package, shuffle_partitions
from corkwise.sources.scratch import scratch_table

_GRAM_BYTES = 8
_WINDOWS_PER_PASS = 1 << 18
_CHUNK_BYTES = 4 << 20
# Each split of a core divides its piece width by this factor.
_SPLIT_FACTOR = 8
# A core is split when its piece count exceeds this fraction of `max_group_rows`.
_CORE_SHARE = 1 / 200


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that occurs more than once in the corpus.

    Returns `doc_id`, `n_bytes`, `spans` (the merged removed ranges, as `start` and `end` byte
    offsets) and `kept` (the remaining bytes; a removal may split a multi-byte character).
    """
    if min_bytes < _GRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {_GRAM_BYTES}")
    spark = docs.sparkSession
    texts = with_row_key(select_texts(docs))
    ship_package(spark)
    # Maximum windows per piece. A power of two, so it can be split evenly down to one.
    width = 1 << int(math.log2(min_bytes / 3))
    pieces = scratch_table(
        texts.mapInArrow(
            partial(_cut_into_pieces, min_bytes, width),
            "doc_id long, text_hash long, core long, content long, lead int, size int, "
            "starts array<int>",
        )
    )
    candidates = scratch_table(_filter_repeated_cores(pieces))
    release_shuffles(spark)

    to_search = _with_piece_data(candidates.where("variants > 1"), texts)
    matches = _search_shards(
        _split_large_cores(to_search, min_bytes, width), min_bytes, shard_bytes
    )
    duplicates = candidates.where("copies > 1").selectExpr(
        "core", "content", "0 AS start", "size AS end"
    )
    repeats = scratch_table(matches.union(duplicates))
    release_shuffles(spark)

    occurrences = shuffle_join(pieces, repeats, ["core", "content"], "inner")
    occurrences = occurrences.withColumn("at", F.explode("starts"))
    boundaries = F.flatten(F.collect_set(F.expr("array(at + start, at + end)"))).alias(
        "edges"
    )
    doc_spans = scratch_table(occurrences.groupBy(*ROW_KEY).agg(boundaries))
    release_shuffles(spark)

    joined = shuffle_join(texts, doc_spans, ROW_KEY, nulls_match=True).drop("text_hash")
    spans_type = "array<struct<start: int, end: int>>"
    return joined.mapInArrow(
        _remove_spans, f"doc_id long, n_bytes long, spans {spans_type}, kept binary"
    )


def _minimizer_positions(data: bytes, min_bytes: int) -> np.ndarray:
    """Return the position of each window's minimum-hash n-gram, taking the first on ties."""
    ngrams = np.ndarray(len(data) - _GRAM_BYTES + 1, "<u8", data, strides=(1,))
    minima = arrays.mix_hashes(ngrams) << np.uint64(32) | np.arange(
        len(ngrams), dtype=np.uint64
    )
    covered = 1
    ngrams_per_window = min_bytes - _GRAM_BYTES + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.int32)


def _extract_pieces(
    data: bytes, min_bytes: int, width: int
) -> dict[tuple[bytes, int], list[int]]:
    """Map each distinct (piece bytes, core offset) pair in a text to its start positions."""
    starts_by_piece = defaultdict(list)
    for base in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_PASS):
        chunk = data[base : base + _WINDOWS_PER_PASS + min_bytes - 1]
        minimizers = _minimizer_positions(chunk, min_bytes)
        # The core starts at the window's first position a multiple of `width` before the minimizer.
        cores = minimizers - (
            (minimizers - np.arange(len(minimizers), dtype=np.int32)) & -width
        )
        starts = np.flatnonzero(arrays.is_run_start(cores))
        core_offsets = (cores[starts] - starts).tolist()
        starts = starts.tolist()
        for start, stop, core_offset in zip(
            starts, [*starts[1:], len(cores)], core_offsets
        ):
            starts_by_piece[chunk[start : stop + min_bytes - 1], core_offset].append(
                base + start
            )
    return starts_by_piece


def _cut_into_pieces(
    min_bytes: int, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    core_bytes = min_bytes - width + 1
    for chunk in arrays.split_batches_by_size(batches, _CHUNK_BYTES):
        piece_maps = [
            _extract_pieces(data, min_bytes, width)
            for data in arrays.as_bytes(chunk["text"])
        ]
        row_indices = np.repeat(
            np.arange(len(piece_maps)), [len(piece_map) for piece_map in piece_maps]
        )
        pieces = [piece for piece_map in piece_maps for piece in piece_map]
        starts = [
            positions for piece_map in piece_maps for positions in piece_map.values()
        ]
        core_hashes = [
            xxh3_64_intdigest(data[offset : offset + core_bytes])
            for data, offset in pieces
        ]
        content_hashes = b"".join(
            [blake2b(data, digest_size=8).digest() for data, _ in pieces]
        )
        yield pa.record_batch(
            {
                **{name: chunk[name].take(row_indices) for name in ROW_KEY},
                "core": np.array(core_hashes, np.uint64).view(np.int64),
                "content": np.frombuffer(content_hashes, np.int64),
                "lead": np.array([offset for _, offset in pieces], np.int32),
                "size": np.array([len(data) for data, _ in pieces], np.int32),
                "starts": pa.array(starts, pa.list_(pa.int32())),
            }
        )


def _filter_repeated_cores(pieces: DataFrame) -> DataFrame:
    """Return one representative row per distinct piece whose core occurs more than once.

    Adds the counts `copies` (occurrences of the piece) and `variants` (distinct pieces per core).
    """
    copies = F.sum(F.size("starts")).alias("copies")
    cores = scratch_table(
        pieces.groupBy("core").agg(copies).where("copies > 1").select("core")
    )
    example = F.min(F.struct(*ROW_KEY, F.col("starts")[0].alias("at"))).alias("example")
    candidates = shuffle_join(pieces, cores, ["core"], "left_semi")
    distinct = candidates.groupBy("core", "content", "lead", "size").agg(
        copies, example
    )
    distinct = scratch_table(distinct.select("*", "example.*").drop("example"))
    variant_counts = scratch_table(
        distinct.groupBy("core").agg(F.count("*").alias("variants"))
    )
    return shuffle_join(distinct, variant_counts, ["core"])


def _with_piece_data(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each piece's `data` from its source text, setting `group` to `core`, `offset` to 0."""
    doc_pieces = F.collect_list(
        F.struct("core", "content", "lead", "size", "at")
    ).alias("wanted")
    doc_pieces = scratch_table(pieces.groupBy(*ROW_KEY).agg(doc_pieces))
    joined = shuffle_join(texts, doc_pieces, ROW_KEY, "inner", nulls_match=True)
    return joined.select(
        F.col("text").cast("binary").alias("data"), F.inline("wanted")
    ).selectExpr(
        "core",
        "content",
        "core AS group",
        "0 AS offset",
        "lead",
        "substr(data, at + 1, size) AS data",
    )


def _split_large_cores(pieces: DataFrame, min_bytes: int, width: int) -> DataFrame:
    """Recursively split skewed groups until any flagged `is_large` has only identical windows."""
    limit = max(2, int(_CORE_SHARE * max_group_rows(pieces.sparkSession)))
    pieces = scratch_table(pieces)
    large_groups = scratch_table(
        pieces.groupBy("group").count().where(F.col("count") > limit)
    )
    pieces = lookup_join(pieces, large_groups, ["group"])
    pieces = pieces.withColumn("is_large", F.col("count").isNotNull()).drop("count")
    # At width 1 the core spans the whole window, so all windows in a large group are identical.
    if width == 1 or large_groups.isEmpty():
        return pieces

    # Window w starts `lead - w` bytes before the core. Each cell is a bucket of these distances.
    new_width = max(width // _SPLIT_FACTOR, 1)
    last_window = f"length(data) - {min_bytes}"
    cells = f"sequence((lead - ({last_window})) DIV {new_width}, lead DIV {new_width})"
    split = (
        pieces.where("is_large")
        .withColumn("cell", F.explode(F.expr(cells)))
        .withColumn("core_at", F.expr(f"int(lead - cell * {new_width})"))
        .withColumn("first", F.expr(f"greatest(core_at - {new_width - 1}, 0)"))
        .selectExpr(
            "core",
            "content",
            f"xxhash64(sha2(substr(data, core_at + 1, {min_bytes - new_width + 1}), 256)) AS group",
            "offset + first AS offset",
            "core_at - first AS lead",
            f"substr(data, first + 1, least(core_at, {last_window}) - first + {min_bytes}) AS data",
        )
    )
    return pieces.where("NOT is_large").unionByName(
        _split_large_cores(split, min_bytes, new_width)
    )


def _search_shards(pieces: DataFrame, min_bytes: int, shard_bytes: int) -> DataFrame:
    """Return the duplicate spans (`start`, `end`) in each piece, keyed by `core` and `content`."""
    known_duplicates = pieces.where("is_large").selectExpr(
        "core", "content", "offset", "offset + length(data)"
    )
    pieces = pieces.where("NOT is_large")
    n_shards = 1 + (pieces.agg(F.sum(F.length("data"))).first()[0] or 0) // shard_bytes
    pieces = pieces.select(
        F.pmod("group", F.lit(n_shards)).alias("shard"),
        "core",
        "content",
        "offset",
        "data",
    )
    partitioned = pieces.repartition(shuffle_partitions(pieces.sparkSession), "shard")
    matches = partitioned.groupBy("shard").applyInArrow(
        lambda shard: _search_shard(shard, min_bytes),
        "core long, content long, start int, end int",
    )
    return matches.union(known_duplicates)


def _search_shard(pieces: pa.Table, min_bytes: int) -> pa.Table:
    parts = arrays.as_bytes(pieces["data"])
    data = b"".join(parts)
    offsets = arrays.sizes_to_offsets([len(part) for part in parts])
    suffixes = suffix_array(data)
    # Suffixes with the same `min_bytes` prefix are adjacent. Some prefixes cross a piece boundary.
    prefix_ids = np.cumsum(
        permuted_lcp(data, suffixes, min_bytes)[suffixes] < min_bytes
    )
    is_window = np.zeros(len(data), bool)
    is_window[arrays.concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)] = (
        True
    )
    prefix_ids = prefix_ids[is_window[suffixes]]
    windows = suffixes[is_window[suffixes]]
    repeated = np.sort(windows[np.bincount(prefix_ids)[prefix_ids] > 1])

    piece_indices = offsets.searchsorted(repeated, side="right") - 1
    # A piece has fewer than `min_bytes` windows, so its duplicate windows merge into one span.
    is_first = arrays.is_run_start(piece_indices)
    matched = pieces.take(piece_indices[is_first])
    shift = matched["offset"].to_numpy() - offsets[piece_indices[is_first]]
    starts = repeated[is_first] + shift
    ends = repeated[np.roll(is_first, -1)] + shift + min_bytes
    return pa.table(
        [
            matched["core"],
            matched["content"],
            starts.astype(np.int32),
            ends.astype(np.int32),
        ],
        ["core", "content", "start", "end"],
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for chunk in arrays.split_batches_by_size(batches, _CHUNK_BYTES):
        texts = arrays.as_bytes(chunk["text"])
        spans = [
            _merge_spans(boundaries)
            for boundaries in chunk["edges"].to_numpy(zero_copy_only=False)
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": [len(data) for data in texts],
                "spans": pa.array(spans, spans_type),
                "kept": [
                    _delete_byte_ranges(data, ranges)
                    for data, ranges in zip(texts, spans)
                ],
            }
        )


def _merge_spans(boundaries: np.ndarray | None) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans given as a flat array of alternating starts and ends."""
    if boundaries is None:
        return []
    starts = np.sort(boundaries[::2])
    ends = np.sort(boundaries[1::2])
    is_first = np.append(True, starts[1:] > ends[:-1])
    return list(zip(starts[is_first].tolist(), ends[np.roll(is_first, -1)].tolist()))


def _delete_byte_ranges(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return b"".join(
        data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
