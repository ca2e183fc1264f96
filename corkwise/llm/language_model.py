"""Train an n-gram language model on a full corpus and use it to score documents.

The model uses interpolated absolute discounting with a prior strength s and a discount d:

    P(w | h) = (c(h w) - d) / (c(h) + s)  +  (s + d * successors(h)) / (c(h) + s) * P(w | h')

where h' drops the first word of h, the first term is 0 for an unseen n-gram, and the unigram
probability is (c(w) + 0.5) / (N + 0.5 * (V + 1)). No n-gram or word is pruned.

The model is stored as Elias-Fano tries (`ngram_trie`), sharded according to corpus size, and is
never broadcast or collected. During scoring, each block of texts routes its distinct windows to
their shards (`ngram_routing`). Each shard is memory-mapped and returns a few bytes per lookup.

Texts are tokenised on ASCII whitespace, with A to Z lower-cased and one end token appended. Words
are identified by a 62-bit hash. A null or empty text has only the end token, and long texts are
never truncated. Every input row is counted and scored, including duplicates and rows with a null
id. A model trained on an empty corpus scores every text as 0, and an empty input returns no rows.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkwise.llm import arrays, ngram_routing, ngram_trie, shared_files
from corkwise.llm.corpus import release_shuffles, select_texts
from corkwise.llm.ngram_routing import BOUNDARY, Block, ShardLayout, extend_context
from corkwise.session import ship_package, shuffle_partitions
from corkwise.sources.scratch import scratch_table

_BLOCK_BYTES = 4 << 20
_LOOKUP_BYTES = 2 << 20
# Layout planning samples one in this many windows, and subsamples those for longer contexts.
_SAMPLE_STEP = 16
_CONTEXT_STEP = 16
# The layout only lists entries with a token frequency of at least 1 / limit. This caps each list at
# its limit and keeps the broadcast below 16 bytes per entry. Other words are identified by hash.
_MAX_COMMON_WORDS = 8_000_000
_MAX_HOT_CONTEXTS = 500_000
# A context is a hot key if it would fill this fraction of a shard.
_HOT_CONTEXT_FRACTION = 1 / 8

_STATS_SCHEMA = "figure long, value long"
_MESSAGE_SCHEMA = "block long, shard long, payload binary"
_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class NgramModel:
    """A trained model: the location of its shards and the statistics aggregated across them."""

    folder: str
    layout: ShardLayout
    discount: float
    strength: float
    # Occurrence count and number of distinct successors for each hot context.
    busy_counts: np.ndarray
    busy_successors: np.ndarray
    n_tokens: int = 0
    n_types: int = 0

    def shard_path(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:08d}.arrow"

    def probability_codes(
        self, counts: np.ndarray, context_counts: np.ndarray
    ) -> np.ndarray:
        return ngram_trie.quantise(
            (counts - self.discount) / (context_counts + self.strength)
        )

    def backoff_codes(self, counts: np.ndarray, successors: np.ndarray) -> np.ndarray:
        backoff_mass = self.strength + self.discount * successors
        return ngram_trie.quantise(backoff_mass / (counts + self.strength))


def train(
    docs: DataFrame,
    order: int = 3,
    discount: float = 0.9,
    strength: float = 10.0,
    shard_tokens: int = 1_000_000,
) -> NgramModel:
    """Count all n-grams in the documents and write the tries to a new folder in shared storage.

    Each task needs about 200 * `shard_tokens` bytes of memory. Larger shards mean fewer files and
    shuffle payloads; shard size does not affect scores.
    """
    if order < 1 or not 0 < discount < 1 or strength < 0:
        raise ValueError(
            "Expected an order of 1 or more, 0 < discount < 1 and strength >= 0"
        )
    spark = docs.sparkSession
    texts = select_texts(docs).select("text")
    ship_package(spark)
    folder = shared_files.create_shared_folder(spark, "ngrams")
    layout, hot_successors = _plan_layout(texts, order, shard_tokens)
    zeros = np.zeros(len(layout.busy), np.int64)
    model = NgramModel(folder, layout, discount, strength, zeros, zeros)
    if len(layout.busy):
        count_contexts = partial(
            _count_hot_contexts, spark.sparkContext.broadcast(layout)
        )
        counts = _sum_stats(texts.mapInArrow(count_contexts, _STATS_SCHEMA), len(zeros))
        model = replace(model, busy_counts=counts)

    model_bc = spark.sparkContext.broadcast(model)
    # Send an empty payload to every shard so that each one writes a file.
    empty_payload = ngram_routing.encode_payload([zeros[:0]] * order, zeros[:0])
    payloads = texts.mapInArrow(
        partial(_emit_ngram_counts, model_bc), "shard long, payload binary"
    )
    payloads = payloads.union(
        spark.range(layout.shards).select("id", F.lit(empty_payload))
    )
    stats = _repartition_by_shard(payloads, layout).mapInArrow(
        partial(_build_shard, model_bc), _STATS_SCHEMA
    )
    totals = _sum_stats(scratch_table(stats), len(zeros) + 2)
    totals[:-1] += hot_successors
    n_types, n_tokens = totals[-2:].tolist()
    release_shuffles(spark)
    return replace(
        model, busy_successors=totals[:-2], n_tokens=n_tokens, n_types=n_types
    )


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Compute the log10 probability of each document.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score`
    (exact, using unigrams only) and `score` (using the full model, with quantised probabilities).
    """
    spark = docs.sparkSession
    ship_package(spark)
    model_bc = spark.sparkContext.broadcast(model)
    blocks_dir = shared_files.create_shared_folder(spark, "blocks")
    # Sort so that a retried task produces identical blocks, keeping both attempts' responses valid.
    texts = select_texts(docs).sortWithinPartitions("doc_id", "text")
    requests = texts.mapInArrow(
        partial(_emit_lookup_requests, model_bc, blocks_dir), _MESSAGE_SCHEMA
    )
    responses = _repartition_by_shard(requests, model.layout).mapInArrow(
        partial(_serve_lookup_requests, model_bc), _MESSAGE_SCHEMA
    )
    by_block = responses.repartition(shuffle_partitions(spark), "block").groupBy(
        "block"
    )
    return by_block.applyInArrow(
        lambda table: _score_block(model_bc.value, blocks_dir, table), _SCORE_SCHEMA
    )


def _repartition_by_shard(payloads: DataFrame, layout: ShardLayout) -> DataFrame:
    """Use one partition per shard, so that task size stays constant as the corpus grows."""
    return payloads.repartitionById(layout.shards, F.col("shard").cast("int"))


def _sum_stats(stats: DataFrame, n_stats: int) -> np.ndarray:
    """Sum `value` for each statistic index (the `figure` column) from 0 to `n_stats` - 1."""
    aggregated = stats.groupBy("figure").sum("value").toArrow()
    totals = np.zeros(n_stats, np.int64)
    totals[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    return totals


def _to_stats_batch(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"figure": np.flatnonzero(values), "value": values[values != 0]}
    )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], layout: ShardLayout
) -> Iterator[Block]:
    return (
        Block.of(chunk["text"], layout)
        for chunk in arrays.split_batches_by_size(batches, _BLOCK_BYTES)
    )


def _plan_layout(
    texts: DataFrame, order: int, shard_tokens: int
) -> tuple[ShardLayout, np.ndarray]:
    """Choose the shard count, common words and hot contexts from a sample of windows.

    Also return the number of hot successors of each hot context, with a final entry for the empty
    context. These successors span multiple shards, so the per-shard counts exclude them.
    """
    empty = np.empty(0, np.int64)
    base_layout = ShardLayout(order, 1, empty, empty, empty.astype(np.uint64))
    word_cols = [f"word_{position}" for position in range(max(order - 1, 1))]

    def sample_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for block in _iter_blocks(batches, base_layout):
            starts = block.starts[
                rng.integers(_SAMPLE_STEP, size=len(block.starts)) == 0
            ]
            first, *rest = block.windows(starts, len(word_cols))
            skipped = rng.integers(_CONTEXT_STEP, size=len(starts)) > 0
            yield pa.record_batch(
                [first, *(pa.array(w, mask=skipped) for w in rest)], word_cols
            )

    def find_frequent_ngrams(length: int, inverse_freq: float) -> list[np.ndarray]:
        counts = (
            sampled.select(word_cols[:length])
            .dropna()
            .groupBy(word_cols[:length])
            .count()
        )
        ngrams = scratch_table(
            counts.where(F.col("count") * inverse_freq >= n_sampled[length - 1])
        )
        ngrams = ngrams.toArrow().sort_by(
            [("count", "descending"), (word_cols[0], "ascending")]
        )
        return [ngrams[column].to_numpy() for column in word_cols[:length]]

    sampled = scratch_table(
        texts.mapInArrow(sample_windows, ", ".join(f"{c} long" for c in word_cols))
    )
    n_sampled = sampled.agg(*map(F.count, word_cols)).first()
    hashes = find_frequent_ngrams(1, _MAX_COMMON_WORDS)[0]
    hashes = hashes[hashes != BOUNDARY]
    ranks = np.argsort(hashes)
    n_shards = max(1, math.ceil(n_sampled[0] * _SAMPLE_STEP / shard_tokens))
    layout = ShardLayout(
        order, n_shards, hashes[ranks], ranks + BOUNDARY + 1, base_layout.busy
    )

    if n_shards == 1 or order == 1:
        return layout, np.zeros(1, np.int64)
    hot_keys, parents = [np.zeros(1, np.uint64)], []
    for length in range(1, order):
        keys = np.zeros(1, np.uint64)
        for words in find_frequent_ngrams(
            length, min(n_shards / _HOT_CONTEXT_FRACTION, _MAX_HOT_CONTEXTS)
        ):
            prefix_keys = keys
            keys = extend_context(keys, layout.word_ids(words))
        # Sampling can mark a context as hot when its prefix is not. Routing would never reach it.
        prefix_keys = np.broadcast_to(prefix_keys, len(keys))
        is_reachable = np.isin(prefix_keys, hot_keys[-1])
        hot_keys.append(keys[is_reachable])
        parents.append(prefix_keys[is_reachable])
    hot_keys = np.sort(np.concatenate(hot_keys[1:]))
    parents = arrays.find_sorted(hot_keys, np.concatenate(parents)) % (
        len(hot_keys) + 1
    )
    return replace(layout, busy=hot_keys), np.bincount(
        parents, minlength=len(hot_keys) + 1
    )


def _count_hot_contexts(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    layout = shared.value
    counts = np.zeros(len(layout.busy), np.int64)
    for block in _iter_blocks(batches, layout):
        for hot_ids in layout.route(block.windows(block.starts, layout.order))[1]:
            counts += np.bincount(hot_ids[hot_ids >= 0], minlength=len(counts))
    yield _to_stats_batch(counts)


def _emit_ngram_counts(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    layout = shared.value.layout
    for block in _iter_blocks(batches, layout):
        windows, inverse = block.distinct_windows(layout.order)
        counts = np.bincount(inverse)
        payloads = {
            shard: ngram_routing.encode_payload(
                [words[rows] for words in windows], counts[rows]
            )
            for shard, rows in ngram_routing.rows_by_shard(layout.route(windows)[0])
        }
        yield pa.record_batch(
            {"shard": list(payloads), "payload": list(payloads.values())}
        )


def _build_shard(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one shard's trie and yield its partial counts of hot context successors, V and N."""
    model = shared.value
    payloads = pa.Table.from_batches(batches)
    layout = model.layout
    shard = payloads["shard"][0].as_py()
    columns, _ = ngram_routing.decode_payloads(
        arrays.as_bytes(payloads["payload"]), layout.order
    )
    levels = ngram_trie.count_levels(columns[:-1], columns[-1])
    del columns

    n_tokens = levels[0].counts.sum()
    keys = np.zeros(1, np.uint64)
    hot_ids_by_level = []
    for level in levels[:-1]:
        keys = extend_context(keys[level.parents], level.words)
        hot_ids = arrays.find_sorted(layout.busy, keys)
        level.counts[hot_ids >= 0] = model.busy_counts[hot_ids[hot_ids >= 0]]
        hot_ids_by_level.append(hot_ids)
    hot_ids_by_level.append(np.full(len(levels[-1].words), -1, np.int8))

    stats = np.zeros(len(layout.busy) + 2, np.int64)
    stats[-2:] = np.count_nonzero(hot_ids_by_level[0] < 0), n_tokens
    backoffs, probabilities = [], []
    for contexts, level, hot_ids, child_hot_ids in zip(
        levels, levels[1:], hot_ids_by_level, hot_ids_by_level[1:]
    ):
        counts = contexts.counts
        successors = np.bincount(level.parents, child_hot_ids < 0)
        stats[hot_ids[hot_ids >= 0]] = successors[hot_ids >= 0]
        backoffs.append(model.backoff_codes(counts, np.maximum(successors, 1)))
        probabilities.append(
            model.probability_codes(level.counts, counts[level.parents])
        )
    ngram_trie.write_trie(model.shard_path(shard), levels, backoffs, probabilities)
    yield _to_stats_batch(stats)


def _emit_lookup_requests(
    shared: Broadcast, blocks: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each block's distinct windows and write its token-to-response index under `blocks`."""
    layout = shared.value.layout
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, chunk in enumerate(
        arrays.split_batches_by_size(batches, _BLOCK_BYTES), first_block_id
    ):
        block = Block.of(chunk["text"], layout)
        windows, inverse = block.distinct_windows(layout.order)
        shards, shard_rows = zip(*ngram_routing.rows_by_shard(layout.route(windows)[0]))
        payloads = [
            ngram_routing.encode_payload([words[rows] for words in windows])
            for rows in shard_rows
        ]
        response_indices = np.empty(len(windows[0]), np.int64)
        response_indices[np.concatenate(shard_rows)] = np.arange(len(response_indices))
        metadata = {
            "doc_ids": pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"]),
            "tokens": [
                arrays.compress_arrays(block.n_tokens, response_indices[inverse])
            ],
        }
        shared_files.write_batch(
            f"{blocks}/{block_id}.arrow", pa.record_batch(metadata)
        )
        yield pa.record_batch(
            {"block": [block_id] * len(shards), "shard": shards, "payload": payloads}
        )


def _serve_lookup_requests(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each request payload with the lookup results from its shard."""
    model, trie = shared.value, None
    for chunk in arrays.split_batches_by_size(batches, _LOOKUP_BYTES, "payload"):
        trie = trie or ngram_trie.Trie(model.shard_path(chunk["shard"][0].as_py()))
        responses = _look_up_ngrams(model, trie, arrays.as_bytes(chunk["payload"]))
        yield chunk.set_column(2, "payload", pa.array(responses))


def _look_up_ngrams(
    model: NgramModel, trie: ngram_trie.Trie, payloads: np.ndarray
) -> list[bytes]:
    windows, offsets = ngram_routing.decode_payloads(payloads, model.layout.order)
    results = trie.look_up(windows)
    # A shard has partial or no data for a hot context, so use the model's global statistics.
    hot_ids_by_level = model.layout.route(windows)[1]
    for depth, hot_ids in enumerate(hot_ids_by_level):
        rows = np.flatnonzero(hot_ids >= 0)
        counts = model.busy_counts[hot_ids[rows]]
        results[1 + 2 * depth][rows] = model.backoff_codes(
            counts, model.busy_successors[hot_ids[rows]]
        )
        if depth == 0:
            results[0][rows] = counts
        else:
            context_counts = model.busy_counts[hot_ids_by_level[depth - 1][rows]]
            results[2 * depth][rows] = model.probability_codes(counts, context_counts)
    return [
        arrays.compress_arrays(*(column[a:b] for column in results))
        for a, b in zip(offsets, offsets[1:])
    ]


def _score_block(model: NgramModel, blocks: str, messages: pa.Table) -> pa.Table:
    metadata = shared_files.map_batch(f"{blocks}/{messages['block'][0]}.arrow")
    n_tokens, response_indices = arrays.unpack(metadata["tokens"][0].as_py())
    responses = map(
        arrays.unpack, arrays.as_bytes(messages.sort_by("shard")["payload"])
    )
    counts, *codes = (
        np.concatenate(parts)[response_indices] for parts in zip(*responses)
    )

    # Token i is the second word of window i. The end token is the boundary of the first window.
    doc_starts = arrays.sizes_to_offsets(n_tokens)[:-1]
    counts = np.roll(counts, -1)
    unigram = (counts + 0.5) / (model.n_tokens + 0.5 * (model.n_types + 1))
    probability = unigram
    positions = arrays.concat_ranges(0 * doc_starts, n_tokens)
    for lag, code_pair in enumerate(zip(codes[::2], codes[1::2])):
        backoff, discounted = (
            ngram_trie.CODE_TO_PROBABILITY[np.roll(column, lag)] for column in code_pair
        )
        probability = np.where(
            positions >= lag, discounted + backoff * probability, probability
        )
    return pa.table(
        {
            "doc_id": metadata["doc_ids"].values,
            "n_tokens": n_tokens,
            "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
            "train_tokens": np.full(len(doc_starts), model.n_tokens),
            "base_score": np.add.reduceat(np.log10(unigram), doc_starts),
            "score": np.add.reduceat(np.log10(probability), doc_starts),
        }
    )
