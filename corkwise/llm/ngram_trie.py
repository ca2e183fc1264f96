"""An n-gram model shard, stored as a single-file Elias-Fano trie (Pibiri and Venturini, 2017).

Level k holds the k-grams in sorted order. A node's word is stored relative to its context, as an
offset from the last value of the preceding contexts, so each level is one monotonic sequence.
First-child pointers are also monotonic, and both sequences are Elias-Fano encoded. Probabilities
and back-off weights are quantised to one byte each.

Word ids are positive integers. Ids below `RARE_WORD_FLAG` are used directly as node labels; the
rest are hashes, which are first remapped to their rank within the shard.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from corkwise.llm import elias_fano, shared_files
from corkwise.llm.arrays import sizes_to_offsets, unique_with_inverse, is_run_start

RARE_WORD_FLAG = 1 << 62
# Code reserved for probability 0. Code 0 represents probability 1.
ZERO_PROBABILITY_CODE = 255
# A code is this factor times sqrt(-log2(p)), so resolution is highest near probability 1.
_CODES_PER_ROOT_BIT = 36
CODE_TO_PROBABILITY = np.append(
    2.0 ** -((np.arange(ZERO_PROBABILITY_CODE) / _CODES_PER_ROOT_BIT) ** 2), 0.0
)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map positive probabilities to the nearest one-byte codes. Decode with `CODE_TO_PROBABILITY`."""
    codes = np.rint(_CODES_PER_ROOT_BIT * np.sqrt(np.abs(np.log2(probabilities))))
    return np.minimum(codes, ZERO_PROBABILITY_CODE - 1).astype(np.uint8)


class Level(NamedTuple):
    """The sorted distinct k-grams of a shard, each with its parent node, last word and count."""

    parents: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def count_levels(windows: Sequence[np.ndarray], counts: np.ndarray) -> list[Level]:
    """Aggregate counts for every prefix of the windows, given as one array per position."""
    levels = []
    nodes = np.zeros(len(counts), np.int64)
    for words in windows:
        ranks = words.copy()
        is_rare = words >= RARE_WORD_FLAG
        common_words = np.arange(words[~is_rare].max(initial=0) + 1)
        rare_words, ranks[is_rare] = unique_with_inverse(words[is_rare])
        vocabulary = np.concatenate([common_words, rare_words])
        keys, nodes = unique_with_inverse(
            nodes * len(vocabulary) + ranks + len(common_words) * is_rare
        )
        parents, ranks = np.divmod(keys, len(vocabulary))
        levels.append(
            Level(
                parents, vocabulary[ranks], np.bincount(nodes, counts).astype(np.int64)
            )
        )
    return levels


def write_trie(
    path: str,
    levels: Sequence[Level],
    backoffs: Sequence[np.ndarray],
    probabilities: Sequence[np.ndarray],
) -> None:
    """Write a shard to `path`.

    `backoffs` holds codes for all levels but the last, and `probabilities` for all but the first.
    """
    rare_words = np.sort(
        np.concatenate([level.words[level.words >= RARE_WORD_FLAG] for level in levels])
    )
    rare_words = rare_words[is_run_start(rare_words)]
    first_rare = 1 + max(
        level.words[level.words < RARE_WORD_FLAG].max(initial=0) for level in levels
    )
    parts = {
        "first_rare": np.int64(first_rare).tobytes(),
        "rare": elias_fano.encode(rare_words - RARE_WORD_FLAG),
        "counts": elias_fano.encode(sizes_to_offsets(levels[0].counts)),
    }
    for depth, level in enumerate(levels):
        labels = level.words.copy()
        is_rare = level.words >= RARE_WORD_FLAG
        labels[is_rare] = first_rare + rare_words.searchsorted(labels[is_rare])
        deltas = np.where(
            is_run_start(level.parents), labels, np.diff(labels, prepend=0)
        )
        parts[f"words_{depth}"] = elias_fano.encode(sizes_to_offsets(deltas))
        n_contexts = len(levels[depth - 1].words) if depth else 1
        child_counts = np.bincount(level.parents, minlength=n_contexts)
        parts[f"pointers_{depth}"] = elias_fano.encode(sizes_to_offsets(child_counts))
    for depth, (backoff, probability) in enumerate(zip(backoffs, probabilities)):
        parts[f"backoffs_{depth}"] = backoff.tobytes()
        parts[f"probabilities_{depth + 1}"] = probability.tobytes()
    shared_files.write_batch(
        path, pa.record_batch({name: [part] for name, part in parts.items()})
    )


class Trie:
    """A memory-mapped shard that is queried in place."""

    def __init__(self, path: str):
        batch = shared_files.map_batch(path)
        self._parts = {name: batch[name][0].as_buffer() for name in batch.schema.names}
        self._sequences: dict[str, elias_fano.EliasFano] = {}

    def look_up(self, windows: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the count of each window's first word, then two codes per subsequent word.

        The codes are the back-off weight of the word's context and the word's discounted
        probability given that context.
        """
        nodes = list(self._descend(windows))
        counts = self._sequence("counts")
        is_new_unigram = is_run_start(nodes[0])
        unigrams = nodes[0][is_new_unigram]
        results = [
            (counts[unigrams + 1] - counts[np.maximum(unigrams, 0)])[
                np.cumsum(is_new_unigram) - 1
            ]
        ]
        for depth, (context, node) in enumerate(zip(nodes, nodes[1:])):
            results.append(self._codes(f"backoffs_{depth}", context, missing=0))
            results.append(
                self._codes(
                    f"probabilities_{depth + 1}", node, missing=ZERO_PROBABILITY_CODE
                )
            )
        return results

    def _descend(self, windows: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield, for each level, the node index of each window's prefix (-1 if absent)."""
        nodes = np.zeros(len(windows[0]), np.int64)
        for depth, words in enumerate(windows):
            labels = self._labels(words)
            radix = labels.max(initial=0) + 1
            # Deduplicate and sort the lookup keys so that each level is read sequentially.
            keys, inverse = unique_with_inverse(np.maximum(nodes * radix + labels, 0))
            nodes = self._children(depth, *np.divmod(keys, radix))[inverse]
            yield nodes

    def _children(
        self, depth: int, contexts: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the child node for each context and label (-1 if absent).

        Runs a successor search on each label, offset by the last value before its context.
        """
        pointers = self._sequence(f"pointers_{depth}")
        words = self._sequence(f"words_{depth}")
        is_new_context = is_run_start(contexts)
        start = pointers[contexts[is_new_context]]
        end = pointers[contexts[is_new_context] + 1]
        context_index = np.cumsum(is_new_context) - 1
        # The sequence starts with a 0, so node i is at position i + 1.
        position, is_equal = words.successor(words[start][context_index] + labels)
        return np.where(
            is_equal & (labels > 0) & (position <= end[context_index]), position - 1, -1
        )

    def _labels(self, words: np.ndarray) -> np.ndarray:
        """Return each word's label, or 0 for a word outside the shard's vocabulary."""
        first_rare = np.frombuffer(self._parts["first_rare"], np.int64)
        is_rare = words >= RARE_WORD_FLAG
        rank, is_known = self._sequence("rare").successor(
            words[is_rare] - RARE_WORD_FLAG
        )
        labels = np.where(words < first_rare, words, 0)
        labels[is_rare] = is_known * (first_rare + rank)
        return labels

    def _codes(self, name: str, nodes: np.ndarray, missing: int) -> np.ndarray:
        codes = np.full(len(nodes), missing, np.uint8)
        codes[nodes >= 0] = np.frombuffer(self._parts[name], np.uint8)[
            nodes[nodes >= 0]
        ]
        return codes

    def _sequence(self, name: str) -> elias_fano.EliasFano:
        if name not in self._sequences:
            self._sequences[name] = elias_fano.EliasFano(self._parts[name])
        return self._sequences[name]
